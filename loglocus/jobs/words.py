"""Count words and matching lines in text.

Lines are tokenized on single spaces, and words are compared exactly. A leading space, a double space
or an empty line produces an empty token; trailing spaces do not.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    contains,
    count,
    count_if,
    desc,
    explode,
    lit,
    posexplode_outer,
    zeroifnull,
)

from loglocus.functions.aggregates import sum_or_zero
from loglocus.functions.text import split_fields
from loglocus.operators.skew import top_n_per_group


def tokenize_line() -> Column:
    """Split the ``line`` column into an array of words."""
    return split_fields("line", " ")


def count_words(lines: DataFrame, *group_keys: str) -> DataFrame:
    """Count the ``occurrences`` of each ``word``, optionally grouped by ``group_keys``."""
    words = lines.select(*group_keys, explode(tokenize_line()).alias("word"))
    return words.groupBy(*group_keys, "word").agg(count("*").alias("occurrences"))


def compute_text_totals(lines: DataFrame) -> DataFrame:
    """Compute ``total_lines``, ``total_words`` and ``distinct_words`` in a single pass."""
    # Every line yields exactly one row at position 0, or a row of nulls if it has no words.
    words = lines.select(posexplode_outer(tokenize_line()).alias("position", "word"))
    is_line_start = zeroifnull("position") == 0
    counts = words.groupBy("word").agg(
        count_if(is_line_start).alias("lines"), count("position").alias("occurrences")
    )
    return counts.agg(
        sum_or_zero("lines").alias("total_lines"),
        sum_or_zero("occurrences").alias("total_words"),
        count("word").alias("distinct_words"),
    )


def get_top_words(lines: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most frequent non-empty words in each file, breaking ties lexicographically."""
    counts = count_words(lines, "file_name").where("word != ''")
    ranked = top_n_per_group(
        counts, "file_name", [desc("occurrences"), "word"], limit, "word_rank"
    )
    return ranked.select("file_name", "word_rank", "word", "occurrences")


def count_matching_lines(
    lines: DataFrame, search_terms: Sequence[str] = ("a", "b")
) -> DataFrame:
    """Compute ``total_lines`` and a ``lines_with_<term>`` count for each literal search term in a single pass."""
    match_counts = (
        count_if(contains("line", lit(term))).alias(f"lines_with_{term}")
        for term in search_terms
    )
    return lines.agg(count("*").alias("total_lines"), *match_counts)
