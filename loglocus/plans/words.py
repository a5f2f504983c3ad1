"""Query plans for word and line counts of text files."""

from pyspark.sql import DataFrame, SparkSession

from loglocus.jobs import words
from loglocus.sources.tables import Tables, read_table

_WORDS = """words AS (
    SELECT file_name, unnest(string_split(regexp_replace(line, ' +$', ''), ' ')) AS word
    FROM text_lines WHERE NOT regexp_full_match(line, ' +'))"""


def word_count(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count the occurrences of each word."""
    return words.count_words(read_table(spark, tables, "text_lines"))


WORD_COUNT_SQL = (
    f"WITH {_WORDS} SELECT word, count(*) AS occurrences FROM words GROUP BY word"
)


def word_totals(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count lines, words and distinct words."""
    return words.compute_text_totals(read_table(spark, tables, "text_lines"))


WORD_TOTALS_SQL = f"""
WITH {_WORDS}
SELECT (SELECT count(*) FROM text_lines) AS total_lines, count(*) AS total_words, count(DISTINCT word) AS distinct_words
FROM words"""


def top_words_per_file(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the ten most frequent words in each file."""
    return words.get_top_words(read_table(spark, tables, "text_lines"))


TOP_WORDS_PER_FILE_SQL = f"""
WITH {_WORDS}
SELECT file_name, (row_number() OVER (PARTITION BY file_name ORDER BY count(*) DESC, word))::INT AS word_rank,
       word, count(*) AS occurrences
FROM words WHERE word != '' GROUP BY file_name, word QUALIFY word_rank <= 10"""


def line_match_counts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count all lines, lines containing ``a`` and lines containing ``b``."""
    return words.count_matching_lines(read_table(spark, tables, "text_lines"))


LINE_MATCH_COUNTS_SQL = """
SELECT count(*) AS total_lines, count(*) FILTER (contains(line, 'a')) AS lines_with_a,
       count(*) FILTER (contains(line, 'b')) AS lines_with_b
FROM text_lines"""
