"""Detect and drop documents contaminated with benchmark text, using a positional index of the documents.

Each sliding window of ``window_words`` words in a benchmark item is a search phrase; a shorter item is one phrase.
Texts that are null or have no words never match, on either side. Each document row is evaluated on its own
text, regardless of its id. Benchmark rows that share an ``item_id`` count as one item.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    transform,
    zeroifnull,
)

from loglocus.errors import InputError
from loglocus.llm.corpus import Corpus
from loglocus.llm.phrase_index import PhraseIndex, tokenize_text
from loglocus.operators.skew import lookup_join


def build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Split each benchmark ``text`` into sliding word windows, with its ``item_id`` as ``phrase_id``."""
    if window_words < 1:
        raise InputError("a window needs at least one word")
    items = benchmark.select(
        col("item_id").alias("phrase_id"), tokenize_text("text").alias("words")
    )
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    windows = transform(starts, lambda start: F.slice("words", start, window_words))
    return items.select("phrase_id", explode(windows).alias("words"))


def measure_contamination(
    index: PhraseIndex, benchmark: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit`` (words covered by any match) and matching ``items`` per indexed row.

    ``items`` is a sorted array of string ids. Items with a null id count towards ``n_hit`` but are not listed.
    """
    doc_keys = ["segment", "ordinal"]
    matches = index.search(
        build_benchmark_windows(benchmark, window_words), slop, merge=True
    )
    preceding_window = (
        Window.partitionBy(*doc_keys)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_covered = greatest(
        col("end") - greatest("start", F.max("end").over(preceding_window)), lit(0)
    )
    hits = (
        matches.withColumn("fresh", newly_covered)
        .groupBy(*doc_keys)
        .agg(
            F.sum("fresh").alias("n_hit"),
            sort_array(collect_set("phrase_id")).alias("items"),
        )
    )
    joined = index.documents().join(hits, doc_keys, "left")
    items = coalesce("items", array().cast("array<string>"))
    return joined.select(
        "doc_id", "n_words", zeroifnull("n_hit").alias("n_hit"), items.alias("items")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Return the rows that match no benchmark window, preserving all columns."""
    corpus = Corpus.of(docs)
    index = PhraseIndex.build(corpus.texts.withColumnRenamed("doc", "doc_id"))
    matches = index.search(
        build_benchmark_windows(benchmark, window_words), slop, merge=True
    )
    contaminated = matches.groupBy(col("doc_id").alias("doc")).agg(
        count("*").alias("matches")
    )
    return (
        lookup_join(corpus.rows, contaminated, ["doc"], lit(32))
        .where("matches IS NULL")
        .select("row.*")
    )
