"""A positional inverted index over documents, with exact phrase and proximity search.

The index is split into *segments* of a few megabytes of text, each with consecutive word positions.
It stores one posting list per segment and term, which bounds list size even for the most frequent terms.
Each segment intersects its posting lists starting from a phrase's rarest term. Phrases are broadcast if their
measured size allows; otherwise each is shuffled to the segments that contain its rarest term.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
"""

from collections.abc import Iterator
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    size,
    struct,
    translate,
    xxhash64,
    zeroifnull,
)

from loglocus.errors import InputError
from loglocus.limits import fits_broadcast, get_max_rows_per_task
from loglocus.llm.arrays import (
    BATCH_BYTES,
    limit_arrow_batches,
    split_batches,
    to_binary,
    to_lists,
)
from loglocus.llm.corpus import to_utf8_bytes
from loglocus.llm.phrase_matching import (
    DIRECTORY_TERM,
    MATCHES_SCHEMA,
    POSITION_DTYPE,
    match_blocks,
    match_segment,
    build_phrase_blocks,
)
from loglocus.llm.words import NOT_ALPHANUMERIC, TokenizedTexts
from loglocus.operators.skew import explode_salts, lookup_join, skew_join
from loglocus.sources.files import escape_glob
from loglocus.workspace import materialize, materialize_with_metric, write_table

_SCHEMA = "segment bigint, term binary, count bigint, positions binary, docs array<struct<doc_id: bigint, n_words: bigint>>"
# Per-word broadcast overhead: an offset and a dictionary code.
_BYTES_PER_WORD = 8


def tokenize_text(text_col: str) -> Column:
    """Split a text column into words using the index's tokenization. Null yields an empty array."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    lowercased = translate(
        coalesce(col(text_col).cast("string"), lit("")), letters.upper(), letters
    )
    return regexp_extract_all(lowercased, lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), 0)


class PhraseIndex:
    """A persisted positional index. ``segment`` and ``ordinal`` identify a document regardless of its id."""

    def __init__(self, postings: DataFrame):
        self._postings = postings

    @classmethod
    def build(
        cls, docs: DataFrame, path: str | None = None, segment_bytes: int = BATCH_BYTES
    ) -> Self:
        """Index every row without a shuffle, writing to the new directory ``path`` or to a scratch directory."""

        def build_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            first_segment = TaskContext.get().partitionId() << 32
            for segment, batch in enumerate(
                split_batches(batches, "text", segment_bytes), first_segment
            ):
                yield _build_segment(segment, batch)

        limit_arrow_batches(docs.sparkSession)
        texts = docs.select(
            col("doc_id").cast("bigint"), to_utf8_bytes("text").alias("text")
        )
        return cls(write_table(texts.mapInArrow(build_segments, _SCHEMA), path))

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Load an existing index from ``path``."""
        return cls(spark.read.schema(_SCHEMA).parquet(escape_glob(path)))

    def documents(self) -> DataFrame:
        """Return ``segment``, ``ordinal``, ``doc_id`` and ``n_words`` for every indexed row."""
        exploded = self._postings.select(
            "segment", posexplode("docs").alias("ordinal", "doc")
        )
        return exploded.select("segment", "ordinal", "doc.*")

    def search(
        self, phrases: DataFrame, slop: int = 0, merge: bool = False
    ) -> DataFrame:
        """Find all matches of phrases given as ``phrase_id`` and ``words``. Empty phrases never match.

        A match contains the phrase's words in order within one document, with at most ``slop`` intervening
        words. The shortest match per start position is returned, as ``segment``, ``ordinal``, ``doc_id``,
        ``phrase_id`` as a string, and the half-open word span from ``start`` to ``end``. With ``merge``,
        overlapping matches of the same phrase id may be returned as a single span.
        """
        if slop < 0:
            raise InputError("slop must not be negative")
        typed = phrases.select(
            col("phrase_id").cast("string"),
            array_compact("words").cast("array<binary>"),
        )
        distinct = typed.toDF("phrase_id", "words").where(size("words") > 0).distinct()
        numbered = distinct.withColumn("phrase", monotonically_increasing_id())
        id_bytes = zeroifnull(octet_length("phrase_id")).cast("bigint")
        row_bytes = aggregate(
            "words", id_bytes, lambda acc, word: acc + length(word) + _BYTES_PER_WORD
        )
        totals = array(
            *(zeroifnull(F.sum(metric)) for metric in (size("words"), "bytes"))
        )
        numbered, (word_count, total_bytes) = materialize_with_metric(
            numbered.withColumn("bytes", row_bytes), totals
        )
        block_words = get_max_rows_per_task(phrases.sparkSession)
        if fits_broadcast(phrases.sparkSession, total_bytes):
            return self._match_broadcast(numbered, block_words, slop, merge)
        return self._match_visitors(
            numbered, word_count // block_words + 1, slop, merge
        )

    def _match_broadcast(
        self, phrases: DataFrame, block_words: int, slop: int, merge: bool
    ) -> DataFrame:
        """Broadcast the phrases and shuffle only their terms' posting lists, once regardless of phrase count."""
        blocks = build_phrase_blocks(
            phrases.select("phrase_id", "words").toArrow(), block_words
        )
        broadcast_blocks = phrases.sparkSession.sparkContext.broadcast(blocks)
        terms = phrases.select(
            explode(array_append("words", lit(DIRECTORY_TERM))).alias("term")
        ).distinct()
        term_postings = self._postings.join(broadcast(terms), "term", "left_semi")

        def match_group(postings: pa.Table) -> pa.Table:
            return match_blocks(postings, broadcast_blocks.value, slop, merge)

        return term_postings.groupBy("segment").applyInArrow(
            match_group, MATCHES_SCHEMA
        )

    def _match_visitors(
        self, phrases: DataFrame, num_blocks: int, slop: int, merge: bool
    ) -> DataFrame:
        """Shuffle both phrases and postings, so a task processes one segment and one phrase block at a time."""
        blocked = phrases.withColumn(
            "block", pmod(xxhash64("words"), num_blocks).cast("int")
        )
        terms = blocked.select("phrase", "block", explode("words").alias("term"))
        term_blocks = terms.groupBy("term").agg(collect_set("block").alias("blocks"))
        matched = lookup_join(
            self._postings,
            term_blocks,
            ["term"],
            length("term") + 4 * size("blocks") + 16,
            "inner",
        )
        directories = self._postings.where(col("term") == DIRECTORY_TERM).withColumn(
            "block", explode_salts(lit(num_blocks))
        )
        block_postings = (
            matched.withColumn("block", explode("blocks"))
            .drop("blocks")
            .unionByName(directories)
        )
        routed = _route_phrases_to_segments(
            blocked, terms, materialize(matched.select("term", "segment", "count"))
        )

        def match_group(postings: pa.Table, block_phrases: pa.Table) -> pa.Table:
            return match_segment(postings, block_phrases, slop, merge)

        keys = ("segment", "block")
        return (
            block_postings.groupBy(*keys)
            .cogroup(routed.groupBy(*keys))
            .applyInArrow(match_group, MATCHES_SCHEMA)
        )


def _route_phrases_to_segments(
    phrases: DataFrame, terms: DataFrame, counts: DataFrame
) -> DataFrame:
    """Pair each phrase with every ``segment`` containing its rarest term. Drop phrases with an unindexed term."""
    totals = counts.groupBy("term").agg(F.sum("count").alias("total"))
    frequency_key = struct(zeroifnull("total"), "term")
    rarest = (
        skew_join(terms, totals, ["term"])
        .groupBy("phrase")
        .agg(F.min(frequency_key)["term"].alias("term"))
    )
    routed = skew_join(
        counts.drop("count"), phrases.join(rarest, "phrase"), ["term"], "inner"
    )
    return routed.select(
        col("segment").alias("segment"),
        col("block").alias("block"),
        "phrase_id",
        "words",
    )


def _build_segment(segment: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Build a segment: a directory row whose positions are the document boundaries, then one row per term."""
    words = TokenizedTexts(batch["text"].to_pylist(), NOT_ALPHANUMERIC)
    positions_by_term = np.sort(
        words.codes.astype(np.int64) << 32 | np.arange(len(words.codes))
    )
    counts = np.concatenate([[len(words.bounds)], np.bincount(words.codes)])
    docs = pa.StructArray.from_arrays(
        [batch["doc_id"], pa.array(words.counts)], ["doc_id", "n_words"]
    )
    return pa.record_batch(
        {
            "segment": np.full(len(counts), segment),
            "term": pa.concat_arrays([pa.array([DIRECTORY_TERM]), words.vocabulary]),
            "count": counts,
            "positions": to_binary(
                np.concatenate([words.bounds, positions_by_term]).astype(
                    POSITION_DTYPE
                ),
                counts,
            ),
            "docs": to_lists(docs, np.pad([len(docs)], (0, len(counts) - 1))),
        }
    )
