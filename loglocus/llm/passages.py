"""Remove long passages that are exact or near duplicates of text in an earlier document.

Paragraphs (single lines) are compared with MinHash LSH. Candidate pairs are verified by the exact Jaccard
similarity of their shingles, and in each connected component only the earliest document keeps its paragraphs.

Short lines are hashed in overlapping, passage-length groups. A *stretch* (a line group or a paragraph) is removed
if it is similar to a stretch of an earlier document. Because groups overlap, transitive matches could extend into
a document's unique text, so only direct matches count here, and unmatched text at either end is preserved.
The minimum length applies to adjacent spans combined, so an isolated short line is preserved too.

A passage pasted into the middle of a paragraph produces no similar stretch. To catch these, the same pass
also computes an anchor (a minimizer) for every window of words, and compares the windows whose anchors
collide. This finds every exact duplicate of at least the minimum length.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    length,
    map_from_entries,
    map_keys,
    min_by,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from loglocus.errors import InputError
from loglocus.limits import get_max_rows_per_task, get_shuffle_partitions
from loglocus.llm.arrays import (
    mark_run_starts,
    from_lists,
    is_in,
    merge_spans,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
    splitmix64,
    split_batches,
    iter_sorted_groups,
    to_lists,
)
from loglocus.llm.corpus import Corpus
from loglocus.llm.passage_keys import (
    LshBanding,
    Paragraphs,
    compute_window_minimizers,
    find_line_groups,
)
from loglocus.llm.set_clusters import SetSimilarityJoin, threshold_to_fraction
from loglocus.llm.set_tiles import TileJoin
from loglocus.llm.shared_keys import KeyExtractor, find_shared_keys
from loglocus.llm.words import TokenizedTexts
from loglocus.operators.skew import (
    explode_salts,
    join_group_totals,
    lookup_join,
    skew_join,
)
from loglocus.workspace import materialize, materialize_with_metric

# Estimated bytes of text per band or anchor key, and per word. Used only to size shuffles.
_BYTES_PER_KEY = 16
_BYTES_PER_WORD = 6
# Target bytes of text on each side of a tile. Larger buckets are split into more tiles.
_BLOCK_BYTES = 2**18
_SPAN_SCHEMA = "doc bigint, start bigint, end bigint"
_SPAN_LIST_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
    max_hashes: int = 64,
) -> DataFrame:
    """Deduplicate passages, returning the original ``row`` struct, the remaining ``text`` and the ``removed`` spans.

    A span is a half-open range of the original text's UTF-8 bytes, from ``start`` to ``end``. A passage has at
    least ``min_words`` words on one or more lines. Pairs at the threshold collide with probability ``recall``.
    Words are split on ASCII whitespace, with A to Z lowercased.

    The document with the smallest id keeps all its occurrences of a passage. Null ids sort last, and among
    duplicate rows only one keeps it. Texts with nothing to remove, including nulls, are returned unchanged.
    """
    min_similarity = threshold_to_fraction(threshold)
    banding = LshBanding.tuned(threshold, recall, max_hashes)
    if not banding:
        raise InputError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
        )
    if min(min_words, shingle_words) < 1:
        raise InputError("passages and shingles need at least one word")
    matcher = _PassageMatcher(min_words, shingle_words, banding, min_similarity)
    corpus = Corpus.of(docs)

    collisions = find_shared_keys(
        corpus.texts, matcher.bands_and_anchors, corpus.text_bytes // _BYTES_PER_KEY
    )
    colliding = materialize(
        collisions.where(size("shared") > 0).select("doc", "shared")
    )
    candidates, text_bytes = materialize_with_metric(
        corpus.texts.join(colliding, "doc"), F.sum(length("text"))
    )
    paragraph_spans = _find_similar_paragraphs(
        candidates, matcher, TileJoin(min_similarity, keys_are_prefix=False)
    )
    spans = materialize(
        paragraph_spans.unionByName(
            _find_exact_duplicate_spans(candidates, matcher, text_bytes or 0)
        )
    )
    doc_spans = _collect_spans_by_document(
        spans.unionByName(
            _find_near_duplicate_spans(candidates, spans, matcher, text_bytes or 0)
        )
    )
    schema = (
        "doc bigint, rest binary, removed array<struct<start: bigint, end: bigint>>"
    )
    edits = (
        candidates.drop("shared")
        .join(doc_spans, "doc")
        .mapInArrow(matcher.edit, schema)
    )

    edited = lookup_join(
        corpus.rows, edits, ["doc"], length("rest") + 32 * size("removed")
    )
    return edited.select(
        "row",
        coalesce(col("rest").cast("string"), "row.text").alias("text"),
        coalesce("removed", array()).alias("removed"),
    )


def get_trimmed_documents(edited: DataFrame) -> DataFrame:
    """Restore the edited rows' original columns, updating ``text`` and, if present, ``n_chars``.

    Documents whose text was removed entirely are dropped.
    """
    is_trimmed = size("removed") > 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in edited.schema["row"].dataType.names:
        row = row.withField(
            "n_chars", when(is_trimmed, length("text")).otherwise(col("row.n_chars"))
        )
    return (
        edited.where(~is_trimmed | (col("text") != ""))
        .select(row.alias("row"))
        .select("row.*")
    )


@dataclass(frozen=True)
class _PassageMatcher:
    """Matches passages in batches of ``doc`` and ``text``. Later passes also receive each document's colliding keys."""

    min_words: int
    shingle_words: int
    banding: LshBanding
    threshold: Fraction

    def bands_and_anchors(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        words = TokenizedTexts(batch["text"].to_pylist())
        stretch_starts, _, bands = self._stretches(words)
        window_starts, anchors = compute_window_minimizers(words, self.min_words)
        is_new = mark_run_starts(anchors) | mark_run_starts(
            words.text_of(window_starts)
        )
        positions = np.concatenate(
            [np.repeat(stretch_starts, self.banding.bands), window_starts[is_new]]
        )
        return words.text_of(positions), np.concatenate(
            [bands.ravel(), anchors[is_new]]
        )

    def colliding_paragraphs(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            words = TokenizedTexts(batch["text"].to_pylist())
            paragraphs, bands = self._banded(words)
            text_indices = np.repeat(
                words.text_of(paragraphs.firsts), self.banding.bands
            )
            collides = _is_in_key_list(
                text_indices, bands.ravel(), batch["shared"]
            ).reshape(bands.shape)
            selected, offsets = np.flatnonzero(
                collides.any(axis=1)
            ), lengths_to_offsets(paragraphs.shingle_counts)
            tokens = (
                np.sort(paragraphs.shingles[offsets[i] : offsets[i + 1]])
                for i in selected
            )
            starts = paragraphs.firsts[selected]
            yield pa.record_batch(
                {
                    **_to_byte_spans(
                        batch, words, starts, starts + paragraphs.lengths[selected]
                    ),
                    "tokens": pa.array(
                        [hashes[mark_run_starts(hashes)] for hashes in tokens],
                        pa.list_(pa.int64()),
                    ),
                    "keys": to_lists(bands[collides], collides.sum(axis=1)[selected]),
                }
            )

    def runs_at_colliding_anchors(
        self, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        words = TokenizedTexts(batch["text"].to_pylist())
        starts, anchors = compute_window_minimizers(words, self.min_words)
        starts = starts[
            _is_in_key_list(words.text_of(starts), anchors, batch["shared"])
        ]
        return words.text_of(starts), words.run_hashes(starts, self.min_words)

    def spans_of_runs(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            words = TokenizedTexts(batch["text"].to_pylist())
            starts, _ = compute_window_minimizers(words, self.min_words)
            starts = starts[
                _is_in_key_list(
                    words.text_of(starts),
                    words.run_hashes(starts, self.min_words),
                    batch["runs"],
                )
            ]
            yield pa.record_batch(
                _to_byte_spans(
                    batch, words, *merge_spans(starts, starts + self.min_words)
                )
            )

    def shingles_of_colliding_stretches(
        self, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        words = TokenizedTexts(batch["text"].to_pylist())
        starts, ends, _, _ = self._colliding_stretches(words, batch["shared"])
        starts, ends = merge_spans(starts, ends - self.shingle_words + 1)
        positions = ranges(starts, ends - starts)
        return words.text_of(positions), words.run_hashes(positions, self.shingle_words)

    def open_stretches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield stretches that could add to ``spans``, based on the shingles ``known`` from earlier documents."""
        for batch in split_batches(batches, "text"):
            words = TokenizedTexts(batch["text"].to_pylist())
            starts, ends, bands, collides = self._colliding_stretches(
                words, batch["shared"]
            )
            shingles = self._all_shingles(words)
            stops = ends - self.shingle_words + 1
            text_indices = words.text_of(np.arange(len(shingles)))
            is_known = _is_in_key_list(text_indices, shingles, batch["known"])
            # Count only a new shingle's first occurrence in each text, so it never penalizes a stretch twice.
            first_seen = np.sort(
                np.unique(shingles + splitmix64(text_indices), return_index=True)[1]
            )
            known = np.flatnonzero(is_known)
            new = first_seen[~is_known[first_seen]]
            may_match = self._suffices(
                stops - starts - _count_in_ranges(new, starts, stops), stops - starts
            )
            selected = np.flatnonzero(
                may_match & (_count_in_ranges(known, starts, stops) > 0)
            )
            first_known = known[np.searchsorted(known, starts[selected])]
            last_known = known[np.searchsorted(known, stops[selected]) - 1]
            max_spans = _expand_to_line_boundaries(
                words, first_known, last_known + self.shingle_words
            )
            selected = selected[
                _count_in_ranges(
                    _get_words_outside_spans(words, batch["spans"]), *max_spans
                )
                > 0
            ]
            yield _build_passage_batch(
                batch,
                words,
                starts[selected],
                ends[selected],
                bands[selected],
                collides[selected],
            )

    def wanted_stretches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            words = TokenizedTexts(batch["text"].to_pylist())
            yield _build_passage_batch(
                batch, words, *self._colliding_stretches(words, batch["wanted"])
            )

    def spans_of_stretches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        # Most tiles are tiny, so combine their results into larger batches.
        for results in batched(
            map(self._spans_in_tile, iter_sorted_groups(batches, "tile")), 1000
        ):
            yield pa.concat_batches(results)

    def edit(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            docs, trimmed, removed = [], [], []
            for doc, text, spans in zip(
                *(batch[name].to_pylist() for name in ("doc", "text", "spans")),
                strict=True,
            ):
                merged = np.column_stack(merge_spans(*np.array(spans).T)).tolist()
                if passages := _filter_spans_by_min_words(text, merged, self.min_words):
                    docs.append(doc)
                    trimmed.append(_remove_spans(text, passages))
                    removed.append([tuple(span) for span in passages])
            if docs:
                yield pa.record_batch(
                    {
                        "doc": docs,
                        "rest": trimmed,
                        "removed": pa.array(removed, _SPAN_LIST_TYPE),
                    }
                )

    def _spans_in_tile(self, tile: pa.RecordBatch) -> pa.RecordBatch:
        """Return the span each probe stretch shares with similar, earlier sources (rows with a null ``start``)."""
        words = TokenizedTexts(tile["text"].to_pylist())
        docs = tile["doc"].to_numpy()
        byte_starts = tile["start"].fill_null(-1).to_numpy()
        shingles, counts = words.shingles(
            words.bounds[:-1], words.counts, self.shingle_words
        )
        codes = np.unique(shingles, return_inverse=True)[1]
        offsets = lengths_to_offsets(counts)
        tokens, postings = np.divmod(
            np.unique(codes * len(tile) + lengths_to_parent_indices(counts)), len(tile)
        )
        sizes = np.bincount(postings)
        is_source = byte_starts[postings] < 0
        postings = postings[is_source]
        posting_counts = np.bincount(tokens[is_source], minlength=len(codes))
        posting_offsets = lengths_to_offsets(posting_counts)
        matches = []
        for probe in np.flatnonzero(byte_starts >= 0):
            probe_codes, inverse = np.unique(
                codes[offsets[probe] : offsets[probe + 1]], return_inverse=True
            )
            hits = postings[
                ranges(posting_offsets[probe_codes], posting_counts[probe_codes])
            ]
            overlap = np.bincount(hits, minlength=len(tile))
            is_match = (docs < docs[probe]) & self._suffices(
                overlap, sizes + sizes[probe] - overlap
            )
            if is_match.any():
                is_shared = (
                    np.diff(
                        lengths_to_offsets(is_match[hits])[
                            lengths_to_offsets(posting_counts[probe_codes])
                        ]
                    )
                    > 0
                )
                matches.append(
                    words.bounds[probe] + np.flatnonzero(is_shared[inverse])[[0, -1]]
                )
        first_shared, last_shared = np.array(matches, np.int64).reshape(-1, 2).T
        spans = _to_byte_spans(
            tile,
            words,
            *_expand_to_line_boundaries(
                words, first_shared, last_shared + self.shingle_words
            ),
        )
        base_offsets = byte_starts[words.text_of(first_shared)]
        return pa.record_batch(
            {
                **spans,
                "start": base_offsets + spans["start"],
                "end": base_offsets + spans["end"],
            }
        )

    def _suffices(self, overlap: np.ndarray, union: np.ndarray) -> np.ndarray:
        return overlap * self.threshold.denominator >= union * self.threshold.numerator

    def _all_shingles(self, words: TokenizedTexts) -> np.ndarray:
        return words.run_hashes(
            np.arange(max(len(words.codes) - self.shingle_words + 1, 0)),
            self.shingle_words,
        )

    def _stretches(
        self, words: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start and end word positions and the band keys of every paragraph and line group."""
        paragraphs, bands = self._banded(words)
        starts, ends = find_line_groups(words, max(self.min_words, self.shingle_words))
        group_bands = self.banding.keys_between(
            self._all_shingles(words), starts, ends - self.shingle_words + 1
        )
        ends = np.concatenate([paragraphs.firsts + paragraphs.lengths, ends])
        return (
            np.concatenate([paragraphs.firsts, starts]),
            ends,
            np.vstack([bands, group_bands]),
        )

    def _colliding_stretches(
        self, words: TokenizedTexts, keys: pa.ListArray
    ) -> tuple[np.ndarray, ...]:
        """Return the stretches with a band in their text's ``keys``, and a mask of the colliding bands."""
        starts, ends, bands = self._stretches(words)
        text_indices = np.repeat(words.text_of(starts), self.banding.bands)
        collides = _is_in_key_list(text_indices, bands.ravel(), keys).reshape(
            bands.shape
        )
        # A paragraph shorter than one shingle cannot match a line group.
        selected = collides.any(axis=1) & (ends - starts >= self.shingle_words)
        return starts[selected], ends[selected], bands[selected], collides[selected]

    def _banded(self, words: TokenizedTexts) -> tuple[Paragraphs, np.ndarray]:
        paragraphs = Paragraphs.of(words, self.min_words, self.shingle_words)
        return paragraphs, self.banding.keys(
            paragraphs.shingles, paragraphs.shingle_counts
        )


def _find_similar_paragraphs(
    candidates: DataFrame, matcher: _PassageMatcher, tile_join: TileJoin
) -> DataFrame:
    """Return the spans of paragraphs whose connected component includes an earlier document."""
    schema = (
        "doc bigint, start bigint, end bigint, tokens array<bigint>, keys array<bigint>"
    )
    colliding = candidates.mapInArrow(matcher.colliding_paragraphs, schema)
    paragraphs = materialize(colliding.withColumn("id", monotonically_increasing_id()))
    shingle_sets = paragraphs.select(
        "id", size("tokens").cast("bigint").alias("size"), "tokens", "keys"
    )
    components = SetSimilarityJoin(shingle_sets, tile_join).components()
    members = materialize(
        paragraphs.select("id", "doc", "start", "end").join(components, "id")
    )
    with_earliest_doc = join_group_totals(members, ["component"], keeper=F.min("doc"))
    return with_earliest_doc.where("doc > keeper").select("doc", "start", "end")


def _find_exact_duplicate_spans(
    candidates: DataFrame, matcher: _PassageMatcher, text_bytes: int
) -> DataFrame:
    """Return the spans covered by word windows that appear verbatim in an earlier document."""
    duplicates = _find_previously_seen_keys(
        candidates, matcher.runs_at_colliding_anchors, text_bytes
    ).toDF("doc", "runs")
    return (
        candidates.drop("shared")
        .join(duplicates, "doc")
        .mapInArrow(matcher.spans_of_runs, _SPAN_SCHEMA)
    )


def _find_near_duplicate_spans(
    candidates: DataFrame, spans: DataFrame, matcher: _PassageMatcher, text_bytes: int
) -> DataFrame:
    """Return the spans shared with similar stretches of earlier documents, unless already covered by ``spans``.

    Stretches that share a band key are bucketed by ``venue``, the earliest document with that key. Near duplicates
    map to the same document for most of their bands, so each stretch is shuffled to only a few buckets.
    """
    known = _find_previously_seen_keys(
        candidates, matcher.shingles_of_colliding_stretches, text_bytes
    ).toDF("doc", "known")
    enriched = candidates.join(known, "doc").join(
        _collect_spans_by_document(spans), "doc", "left"
    )
    schema = "doc bigint, start bigint, text binary, keys array<bigint>"
    probes = materialize(enriched.mapInArrow(matcher.open_stretches, schema))

    probe_keys = probes.select(explode("keys").alias("key")).distinct()
    postings = skew_join(
        candidates.select("doc", explode("shared").alias("key")),
        probe_keys,
        ["key"],
        "inner",
    )
    key_buckets = join_group_totals(materialize(postings), ["key"], venue=F.min("doc"))
    bucket_map = map_from_entries(collect_list(struct("key", "venue"))).alias(
        "venue_of"
    )
    routes = materialize(key_buckets.groupBy("doc").agg(bucket_map))
    source_docs = candidates.drop("shared").join(
        routes.select("doc", map_keys("venue_of").alias("wanted")), "doc"
    )
    sources = source_docs.mapInArrow(matcher.wanted_stretches, schema)
    distinct_sources = sources.groupBy("text").agg(
        F.min("doc").alias("doc"), min_by("keys", "doc").alias("keys")
    )

    bucket = explode(
        array_distinct(transform("keys", lambda key: col("venue_of")[key]))
    ).alias("venue")
    stretches = probes.unionByName(distinct_sources, allowMissingColumns=True).join(
        routes, "doc"
    )
    bucketed = materialize(stretches.select("doc", "start", "text", bucket))
    return materialize(
        _partition_into_tiles(bucketed)
        .mapInArrow(matcher.spans_of_stretches, _SPAN_SCHEMA)
        .distinct()
    )


def _partition_into_tiles(bucketed: DataFrame) -> DataFrame:
    """Partition and sort stretches by ``tile``, pairing every probe block with every source block in a bucket."""
    spark = bucketed.sparkSession
    is_probe = col("start").isNotNull()
    num_partitions = get_shuffle_partitions(spark)
    block_bytes = min(_BLOCK_BYTES, get_max_rows_per_task(spark) * 64)
    height, width = (
        ceil(F.sum(when(side, length("text"))) / block_bytes)
        for side in (is_probe, ~is_probe)
    )
    sized = join_group_totals(
        bucketed, ["venue"], height=height.cast("int"), width=width.cast("int")
    )
    num_salts = when(is_probe, col("width")).otherwise(col("height"))
    salted = sized.where("height > 0 AND width > 0").withColumn(
        "partner", explode_salts(num_salts)
    )
    stretch_hash = xxhash64("doc", "text")
    salt = col("partner")
    tile_row = when(is_probe, pmod(stretch_hash, "height")).otherwise(salt)
    tile_index = tile_row * col("width") + when(is_probe, salt).otherwise(
        pmod(stretch_hash, "width")
    )
    tile_cols = {
        "tile": xxhash64("venue", tile_index),
        "task": pmod(F.hash("venue") + tile_index, num_partitions).cast("int"),
    }
    tiled = salted.withColumns(tile_cols).select(*tile_cols, "doc", "start", "text")
    return tiled.repartitionById(num_partitions, "task").sortWithinPartitions("tile")


def _find_previously_seen_keys(
    candidates: DataFrame, extract_keys: KeyExtractor, text_bytes: int
) -> DataFrame:
    """Return each ``doc`` that shares keys with an earlier document, along with those keys."""
    collisions = find_shared_keys(
        candidates, extract_keys, text_bytes // _BYTES_PER_WORD
    )
    seen_keys = F.filter("shared", lambda _, position: ~get("is_earliest", position))
    return collisions.where(array_contains("is_earliest", False)).select(
        "doc", seen_keys
    )


def _collect_spans_by_document(spans: DataFrame) -> DataFrame:
    # The collected list is bounded: a document has at most a few spans per word.
    return spans.groupBy("doc").agg(collect_list(array("start", "end")).alias("spans"))


def _is_in_key_list(
    text_indices: np.ndarray, keys: np.ndarray, key_lists: pa.ListArray
) -> np.ndarray:
    """Return whether each key is in its text's key list."""
    flat_keys, counts = from_lists(key_lists)
    return is_in(
        keys + splitmix64(text_indices),
        flat_keys + splitmix64(lengths_to_parent_indices(counts)),
    )


def _to_byte_spans(
    batch: pa.RecordBatch, words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> dict[str, np.ndarray]:
    text_indices = words.text_of(starts)
    base_offsets = words.text_starts[text_indices]
    docs = batch["doc"].to_numpy()[text_indices]
    return {
        "doc": docs,
        "start": words.starts[starts] - base_offsets,
        "end": words.ends[ends - 1] - base_offsets,
    }


def _build_passage_batch(
    batch: pa.RecordBatch,
    words: TokenizedTexts,
    starts: np.ndarray,
    ends: np.ndarray,
    bands: np.ndarray,
    collides: np.ndarray,
) -> pa.RecordBatch:
    spans = _to_byte_spans(batch, words, starts, ends)
    texts = [
        words.joined[start:end]
        for start, end in zip(words.starts[starts], words.ends[ends - 1], strict=True)
    ]
    columns = {
        "text": pa.array(texts, pa.binary()),
        "keys": to_lists(bands[collides], collides.sum(axis=1)),
    }
    return pa.record_batch({"doc": spans["doc"], "start": spans["start"], **columns})


def _count_in_ranges(
    positions: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Count the positions in each half-open range. ``positions`` must be sorted."""
    return np.searchsorted(positions, ends) - np.searchsorted(positions, starts)


def _get_words_outside_spans(words: TokenizedTexts, spans: pa.ListArray) -> np.ndarray:
    """Return the positions of words outside their text's byte spans. A text's span list may be null."""
    edges = from_lists(spans.flatten())[0].reshape(-1, 2)
    base_offsets = np.repeat(
        words.text_starts[:-1], spans.value_lengths().fill_null(0).to_numpy()
    )
    opened, closed = (
        np.searchsorted(np.sort(edge + base_offsets), words.starts, side="right")
        for edge in edges.T
    )
    return np.flatnonzero(opened == closed)


def _expand_to_line_boundaries(
    words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand word ranges to the lines they mostly cover, so an edit near either end leaves no fragment."""
    bounds = words.line_bounds()
    start_line = np.searchsorted(bounds, starts, side="right") - 1
    end_line = np.searchsorted(bounds, ends)
    return (
        np.where(
            2 * starts < bounds[start_line] + bounds[start_line + 1],
            bounds[start_line],
            starts,
        ),
        np.where(
            2 * ends > bounds[end_line - 1] + bounds[end_line], bounds[end_line], ends
        ),
    )


def _filter_spans_by_min_words(
    text: bytes, spans: list[list[int]], min_words: int
) -> list[list[int]]:
    """Group sorted spans separated only by whitespace, and keep those in groups of at least ``min_words`` words."""
    groups = []
    for span in spans:
        if not groups or text[groups[-1][-1][1] : span[0]].strip():
            groups.append([])
        groups[-1].append(span)
    return [
        span
        for group in groups
        if len(text[group[0][0] : group[-1][1]].split()) >= min_words
        for span in group
    ]


def _remove_spans(text: bytes, spans: list[list[int]]) -> bytes:
    """Remove sorted spans, joining the remaining text with the adjacent whitespace run that has the most newlines."""
    parts, gaps = [], []
    for (_, start), (end, _) in pairwise([(0, 0), *spans, (len(text), 0)]):
        chunk = text[start:end]
        content = chunk.strip()
        leading, _, trailing = (
            chunk.partition(content) if content else (chunk, b"", b"")
        )
        gaps.append(leading)
        if content:
            parts += (
                [max(gaps, key=lambda gap: gap.count(b"\n")), content]
                if parts
                else [content]
            )
            gaps = [trailing]
    return b"".join(parts)
