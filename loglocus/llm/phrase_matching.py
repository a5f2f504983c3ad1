"""Vectorized posting list intersection for many phrases within one segment of a phrase index."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.pandas.types import from_arrow_schema

from loglocus.llm.arrays import (
    from_binary,
    merge_spans,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
    slice_by_weight,
)

POSITION_DTYPE = np.dtype("<u4")
# Sentinel term for the row that lists a segment's documents. Words are never empty, so it cannot collide.
DIRECTORY_TERM = b""

_MATCHES_ARROW_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "ordinal": pa.int32(),
        "doc_id": pa.int64(),
        "phrase_id": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
MATCHES_SCHEMA = from_arrow_schema(_MATCHES_ARROW_SCHEMA)

_CANDIDATE_BATCH_SIZE = 1_000_000
# Pack a term or phrase index in the high bits and a position in the low bits, so one sorted array covers them all.
_SPAN = 2**32

# A table of phrases and their flattened, dictionary-encoded words.
PhraseBlock = tuple[pa.Table, pa.DictionaryArray]


def build_phrase_blocks(phrases: pa.Table, block_words: int) -> list[PhraseBlock]:
    """Split phrases into blocks of about ``block_words`` words."""
    lengths = pc.list_value_length(phrases["words"]).to_numpy()
    # Copy with take(): a slice would pickle the whole table's buffers with every block.
    blocks = (
        phrases.take(np.arange(rows.start, rows.stop))
        for rows in slice_by_weight(lengths, block_words)
    )
    return [
        (block, pc.list_flatten(block["words"]).combine_chunks().dictionary_encode())
        for block in blocks
    ]


def match_blocks(
    postings: pa.Table, blocks: Sequence[PhraseBlock], slop: int, merge: bool
) -> pa.Table:
    """Run :func:`match_segment` on each block, skipping phrases with a word missing from the segment."""
    matches = [_MATCHES_ARROW_SCHEMA.empty_table()]
    for phrases, words in blocks:
        is_present = pc.is_in(words.dictionary, postings["term"]).to_numpy(
            zero_copy_only=False
        )
        phrase_offsets = lengths_to_offsets(
            pc.list_value_length(phrases["words"]).to_numpy()
        )[:-1]
        may_match = np.logical_and.reduceat(
            is_present[words.indices.to_numpy()], phrase_offsets
        )
        matches.append(match_segment(postings, phrases.filter(may_match), slop, merge))
    return pa.concat_tables(matches)


def match_segment(
    postings: pa.Table, phrases: pa.Table, slop: int, merge: bool
) -> pa.Table:
    """Find phrase matches in a segment, given its directory row and the posting lists of the phrases' terms."""
    if not len(phrases):
        return _MATCHES_ARROW_SCHEMA.empty_table()
    directory = postings.filter(pc.field("term") == DIRECTORY_TERM)
    bounds = from_binary(directory["positions"], POSITION_DTYPE).astype(np.int64)
    doc_ids = pc.struct_field(pc.list_flatten(directory["docs"]), "doc_id")
    phrase_ids = phrases["phrase_id"].combine_chunks().dictionary_encode("encode")
    matches = []
    for phrase, start, end in _PostingsIntersection(
        postings, phrases["words"], slop
    ).matches():
        is_within_doc = end <= bounds[np.searchsorted(bounds, start, side="right")]
        base = (
            phrase_ids.indices.to_numpy()[phrase[is_within_doc]].astype(np.int64)
            * _SPAN
        )
        spans = (base + start[is_within_doc], base + end[is_within_doc])
        matches.append(np.vstack(merge_spans(*spans) if merge else spans))
    spans = np.hstack(matches)
    (id_code, _), (start, end) = np.divmod(
        merge_spans(*spans) if merge else spans, _SPAN
    )
    doc = np.searchsorted(bounds, start, side="right") - 1
    segment = np.full(len(doc), directory["segment"][0].as_py())
    columns = [
        segment,
        doc,
        doc_ids.take(doc),
        phrase_ids.dictionary.take(id_code),
        start - bounds[doc],
        end - bounds[doc],
    ]
    return pa.table(columns, schema=_MATCHES_ARROW_SCHEMA)


class _PostingsIntersection:
    """Generates candidate starts from each phrase's rarest word, then filters by its other words, rarest first."""

    def __init__(self, postings: pa.Table, phrases: pa.ChunkedArray, slop: int):
        self._slop = slop
        # Words missing from the segment map to an empty posting list at the end.
        counts = np.append(postings["count"].to_numpy(), 0)
        self._list_starts = lengths_to_offsets(counts)
        self._entries = np.append(
            lengths_to_parent_indices(counts) * _SPAN
            + from_binary(postings["positions"], POSITION_DTYPE),
            2**62,
        )
        terms = pc.index_in(pc.list_flatten(phrases), postings["term"]).fill_null(
            len(postings)
        )
        self._terms = terms.to_numpy().astype(np.int64)
        self._counts = counts[self._terms]
        self._lengths = pc.list_value_length(phrases).to_numpy().astype(np.int64)
        self._firsts = lengths_to_offsets(self._lengths)[:-1]
        self._offsets = ranges(0, self._lengths)
        self._by_rarity = np.lexsort(
            (self._counts, lengths_to_parent_indices(self._lengths))
        )

    def matches(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield arrays of phrase index, start and end, processing candidates in bounded batches."""
        rarest = self._by_rarity[self._firsts]
        for batch in slice_by_weight(
            self._counts[rarest] * (self._slop + 1), _CANDIDATE_BATCH_SIZE
        ):
            counts = self._counts[rarest[batch]]
            phrase = batch.start + lengths_to_parent_indices(counts)
            start = (
                self._entries[
                    ranges(self._list_starts[self._terms[rarest[batch]]], counts)
                ]
                % _SPAN
            )
            starts = (start - self._offsets[rarest[phrase]])[:, None] - np.arange(
                self._slop + 1
            )
            candidates = (phrase[:, None] * _SPAN + starts)[starts >= 0]
            phrase, start = self._narrowed(
                *np.divmod(np.unique(candidates) if self._slop else candidates, _SPAN)
            )
            yield (
                self._in_order(phrase, start)
                if self._slop
                else (phrase, start, start + self._lengths[phrase])
            )

    def _narrowed(
        self, phrase: np.ndarray, start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Keep candidates where every word occurs at its expected offset or at most ``slop`` positions later."""
        for step in range(1, self._lengths[phrase].max(initial=0)):
            word = self._by_rarity[
                self._firsts[phrase] + np.minimum(step, self._lengths[phrase] - 1)
            ]
            is_within_slop = (
                self._distance_to(word, start + self._offsets[word]) <= self._slop
            )
            phrase = phrase[is_within_slop]
            start = start[is_within_slop]
        return phrase, start

    def _in_order(
        self, phrase: np.ndarray, start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Greedily match the phrase's words in order from each start, within the allowed slop."""
        end = start
        for step in range(self._lengths[phrase].max(initial=0)):
            is_done = step >= self._lengths[phrase]
            word = self._firsts[phrase] + np.where(is_done, 0, step)
            end = np.where(is_done, end, end + self._distance_to(word, end) + 1)
            is_within_slop = end - start <= step + 1 + (self._slop if step else 0)
            phrase = phrase[is_within_slop]
            start = start[is_within_slop]
            end = end[is_within_slop]
        return phrase, start, end

    def _distance_to(self, word: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return the distance to each word's next occurrence, or a value above any segment length if there is none."""
        search_key = self._terms[word] * _SPAN + position
        return self._entries[np.searchsorted(self._entries, search_key)] - search_key
