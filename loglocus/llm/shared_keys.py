"""Find which hashed keys of each document, such as shingles, also occur in another document.

There are about as many keys as words, so one row per key is too expensive. Instead, (key, document)
*postings* are shuffled as packed arrays, first bucketed by key and then, for shared keys, by
document. Each batch of texts resolves its own duplicates before the shuffle and sends only the earliest
posting to a key's bucket, so even a hot key in every document adds just one posting per batch to that bucket.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from loglocus.limits import get_shuffle_partitions
from loglocus.llm.arrays import (
    mark_run_starts,
    from_binary,
    limit_arrow_batches,
    splitmix64,
    split_batches,
    to_binary,
    to_lists,
)

# Maps a batch of texts to parallel arrays of row indices and keys. The pairs may contain duplicates.
KeyExtractor = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]

_POSTINGS_PER_BUCKET = 2_000_000
# Maximum fan-out per batch. With more buckets, the arrays would be too short to be worth packing.
_MOST_TARGETS = 4096
_PACKED = "bucket int, keys binary, docs binary, states binary"
# Posting states, in order: unresolved; shared key with no earlier document seen so far; key occurs in an
# earlier document; sentinel record holding the document's key count; duplicate of another posting.
_OPEN, _EARLIEST, _LATER, _TOTAL, _REPEAT = range(5)


def find_shared_keys(
    texts: DataFrame, extract_keys: KeyExtractor, expected_keys: int
) -> DataFrame:
    """Return ``doc``, ``n_keys``, ``shared`` and ``is_earliest`` for each row of unique ``doc`` and binary ``text``.

    ``n_keys`` is the document's distinct key count, and ``shared`` is the sorted list of its keys that also occur
    in another document. ``is_earliest`` flags the shared keys for which this is the smallest ``doc``.
    ``expected_keys`` is the estimated key count across all documents, used only to size the buckets.
    """
    limit_arrow_batches(texts.sparkSession)
    layout = _BucketLayout.of(expected_keys, get_shuffle_partitions(texts.sparkSession))

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            docs = batch["doc"].to_numpy()
            row_indices, keys = extract_keys(batch)
            postings = _Postings(
                keys, docs[row_indices], np.full(len(keys), _OPEN, np.uint8)
            ).compared()
            is_distinct = postings.states != _REPEAT
            counts = np.bincount(row_indices[is_distinct], minlength=len(docs))
            totals = _Postings(counts, docs, np.full(len(docs), _TOTAL, np.uint8))
            yield layout.send(
                _Postings.joined([postings.take(is_distinct), totals]),
                _route_by_key_or_document,
            )

    def resolve(bucket: pa.Table) -> pa.Table:
        postings = _Postings.unpacked(bucket)
        compared = postings.take(~postings.is_settled).compared()
        outgoing = _Postings.joined(
            [
                postings.take(postings.is_settled),
                compared.take(compared.states != _OPEN),
            ]
        )
        return pa.table(layout.send(outgoing, _route_by_document))

    resolved = layout.receive(
        texts.mapInArrow(emit_postings, _PACKED), _route_by_key_or_document
    ).applyInArrow(resolve, _PACKED)
    schema = (
        "doc bigint, n_keys bigint, shared array<bigint>, is_earliest array<boolean>"
    )
    return layout.receive(resolved, _route_by_document).applyInArrow(
        _aggregate_by_document, schema
    )


class _Postings(NamedTuple):
    keys: np.ndarray
    docs: np.ndarray
    states: np.ndarray

    @classmethod
    def joined(cls, parts: Sequence[Self]) -> Self:
        return cls(*map(np.concatenate, zip(*parts, strict=True)))

    @classmethod
    def unpacked(cls, bucket: pa.Table) -> Self:
        return cls(
            *map(
                from_binary,
                bucket.select(cls._fields).columns,
                (np.int64, np.int64, np.uint8),
            )
        )

    @property
    def is_settled(self) -> np.ndarray:
        return self.states >= _LATER

    def take(self, selection: np.ndarray) -> Self:
        return self._make(column[selection] for column in self)

    def compared(self) -> Self:
        """Return the postings with states updated to mark duplicates and earliest or later uses of a shared key."""
        order = np.argsort(self.keys)
        matches_previous = ~mark_run_starts(self.keys[order])
        tied = order[matches_previous | np.roll(matches_previous, -1)]
        tied = tied[np.lexsort((self.docs[tied], self.keys[tied]))]
        is_distinct = mark_run_starts(self.keys[tied]) | mark_run_starts(
            self.docs[tied]
        )
        states = self.states.copy()
        states[tied[~is_distinct]] = _REPEAT
        tied = tied[is_distinct]
        matches_previous = ~mark_run_starts(self.keys[tied])
        states[tied[np.roll(matches_previous, -1)]] = _EARLIEST
        states[tied[matches_previous]] = _LATER
        return self._replace(states=states)

    def packed(self, buckets: np.ndarray) -> pa.RecordBatch:
        """Pack the postings into one row per bucket."""
        order = np.argsort(
            buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
        )
        starts = np.flatnonzero(mark_run_starts(buckets[order]))
        columns = [
            to_binary(column, np.diff(starts, append=len(order)))
            for column in self.take(order)
        ]
        return pa.record_batch(
            [pa.array(buckets[order[starts]], pa.int32()), *columns],
            ["bucket", *self._fields],
        )


class _BucketLayout(NamedTuple):
    """Buckets arranged in ``groups`` of ``width``. If ``width`` > 1, postings are shuffled by group, then by bucket."""

    groups: int
    width: int
    tasks: int

    @classmethod
    def of(cls, postings: int, min_tasks: int) -> Self:
        num_buckets = max(postings // _POSTINGS_PER_BUCKET, min_tasks)
        width = math.ceil(num_buckets / _MOST_TARGETS)
        groups = math.ceil(num_buckets / width)
        return cls(groups, width, max(groups, min_tasks))

    def send(
        self, postings: _Postings, routing_key: Callable[[_Postings], np.ndarray]
    ) -> pa.RecordBatch:
        """Pack postings into one bucket per target group. A content-based salt spreads senders across its buckets."""
        salt = np.bitwise_xor.reduce(postings.keys) % self.width
        return postings.packed(
            self._bucket_of(routing_key(postings)) // self.width * self.width + salt
        )

    def receive(
        self, packed: DataFrame, routing_key: Callable[[_Postings], np.ndarray]
    ) -> GroupedData:
        """Shuffle the packed postings and group them by the bucket of their routing key."""

        def rebucket(bucket: pa.Table) -> pa.Table:
            postings = _Postings.unpacked(bucket)
            return pa.table(postings.packed(self._bucket_of(routing_key(postings))))

        if self.width > 1:
            packed = (
                packed.repartitionById(self.tasks, "bucket")
                .groupBy("bucket")
                .applyInArrow(rebucket, _PACKED)
            )
        return packed.repartitionById(self.tasks, "bucket").groupBy("bucket")

    def _bucket_of(self, routing_keys: np.ndarray) -> np.ndarray:
        return splitmix64(routing_keys) % (self.groups * self.width)


def _route_by_key_or_document(postings: _Postings) -> np.ndarray:
    return np.where(postings.is_settled, postings.docs, postings.keys)


def _route_by_document(postings: _Postings) -> np.ndarray:
    return postings.docs


def _aggregate_by_document(bucket: pa.Table) -> pa.Table:
    postings = _Postings.unpacked(bucket)
    postings = postings.take(np.lexsort((postings.keys, postings.docs)))
    totals = postings.take(postings.states == _TOTAL)
    shared = postings.take(postings.states != _TOTAL)
    counts = np.diff(np.searchsorted(shared.docs, totals.docs, side="right"), prepend=0)
    list_cols = {
        "shared": to_lists(shared.keys, counts),
        "is_earliest": to_lists(shared.states == _EARLIEST, counts),
    }
    return pa.table({"doc": totals.docs, "n_keys": totals.keys, **list_cols})
