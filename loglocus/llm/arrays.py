"""NumPy and Arrow helpers for code that runs inside Spark tasks."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# Per-word and per-byte arrays are many times larger than their source text, so limit the text per batch.
BATCH_BYTES = 4 * 2**20
_MIN_ROW_BYTES = 1024
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to ``BATCH_BYTES``, unless the session already sets a limit.

    Spark's default 64 MB batch is held off-heap in several copies. The setting must stay set because results are lazy.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, BATCH_BYTES)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into about ``target_bytes`` of ``column`` each. The column must have no nulls."""
    # Python workers are reused, so release memory that the allocators retained from earlier, unrelated tasks.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    for batch in batches:
        row_sizes = np.maximum(
            pc.binary_length(batch[column]).to_numpy(), _MIN_ROW_BYTES
        )
        for row_slice in slice_by_weight(row_sizes, target_bytes):
            yield batch[row_slice]


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per distinct value of an integer column. The input must be sorted by that column."""
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in find_run_slices(batch[column].to_numpy())
    )
    for _, group in groupby(chunks, key=lambda chunk: chunk[column][0]):
        yield pa.concat_batches(list(group))


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def find_run_slices(values: np.ndarray) -> list[slice]:
    """Return a slice for each run of equal values."""
    return [
        slice(*bounds)
        for bounds in pairwise(
            [*np.flatnonzero(mark_run_starts(values)).tolist(), len(values)]
        )
    ]


def slice_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Return consecutive slices, each with a total weight below ``limit`` when its last item is excluded."""
    return find_run_slices(lengths_to_offsets(weights)[:-1] // limit)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping half-open spans into sorted, disjoint spans. Adjacent spans are not merged."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] >= ends[:-1]
    return starts[is_span_start], ends[np.roll(is_span_start, -1)]


def is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the values found in ``value_set``, using a hash lookup."""
    return pc.is_in(values, pa.array(value_set)).to_numpy(zero_copy_only=False)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finalizer, which is bijective."""
    bits = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits ^= bits >> shift
        bits *= multiplier
    return (bits ^ (bits >> 31)).view(np.int64)


def to_binary(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Encode consecutive segments of a contiguous array as a binary column of their raw bytes."""
    offsets = pa.array(lengths_to_offsets(lengths) * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets.buffers()[1], pa.py_buffer(values)]
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike
) -> np.ndarray:
    """Decode a column produced by :func:`to_binary` into a flat array."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def to_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Convert consecutive segments of an array to a list column."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def from_lists(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and list lengths of a list column, which must have no nulls."""
    return np.asarray(pc.list_flatten(column)), np.asarray(
        pc.list_value_length(column), np.int64
    )
