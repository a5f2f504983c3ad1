"""Approximate nearest neighbour search by inner product, using a distributed inverted multi-index.

Entries are ordered by cell and partitioned into *shards* of bounded size; a large cell spans several. Each
query probes cells nearest first and is routed to their shards, where candidates are reranked on the original
vectors. The probe budget depends on the data, so it is calibrated against brute-force search.
Identical vectors are deduplicated into one entry, so a query is compared with them only once.

Vector DataFrames have ``vec_id`` and ``embedding`` columns. A row is ignored if its id is null, if its vector
is null or zero or has a null or non-finite component, or if its dimensionality differs from the index's, which
is the most common one in the input. Duplicate ids keep only their lexicographically smallest vector.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    size,
    xxhash64,
)

from loglocus.errors import InputError
from loglocus.limits import get_max_rows_per_task, get_shuffle_partitions
from loglocus.llm.arrays import (
    mark_run_starts,
    from_lists,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
    find_run_slices,
    splitmix64,
    to_lists,
)
from loglocus.llm.multi_index import Codebooks, rerank
from loglocus.llm.stored_arrays import read_arrays, write_arrays
from loglocus.operators.skew import explode_salts, top_n_per_group, lookup_join
from loglocus.sources.files import escape_glob
from loglocus.workspace import materialize, materialize_with_count, write_table

_ENTRIES_PER_CELL = 32
# Caps the broadcast array of cell sizes at 8 MiB.
_MAX_CENTROIDS = 1024
_ENTRIES_PER_SHARD = 16_384
_PROBES_PER_TASK = 2048
_QUERY_BATCH_SIZE = 128
_SCORED_SCHEMA = "query_id bigint, vec_id bigint, score double, cell bigint"


@dataclass(frozen=True)
class NeighbourIndex:
    """A vector index: ``entries`` with their ``cell`` and ``shard``, the codebooks, and the entry count per cell.

    Each entry uses the smallest ``vec_id`` with that vector; ``copies`` lists its duplicates' ids as ``copy_id``.
    """

    entries: DataFrame
    copies: DataFrame
    codebooks: Codebooks
    cell_sizes: np.ndarray
    shard_entries: int

    @classmethod
    def build(cls, vectors: DataFrame, sample_size: int = 32_768) -> Self:
        """Index all valid rows. The codebooks are fitted on at most ``sample_size`` vectors, sampled by id hash."""
        valid_df = materialize(_get_valid_vectors(vectors))
        length_counts = valid_df.groupBy(size("embedding").alias("length")).count()
        dimensions, _ = length_counts.orderBy(desc("count"), "length").first() or (1, 0)
        distinct_df, count, duplicates = _deduplicate_vectors(
            valid_df.where(size("embedding") == dimensions)
        )
        sample = distinct_df.orderBy(xxhash64("vec_id")).limit(sample_size).toArrow()
        num_centroids = min(math.isqrt(count // _ENTRIES_PER_CELL) + 1, _MAX_CENTROIDS)
        codebooks = Codebooks.fit(
            _extract_ids_and_vectors(sample)[1] if count else np.zeros((1, dimensions)),
            num_centroids,
        )

        @arrow_udf("bigint")
        def assign_cell(embeddings: pa.Array) -> pa.Array:
            return pa.array(
                codebooks.cells_of(from_lists(embeddings)[0].reshape(-1, dimensions))
            )

        entries = materialize(distinct_df.withColumn("cell", assign_cell("embedding")))
        cell_counts = entries.groupBy("cell").count().toArrow()
        sizes = np.zeros(codebooks.cell_count, np.int64)
        sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        shard_entries = min(
            _ENTRIES_PER_SHARD, get_max_rows_per_task(vectors.sparkSession)
        )

        @arrow_udf("bigint")
        def assign_shard(ids: pa.Array, cells: pa.Array) -> pa.Array:
            positions = (
                lengths_to_offsets(sizes)[cells.to_numpy()]
                + splitmix64(ids.to_numpy()) % sizes[cells.to_numpy()]
            )
            return pa.array(positions // shard_entries)

        return cls(
            entries.withColumn("shard", assign_shard("vec_id", "cell")),
            duplicates,
            codebooks,
            sizes,
            shard_entries,
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved index."""
        arrays = read_arrays(spark, f"{path}/cells")
        entries, duplicates = (
            spark.read.parquet(escape_glob(f"{path}/{name}"))
            for name in ("entries", "copies")
        )
        codebooks = Codebooks(arrays["first"], arrays["second"])
        return cls(
            entries,
            duplicates,
            codebooks,
            arrays["sizes"],
            int(arrays["shard_entries"]),
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory. Cell metadata is written last, so a partial index cannot be opened."""
        write_table(self.entries, f"{path}/entries")
        write_table(self.copies, f"{path}/copies")
        arrays = {
            **asdict(self.codebooks),
            "sizes": self.cell_sizes,
            "shard_entries": self.shard_entries,
        }
        write_arrays(self.entries.sparkSession, f"{path}/cells", **arrays)

    def search(
        self, queries: DataFrame, k: int, probed_entries: int | None = None
    ) -> DataFrame:
        """Return ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``score`` for each query's top ``k`` matches.

        Self-matches are excluded, and ties go to the smaller id. Each query is compared with at least
        ``probed_entries`` entries, which defaults to the budget estimated by :meth:`calibrate`.
        """
        valid_queries = self._asked(queries, k)
        budget = max(probed_entries or self.calibrate(queries, k), k + 1)
        route = partial(
            _route_queries, self.codebooks, self.cell_sizes, self.shard_entries, budget
        )
        schema = f"vec_id bigint, embedding {dict(valid_queries.dtypes)['embedding']}, shard bigint, cells array<int>"
        # Cell traversal is expensive relative to the size of a query row, so partitions must not be sized by bytes.
        repartitioned = valid_queries.repartition(
            get_shuffle_partitions(valid_queries.sparkSession), xxhash64("vec_id")
        )
        probes = materialize(repartitioned.mapInArrow(route, schema))
        # Salt hot shards: replicate their entries for each salt (``lane``) and split their probes across the salts.
        salt_counts = probes.groupBy("shard").agg(
            ceil(F.count("*") / _PROBES_PER_TASK).alias("lanes")
        )
        probes, entries = (
            lookup_join(df, salt_counts, ["shard"], lit(32), "inner")
            for df in (probes, self.entries)
        )
        salted_probes = probes.withColumn("lane", pmod(xxhash64("vec_id"), "lanes"))
        entries = entries.withColumn("lane", explode_salts(col("lanes")))

        def rerank_shard(shard_probes: pa.Table, shard: pa.Table) -> pa.Table:
            return _rerank_shard(shard_probes, shard, k + 1)

        cogrouped = (
            salted_probes.drop("lanes")
            .groupBy("shard", "lane")
            .cogroup(entries.drop("lanes").groupBy("shard", "lane"))
        )
        return self._best_rows(
            cogrouped.applyInArrow(rerank_shard, _SCORED_SCHEMA), k
        ).drop("cell")

    def calibrate(
        self,
        queries: DataFrame,
        k: int,
        target_recall: float = 0.97,
        sample_size: int = 256,
    ) -> int:
        """Estimate how many entries to probe to reach ``target_recall``, using up to ``sample_size`` queries."""
        sample_queries = self._trial_queries(queries, k, sample_size, seed=0)
        ground_truth = (
            self._brute_force(sample_queries, k).select("query_id", "cell").toArrow()
        )
        if not len(ground_truth):
            return k + 1
        query_ids = ground_truth["query_id"].to_numpy()
        cells = ground_truth["cell"].to_numpy()
        sizes = self.cell_sizes.tolist()
        probe_depths = []
        for query_id, query in zip(
            *_extract_ids_and_vectors(sample_queries), strict=True
        ):
            remaining = Counter(cells[query_ids == query_id])
            cell_iter = self.codebooks.traverse(query)
            entries_probed = 0
            while remaining:
                cell = next(cell_iter)
                probe_depths += [entries_probed] * remaining.pop(cell, 0)
                entries_probed += sizes[cell]
        return int(np.quantile(probe_depths, target_recall, method="higher")) + 1

    def recall(
        self, queries: DataFrame, results: DataFrame, k: int, sample_size: int = 1024
    ) -> float:
        """Measure recall@k of ``results`` on up to ``sample_size`` queries, sampled independently of calibration."""
        ground_truth = self._brute_force(
            self._trial_queries(queries, k, sample_size, seed=1), k
        ).select("query_id", "vec_id")
        joined = ground_truth.join(results, ["query_id", "vec_id"], "left")
        hits, total = joined.agg(F.count("rank"), F.count("*")).first()
        return hits / total if total else 1.0

    def _asked(self, queries: DataFrame, k: int) -> DataFrame:
        if k < 1:
            raise InputError("at least one neighbour must be asked for")
        return _get_valid_vectors(queries).where(
            size("embedding") == self.codebooks.dimensions
        )

    def _trial_queries(
        self, queries: DataFrame, k: int, sample_size: int, seed: int
    ) -> pa.Table:
        return (
            self._asked(queries, k)
            .orderBy(xxhash64(lit(seed), "vec_id"))
            .limit(sample_size)
            .toArrow()
        )

    def _brute_force(self, queries: pa.Table, k: int) -> DataFrame:
        """Find the exact nearest neighbours of a bounded set of queries in one full scan of the entries."""

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for entry_batch in batches:
                entries = _extract_ids_and_vectors(entry_batch)
                for query_batch in queries.to_batches(_QUERY_BATCH_SIZE):
                    top_k = rerank(
                        _extract_ids_and_vectors(query_batch)[1],
                        entries,
                        [(slice(None), slice(None))],
                        k + 1,
                    )
                    yield _build_scored_batch(query_batch, entry_batch, *top_k)

        return self._best_rows(
            self.entries.drop("shard").mapInArrow(score_batches, _SCORED_SCHEMA), k
        )

    def _best_rows(self, scored: DataFrame, k: int) -> DataFrame:
        """Expand each query's top ``k + 1`` entries with their duplicates, drop self-matches and keep the top ``k``.

        Ties go to the smaller id, so only an entry's first ``k`` duplicates can appear in the result.
        """
        first_duplicates = top_n_per_group(
            self.copies, "vec_id", ["copy_id"], k, "position"
        )
        duplicate_ids = first_duplicates.groupBy("vec_id").agg(
            collect_list("copy_id").alias("copy_ids")
        )
        candidates = lookup_join(
            materialize(_select_top_k(scored, k + 1)),
            duplicate_ids,
            ["vec_id"],
            8 * size("copy_ids") + 32,
        )
        ids = array_append(coalesce("copy_ids", array()), col("vec_id"))
        return _select_top_k(
            candidates.withColumn("vec_id", explode(ids)).where("vec_id != query_id"), k
        )


def _get_valid_vectors(vectors: DataFrame) -> DataFrame:
    # Single-precision vectors are shuffled as is and upcast to double inside the tasks.
    dtype = (
        "array<float>"
        if vectors.select("embedding").dtypes[0][1] == "array<float>"
        else "array<double>"
    )
    typed_df = vectors.select(
        col("vec_id").cast("bigint"), col("embedding").cast(dtype)
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_df = typed_df.where(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _deduplicate_vectors(vectors: DataFrame) -> tuple[DataFrame, int, DataFrame]:
    """Return distinct vectors keyed by their smallest ``vec_id``, their count, and duplicates' ids as ``copy_id``."""
    grouped = vectors.groupBy("embedding").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("holders")
    )
    distinct_df, count = materialize_with_count(grouped)
    all_vectors = vectors.withColumnRenamed("vec_id", "copy_id")
    repeated_vectors = distinct_df.where("holders > 1")
    joined = lookup_join(
        all_vectors,
        repeated_vectors,
        ["embedding"],
        16 * size("embedding") + 48,
        "inner",
        uses=col("holders"),
    )
    duplicates = materialize(
        joined.where("copy_id > vec_id").select("vec_id", "copy_id")
    )
    return distinct_df.select("vec_id", "embedding"), count, duplicates


def _route_queries(
    codebooks: Codebooks,
    cell_sizes: np.ndarray,
    shard_entries: int,
    budget: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and probed ``shard``, listing the ``cells`` to search in that shard."""
    offsets = lengths_to_offsets(cell_sizes)
    sizes = cell_sizes.tolist()
    first_shards = offsets[:-1] // shard_entries
    shard_counts = (offsets[1:] - 1) // shard_entries - first_shards + 1
    for batch in batches:
        for query_index, query in enumerate(_extract_ids_and_vectors(batch)[1]):
            cells = np.sort(np.array(codebooks.probe(query, sizes, budget), np.int32))
            shards = ranges(first_shards[cells], shard_counts[cells])
            starts = np.flatnonzero(mark_run_starts(shards))
            cell_lists = to_lists(
                np.repeat(cells, shard_counts[cells]),
                np.diff(starts, append=len(shards)),
            )
            probes = batch.take(np.full(len(starts), query_index))
            yield probes.append_column("shard", pa.array(shards[starts])).append_column(
                "cells", cell_lists
            )


def _rerank_shard(shard_probes: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` entries from the cells it probes in this shard."""
    if not len(shard):
        empty_indices = np.zeros(0, np.int64)
        return pa.table(
            _build_scored_batch(
                shard_probes, shard, empty_indices, empty_indices, np.zeros(0)
            )
        )
    shard = shard.sort_by("cell")
    entries = _extract_ids_and_vectors(shard)
    entry_cells = shard["cell"].to_numpy()
    cell_slices = {entry_cells[run.start]: run for run in find_run_slices(entry_cells)}
    scored_batches = []
    for batch in shard_probes.to_batches(_QUERY_BATCH_SIZE):
        cells, counts = from_lists(batch["cells"])
        cell_order = np.argsort(cells, kind="stable")
        cells, query_indices = (
            cells[cell_order],
            lengths_to_parent_indices(counts)[cell_order],
        )
        probes = (
            (query_indices[run], cell_slices.get(cells[run.start], slice(0)))
            for run in find_run_slices(cells)
        )
        scored_batches.append(
            _build_scored_batch(
                batch,
                shard,
                *rerank(_extract_ids_and_vectors(batch)[1], entries, probes, k),
            )
        )
    return pa.Table.from_batches(scored_batches)


def _extract_ids_and_vectors(
    rows: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    return np.asarray(rows["vec_id"]), from_lists(rows["embedding"])[0].astype(
        float
    ).reshape(len(rows), -1)


def _build_scored_batch(
    queries: pa.Table | pa.RecordBatch,
    entries: pa.Table | pa.RecordBatch,
    query_indices: np.ndarray,
    entry_indices: np.ndarray,
    scores: np.ndarray,
) -> pa.RecordBatch:
    query_ids, entry_ids, cells = map(
        np.asarray, (queries["vec_id"], entries["vec_id"], entries["cell"])
    )
    columns = {
        "query_id": query_ids[query_indices],
        "vec_id": entry_ids[entry_indices],
        "score": scores,
        "cell": cells[entry_indices],
    }
    return pa.record_batch(columns)


def _select_top_k(scored: DataFrame, k: int) -> DataFrame:
    ranked = top_n_per_group(scored, "query_id", [desc("score"), "vec_id"], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score", "cell")
