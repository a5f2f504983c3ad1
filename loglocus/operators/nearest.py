"""Multi-source shortest paths over the links used by :mod:`loglocus.operators.graph`."""

from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, when, xxhash64

from loglocus.limits import fits_broadcast, get_max_rows_per_task
from loglocus.operators.graph import connected_components
from loglocus.operators.skew import with_group_totals
from loglocus.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metric,
)

# Estimated broadcast size of one frontier node.
_BYTES_PER_NODE = 80
# Number of per-iteration updates to accumulate before compacting them into one table.
_ROUNDS_APART = 8


def find_nearest_sources(links: DataFrame) -> DataFrame:
    """Return ``node``, ``hops`` and the nearest ``source`` for each node not flagged ``is_source``.

    Among equally near sources, the smallest is chosen; ``hops`` and ``source`` are null if none is reachable.
    Removing the sources splits the graph into connected components. Small components are batched and
    searched in memory, with no per-hop overhead. Only those too large for a task use iterative joins.
    """
    max_rows = get_max_rows_per_task(links.sparkSession)
    min_source_per_tie = F.min(when(col("is_source"), col("node"))).over(
        Window.partitionBy("tie")
    )
    seeded = (
        links.withColumn("source", min_source_per_tie)
        .where("NOT is_source")
        .select("node", "tie", "source")
    )
    non_source_links, link_count = materialize_with_count(seeded)
    component_links = non_source_links.join(
        connected_components(non_source_links), "node"
    )
    num_tasks = max(
        link_count // max_rows + 1, links.sparkSession.sparkContext.defaultParallelism
    )
    if link_count <= max_rows:
        return _bfs_in_tasks(component_links, num_tasks)

    with_sizes = with_group_totals(
        materialize(component_links), ["component"], size=F.count("*")
    )
    with_sizes, max_component_size = materialize_with_metric(with_sizes, F.max("size"))
    bfs_results = _bfs_in_tasks(with_sizes.where(col("size") <= max_rows), num_tasks)
    if max_component_size <= max_rows:
        return bfs_results
    return bfs_results.unionByName(
        _search_by_joins(with_sizes.where(col("size") > max_rows), max_component_size)
    )


def _bfs_in_tasks(links: DataFrame, num_tasks: int) -> DataFrame:
    """Run breadth-first search on batches of whole components; each component must fit in one task."""

    def run_bfs(batch: pa.Table) -> pa.Table:
        # Nodes and ties form a bipartite graph, so one hop takes two BFS steps.
        nodes, node_indices = np.unique(batch["node"].to_numpy(), return_inverse=True)
        tie_indices = np.unique(batch["tie"].to_numpy(), return_inverse=True)[1] + len(
            nodes
        )
        edge_src = np.concatenate([node_indices, tie_indices])
        edge_dst = np.concatenate([tie_indices, node_indices])
        edge_dst = edge_dst[np.argsort(edge_src)]
        degrees = np.bincount(edge_src)
        adjacency_ends = np.cumsum(degrees)
        depths = np.zeros(len(degrees), np.int32)
        sources = np.zeros(len(degrees), np.int64)
        candidates = tie_indices[batch["source"].is_valid().to_numpy()]
        candidate_sources = batch["source"].drop_null().to_numpy()
        for depth in count(1):
            if not len(candidates):
                break
            source_order = np.argsort(candidate_sources)
            frontier, best_indices = np.unique(
                candidates[source_order], return_index=True
            )
            depths[frontier], sources[frontier] = (
                depth,
                candidate_sources[source_order][best_indices],
            )
            fanouts = degrees[frontier]
            neighbors = edge_dst[
                np.repeat(adjacency_ends[frontier] - np.cumsum(fanouts), fanouts)
                + np.arange(fanouts.sum())
            ]
            is_unvisited = depths[neighbors] == 0
            candidates = neighbors[is_unvisited]
            candidate_sources = np.repeat(sources[frontier], fanouts)[is_unvisited]
        hops = depths[: len(nodes)] // 2
        is_unreachable = depths[: len(nodes)] == 0
        columns = {"hops": hops, "source": sources[: len(nodes)]}
        return pa.table(
            {
                "node": nodes,
                **{
                    name: pa.array(values, mask=is_unreachable)
                    for name, values in columns.items()
                },
            }
        )

    batched = links.select(
        "node", "tie", "source", pmod(xxhash64("component"), num_tasks).alias("bundle")
    )
    return batched.groupBy("bundle").applyInArrow(
        run_bfs, "node bigint, hops int, source bigint"
    )


def _search_by_joins(links: DataFrame, max_path_length: int) -> DataFrame:
    """Propagate each updated node's ``best`` (hops, source) along its paths until convergence.

    The paths are materialized once. While the frontier is small it is broadcast, and nothing else is shuffled or written.
    """
    paths = _build_paths_with_shortcuts(links, max_path_length)
    first_hops = links.where("source IS NOT NULL").selectExpr(
        "node", "struct(1 AS hops, source) AS best"
    )
    candidates = _materialize_with_broadcast_hint(_select_best_per_node(first_hops))
    updates = []
    while candidates is not None:
        frontier = candidates
        if updates:
            current_best = _select_best_per_node(
                _union_all(updates).join(candidates.select("node"), "node")
            ).toDF("node", "known")
            improved = candidates.join(current_best, "node", "left").where(
                "known IS NULL OR best < known"
            )
            if (
                frontier := _materialize_with_broadcast_hint(improved.drop("known"))
            ) is None:
                break
        updates = (
            [materialize(_select_best_per_node(_union_all(updates)))]
            if len(updates) == _ROUNDS_APART
            else updates
        )
        updates.append(frontier)
        neighbor_exprs = (
            "other AS node",
            "struct(best.hops + length AS hops, best.source AS source) AS best",
        )
        candidates = _materialize_with_broadcast_hint(
            _select_best_per_node(
                paths.join(frontier, "node").selectExpr(*neighbor_exprs)
            )
        )
    null_defaults = links.select(
        "node", lit(None).cast(first_hops.schema["best"].dataType).alias("best")
    )
    return _select_best_per_node(_union_all([null_defaults, *updates])).select(
        "node", "best.*"
    )


def _build_paths_with_shortcuts(links: DataFrame, max_path_length: int) -> DataFrame:
    """Return ``node``, ``other`` and ``length`` for all single hops, plus shortcuts of 2, 4, 8, ... hops along chains.

    Shortcuts only bypass nodes with exactly two paths of a given length, so the path count never grows between levels.
    """
    pairs = (
        links.select("node", "tie")
        .join(links.selectExpr("node AS other", "tie"), "tie")
        .where("node != other")
    )
    levels, length = [], 1
    while length <= max_path_length:
        pairs, pair_count = materialize_with_count(
            pairs.select("node", "other").distinct()
        )
        levels.append(pairs.withColumn("length", lit(length)))
        if not pair_count:
            break
        neighbor_aggs = (
            F.min("other").alias("a"),
            F.max("other").alias("b"),
            F.count("*").alias("paths"),
        )
        chain_nodes = pairs.groupBy("node").agg(*neighbor_aggs).where("paths = 2")
        pairs = chain_nodes.selectExpr("stack(2, a, b, b, a) AS (node, other)")
        length = 2 * length
    return materialize(_union_all(levels).hint("rebalance"))


def _materialize_with_broadcast_hint(nodes: DataFrame) -> DataFrame | None:
    """Materialize the nodes and add a broadcast hint if they fit; return None if empty."""
    materialized, node_count = materialize_with_count(nodes)
    if not node_count:
        return None
    return (
        broadcast(materialized)
        if fits_broadcast(nodes.sparkSession, node_count * _BYTES_PER_NODE)
        else materialized
    )


def _select_best_per_node(candidates: DataFrame) -> DataFrame:
    return candidates.groupBy("node").agg(F.min("best").alias("best"))


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
