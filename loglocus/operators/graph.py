"""Connected components of nodes linked by shared keys, such as IP addresses linked by visitor IDs.

*Links* are the edges of a bipartite graph: distinct rows of ``node`` and ``tie`` (the shared key), which
use separate 64-bit ID spaces. Both sides must have low degree. Components may have any size and diameter.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from loglocus.limits import get_max_rows_per_task
from loglocus.operators.skew import skew_join
from loglocus.workspace import materialize, materialize_with_count


def connected_components(links: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, identified by the ID of an arbitrary member node."""
    # Connect the nodes sharing a key as a star around the smallest node, to avoid generating all pairs.
    min_node = F.min("node").over(Window.partitionBy("tie"))
    return connected_components_from_edges(
        materialize(links.select(col("node").alias("a"), min_node.alias("b")))
    )


def connected_components_from_edges(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for the endpoints ``a`` and ``b`` of a materialized edge list.

    Nodes may have any degree. Uses randomised contraction (Boegeholz, Brand and Todor, "In-database
    connected component analysis"): each node is merged into its representative (``leader``), the
    lowest-hashing of itself and its neighbours. This removes a constant fraction of nodes per iteration,
    even on a path graph. Once the contracted edges fit in one task, their components are computed
    and propagated back through each iteration's representatives.
    """
    mappings = []
    for seed in count():
        representatives = materialize(_choose_representatives(edges, seed))
        mappings.append(representatives)
        edges, edge_count = materialize_with_count(
            _contract_edges(representatives, edges.where("a != b"))
        )
        if edge_count <= get_max_rows_per_task(edges.sparkSession):
            break
    components = _union_find(edges)
    for representatives in reversed(mappings):
        joined = skew_join(
            representatives, components.withColumnRenamed("node", "leader"), ["leader"]
        )
        components = joined.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return components


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col)

    min_hash_endpoint = when(hash_node("a") < hash_node("b"), col("a")).otherwise(
        col("b")
    )
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_hash_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(
        min_by("offer", hash_node("offer")).alias("leader")
    )


def _contract_edges(mapping: DataFrame, edges: DataFrame) -> DataFrame:
    contracted = edges
    for column in ("a", "b"):
        contracted = skew_join(
            contracted,
            mapping.toDF(column, f"leader_{column}"),
            [column],
            "inner",
            key_rows=edges,
        )
    endpoint_cols = ("leader_a", "leader_b")
    without_self_loops = contracted.where("leader_a != leader_b")
    return without_self_loops.select(
        least(*endpoint_cols).alias("a"), greatest(*endpoint_cols).alias("b")
    ).distinct()


def _union_find(edges: DataFrame) -> DataFrame:
    """Compute connected components in a single task. The caller must check that the edges fit."""

    def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_arrays = [np.column_stack(batch.columns) for batch in batches]
        if not edge_arrays:
            return
        nodes, endpoints = np.unique(np.concatenate(edge_arrays), return_inverse=True)
        endpoints = endpoints.reshape(-1, 2)
        root = np.arange(len(nodes))
        while len(
            endpoints := endpoints[root[endpoints[:, 0]] != root[endpoints[:, 1]]]
        ):
            # Union each root with its smallest adjacent root, then apply path compression.
            np.minimum.at(
                root, root[endpoints].max(axis=1), root[endpoints].min(axis=1)
            )
            while (root != root[root]).any():
                root = root[root]
        yield pa.record_batch({"node": nodes, "component": nodes[root]})

    return edges.coalesce(1).mapInArrow(
        label_components, "node bigint, component bigint"
    )
