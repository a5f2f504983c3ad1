"""Compute connected components of similar sets without materializing a row per pair.

Two sets are a candidate pair if they share a blocking *key*, such as a prefix token or MinHash band. Sets with
the same keys and size form a *group*. All groups that share a key are routed to the bucket (``venue``) of their
most representative group. Near-duplicates pick the same representative for most keys, so replication stays low.

A bucket that is too large for one task is hash-partitioned into blocks. Self-joining each block connects
most near-duplicates at linear cost. A second pass joins all block pairs except those entirely
within the bucket's largest component, so no edge between two components is missed.
"""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    pmod,
    shiftleft,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from loglocus.errors import InputError
from loglocus.limits import get_max_rows_per_task, get_shuffle_partitions
from loglocus.llm.set_tiles import TileJoin
from loglocus.operators.graph import connected_components_from_edges
from loglocus.operators.skew import explode_salts, join_group_totals, skew_join
from loglocus.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metric,
)

# A set's *load* is its token count, clamped to this minimum so that capping load also caps the number of sets.
_MIN_LOAD = 128
# Smaller blocks would create more tiles without improving load balance.
_MIN_BLOCK_LOAD = 128 * _MIN_LOAD


def threshold_to_fraction(threshold: float) -> Fraction:
    """Convert a similarity threshold to its intended fraction, so that ties at the threshold compare exactly."""
    if not 0 < threshold <= 1:
        raise InputError(
            f"a similarity threshold must lie above 0 and be at most 1, not {threshold}"
        )
    return Fraction(threshold).limit_denominator(10**6)


class SetSimilarityJoin:
    """Similarity self-join of a materialized table of sets. Routing is computed once for components and link counts.

    Each set has a unique ``id``, a ``size`` and sorted ``tokens``; tokens that occur in no other set may be
    omitted. It also needs distinct ``keys``, unless ``add_keys`` supplies them. That function receives
    the deduplicated sets and may filter out those that cannot match any other set.
    """

    def __init__(
        self,
        sets: DataFrame,
        join: TileJoin,
        add_keys: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self._join = join
        # Omitted tokens are unique to their set, so such a set cannot be an exact duplicate.
        has_all_tokens = size("tokens") == col("size")
        digest = struct(
            xxhash64("tokens"),
            xxhash64("size", "tokens"),
            when(~has_all_tokens, col("id")),
        )
        hashed = sets.withColumn("digest", digest)
        first_values = [
            first(name).alias(name) for name in sets.columns if name != "id"
        ]
        deduped = hashed.groupBy("digest").agg(
            F.min("id").alias("id"), count("*").alias("copies"), *first_values
        )
        self._members = hashed.select("id", "digest")
        self._distinct = materialize(deduped)

        keyed = (add_keys(self._distinct) if add_keys else self._distinct).select(
            "id", "size", "tokens", "keys"
        )
        routing_cols = {
            "group": xxhash64("size", "keys"),
            "load": greatest(size("tokens"), lit(_MIN_LOAD)),
        }
        self._sets, total_load = materialize_with_metric(
            keyed.withColumns(routing_cols), F.sum("load")
        )
        target_load = max(
            (total_load or 0) // get_shuffle_partitions(sets.sparkSession),
            _MIN_BLOCK_LOAD,
        )
        self._block_load = min(
            target_load, get_max_rows_per_task(sets.sparkSession) // 4 + 1
        )
        self._routes, max_blocks = materialize_with_metric(
            self._find_routes(), F.max("blocks")
        )
        self._is_crowded = (max_blocks or 1) > 1

    def components(self) -> DataFrame:
        """Return each set's ``id`` and ``component``, where ``component`` is the id of an arbitrary member."""
        labelled = _with_component(
            self._distinct.select("id", "digest"), self._linked_components()
        )
        return skew_join(self._members, labelled.drop("id"), ["digest"]).drop("digest")

    def link_counts(self) -> DataFrame:
        """Count ``links`` per set ``id``, including exact duplicates. Requires joining all block pairs per bucket."""
        home_keys = (
            self._meetings()
            .groupBy("group", "venue")
            .agg(collect_list("key").alias("home_keys"))
        )
        sets = self._sets.join(self._distinct.select("id", "copies"), "id")
        routed = skew_join(
            sets, self._routes.join(home_keys, ["group", "venue"]), ["group"], "inner"
        )
        paired = routed.withColumn("block", pmod(xxhash64("id"), "blocks"))
        paired = paired.withColumn("partner", explode_salts(col("blocks")))
        tiles = _partition_by_tile(
            paired,
            _block_pair_id(col("blocks")),
            "id",
            "copies",
            "block",
            "partner",
            "home_keys",
        )
        counts = (
            tiles.mapInArrow(self._join.link_counts, "id bigint, links bigint")
            .groupBy("id")
            .sum("links")
        )
        with_counts = self._distinct.join(counts.toDF("id", "links"), "id", "left")
        totals = with_counts.select(
            "digest", (zeroifnull("links") + col("copies") - 1).alias("links")
        )
        return skew_join(self._members, totals, ["digest"]).drop("digest")

    def _meetings(self) -> DataFrame:
        """Assign a bucket (``venue``) to each ``key`` of each ``group``, dropping keys that occur in only one set."""
        groups = self._sets.groupBy("group", "keys").agg(
            count("*").alias("sets"), F.sum("load").alias("load")
        )
        # A group with more keys has fewer unique tokens, so it is a better representative.
        rank = shiftleft(-size("keys").cast("bigint"), 40) + pmod("group", 2**40)
        postings = (
            materialize(groups)
            .withColumn("rank", rank)
            .withColumn("key", explode("keys"))
            .drop("keys")
        )
        return join_group_totals(
            postings, ["key"], venue=F.min("rank"), holders=F.sum("sets")
        ).where("holders > 1")

    def _find_routes(self) -> DataFrame:
        """Return the distinct ``group`` and ``venue`` pairs, with the number of ``blocks`` in each bucket."""
        routes = materialize(
            self._meetings().select("group", "venue", "sets", "load").distinct()
        )
        with_totals = join_group_totals(
            routes, ["venue"], all_sets=F.sum("sets"), all_load=F.sum("load")
        )
        return with_totals.select(
            "group", "venue", self._blocks("all_sets", "all_load").alias("blocks")
        )

    def _linked_components(self) -> DataFrame:
        """Return ``node`` and ``component`` for the distinct sets that have at least one link."""
        routed = skew_join(self._sets, self._routes, ["group"], "inner")
        # Partition twice with different salts, so that overlapping blocks connect a dense cluster.
        salted = routed.withColumn("deal", explode_salts(least("blocks", lit(2))))
        tile_index = col("deal") * col("blocks") + pmod(
            xxhash64("deal", "id"), "blocks"
        )
        edges = materialize(
            self._edges(salted.withColumn("component", col("id")), tile_index)
        )
        components = connected_components_from_edges(edges)
        if not self._is_crowded:
            return components
        skewed = materialize(
            _with_component(
                routed.where("blocks > 1").select("id", "venue", "load"), components
            )
        )
        cross_edges, num_cross_edges = materialize_with_count(
            self._edges_between_blocks(skewed)
        )
        return (
            connected_components_from_edges(edges.unionByName(cross_edges))
            if num_cross_edges
            else components
        )

    def _edges_between_blocks(self, skewed: DataFrame) -> DataFrame:
        """Join the sets outside a bucket's largest component (its *core*) with each other and with the core."""
        sizes = skewed.groupBy("venue", "component").agg(
            F.sum("load").alias("load"), count("*").alias("sets")
        )
        bucket_stats = sizes.groupBy("venue").agg(
            F.max(struct("load", "sets", "component")).alias("core"),
            F.sum("load").alias("load"),
            F.sum("sets").alias("sets"),
        )
        block_plans = bucket_stats.where("sets > core.sets").select(
            "venue",
            col("core.component").alias("core"),
            self._blocks("core.sets", "core.load").alias("core_blocks"),
            self._blocks("sets - core.sets", "load - core.load").alias("outer_blocks"),
        )
        in_core = col("component") == col("core")
        outer_blocks = col("outer_blocks")
        id_hash = xxhash64("id")
        num_blocks = outer_blocks + col("core_blocks")
        block = when(in_core, outer_blocks + pmod(id_hash, "core_blocks")).otherwise(
            pmod(id_hash, outer_blocks)
        )
        with_plans = skew_join(
            skewed.drop("load"), block_plans, ["venue"], "inner"
        ).join(self._sets, "id")
        paired = with_plans.withColumn(
            "partner", explode_salts(when(in_core, outer_blocks).otherwise(num_blocks))
        )
        return self._edges(
            paired.withColumn("block", block), _block_pair_id(num_blocks)
        )

    def _edges(self, sets: DataFrame, tile_index: Column) -> DataFrame:
        return _partition_by_tile(sets, tile_index, "component").mapInArrow(
            self._join.edges, "a bigint, b bigint"
        )

    def _blocks(self, count_expr: str, load_expr: str) -> Column:
        return least(
            ceil(expr(load_expr) / self._block_load), ceil(expr(count_expr) / 2)
        ).cast("int")


def _block_pair_id(num_blocks: Column) -> Column:
    """Return a unique id for the unordered pair of ``block`` and ``partner``."""
    return least("block", "partner") * num_blocks + greatest("block", "partner")


def _partition_by_tile(sets: DataFrame, index: Column, *columns: str) -> DataFrame:
    """Repartition and sort the sets by ``tile``. A bucket's tiles go to consecutive partitions by ``index``."""
    num_tasks = get_shuffle_partitions(sets.sparkSession)
    tile_cols = {
        "tile": xxhash64("venue", index),
        "task": pmod(F.hash("venue") + index, num_tasks).cast("int"),
    }
    tiled = sets.withColumns(tile_cols).select(
        *tile_cols, *columns, "group", "size", "tokens", "keys"
    )
    return tiled.repartitionById(num_tasks, "task").sortWithinPartitions("tile")


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    labelled = df.join(components.withColumnRenamed("node", "id"), "id", "left")
    return labelled.withColumn("component", coalesce("component", "id"))
