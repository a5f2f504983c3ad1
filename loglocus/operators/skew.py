"""Joins and group operations for skewed data, where one key may account for most of the rows.

A key is *hot* if its row count exceeds the per-task limit. Hot keys are detected by sampling.
The sample only affects the plan: every row is processed whether or not its key was detected.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    explode,
    expr,
    least,
    lit,
    map_entries,
    pmod,
    row_number,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from loglocus.functions import ColumnOrName
from loglocus.limits import (
    fits_broadcast,
    get_max_rows_per_task,
    get_shuffle_partitions,
)
from loglocus.workspace import materialize, materialize_with_metric

# Expected number of sampled rows for a key at the hot-key threshold.
_SAMPLE_HITS = 100
_BYTES_PER_HOT_KEY = 32
# Maximum number of hot keys to inline in the plan as literals.
_FEW_HOT_KEYS = 1000


@dataclass(frozen=True)
class HotKeys:
    """The hot values of a set of key columns, each with the number of salt buckets it needs."""

    keys: Sequence[str]
    table: DataFrame
    count: int
    most_parts: int

    @classmethod
    def of(
        cls, key_stats: DataFrame, keys: Sequence[str], row_count: Column
    ) -> Self | None:
        """Build from one row per key, with ``row_count`` giving the rows it produces; return None if no key is hot."""
        num_buckets = least(
            ceil(row_count / get_max_rows_per_task(key_stats.sparkSession)), lit(2**20)
        ).cast("int")
        hot_keys = key_stats.select(
            xxhash64(*keys).alias("_fingerprint"), num_buckets.alias("_parts")
        ).where("_parts > 1")
        table, (count, max_buckets) = materialize_with_metric(
            hot_keys, array(F.count("*"), F.max("_parts"))
        )
        return cls(keys, table, count, max_buckets) if count else None

    def with_parts(self, df: DataFrame) -> DataFrame:
        """Add ``_parts``, the number of salt buckets for each row's key, which is 1 unless the key is hot."""
        keyed = df.withColumn("_fingerprint", xxhash64(*self.keys))
        if self.count <= _FEW_HOT_KEYS:
            annotated = keyed.withColumn("_parts", self._listed_parts)
        elif fits_broadcast(df.sparkSession, self.count * _BYTES_PER_HOT_KEY):
            annotated = keyed.join(broadcast(self.table), "_fingerprint", "left")
        else:
            num_buckets = lit(
                min(self.most_parts, get_shuffle_partitions(df.sparkSession))
            )
            replicated = self.table.withColumn("_lane", explode_salts(num_buckets))
            annotated = keyed.withColumn("_lane", assign_salt(df, num_buckets)).join(
                replicated, ["_fingerprint", "_lane"], "left"
            )
        return annotated.drop("_fingerprint", "_lane").fillna({"_parts": 1})

    @cached_property
    def _listed_parts(self) -> Column:
        """A literal map lookup of bucket counts, which avoids a join when there are few hot keys."""
        fingerprints, bucket_counts = (
            ", ".join(f"{value}L" for value in column)
            for column in zip(*self.table.collect())
        )
        lookup = f"map_from_arrays(array({fingerprints}), array({bucket_counts}))[_fingerprint]"
        return expr(
            f"CASE WHEN _fingerprint IN ({fingerprints}) THEN int({lookup}) END"
        )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Return the hot values of ``keys``, or None if there are none. Scans the keys but shuffles only a sample."""
    fraction = min(_SAMPLE_HITS / get_max_rows_per_task(df.sparkSession), 1.0)
    sample_counts = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(F.count("*").alias("_hits"))
    )
    return HotKeys.of(sample_counts, keys, col("_hits") / fraction)


def with_parts(df: DataFrame, hot_keys: HotKeys | None) -> DataFrame:
    """Apply :meth:`HotKeys.with_parts`, or set ``_parts`` to 1 if there are no hot keys."""
    return hot_keys.with_parts(df) if hot_keys else df.withColumn("_parts", lit(1))


def assign_salt(df: DataFrame, num_buckets: Column) -> Column:
    """Return a salt that distributes rows evenly over ``[0, num_buckets)``."""
    return pmod(row_hash(df), num_buckets).cast("int")


def row_hash(df: DataFrame) -> Column:
    """Return a hash for distributing rows across tasks.

    The hash covers row content and partition ID, so duplicates in different partitions are spread out too.
    Unlike a random number, both stay the same when a task is retried.
    """
    hashable_cols = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return xxhash64(spark_partition_id(), *map(quoted, hashable_cols))


def explode_salts(num_buckets: Column) -> Column:
    """Replicate a row once per salt in ``[0, num_buckets)``."""
    return explode(sequence(lit(0), num_buckets - 1))


def quoted(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def to_comparable(value: Column, dtype: DataType) -> Column:
    """Make a value hashable and sortable by recursively converting maps to sorted arrays of entries."""
    if "map<" not in dtype.simpleString():
        return value
    if isinstance(dtype, MapType):
        entries_type = ArrayType(
            StructType().add("key", dtype.keyType).add("value", dtype.valueType)
        )
        return sort_array(to_comparable(map_entries(value), entries_type))
    if isinstance(dtype, ArrayType):
        return transform(value, lambda item: to_comparable(item, dtype.elementType))
    fields = (
        to_comparable(value[field.name], field.dataType).alias(field.name)
        for field in dtype
    )
    return when(value.isNotNull(), struct(*fields))


def collapse_hot_key_duplicates(
    df: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Deduplicate rows for hot keys only; each output row represents ``count_col`` input rows.

    Full deduplication would make a task buffer its entire input, so rows with other keys pass through unchanged.
    """
    hot_keys = find_hot_keys(df, keys)
    if not hot_keys:
        return df.withColumn(count_col, lit(1))
    annotated = hot_keys.with_parts(df)
    deduplicated = (
        annotated.where("_parts > 1")
        .groupBy(*map(quoted, df.columns))
        .agg(F.count("*").alias(count_col))
    )
    return (
        annotated.where("_parts = 1")
        .drop("_parts")
        .withColumn(count_col, lit(1))
        .unionByName(deduplicated)
    )


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    condition: Column | None = None,
    key_rows: DataFrame | None = None,
) -> DataFrame:
    """Perform a left or inner equi-join, salting only the hot keys of ``left``.

    ``condition`` is an additional join predicate. ``left`` is scanned twice, unless ``key_rows``
    provides a cheaper source of the same keys.
    """
    hot_keys = find_hot_keys(left if key_rows is None else key_rows, keys)
    return salted_join(left, right, keys, hot_keys, how, condition)


def lookup_join(
    df: DataFrame,
    lookup_table: DataFrame,
    keys: Sequence[str],
    row_bytes: Column,
    how: str = "left",
    *,
    uses: Column | None = None,
) -> DataFrame:
    """Join wide rows to a lookup table, broadcasting the table when possible to avoid a shuffle.

    The table is materialized and sized using ``row_bytes``. If it is too large to broadcast, hot keys are salted.
    They are detected by sampling ``df``, unless ``uses`` provides per-key row counts from the lookup table.
    """
    materialized, size_bytes = materialize_with_metric(lookup_table, F.sum(row_bytes))
    if fits_broadcast(df.sparkSession, size_bytes or 0):
        return salted_join(df, broadcast(materialized), keys, None, how, None)
    hot_keys = (
        find_hot_keys(df, keys)
        if uses is None
        else HotKeys.of(materialized, keys, uses)
    )
    return salted_join(df, materialized, keys, hot_keys, how, None)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    hot_keys: HotKeys | None,
    how: str,
    condition: Column | None,
) -> DataFrame:
    """Join on ``keys``, salting hot-key rows in ``left`` and replicating those in ``right`` to every salt bucket."""
    if hot_keys:
        left = (
            hot_keys.with_parts(left)
            .withColumn("_salt", assign_salt(left, col("_parts")))
            .drop("_parts")
        )
        right = (
            hot_keys.with_parts(right)
            .withColumn("_salt", explode_salts(col("_parts")))
            .drop("_parts")
        )
        keys = [*keys, "_salt"]
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_conditions = [
        col(key) == col(right_key) for key, right_key in key_aliases.items()
    ]
    if condition is not None:
        join_conditions.append(condition)
    return left.join(right.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        "_salt", *key_aliases.values()
    )


def join_by_task(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    num_tasks: int,
    how: str,
    condition: Column | None = None,
) -> DataFrame:
    """Join on ``keys`` and ``_task``, co-partitioning both sides by ``_task`` modulo ``num_tasks``.

    By default, Spark would hash-partition the rows and size tasks by their input, ignoring output size.
    """
    with_task_ids = (
        side.withColumn("_task", pmod("_task", num_tasks).cast("int"))
        for side in (left, right)
    )
    left, right = (side.repartitionById(num_tasks, "_task") for side in with_task_ids)
    return salted_join(
        left, right.hint("merge"), [*keys, "_task"], None, how, condition
    ).drop("_task")


def with_group_totals(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to every row without shuffling a hot group to a single task.

    Regular groups use a window. Hot groups are aggregated separately and the results are joined back.
    ``df`` is scanned more than once, so materialize it if it is expensive to compute.
    """
    group_window = Window.partitionBy(*keys)
    window_aggs = {name: agg.over(group_window) for name, agg in aggregates.items()}
    hot_keys = find_hot_keys(df, keys)
    if not hot_keys:
        return df.withColumns(window_aggs)
    annotated = hot_keys.with_parts(df)
    hot_rows = (
        annotated.where("_parts > 1")
        .withColumn("_group", struct(*keys, "_parts"))
        .drop("_parts")
    )
    hot_totals = hot_rows.groupBy("_group").agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    if hot_keys.count <= _FEW_HOT_KEYS:
        hot_result = hot_rows.join(broadcast(hot_totals), "_group")
    else:
        num_buckets = col("_group._parts")
        replicated = hot_totals.withColumn("_salt", explode_salts(num_buckets))
        hot_result = hot_rows.withColumn("_salt", assign_salt(df, num_buckets)).join(
            replicated, ["_group", "_salt"]
        )
    regular_result = (
        annotated.where("_parts = 1").drop("_parts").withColumns(window_aggs)
    )
    return regular_result.unionByName(hot_result.drop("_group", "_salt"))


def join_group_totals(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Like :func:`with_group_totals`, but for non-null keys where many groups may be large without being hot.

    No group has to fit in one task: aggregates are combined map-side, materialized and joined back.
    Adaptive query execution can split large join partitions, but not large window partitions.
    """
    group_totals = df.groupBy(*keys).agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    return skew_join(df, materialize(group_totals), keys, "inner")


def top_n_per_group(
    df: DataFrame,
    key: str,
    order_cols: Sequence[ColumnOrName],
    limit: int,
    row_number_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``row_number_col``.

    Each group is first limited within each partition, so no task receives a large group. Spark does
    this automatically, without an extra shuffle, for limits up to ``windowGroupLimitThreshold``.
    """
    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        with_partition_id = df.withColumn("_part", spark_partition_id())
        df = _limit_per_window(
            with_partition_id,
            Window.partitionBy(key, "_part").orderBy(*order_cols),
            limit,
            row_number_col,
        ).drop("_part")
    return _limit_per_window(
        df, Window.partitionBy(key).orderBy(*order_cols), limit, row_number_col
    )


def filter_small_groups(
    df: DataFrame, key: str, limit: int, size_col: str
) -> DataFrame:
    """Keep the rows of groups with at most ``limit`` rows, adding the group size as ``size_col``."""
    # One row over the limit is enough to detect an oversized group, so the rest need not be shuffled.
    truncated = top_n_per_group(df, key, [key], limit + 1, "_position").drop(
        "_position"
    )
    return truncated.withColumn(
        size_col, F.count("*").over(Window.partitionBy(key))
    ).where(col(size_col) <= limit)


def _limit_per_window(
    df: DataFrame, window: WindowSpec, limit: int, row_number_col: str
) -> DataFrame:
    return df.withColumn(row_number_col, row_number().over(window)).where(
        col(row_number_col) <= limit
    )
