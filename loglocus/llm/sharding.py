"""Build contiguous shards of nearly equal byte size using global prefix sums. No Python runs on the executors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from loglocus.errors import InputError
from loglocus.workspace import materialize_with_metric


def assign_shards(
    df: DataFrame, num_shards: int, order_by: Sequence[str], size_col: str
) -> DataFrame:
    """Add or replace ``shard`` (zero-based) and ``slot`` (the row's gapless position within its shard).

    Rows are sorted by ``order_by``, nulls first, and their cumulative size is split into equal ranges. Each
    row goes to the shard that contains its midpoint, so a shard's size differs from the mean by at most the
    largest row size, and a shard can be empty if a single row spans it. Null and negative sizes count as 0.
    Rows that tie on ``order_by`` are adjacent, but may be split across a shard boundary.

    All columns are shuffled twice. For wide rows, pass only their ids and sizes and join the result back.
    """
    if num_shards < 1:
        raise InputError("there must be at least one shard")
    # Break ties by source partition id so that the range partitioner can split heavily duplicated rows.
    sort_key = struct(*order_by, spark_partition_id())
    row_bytes = greatest(col(size_col).cast("bigint"), lit(0))
    keyed = df.select(
        struct("*").alias("row"), sort_key.alias("rank"), row_bytes.alias("bytes")
    )
    # Range boundaries are sampled, so checkpoint to ensure that both passes see the same partitioning.
    partitioned = keyed.repartitionByRange("rank").withColumn(
        "part", spark_partition_id()
    )
    partitioned, (max_part, total_bytes) = materialize_with_metric(
        partitioned, array(F.max("part"), F.sum("bytes"))
    )

    cumulative = _with_prefix_sums(partitioned, (max_part or 0) + 1)
    shard_expr = f"(2 * CAST(bytes_through AS DECIMAL(20)) - bytes) * {num_shards} DIV {2 * (total_bytes or 1)}"
    sharded = cumulative.withColumn(
        "shard", least(expr(shard_expr), lit(num_shards - 1)).cast("int")
    )
    # Safe to broadcast: there is only one row per shard.
    shard_starts = sharded.groupBy("shard").agg(
        F.min("rows_through").alias("first_row")
    )
    with_starts = sharded.join(broadcast(shard_starts), "shard")
    input_cols = [
        col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in ("shard", "slot")
    ]
    return with_starts.select(
        *input_cols, "shard", (col("rows_through") - col("first_row")).alias("slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard to a new directory ``<path>/shard=<n>``. Reading its files in name order gives slot order.

    A large shard is written by multiple tasks.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _with_prefix_sums(df: DataFrame, num_partitions: int) -> DataFrame:
    """Add ``bytes_through`` and ``rows_through``: global running totals that include the current row."""
    totals = df.groupBy("part").agg(
        F.sum("bytes").alias("bytes"), count("*").alias("rows")
    )
    # The unpartitioned window and the broadcast are safe: they hold only one row per partition.
    offset_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = [
        zeroifnull(F.sum(name).over(offset_window)).alias(f"base_{name}")
        for name in ("bytes", "rows")
    ]
    running_window = (
        Window.partitionBy("part")
        .orderBy("rank")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = df.join(
        broadcast(totals.select("part", *offsets)), "part"
    ).repartitionById(num_partitions, "part")
    return with_offsets.select(
        "row",
        "bytes",
        (col("base_bytes") + F.sum("bytes").over(running_window)).alias(
            "bytes_through"
        ),
        (col("base_rows") + count("*").over(running_window)).alias("rows_through"),
    )
