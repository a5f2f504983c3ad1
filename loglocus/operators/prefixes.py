"""Summarize 32-bit addresses as variable-length network prefixes. A *network* is a /16 block."""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    desc,
    explode,
    greatest,
    lag,
    last,
    lit,
    sequence,
    when,
)

from loglocus.functions.addresses import get_network_address
from loglocus.functions.aggregates import sum_or_zero
from loglocus.workspace import materialize_with_metric

NETWORK_PREFIX_LENGTH = 16


def heavy_prefixes(counts: DataFrame, threshold_divisor: int) -> DataFrame:
    """Compute exact hierarchical heavy hitters from ``views`` per distinct ``ip``.

    A block is reported if it has at least ``1 / threshold_divisor`` of all views, excluding those in smaller
    reported blocks. The output columns are ``block_start``, ``prefix_length``, ``views`` and ``own_views``.

    At most ``threshold_divisor`` blocks per prefix length can reach the threshold. This bounds both the
    broadcast of heavy networks and the number of candidates in the final single-partition stage.
    """
    counts, total_views = materialize_with_metric(
        counts.select("ip", "views"), sum_or_zero("views")
    )
    threshold = max((total_views + threshold_divisor - 1) // threshold_divisor, 1)
    is_heavy = col("views") >= threshold
    network = get_network_address("ip", NETWORK_PREFIX_LENGTH)

    networks = counts.groupBy(network.alias("ip")).agg(F.sum("views").alias("views"))
    heavy_networks = networks.where(is_heavy).select(col("ip").alias("busy"))
    heavy_network_ips = counts.join(
        broadcast(heavy_networks), network == col("busy"), "left_semi"
    )
    short_prefixes = _explode_prefix_lengths(networks, 0, NETWORK_PREFIX_LENGTH)
    long_prefixes = _explode_prefix_lengths(
        heavy_network_ips, NETWORK_PREFIX_LENGTH + 1, 32
    )
    blocks = (
        short_prefixes.unionByName(long_prefixes)
        .groupBy(
            get_network_address("ip", "prefix_length").alias("block_start"),
            "prefix_length",
        )
        .agg(F.sum("views").alias("views"))
    )
    return _discount_nested(blocks.where(is_heavy), threshold)


def find_single_label_prefixes(labelled_ips: DataFrame) -> DataFrame:
    """Find the largest blocks, up to /16, in which all distinct ``ip`` values share the same ``label``.

    An address with a null label disqualifies every block containing it. The output columns are
    ``block_start``, ``prefix_length``, ``label`` and ``ips``. Each address gets the shortest prefix
    that excludes the nearest address with a different label on either side.
    """
    df = labelled_ips.select(
        "ip", "label", get_network_address("ip", NETWORK_PREFIX_LENGTH).alias("network")
    )
    df = _with_nearest_conflicting_ip(df, "rival_below", asc("ip"))
    df = _with_nearest_conflicting_ip(df, "rival_above", desc("ip"))
    prefix_length = greatest(
        lit(NETWORK_PREFIX_LENGTH),
        _distinguishing_prefix_length("rival_below"),
        _distinguishing_prefix_length("rival_above"),
    )
    return (
        df.where("label IS NOT NULL")
        .withColumn("prefix_length", prefix_length)
        .groupBy(
            "network",
            get_network_address("ip", "prefix_length").alias("block_start"),
            "prefix_length",
            "label",
        )
        .agg(count("*").alias("ips"))
        .drop("network")
    )


def _explode_prefix_lengths(
    df: DataFrame, min_length: int, max_length: int
) -> DataFrame:
    return df.withColumn(
        "prefix_length", explode(sequence(lit(min_length), lit(max_length)))
    )


def _discount_nested(candidates: DataFrame, threshold: int) -> DataFrame:
    """Traverse blocks bottom-up, keeping those that reach ``threshold`` after subtracting reported sub-blocks."""

    def discount_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = [block for batch in batches for block in batch.to_pylist()]
        attributed_views, heavy_hitters = Counter(), []
        for block in sorted(
            blocks, key=lambda block: block["prefix_length"], reverse=True
        ):
            length = block["prefix_length"]
            prefix = block["block_start"] >> (32 - length)
            own_views = block["views"] - attributed_views[length, prefix]
            if own_views >= threshold:
                heavy_hitters.append({**block, "own_views": own_views})
                attributed_views[length, prefix] += own_views
            attributed_views[length - 1, prefix >> 1] += attributed_views[
                length, prefix
            ]
        if heavy_hitters:
            yield pa.RecordBatch.from_pylist(heavy_hitters)

    schema = "block_start bigint, prefix_length bigint, views bigint, own_views bigint"
    return candidates.repartition(1).mapInArrow(discount_partition, schema)


def _with_nearest_conflicting_ip(
    df: DataFrame, output_col: str, order: Column
) -> DataFrame:
    # Window partitions are bounded: a network has at most 65,536 rows.
    window = Window.partitionBy("network").orderBy(order)
    same_label = lag("label").over(window) == col("label")
    with_conflicts = df.withColumn(
        output_col, when(same_label, None).otherwise(lag("ip").over(window))
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return with_conflicts.withColumn(
        output_col, last(output_col, ignorenulls=True).over(running_window)
    )


def _distinguishing_prefix_length(other_ip_col: str) -> Column:
    """Return the shortest prefix length that distinguishes ``ip`` from ``other_ip_col``."""
    return 33 - F.length(F.bin(col("ip").bitwiseXOR(col(other_ip_col))))
