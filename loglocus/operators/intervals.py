"""Set operations on closed intervals ``ip_from`` to ``ip_to`` of 64-bit integers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    struct,
    try_add,
    try_subtract,
    when,
)

from loglocus.operators.ordered import OrderedRows, max_aggregate, min_aggregate

BIGINT_MAX = 2**63 - 1


def merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent intervals; ``parts`` counts the input intervals in each result."""
    starts = intervals.groupBy("ip_from").agg(
        F.max("ip_to").alias("ip_to"), count("*").alias("parts")
    )
    is_run_start = isnull("reach") | (try_subtract("ip_from", lit(1)) > col("reach"))
    run_start = when(is_run_start, col("ip_from"))
    scanned = (
        OrderedRows.by(starts, "ip_from")
        .before(reach=max_aggregate("ip_to"))
        .before(last_opened=max_aggregate(run_start))
    )
    return scanned.rows.groupBy(
        coalesce(run_start, "last_opened").alias("ip_from")
    ).agg(F.max("ip_to").alias("ip_to"), F.sum("parts").alias("parts"))


def boundaries(intervals: DataFrame) -> DataFrame:
    """Return each distinct ``position`` where coverage can change: every ``ip_from`` and ``ip_to + 1``."""
    endpoints = intervals.select(
        explode(array("ip_from", try_add("ip_to", lit(1)))).alias("position")
    )
    return endpoints.where("position IS NOT NULL").distinct()


def steps_to_intervals(steps: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Convert a step function into maximal intervals with equal ``value_cols``.

    Each step applies from its ``position`` until the next step.
    """
    value = struct(*value_cols)
    changes = (
        OrderedRows.by(steps.select("position", *value_cols), "position")
        .before(previous=max_aggregate(struct("position", value.alias("value"))))
        .where(~value.eqNullSafe(col("previous.value")))
        .after(next_change=min_aggregate("position"))
    )
    end = coalesce(col("next_change") - 1, lit(BIGINT_MAX))
    return changes.rows.select(
        col("position").alias("ip_from"), end.alias("ip_to"), *value_cols
    )


def split_into_cidr_blocks(intervals: DataFrame) -> DataFrame:
    """Split intervals of 32-bit addresses into the minimal set of CIDR blocks.

    Each interval becomes rows with ``block_start``, ``prefix_length`` and ``addresses``. For each
    block size, only the first and last blocks inside an interval are checked, because all others
    merge with a sibling into a larger block.
    """
    block_sizes = intervals.selectExpr(
        "*", "explode(sequence(0, length(bin(ip_to - ip_from + 1)) - 1)) AS bits"
    )
    block_bounds = block_sizes.selectExpr(
        "*",
        "shiftright(ip_from - 1, bits) + 1 AS first_block",
        "shiftright(ip_to + 1, bits) - 1 AS last_block",
    )
    first = col("first_block")
    last = col("last_block")
    unpaired = explode(array(when(first % 2 == 1, first), when(last % 2 == 0, last)))
    blocks = (
        block_bounds.where(first <= last)
        .withColumn("block", unpaired)
        .where("block IS NOT NULL")
    )
    return blocks.selectExpr(
        *intervals.columns,
        "shiftleft(block, bits) AS block_start",
        "32 - bits AS prefix_length",
        "shiftleft(1L, bits) AS addresses",
    )
