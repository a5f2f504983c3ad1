"""Globally ordered window aggregates that avoid shuffling the table to a single partition.

Rows are range-partitioned into *slices* of similar size. Each slice runs a regular window, and
one summary row per slice carries the result across partition boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    count_if,
    desc,
    greatest,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)

from loglocus.functions import ColumnOrName
from loglocus.workspace import materialize, materialize_with_metric


class MergeableAggregate(NamedTuple):
    """An aggregate over ``value``, with a function that combines two partial results."""

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]


def total(value: ColumnOrName) -> MergeableAggregate:
    """Return a mergeable sum of ``value``, which is 0 for empty input."""
    return MergeableAggregate(
        value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
    )


def min_aggregate(value: ColumnOrName) -> MergeableAggregate:
    """Return a mergeable minimum of ``value``, which is null for empty input."""
    return MergeableAggregate(value, F.min, least)


def max_aggregate(value: ColumnOrName) -> MergeableAggregate:
    """Return a mergeable maximum of ``value``, which is null for empty input."""
    return MergeableAggregate(value, F.max, greatest)


@dataclass(frozen=True)
class OrderedRows:
    """Globally ordered rows that support running aggregates over all preceding or following rows.

    For example, ``OrderedRows.by(counts, "ip").before(lower=total("views")).rows`` gives each
    address the total views of all lower addresses.
    """

    sliced: DataFrame
    order: Sequence[str]
    slices: int
    is_placed: bool = False

    @classmethod
    def by(cls, df: DataFrame, *order_cols: str) -> Self:
        """Order rows by columns that form a unique key, since equal keys cannot be split across partitions."""
        # Range boundaries are sampled, so checkpoint to keep them stable for downstream steps.
        partitioned = df.repartitionByRange(*order_cols).withColumn(
            "_slice", spark_partition_id()
        )
        materialized, max_slice_id = materialize_with_metric(
            partitioned, F.max("_slice")
        )
        return cls(materialized, order_cols, (max_slice_id or 0) + 1)

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far."""
        return self.sliced.drop("_slice")

    def where(self, condition: Column) -> Self:
        """Filter rows by a condition."""
        return replace(self, sliced=self.sliced.where(condition))

    def before(self, **aggregates: MergeableAggregate) -> Self:
        """Add one column per aggregate, computed over all preceding rows."""
        return self._scan(aggregates, asc)

    def after(self, **aggregates: MergeableAggregate) -> Self:
        """Add one column per aggregate, computed over all following rows."""
        return self._scan(aggregates, desc)

    def _scan(
        self,
        aggregates: dict[str, MergeableAggregate],
        direction: Callable[[str], Column],
    ) -> Self:
        slice_window = _preceding_rows_frame(
            Window.partitionBy("_slice").orderBy(*map(direction, self.order))
        )
        local_aggs = {
            name: agg.aggregate(agg.value).over(slice_window)
            for name, agg in aggregates.items()
        }
        # The first scan puts each slice in its own partition, which hashing would not guarantee; later scans reuse it.
        partitioned = (
            self.sliced
            if self.is_placed
            else self.sliced.repartitionById(self.slices, "_slice")
        )
        scanned = self._with_carry(
            partitioned.withColumns(local_aggs), aggregates, direction
        )
        combined = {
            name: agg.combine(col(f"_carry.{name}"), col(name))
            for name, agg in aggregates.items()
        }
        return replace(
            self, sliced=scanned.withColumns(combined).drop("_carry"), is_placed=True
        )

    def _with_carry(
        self,
        df: DataFrame,
        aggregates: dict[str, MergeableAggregate],
        direction: Callable[[str], Column],
    ) -> DataFrame:
        """Add a ``_carry`` struct with each aggregate computed over all preceding slices in scan order."""
        if self.slices == 1:
            return df.withColumn(
                "_carry", struct(*(lit(None).alias(name) for name in aggregates))
            )
        summaries = self.sliced.groupBy("_slice").agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
        # The unpartitioned window and the broadcast hold only one row per shuffle partition.
        preceding_slices = _preceding_rows_frame(Window.orderBy(direction("_slice")))
        carry = struct(
            *(
                agg.aggregate(name).over(preceding_slices).alias(name)
                for name, agg in aggregates.items()
            )
        )
        return df.join(
            broadcast(summaries.select("_slice", carry.alias("_carry"))),
            "_slice",
            "left",
        )


def sort_and_number(
    df: DataFrame, order_cols: Sequence[str], row_number_col: str
) -> DataFrame:
    """Sort rows ascending, nulls first, and add a global 1-based row number as ``row_number_col``."""
    partitioned = materialize(
        df.repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumns(
            {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    sizes = partitioned.groupBy("_slice").agg(
        count("*").alias("size"), F.max("_serial").alias("last_serial")
    )
    # The unpartitioned window and the broadcast hold only one row per shuffle partition.
    last_row_number = F.sum("size").over(Window.orderBy("_slice"))
    offsets = sizes.select(
        "_slice", (last_row_number - col("last_serial")).alias("_offset")
    )
    with_offsets = partitioned.join(broadcast(offsets), "_slice")
    return with_offsets.select(
        *df.columns, (col("_serial") + col("_offset")).alias(row_number_col)
    )


def assign_run_ids(df: DataFrame, value: Column, window: WindowSpec) -> DataFrame:
    """Add a ``run`` ID that increments whenever ``value`` changes within an ordered window of bounded size."""
    flagged = df.withColumn("_changed", ~value.eqNullSafe(lag(value).over(window)))
    return flagged.withColumn("run", count_if("_changed").over(window)).drop("_changed")


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
