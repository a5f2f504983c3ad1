"""Distribute a few groups of any size across tasks, balancing the load with few groups per task."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, floor, lit, pmod

from loglocus.operators.ordered import OrderedRows, total
from loglocus.operators.skew import row_hash
from loglocus.workspace import materialize_with_metric


class GroupTaskAllocation:
    """Allocates the groups of ``key`` to ``num_tasks`` equally sized tasks by cumulative row count.

    A group's *lanes* are the tasks that its offset range overlaps: large groups span many, and small ones share one.
    One row per group is broadcast, so this is intended for low-cardinality keys, such as log folders.
    """

    def __init__(self, rows: DataFrame, key: str, num_tasks: int):
        group_sizes = rows.groupBy(col(key).alias("_group")).agg(
            count("*").alias("_length")
        )
        group_ranges = (
            OrderedRows.by(group_sizes, "_group").before(_start=total("_length")).rows
        )
        self._stretches, row_count = materialize_with_metric(
            group_ranges, F.sum("_length")
        )
        self._key = key
        self._share = math.ceil((row_count or 1) / num_tasks)
        self.tasks = num_tasks

    def with_task(
        self, rows: DataFrame, hash_col: Column, part_index: Column
    ) -> DataFrame:
        """Add ``_task``: one of the group's tasks, selected by ``hash_col`` and offset by ``part_index`` tasks."""
        join_condition = col(self._key).eqNullSafe(col("_group"))
        offset = pmod(
            pmod(hash_col, "_length") + part_index.cast("bigint") * self._share,
            "_length",
        )
        task_id = floor((col("_start") + offset) / self._share).cast("int")
        assigned = rows.join(
            broadcast(self._stretches), join_condition, "left"
        ).withColumn("_task", task_id)
        return assigned.drop(*self._stretches.columns)

    def deal(self, rows: DataFrame) -> DataFrame:
        """Repartition each group's rows evenly across its allocated tasks."""
        assigned = self.with_task(rows, row_hash(rows), lit(0))
        return assigned.repartitionById(self.tasks, "_task").drop("_task")
