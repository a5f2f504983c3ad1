"""Day-partitioned storage that lets a stream look up short time ranges without scanning its full history."""

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    explode,
    lit,
    replace,
    sequence,
    timestamp_micros,
    unix_micros,
)

from loglocus.functions import ColumnOrName, as_column
from loglocus.functions.dates import utc_date
from loglocus.operators.spans import compute_covering_spans, is_in_spans
from loglocus.session import default_settings
from loglocus.sources.files import Files, escape_glob

UNDATED = "undated"

_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 500}


def day_folder(ts: ColumnOrName) -> Column:
    """Return a timestamp's partition name: its UTC date as ``YYYY_MM_DD``, or ``undated`` for null."""
    return _format_day_folder(utc_date(ts))


class DayFolders:
    """Parquet files partitioned by the date of ``ts``, using the dated log layout ``<path>/YYYY_MM_DD``.

    Each file is sorted by ``ts`` and ``event_id`` and uses small pages to enable page-level data skipping.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._files = Files(spark)
        self._path = path
        self._schema = schema

    def read(self, days: Iterable[str] | None = None) -> DataFrame:
        """Read the given day partitions, or all partitions by default."""
        existing_days = self.days()
        selected_days = (
            existing_days if days is None else existing_days.intersection(days)
        )
        folders = (escape_glob(f"{self._path}/{day}") for day in sorted(selected_days))
        return self._spark.read.schema(self._schema).parquet(*folders)

    def read_near(self, df: DataFrame, margin_seconds: int = 0) -> DataFrame:
        """Read stored rows within ``margin_seconds`` of any timestamp in ``df``.

        ``df`` must be materialized. The result may include some rows outside the margin.
        """
        margin_us = margin_seconds * 10**6
        ts_us = unix_micros("ts")
        spans = [
            (low - margin_us, high + margin_us)
            for low, high in compute_covering_spans(df, ts_us)
        ]
        first_day, last_day = (
            utc_date(timestamp_micros(ts_us + offset))
            for offset in (-margin_us, margin_us)
        )
        days = (
            df.select(explode(sequence(first_day, last_day)).alias("day"))
            .distinct()
            .select(_format_day_folder("day"))
        )
        time_filter = is_in_spans("ts", spans, "timestamp_micros({}L)".format)
        return self.read(day for (day,) in days.collect()).where(time_filter)

    def days(self) -> set[str]:
        """Return the names of the existing day partitions."""
        return (
            set(self._files.folder_names(self._path))
            if self._files.exists(self._path)
            else set()
        )

    def append(self, df: DataFrame, is_placed: bool = False) -> None:
        """Append rows. Each file is published atomically, but an interrupted append may publish only some files.

        Set ``is_placed`` to skip the shuffle for pre-partitioned input. ``df`` must then have a ``day``
        column containing :func:`day_folder`, and each of its partitions should span only a few days.
        """
        staging = f"{self._path}.incoming/{uuid.uuid4().hex}"
        self._files.make_temporary_folder(staging)
        # Rebalancing coalesces a low-volume day into one file and splits a high-volume day across tasks.
        partitioned = (
            df
            if is_placed
            else df.withColumn("day", day_folder("ts")).hint("rebalance", "day")
        )
        writer = (
            partitioned.sortWithinPartitions("day", "ts", "event_id")
            .write.options(**_SMALL_PAGE_OPTIONS)
            .partitionBy("day")
        )
        # Spark's default Parquet timestamp type (INT96) has no min/max statistics.
        with default_settings(
            df.sparkSession,
            {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"},
        ):
            writer.parquet(staging, mode="append")
        self._files.make_folder(self._path)
        existing_days, moves = self.days(), {}
        for name in self._files.folder_names(staging):
            day = name.removeprefix("day=")
            source, target = f"{staging}/{name}", f"{self._path}/{day}"
            if day in existing_days:
                moves |= {
                    f"{source}/{part}": f"{target}/{part}"
                    for part in self._files.matching(source, "part-*")
                }
            else:
                moves[source] = target
        self._files.move_all(moves)


def _format_day_folder(day: ColumnOrName) -> Column:
    return coalesce(
        replace(as_column(day).cast("string"), lit("-"), lit("_")), lit(UNDATED)
    )
