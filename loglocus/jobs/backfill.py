"""Backfill a monthly job over every month of a log, resuming where a previous run stopped."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from typing import ClassVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from loglocus.errors import InputError
from loglocus.jobs import coverage, directory
from loglocus.jobs.ad_log import get_valid_records
from loglocus.operators.range_index import RangeCover
from loglocus.sinks.versioned import VersionedFolder
from loglocus.sources.files import Files
from loglocus.sources.logs import DatedLog, group_folders_by_month
from loglocus.workspace import materialize

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class BackfillResult:
    """The months a run wrote, and the folders it skipped because no month could be parsed from their names."""

    stored_months: list[str]
    skipped_folders: list[str]


class MonthlyBackfill(ABC):
    """Base class for backfills that atomically commit each month's tables to ``<output>/<YYYY_MM>``."""

    # DDL schema of each output table.
    TABLES: ClassVar[dict[str, str]]

    def __init__(self, log: DatedLog, output: str):
        self._log = log
        self._output = output

    @abstractmethod
    def tables_of(self, df: DataFrame) -> dict[str, DataFrame]:
        """Build the output tables for one month of log rows, keyed by table name."""

    def run(
        self, redo: Collection[str] = (), max_concurrent_months: int = 4
    ) -> BackfillResult:
        """Process the months that are incomplete or listed in ``redo``, reading only each month's own folders."""
        folders_by_month, skipped_folders = group_folders_by_month(self._log.folders())
        if missing_months := set(redo).difference(folders_by_month):
            raise InputError(
                f"the log has no folders for {', '.join(sorted(missing_months))}"
            )
        if skipped_folders:
            logger.warning(
                "skipping folders whose names give no month: %s",
                ", ".join(skipped_folders),
            )
        pending_months = sorted(
            set(folders_by_month).difference(self.finished_months()).union(redo)
        )

        def process_month(month: str) -> None:
            self._folder(month).commit(
                self.tables_of(self._log.read(folders_by_month[month]))
            )
            logger.info(
                "stored %s from %d folders", month, len(folders_by_month[month])
            )

        # Run months concurrently so that straggler tasks do not leave the cluster idle.
        with ThreadPoolExecutor(max_concurrent_months) as pool:
            futures = [
                pool.submit(
                    inheritable_thread_target(self._log.spark)(process_month), month
                )
                for month in pending_months
            ]
        for future in futures:
            future.result()
        return BackfillResult(pending_months, skipped_folders)

    def finished_months(self) -> list[str]:
        """Return the months that have been committed."""
        fs = Files(self._log.spark)
        started_months = (
            fs.folder_names(self._output) if fs.exists(self._output) else []
        )
        return [month for month in started_months if self._folder(month).exists()]

    def read(self, table: str) -> DataFrame:
        """Read ``table`` across all committed months, adding a ``log_month`` column."""
        monthly_dfs = (
            self._folder(month).read(table).withColumn("log_month", lit(month))
            for month in self.finished_months()
        )
        empty_df = self._log.spark.read.schema(
            f"log_month string, {self.TABLES[table]}"
        ).parquet()
        return reduce(DataFrame.unionByName, monthly_dfs, empty_df)

    def _folder(self, month: str) -> VersionedFolder:
        return VersionedFolder(self._log.spark, f"{self._output}/{month}")


class CoverageBackfill(MonthlyBackfill):
    """Writes the ``report`` and ``unknown_ips`` tables for each month of the page-view log."""

    TABLES = {
        "report": "all_rows bigint, covered_rows bigint, unknown_ips bigint, coverage_percent double",
        "unknown_ips": "ip bigint, views bigint",
    }

    def __init__(self, log: DatedLog, range_index: RangeCover, output: str):
        super().__init__(log, output)
        self._cover = range_index

    def tables_of(self, df: DataFrame) -> dict[str, DataFrame]:
        ip_coverage = materialize(coverage.compute_ip_coverage(df, self._cover))
        return {
            "report": coverage.build_coverage_report(ip_coverage),
            "unknown_ips": coverage.unknown_ips(ip_coverage),
        }


class DirectoryBackfill(MonthlyBackfill):
    """Writes the ``entries`` table for each month of the ad log."""

    TABLES = {"entries": "ip string, city_name string, region_name string"}

    def tables_of(self, df: DataFrame) -> dict[str, DataFrame]:
        return {"entries": directory.entries(get_valid_records(df))}
