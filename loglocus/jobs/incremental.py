"""Summaries updated incrementally as log folders arrive, so that reports do not have to rescan the log."""

import logging
from abc import ABC, abstractmethod
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from loglocus.sinks.versioned import VersionedFolder
from loglocus.sources.logs import DatedLog

SUMMARY_TABLE = "summary"

logger = logging.getLogger(__name__)


class IncrementalSummary(ABC):
    """A stored summary table and the list of folders merged into it.

    Both are updated in one atomic commit, so an interrupted run never leaves a batch partially
    merged. Each folder is read only once and must be complete by then.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._store = VersionedFolder(spark, path)

    @abstractmethod
    def summarize(self, df: DataFrame) -> DataFrame:
        """Aggregate the rows of complete folders into summary rows matching the stored table's schema."""

    @abstractmethod
    def combine(self, summaries: DataFrame) -> DataFrame:
        """Merge new and existing summary rows into one row per key."""

    def read(self) -> DataFrame:
        """Read the summary of all merged folders."""
        return self._store.read(SUMMARY_TABLE)

    def merged_folders(self) -> list[str]:
        """Return the folders already merged into the summary."""
        return self._store.notes()["folders"] if self._store.exists() else []

    def catch_up(self, log: DatedLog, folders_per_delivery: int = 100) -> list[str]:
        """Merge the log's new folders, committing after each batch, and return their names."""
        new_folders = sorted(set(log.folders()).difference(self.merged_folders()))
        for batch in batched(new_folders, folders_per_delivery):
            self._merge(log, list(batch))
            logger.info("merged the folders from %s to %s", batch[0], batch[-1])
        if not self._store.exists():
            self._merge(log, [])
        return new_folders

    def _merge(self, log: DatedLog, folders: list[str]) -> None:
        summaries = self.summarize(log.read(folders))
        if self._store.exists():
            summaries = summaries.unionByName(self.read())
        self._store.commit(
            {SUMMARY_TABLE: self.combine(summaries)},
            {"folders": self.merged_folders() + folders},
        )


class IpCounts(IncrementalSummary):
    """Summary of each ``ip``: its ``views``, the number of ``folders`` it occurs in, ``first_ts`` and ``last_ts``."""

    def summarize(self, df: DataFrame) -> DataFrame:
        per_folder_stats = df.groupBy("ip", "log_dir").agg(
            count("*").alias("views"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        return per_folder_stats.withColumn("folders", lit(1)).drop("log_dir")

    def combine(self, summaries: DataFrame) -> DataFrame:
        return summaries.groupBy("ip").agg(
            F.sum("views").alias("views"),
            F.sum("folders").alias("folders"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
