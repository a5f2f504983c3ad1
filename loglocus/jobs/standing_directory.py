"""Incrementally maintained directory of the latest published entries for each IP."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, lit, struct, when

from loglocus.operators.skew import with_group_totals
from loglocus.sinks.versioned import VersionedFolder
from loglocus.sources.published import ARCHIVE_COLUMNS
from loglocus.workspace import materialize

_TABLE = "entries"


class IncrementalDirectory:
    """A persisted table of directory entries. Merges are atomic: an interrupted merge leaves the table unchanged."""

    def __init__(self, spark: SparkSession, path: str):
        self._store = VersionedFolder(spark, path)

    def read(self) -> DataFrame:
        """Return the current entries with ``ip``, ``city_name``, ``region_name`` and ``run_date``."""
        return self._store.read(_TABLE).select(*ARCHIVE_COLUMNS)

    def start_from(self, archive: DataFrame) -> None:
        """Initialize the table from each IP's latest run in the archive. No-op if the table already exists."""
        if self._store.exists():
            return
        with_latest_date = with_group_totals(
            archive.select(*ARCHIVE_COLUMNS), ["ip"], latest=F.max("run_date")
        )
        latest_entries = (
            with_latest_date.where("run_date = latest")
            .select(*ARCHIVE_COLUMNS)
            .distinct()
        )
        self._store.commit({_TABLE: latest_entries.withColumn("outcome", lit("kept"))})

    def merge(self, entries: DataFrame, run_date: date) -> DataFrame:
        """Upsert a run's entries by IP, replacing all stored rows for an IP unless they are newer.

        Returns the updated table with each row's merge ``outcome``: ``kept``, ``replaced``
        or ``inserted``. The merge is idempotent, including the outcomes.
        """
        candidates = materialize(entries).withColumns(
            {"run_date": lit(run_date), "outcome": lit("offered")}
        )
        if self._store.exists():
            candidates = candidates.unionByName(self._store.read(_TABLE))
        is_incoming = col("outcome") == "offered"
        is_added_by_run = is_incoming | (
            (col("outcome") == "inserted") & (col("run_date") == run_date)
        )
        precedence = struct("run_date", is_incoming.alias("is_offered"))
        with_precedence = with_group_totals(
            candidates,
            ["ip"],
            winner=F.max(precedence),
            is_new=bool_and(is_added_by_run),
        )
        outcome = (
            when(~is_incoming, "kept")
            .when(col("is_new"), "inserted")
            .otherwise("replaced")
        )
        merged = with_precedence.where(precedence == col("winner")).select(
            *ARCHIVE_COLUMNS, outcome.alias("outcome")
        )
        self._store.commit({_TABLE: merged})
        return self._store.read(_TABLE)
