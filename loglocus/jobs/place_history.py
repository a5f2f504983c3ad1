"""Track changes to each IP's published place across runs.

An *observation* is a run that maps an IP to exactly one place. The windows in this module hold one row
per IP and run, regardless of how many rows the archive has for that IP.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, last, lead, lit, struct

from loglocus.errors import InputError
from loglocus.functions.locations import PLACE_COLUMNS
from loglocus.jobs.archive import get_ip_places_by_run
from loglocus.operators.ordered import assign_run_ids
from loglocus.sinks.versioned import VersionedFolder


class PlaceHistory:
    """A persisted SCD Type 2 table of each IP's place over time.

    A period covers consecutive observations of the same place and is valid until the
    IP's next period begins.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._store = VersionedFolder(spark, path)

    def read(self) -> DataFrame:
        """Return ``ip``, the place columns, ``valid_from``, ``valid_to`` (exclusive) and ``observations``."""
        return self._store.read("periods")

    def merged_runs(self) -> list[date]:
        """Return the dates of the runs already merged, oldest first."""
        return (
            [date.fromisoformat(day) for day in self._store.notes()["runs"]]
            if self._store.exists()
            else []
        )

    def merge(self, archive: DataFrame) -> list[date]:
        """Merge new runs from the archive into the history and return their dates."""
        merged_dates = self.merged_runs()
        new_dates = sorted(
            {
                row.run_date for row in archive.select("run_date").distinct().collect()
            }.difference(merged_dates)
        )
        if not merged_dates:
            periods = _build_observation_periods(archive)
        elif not new_dates:
            return []
        elif new_dates[0] < merged_dates[-1]:
            raise InputError(
                f"the run of {new_dates[0]} is older than the history's last; rebuild in a new folder"
            )
        else:
            new_periods = _build_observation_periods(
                archive.where(col("run_date") >= new_dates[0])
            )
            periods = new_periods.unionByName(self.read().drop("valid_to"))
        self._store.commit(
            {"periods": _merge_consecutive_periods(periods)},
            {"runs": [str(day) for day in merged_dates + new_dates]},
        )
        return new_dates


def count_changes_by_run(archive: DataFrame) -> DataFrame:
    """Count the IPs in each run and classify them against their previous observation.

    Each is counted as one of ``ambiguous_ips`` (several places in this run), ``new_ips`` (never
    observed before), ``moved_ips`` and ``unchanged_ips``. A spike in any count may indicate a bad run.
    """
    prior_runs_window = (
        Window.partitionBy("ip")
        .orderBy("run_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    place = col("place")
    previous_place = col("previous")
    return (
        get_ip_places_by_run(archive)
        .withColumn("previous", last(place, ignorenulls=True).over(prior_runs_window))
        .groupBy("run_date")
        .agg(
            count("*").alias("listed_ips"),
            count_if(place.isNull()).alias("ambiguous_ips"),
            count_if(place.isNotNull() & previous_place.isNull()).alias("new_ips"),
            count_if(place != previous_place).alias("moved_ips"),
            count_if(place == previous_place).alias("unchanged_ips"),
        )
    )


def _build_observation_periods(archive: DataFrame) -> DataFrame:
    """Build one period per observation."""
    observations = get_ip_places_by_run(archive).where("place IS NOT NULL")
    return observations.select(
        "ip",
        "place.*",
        col("run_date").alias("valid_from"),
        lit(1).alias("observations"),
    )


def _merge_consecutive_periods(periods: DataFrame) -> DataFrame:
    """Merge each IP's consecutive periods with the same place and compute ``valid_to``."""
    ip_window = Window.partitionBy("ip").orderBy("valid_from")
    return (
        assign_run_ids(periods, struct(*PLACE_COLUMNS), ip_window)
        .groupBy("ip", "run", *PLACE_COLUMNS)
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.sum("observations").alias("observations"),
        )
        .select(
            "ip",
            *PLACE_COLUMNS,
            "valid_from",
            lead("valid_from").over(ip_window).alias("valid_to"),
            "observations",
        )
    )
