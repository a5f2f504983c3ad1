"""Build the IP geolocation directory from ad log records.

An IP with many records is shared by many users and is a weak location signal, so it is
excluded as *high-frequency*. The remaining IPs are *rare*. Each observed pair of rare IP and region is a
*key*, which becomes an *entry* unless its records conflict.
"""

from dataclasses import dataclass
from datetime import date
from enum import StrEnum

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from loglocus.jobs.ad_log import with_place
from loglocus.operators.skew import filter_small_groups
from loglocus.sinks.exports import write_directory_csv
from loglocus.sources.published import DIRECTORY_COLUMNS

# Maximum number of records for an IP to count as rare.
MAX_RECORDS = 2


class SelectionRule(StrEnum):
    """Rule for selecting which keys become entries.

    ``agree`` selects keys whose records all have the same city. ``literal`` selects keys with exactly one
    record: a second record excludes the key even if it has the same city.
    """

    AGREE = "agree"
    LITERAL = "literal"

    def accepts(self) -> Column:
        """Return a predicate for the :func:`region_keys` rows that become entries."""
        return (
            col("records") == 1
            if self is SelectionRule.LITERAL
            else col("city_name") == col("last_city")
        )


@dataclass(frozen=True)
class PublishResult:
    """The output folder of a published directory, and its key count before conflicts were dropped."""

    folder: str
    region_keys: int


def get_rare_ip_records(
    records: DataFrame, max_records: int = MAX_RECORDS
) -> DataFrame:
    """Return the records of rare IPs, with each IP's record count as ``ip_records``."""
    return filter_small_groups(records, "ip", max_records, "ip_records")


def region_keys(records: DataFrame, max_records: int = MAX_RECORDS) -> DataFrame:
    """Return one row per rare IP and region, with its number of ``records`` and min and max city name."""
    return (
        with_place(get_rare_ip_records(records.select("ip", "location"), max_records))
        .groupBy("ip", "ip_records", "region_name")
        .agg(
            count("*").alias("records"),
            F.min("city_name").alias("city_name"),
            F.max("city_name").alias("last_city"),
        )
    )


def entries(
    records: DataFrame,
    rule: SelectionRule = SelectionRule.AGREE,
    max_records: int = MAX_RECORDS,
) -> DataFrame:
    """Return the directory entries: ``ip``, ``city_name`` and ``region_name``."""
    return (
        region_keys(records, max_records)
        .where(rule.accepts())
        .select(*DIRECTORY_COLUMNS)
    )


def publish_directory(
    records: DataFrame,
    output: str,
    run_date: date | None = None,
    rule: SelectionRule = SelectionRule.AGREE,
    max_records: int = MAX_RECORDS,
    name: str = "directory",
) -> PublishResult:
    """Write the directory as CSV to ``output``, suffixing its name with the run date (default today).

    The keys are counted with an ``Observation`` during the write, so the log is read only once.
    """
    observation = Observation()
    keys = region_keys(records, max_records).observe(
        observation, count("*").alias("keys")
    )
    folder = write_directory_csv(
        keys.where(rule.accepts()), output, run_date or date.today(), name
    )
    return PublishResult(folder, observation.get["keys"])
