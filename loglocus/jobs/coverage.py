"""Measure how much page-view traffic comes from IPs covered by the range file.

An IP is *covered* if any range contains it and *unknown* otherwise. Every log row is counted,
including duplicates. A null IP is never covered and counts as one unknown IP.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    get,
    grouping_id,
    isnotnull,
    isnull,
    lag,
    lit,
    sequence,
    try_divide,
    when,
)

from loglocus.functions.addresses import classify_ip
from loglocus.functions.aggregates import sum_or_zero
from loglocus.functions.dates import format_month, utc_date, utc_month
from loglocus.jobs.page_views import filter_views_with_ip_and_ts, count_views_per_ip
from loglocus.operators.range_index import RangeCover
from loglocus.sinks.exports import write_addresses

# Downstream tools expect the list of unknown IPs in this folder.
UNKNOWN_IPS_FOLDER = "unknownIP"


def compute_ip_coverage(views: DataFrame, range_index: RangeCover) -> DataFrame:
    """Return ``ip``, ``views`` and ``covered`` for each IP, including null."""
    return range_index.attach(count_views_per_ip(views))


def build_coverage_report(ip_coverage: DataFrame) -> DataFrame:
    """Summarize :func:`compute_ip_coverage` output in four metrics; the percentage is null for an empty log."""
    totals = ip_coverage.agg(
        sum_or_zero("views").alias("all_rows"),
        sum_or_zero("views", where="covered").alias("covered_rows"),
        count_if(~col("covered")).alias("unknown_ips"),
    )
    return totals.withColumn(
        "coverage_percent", try_divide(100 * col("covered_rows"), "all_rows")
    )


def unknown_ips(ip_coverage: DataFrame) -> DataFrame:
    """Return ``ip`` and ``views`` for the unknown non-null IPs in :func:`compute_ip_coverage` output."""
    return ip_coverage.where("NOT covered AND ip IS NOT NULL").select("ip", "views")


def export_unknown_ips(ip_coverage: DataFrame, output: str) -> DataFrame:
    """Write the unknown IPs as text to the new folder ``<output>/unknownIP`` and return the written lines."""
    return write_addresses(unknown_ips(ip_coverage), f"{output}/{UNKNOWN_IPS_FOLDER}")


def aggregate_coverage(
    views: DataFrame, range_index: RangeCover, group_column: str
) -> DataFrame:
    """Aggregate ``views`` and ``covered_views`` by ``group_column``."""
    return (
        range_index.tally(views.select("ip", group_column))
        .groupBy(group_column)
        .agg(*_build_view_aggregates())
    )


def with_coverage(totals: DataFrame) -> DataFrame:
    """Add ``coverage``, the ratio of ``covered_views`` to ``views``."""
    return totals.withColumn("coverage", col("covered_views") / col("views"))


def with_view_percent(report: DataFrame) -> DataFrame:
    """Add each row's ``view_percent`` of total ``views``. Uses a global window, so only for small, fixed-size reports."""
    return report.withColumn(
        "view_percent", 100 * col("views") / F.sum("views").over(Window.partitionBy())
    )


def compute_daily_trend(
    views: DataFrame,
    range_index: RangeCover,
    lookback_days: int = 7,
    drop_threshold: Fraction = Fraction(4, 5),
) -> DataFrame:
    """Compute coverage per UTC day, flagging days below ``drop_threshold`` times the lookback window's coverage."""
    daily_totals = aggregate_coverage(
        views.where("ts IS NOT NULL").withColumn("view_date", utc_date("ts")),
        range_index,
        "view_date",
    )
    # Each day's totals contribute to that day (age 0) and to every later day whose lookback window includes it.
    exploded = daily_totals.withColumn(
        "age", explode(sequence(lit(0), lit(lookback_days)))
    )
    is_current_day = col("age") == 0
    rolling_totals = exploded.groupBy(
        date_add("view_date", "age").alias("view_date")
    ).agg(
        sum_or_zero("views", where=is_current_day).alias("views"),
        sum_or_zero("covered_views", where=is_current_day).alias("covered_views"),
        sum_or_zero("views", where=~is_current_day).alias("prior_views"),
        sum_or_zero("covered_views", where=~is_current_day).alias("prior_covered"),
    )
    # Cross-multiply as decimals: doubles would lose precision, and bigints overflow on a large log.
    scaled_coverage = (
        col("covered_views").cast("decimal(19)")
        * col("prior_views")
        * drop_threshold.denominator
    )
    scaled_threshold = (
        col("prior_covered").cast("decimal(19)")
        * col("views")
        * drop_threshold.numerator
    )
    return (
        with_coverage(rolling_totals.where("views > 0"))
        .withColumns(
            {
                "prior_coverage": try_divide("prior_covered", "prior_views"),
                "is_drop": scaled_coverage < scaled_threshold,
            }
        )
        .drop("prior_views", "prior_covered")
    )


def aggregate_by_site_and_month(views: DataFrame, range_index: RangeCover) -> DataFrame:
    """Compute coverage per site and UTC month, with subtotals for both and a grand total."""
    flagged = range_index.tally(
        views.select("ip", "site", utc_month("ts").alias("month"))
    )
    is_unknown = ~col("covered")
    # Only unknown IPs need a distinct count, so pre-aggregate the covered ones before the shuffle and the cube.
    preaggregated = flagged.groupBy(
        "site", "month", "covered", when(is_unknown, col("ip")).alias("ip")
    ).agg(F.sum("views").alias("views"))
    has_null_ip = bool_or(is_unknown & isnull("ip"))
    cube = preaggregated.cube("site", "month").agg(
        get(
            lit(["site_month", "site", "month", "total"]), grouping_id().cast("int")
        ).alias("breakdown"),
        *_build_view_aggregates(),
        (count_distinct("ip") + has_null_ip.cast("int")).alias("unknown_ips"),
    )
    view_month = format_month("month").alias("view_month")
    return with_coverage(
        cube.select(
            "breakdown", "site", view_month, "views", "covered_views", "unknown_ips"
        )
    )


def aggregate_by_ip_category(ip_coverage: DataFrame, category: Column) -> DataFrame:
    """Return ``views``, ``covered_views``, ``ips`` and ``unknown_ips`` per ``category`` from :func:`compute_ip_coverage` output."""
    return ip_coverage.groupBy(category).agg(
        *_build_view_aggregates(),
        count("*").alias("ips"),
        count_if(~col("covered")).alias("unknown_ips"),
    )


def aggregate_by_address_class(ip_coverage: DataFrame) -> DataFrame:
    """Aggregate :func:`compute_ip_coverage` output by class, separating public IPs from those that cannot be geolocated."""
    return aggregate_by_ip_category(
        ip_coverage, classify_ip("ip").alias("address_class")
    )


def aggregate_by_automation(ip_coverage: DataFrame, scores: DataFrame) -> DataFrame:
    """Aggregate :func:`compute_ip_coverage` output by ``is_automated``.

    ``scores`` must be unique on ``ip``. Unscored IPs are treated as human.
    """
    flagged = ip_coverage.join(
        scores.where("is_automated").select("ip", "is_automated"), "ip", "left"
    )
    return with_coverage(
        aggregate_by_ip_category(
            flagged, isnotnull("is_automated").alias("is_automated")
        )
    )


def compare_range_coverage(
    views: DataFrame, old_index: RangeCover, new_index: RangeCover
) -> DataFrame:
    """Report the traffic that keeps, gains, loses or still lacks coverage when one range file replaces another."""
    baseline = compute_ip_coverage(views, old_index).withColumnRenamed(
        "covered", "covered_before"
    )
    comparison = new_index.attach(baseline).withColumnRenamed(
        "covered", "covered_after"
    )
    return with_view_percent(
        comparison.groupBy("covered_before", "covered_after").agg(
            count("ip").alias("ips"), F.sum("views").alias("views")
        )
    )


def compute_monthly_churn(views: DataFrame, range_index: RangeCover) -> DataFrame:
    """Count active, new and retained IPs by UTC month and coverage status."""
    active_ips = (
        filter_views_with_ip_and_ts(views)
        .select("ip", utc_month("ts").alias("month"))
        .distinct()
    )
    # Each IP has one row per active month at this point.
    ip_history = active_ips.withColumn(
        "last_active", lag("month").over(Window.partitionBy("ip").orderBy("month"))
    )
    monthly_counts = (
        range_index.attach(ip_history)
        .groupBy("month", "covered")
        .agg(
            count("*").alias("active_ips"),
            count_if(isnull("last_active")).alias("new_ips"),
            count_if(add_months("last_active", 1) == col("month")).alias(
                "retained_ips"
            ),
        )
    )
    return monthly_counts.select(
        format_month("month").alias("view_month"),
        "covered",
        "active_ips",
        "new_ips",
        "retained_ips",
    )


def _build_view_aggregates() -> list[Column]:
    return [
        F.sum("views").alias("views"),
        sum_or_zero("views", where="covered").alias("covered_views"),
    ]
