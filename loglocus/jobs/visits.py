"""Sessionize page views into visits per IP and visitor, split by an inactivity gap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, unix_micros

from loglocus.functions.dates import MINUTE, to_time_bucket, utc_date
from loglocus.jobs.page_views import filter_views_with_ip_and_ts
from loglocus.operators.range_index import RangeCover

# Maximum inactivity, in seconds, allowed within a visit.
SESSION_GAP_SECONDS = 30 * MINUTE


def sessionize_views(
    views: DataFrame, coverage_index: RangeCover, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return one row per visit with ``ip``, ``visitor_id``, ``first_ts``, ``last_ts``, ``views`` and ``covered``.

    A client's views in the same ``gap_seconds`` time bucket always belong to one visit. They are
    pre-aggregated, so even the busiest client contributes only one row per bucket to the merge window.
    """
    partial_visits = (
        filter_views_with_ip_and_ts(views)
        .groupBy("ip", "visitor_id", to_time_bucket("ts", gap_seconds).alias("slot"))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("views"),
        )
    )
    return merge_partial_visits(
        coverage_index.attach(partial_visits, hot_keys_from=views), gap_seconds
    )


def merge_partial_visits(
    partial_visits: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge a client's partial visits that overlap or are at most ``gap_seconds`` apart."""
    client_window = Window.partitionBy("ip", "visitor_id").orderBy(
        "first_ts", "last_ts"
    )
    active_until = F.max("last_ts").over(
        client_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_visits.withColumn(
            "after_pause",
            unix_micros("first_ts") - unix_micros(active_until) > gap_seconds * 10**6,
        )
        .withColumn("visit", count_if("after_pause").over(client_window))
        .groupBy("ip", "visitor_id", "visit")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("views").alias("views"),
            bool_or("covered").alias("covered"),
        )
        .drop("visit")
    )


def compute_daily_visit_coverage(
    views: DataFrame, coverage_index: RangeCover
) -> DataFrame:
    """Compute the share of covered visits per UTC start date. Unlike in view coverage, a crawler burst counts once."""
    daily_counts = (
        sessionize_views(views, coverage_index)
        .groupBy(utc_date("first_ts").alias("visit_date"))
        .agg(count("*").alias("visits"), count_if("covered").alias("covered_visits"))
    )
    return daily_counts.withColumn("coverage", col("covered_visits") / col("visits"))
