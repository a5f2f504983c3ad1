"""Shared preprocessing for the page-view log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count


def filter_views_with_ip_and_ts(views: DataFrame) -> DataFrame:
    """Return the views with a non-null IP and timestamp."""
    return views.where("ip IS NOT NULL AND ts IS NOT NULL")


def count_views_per_ip(views: DataFrame) -> DataFrame:
    """Count ``views`` per ``ip``. With partial aggregation, each task shuffles one row per IP, even for hot keys."""
    return views.groupBy("ip").agg(count("*").alias("views"))
