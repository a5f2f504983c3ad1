"""Approximate queries with known error bounds."""

from pyspark.sql import DataFrame, SparkSession

from loglocus.jobs import coverage, estimates
from loglocus.operators.range_index import RangeCover
from loglocus.sources.tables import Tables, read_log, read_ranges, read_table
from loglocus.workspace import new_scratch_path


def approx_distinct_ips(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Write daily sketches and estimate distinct and unknown IP counts per day, per month and overall."""
    sketch_path = output or new_scratch_path(spark)
    sketches = estimates.DailyIpSketches(
        spark, sketch_path, RangeCover(read_ranges(spark, tables))
    )
    sketches.catch_up(read_log(spark, tables, "page_views"))
    return estimates.estimate_distinct_ips(spark, sketch_path)


def approx_heavy_ips(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find heavy-hitter IPs with at least 0.1% of all page views, without counting every IP."""
    return estimates.find_heavy_hitter_ips(read_table(spark, tables, "page_views"))


def approx_coverage_from_sample(spark: SparkSession, tables: Tables) -> DataFrame:
    """Estimate coverage and its margin of error from a 10% random sample of page views."""
    return estimates.estimate_coverage_from_sample(
        read_table(spark, tables, "page_views"), RangeCover(read_ranges(spark, tables))
    )


def approx_views_per_ip_quantiles(spark: SparkSession, tables: Tables) -> DataFrame:
    """Estimate quantiles of page views per IP, separately for known and unknown IPs."""
    ip_coverage = coverage.compute_ip_coverage(
        read_table(spark, tables, "page_views"), RangeCover(read_ranges(spark, tables))
    )
    return estimates.estimate_views_per_ip_quantiles(ip_coverage)


def approx_published_ip_filter(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Write an approximate membership filter of all published IPs and check the ad log's IPs against it."""
    ip_filter = estimates.PublishedIpFilter(spark, output or new_scratch_path(spark))
    ip_filter.rebuild(read_table(spark, tables, "past_entries"))
    return ip_filter.screen(read_table(spark, tables, "ad_requests"))


def approx_distinct_words(spark: SparkSession, tables: Tables) -> DataFrame:
    """Estimate the number of distinct words per text file and across all files."""
    return estimates.estimate_vocabulary_sizes(read_table(spark, tables, "text_lines"))
