"""Approximate metrics from sketches and samples, for when exact results are not worth the shuffle cost."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    explode_outer,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from loglocus.functions.aggregates import sum_or_zero
from loglocus.functions.dates import format_month, utc_date
from loglocus.jobs.incremental import SUMMARY_TABLE, IncrementalSummary
from loglocus.jobs.page_views import filter_views_with_ip_and_ts
from loglocus.jobs.words import tokenize_line
from loglocus.operators.bloom import BloomFilterTable
from loglocus.operators.range_index import RangeCover
from loglocus.session import default_settings
from loglocus.sinks.versioned import VersionedFolder
from loglocus.workspace import materialize

# HyperLogLog sketches of 2^14 registers take at most 16 KB and have a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
# Z-score for a two-sided 95% confidence interval.
Z_95 = 1.96

# Merge the per-task frequent-items sketches in groups first, so that no single task has to read them all.
_MERGE_GROUPS = 256
# By default a task falls back to sort-based aggregation above 128 groups, but 4096 sketches fit in memory.
_SKETCH_AGGREGATION_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096"
}


class DailyIpSketches(IncrementalSummary):
    """HLL sketches of all IPs and unknown IPs per UTC day. Late-arriving rows are merged by event date."""

    def __init__(self, spark: SparkSession, path: str, range_index: RangeCover):
        super().__init__(spark, path)
        self._cover = range_index

    def summarize(self, df: DataFrame) -> DataFrame:
        return (
            self._cover.tally(
                filter_views_with_ip_and_ts(df).select(
                    "ip", utc_date("ts").alias("view_date")
                )
            )
            .groupBy("view_date")
            .agg(
                F.sum("views").alias("views"),
                hll_sketch_agg("ip", HLL_LG_CONFIG_K).alias("ips"),
                hll_sketch_agg(when(~col("covered"), col("ip")), HLL_LG_CONFIG_K).alias(
                    "unknown_ips"
                ),
            )
        )

    def combine(self, summaries: DataFrame) -> DataFrame:
        return summaries.groupBy("view_date").agg(*_build_sketch_aggregates())


def estimate_distinct_ips(spark: SparkSession, path: str) -> DataFrame:
    """Return exact ``views`` and estimated distinct IPs per day, per month and for ``all``, from stored daily sketches."""
    daily_sketches = VersionedFolder(spark, path).read(SUMMARY_TABLE)
    periods = array(
        col("view_date").cast("string"), format_month("view_date"), lit("all")
    )
    merged = (
        daily_sketches.withColumn("time_period", explode(periods))
        .groupBy("time_period")
        .agg(*_build_sketch_aggregates())
    )
    return merged.select(
        "time_period",
        "views",
        hll_sketch_estimate("ips").alias("approx_ips"),
        hll_sketch_estimate("unknown_ips").alias("approx_unknown_ips"),
    )


class PublishedIpFilter:
    """A stored Bloom filter of all published ``ip`` strings, for membership tests without reading the archive."""

    def __init__(self, spark: SparkSession, path: str):
        self._store = VersionedFolder(spark, path)

    def rebuild(self, archive: DataFrame) -> None:
        """Rebuild the Bloom filter from the IPs in ``archive`` and commit it."""
        bloom = BloomFilterTable.of(archive, "ip")
        self._store.commit({"words": bloom.words}, {"word_count": bloom.word_count})

    def screen(self, requests: DataFrame) -> DataFrame:
        """Return each distinct ``ip`` with ``maybe_published``, which can have false positives but no false negatives."""
        bloom = BloomFilterTable(
            self._store.read("words"), self._store.notes()["word_count"]
        )
        return bloom.screen(
            requests.where("ip IS NOT NULL").select("ip").distinct(),
            "ip",
            "maybe_published",
        )


def find_heavy_hitter_ips(views: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return every IP with at least 1/``one_in`` of all views, and none below 3/4 of that threshold.

    Each task keeps a fixed-size frequent-items sketch. ``approx_views`` never underestimates, and
    overestimates by at most a quarter of the threshold.
    """
    # A sketch of this size overestimates a count by at most 2.7 / max_items_tracked of all views.
    max_items_tracked = 12 * one_in
    sketches = (
        views.where("ip IS NOT NULL")
        .groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(
            expr(f"approx_top_k_accumulate(ip, {max_items_tracked})").alias("sketch"),
            count("*").alias("views"),
        )
    )
    # A global aggregate would also run on empty partitions, which approx_top_k_combine does not support.
    merged = sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("views").alias("total_views"),
    )
    candidates = inline(expr(f"approx_top_k_estimate(sketch, {2 * one_in})")).alias(
        "ip", "approx_views"
    )
    return merged.select(candidates, "total_views").where(
        one_in * col("approx_views") >= col("total_views")
    )


def estimate_coverage_from_sample(
    views: DataFrame, range_index: RangeCover, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate coverage from a Bernoulli sample of the views, with its ``margin`` of error at 95% confidence."""
    sample_stats = range_index.tally(views.select("ip").sample(fraction, seed)).agg(
        sum_or_zero("views").alias("sample_rows"),
        (sum_or_zero("views", where="covered") / F.sum("views")).alias(
            "approx_coverage"
        ),
    )
    proportion = col("approx_coverage")
    margin = Z_95 * sqrt(try_divide(proportion * (1 - proportion), "sample_rows"))
    return sample_stats.select(
        views.agg(count("*")).scalar().alias("all_rows"), "*", margin.alias("margin")
    )


def estimate_views_per_ip_quantiles(
    ip_coverage: DataFrame,
    percentiles: Sequence[int] = (50, 75, 90, 95, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate quantiles of ``views`` for covered and unknown IPs separately, to a rank error of 1/``accuracy``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = (
        ip_coverage.where("ip IS NOT NULL")
        .groupBy("covered")
        .agg(
            count("*").alias("ips"),
            percentile_approx("views", probabilities, accuracy).alias("quantiles"),
        )
    )
    percentile_pairs = explode(map_from_arrays(lit(list(percentiles)), "quantiles"))
    exploded = quantiles.select(
        "covered", "ips", percentile_pairs.alias("percent_point", "approx_views")
    )
    return exploded.select("covered", "percent_point", "ips", "approx_views")


def estimate_vocabulary_sizes(lines: DataFrame) -> DataFrame:
    """Return exact ``total_words`` and estimated distinct words per file, plus a grand total with a null ``file_name``."""
    words = lines.select("file_name", explode_outer(tokenize_line()).alias("word"))
    # Hash the words first because the sketch ignores empty strings.
    word_hash = when(isnotnull("word"), xxhash64("word"))
    file_sketches = words.groupBy("file_name").agg(
        count("word").alias("words"),
        hll_sketch_agg(word_hash, HLL_LG_CONFIG_K).alias("sketch"),
    )
    with default_settings(lines.sparkSession, _SKETCH_AGGREGATION_CONF):
        file_sketches = materialize(file_sketches)
    rollup_rows = file_sketches.withColumn(
        "file_name", explode(array("file_name", lit(None)))
    )
    # Ensure the grand total row exists even when there are no files.
    placeholder = lines.sparkSession.range(1, numPartitions=1).toDF("words")
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        rollup_rows.unionByName(placeholder, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(F.sum("words").alias("total_words"), estimate.alias("approx_words"))
    )


def _build_sketch_aggregates() -> list[Column]:
    return [
        F.sum("views").alias("views"),
        *(hll_union_agg(name).alias(name) for name in ("ips", "unknown_ips")),
    ]
