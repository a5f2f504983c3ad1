"""Check that the core jobs read only the required data and avoid unnecessary shuffles."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    input_file_name,
    regexp_extract,
    spark_partition_id,
    when,
)

from loglocus.jobs import directory, locate, range_upkeep
from loglocus.jobs.ad_log import get_valid_records
from loglocus.limits import BROADCAST_BYTES_SETTING, ROWS_PER_TASK_SETTING
from loglocus.plans import coverage, logs, unknown_traffic, words
from loglocus.sources.tables import read_ranges, read_table
from tests.support import create_df, collect_multiset, settings


@pytest.fixture
def plan_of(capsys):
    """Provide a function that executes a query and returns its final physical plan."""

    def get_final_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_final_plan


def count_shuffles(plan):
    return len(re.findall(r"\bExchange hashpartitioning", plan))


def test_coverage_scans_two_columns_once_and_broadcasts_ranges_once(
    spark, sample_tables, plan_of
):
    plan = plan_of(coverage.ip_coverage_report(spark, sample_tables))
    assert re.findall(r"ReadSchema: (.*)", plan) == ["struct<ip:bigint,log_dir:string>"]
    assert "StringStartsWith(log_dir,2018_07_)" in plan
    assert count_shuffles(plan) == 1
    assert plan.count("BroadcastHashJoin") == plan.count("ReusedExchange") + 1


def test_coverage_at_large_scale_avoids_broadcast_and_nested_loop_joins(
    spark, large_scale, sample_tables, plan_of
):
    plan = plan_of(coverage.ip_coverage_report(spark, sample_tables))
    assert "SortMergeJoin" in plan
    assert not re.search("Broadcast|Cartesian", plan)


def test_directory_uses_two_shuffles_and_no_join(spark, sample_tables, plan_of):
    plan = plan_of(
        directory.entries(
            get_valid_records(read_table(spark, sample_tables, "ad_requests"))
        )
    )
    assert re.findall(r"ReadSchema: (.*)", plan) == [
        "struct<ip:string,ua:string,location:string>"
    ]
    assert count_shuffles(plan) == 2
    assert "Join" not in plan


@pytest.mark.parametrize(
    "query", [words.word_count, words.word_totals, words.line_match_counts]
)
def test_text_queries_scan_once_without_python_udfs(
    spark, sample_tables, plan_of, query
):
    plan = plan_of(query(spark, sample_tables))
    assert re.findall(r"ReadSchema: (.*)", plan) == ["struct<line:string>"]
    assert "Python" not in plan


def test_top_subnets_query_avoids_global_sort(spark, sample_tables, capsys):
    unknown_traffic.top_unknown_subnets(spark, sample_tables).explain()
    plan = capsys.readouterr().out
    assert "TakeOrderedAndProject(limit=100" in plan
    assert "rangepartitioning" not in plan


def test_audit_scans_log_once(spark, large_scale, sample_tables, plan_of):
    assert plan_of(logs.log_delivery_audit(spark, sample_tables)).count("FileScan") == 1


def test_geolocation_without_broadcast_shuffles_views_once(
    spark, large_scale, sample_tables, plan_of
):
    views = read_table(spark, sample_tables, "page_views")
    ranges = read_ranges(spark, sample_tables)
    geolocated_df = locate.geolocate_views(views, ranges)
    plan_above_scan = plan_of(geolocated_df).partition("FileScan")[0]
    assert len(re.findall(r"\bExchange\b", plan_above_scan)) == 1
    assert (
        geolocated_df.groupBy("log_dir", spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 100
    )


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
@pytest.mark.parametrize("size", [10_000, 40_000])
def test_geolocated_rows_per_write_task_stay_bounded_as_log_grows(
    spark, tmp_path, broadcast_bytes, size
):
    views = spark.range(size, numPartitions=2).selectExpr(
        "id AS event_id",
        "CASE id % 10 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS ip",
        "concat('2018_07_', if(id % 3 = 0, 10, 11 + id % 19)) AS log_dir",
    )
    ranges = spark.range(1).selectExpr(
        "id AS line_id", "0L AS ip_from", "5000L AS ip_to", "'Alva,North,XA' AS label"
    )
    with settings(
        spark, {BROADCAST_BYTES_SETTING: broadcast_bytes, ROWS_PER_TASK_SETTING: "1000"}
    ):
        written_df = locate.write_geolocated_views(
            views, ranges, str(tmp_path / "located")
        )
    expected_df = views.withColumn("city_name", when(col("ip") <= 5000, "Alva"))
    assert collect_multiset(
        written_df.select(*expected_df.columns)
    ) == collect_multiset(expected_df)
    task_sizes = (
        written_df.groupBy(regexp_extract(input_file_name(), r"/part-(\d+)", 1))
        .count()
        .collect()
    )
    assert max(row_count for _, row_count in task_sizes) <= 2000
    assert len(written_df.inputFiles()) < len(task_sizes) + 20


def test_place_lookup_for_large_range_file_is_broadcast(spark):
    label_expr = "concat('City ', id % 5000, ',North,XA') AS label"
    ranges = spark.range(700_000).selectExpr(
        "id AS line_id", "1000 * id AS ip_from", "1000 * id + 150 AS ip_to", label_expr
    )
    assert locate.build_place_lookup(ranges).is_broadcast


def test_large_index_broadcasts_each_tier_separately(spark, plan_of):
    ip_to_expr = "if(id = 99999, 200000000, 1024 * id + 150) AS ip_to"
    ranges = spark.range(100_000).selectExpr(
        "id AS line_id", "1024 * id AS ip_from", ip_to_expr, "'Alva,North,XA' AS label"
    )
    ips_df = create_df(spark, "ip bigint", [(1030,), (1500,), (150_000_000,)])
    geolocated_df = (
        locate.build_place_lookup(ranges).attach(ips_df).select("ip", "line_id")
    )
    assert not re.search("ReusedExchange|SortMergeJoin", plan_of(geolocated_df))
    assert dict(geolocated_df.collect()) == {1030: 1, 1500: None, 150_000_000: 99_999}


def test_overlapping_range_pairs_are_balanced_across_partitions(spark):
    ranges = spark.range(3000).selectExpr(
        "id AS line_id", "1000L AS ip_from", "1010L AS ip_to", "string(id) AS label"
    )
    partition_sizes_df = (
        range_upkeep.find_label_conflicts(ranges).groupBy(spark_partition_id()).count()
    )
    pair_counts = [count for _, count in partition_sizes_df.collect()]
    assert sum(pair_counts) == 4_498_500
    assert max(pair_counts) <= min(500_000, 2 * sum(pair_counts) / len(pair_counts))
