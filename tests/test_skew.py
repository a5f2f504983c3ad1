"""Check that skew handling salts hot keys or limits their rows early without changing results."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, spark_partition_id

from loglocus.operators.skew import (
    find_hot_keys,
    top_n_per_group,
    lookup_join,
    filter_small_groups,
    skew_join,
    with_group_totals,
)
from tests.support import collect_multiset, settings


@pytest.fixture
def lopsided(spark):
    """Return a skewed 3000-row DataFrame: half the rows are identical and a tenth have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 10 = 1 THEN NULL ELSE id % 1400 END AS key"
    return spark.range(3000, numPartitions=30).selectExpr(
        key_expr, "if(id % 2 = 0, 0, id) AS value"
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_skew_join_matches_plain_join(spark, large_scale, lopsided, how):
    lookup_df = spark.range(1000).selectExpr("id DIV 2 AS key", "id AS payload")
    assert collect_multiset(
        skew_join(lopsided, lookup_df, ["key"], how)
    ) == collect_multiset(lopsided.join(lookup_df, "key", how))


def test_skew_join_distributes_duplicate_rows_across_partitions(
    spark, large_scale, lopsided
):
    joined_df = skew_join(lopsided, spark.range(1400).toDF("key"), ["key"])
    partition_sizes_df = (
        joined_df.select("key", spark_partition_id().alias("task"))
        .where("key = 0")
        .groupBy("task")
        .count()
    )
    assert max(row_count for _, row_count in partition_sizes_df.collect()) <= 750


def test_group_totals_match_window_function(either_scale, lopsided):
    expected_df = lopsided.selectExpr("*", "count(*) OVER (PARTITION BY key)")
    assert collect_multiset(
        with_group_totals(lopsided, ["key"], size=count("*"))
    ) == collect_multiset(expected_df)


def test_group_totals_do_not_shuffle_hot_key_rows(large_scale, lopsided):
    totals_df = with_group_totals(lopsided, ["key"], size=count("*")).withColumn(
        "task", spark_partition_id()
    )
    assert (
        max(
            row_count
            for _, row_count in totals_df.where("size = 1500")
            .groupBy("task")
            .count()
            .collect()
        )
        == 50
    )


def test_skew_join_distributes_hot_key_from_single_input_partition(spark, large_scale):
    df = spark.range(2000, numPartitions=1).selectExpr("0L AS key", "id AS value")
    joined_df = skew_join(df.checkpoint(), spark.range(3).toDF("key"), ["key"])
    assert (
        max(
            row_count
            for _, row_count in joined_df.groupBy(spark_partition_id())
            .count()
            .collect()
        )
        <= 800
    )


def test_handles_large_number_of_hot_keys(spark, large_scale):
    df = spark.range(90_000).selectExpr("nullif(id % 1500, 7) AS key", "id AS value")
    lookup_df = spark.range(1200).selectExpr("id AS key", "-id AS payload")
    assert find_hot_keys(df, ["key"]).count == 1500
    assert collect_multiset(skew_join(df, lookup_df, ["key"])) == collect_multiset(
        df.join(lookup_df, "key", "left")
    )
    expected_df = df.selectExpr("*", "max(value) OVER (PARTITION BY key)")
    assert collect_multiset(
        with_group_totals(df, ["key"], top=F.max("value"))
    ) == collect_multiset(expected_df)


@pytest.mark.parametrize(("threshold", "is_broadcast"), [("10m", True), ("1k", False)])
def test_lookup_join_respects_lowered_broadcast_threshold(
    spark, lopsided, capsys, threshold, is_broadcast
):
    lookup_df = spark.range(1000).selectExpr("id AS key", "-id AS payload")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        joined_df = lookup_join(lopsided, lookup_df, ["key"], lit(16))
        joined_df.explain()
        assert collect_multiset(joined_df) == collect_multiset(
            lopsided.join(lookup_df, "key", "left")
        )
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast


def test_sampling_detects_only_the_hot_key(spark):
    df = spark.range(6_000_000).selectExpr("if(id % 3 = 0, -1, id % 100) AS key")
    salted_keys = (
        find_hot_keys(df, ["key"])
        .with_parts(df)
        .where("_parts > 1")
        .distinct()
        .collect()
    )
    assert salted_keys in ([(-1, 4)], [(-1, 5)])
    assert find_hot_keys(df.where("key >= 0"), ["key"]) is None


@pytest.mark.parametrize("optimizer_threshold", ["1000", "-1"])
def test_filter_small_groups_matches_window_function(
    spark, lopsided, optimizer_threshold
):
    df = lopsided.dropna()
    expected_df = df.selectExpr("*", "count(*) OVER (PARTITION BY key) AS size").where(
        "size <= 2"
    )
    with settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": optimizer_threshold}
    ):
        assert collect_multiset(
            filter_small_groups(df, "key", 2, "size")
        ) == collect_multiset(expected_df)


@pytest.mark.parametrize("limit", [3, 1001])
def test_top_n_per_group_matches_window_function(spark, limit):
    df = spark.range(9000, numPartitions=3).selectExpr(
        "if(id % 10 = 0, id % 70, -1) AS key", "-id AS value"
    )
    expected_df = df.selectExpr(
        "*", "row_number() OVER (PARTITION BY key ORDER BY value) AS n"
    ).where(f"n <= {limit}")
    assert collect_multiset(
        top_n_per_group(df, "key", ["value"], limit, "n")
    ) == collect_multiset(expected_df)


def test_group_limit_is_applied_before_shuffle(lopsided, capsys):
    filter_small_groups(lopsided, "key", 2, "size").explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1
    assert "row_number(), 3, Partial" in plan.partition("Exchange")[2]
