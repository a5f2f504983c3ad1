"""Tests that models match or beat simple baselines on held-out IPs and can be reloaded after saving."""

from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from ipaddress import IPv4Network
from random import Random

import numpy as np
import pytest

from loglocus.models.automation import (
    compute_automation_scores,
    compute_behaviour_signals,
)
from loglocus.models.region import RegionModel
from loglocus.models.rhythm import cluster_subnets
from loglocus.models.shared_ips import (
    SharedIpModel,
    aggregate_ip_counts,
    build_ip_features,
    area_under_roc,
)
from loglocus.plans import models, sql
from loglocus.plans.coverage import IP_VIEW_COUNTS_SQL
from loglocus.sinks.versioned import VersionedFolder
from loglocus.sources.tables import SCHEMAS, read_table
from tests.support import to_multiset, create_df, collect_multiset, fetch_sql_rows

MIDNIGHT = datetime(2018, 7, 1, tzinfo=UTC)


def most_frequent_region(regions):
    counts = Counter(regions)
    return min(counts, key=lambda region: (-counts[region], region.encode()))


def compute_pairwise_auc(labels, scores):
    labels = np.array(labels)
    scores = np.array(scores)
    return (np.sign(scores[labels][:, None] - scores[~labels][None, :]).mean() + 1) / 2


def create_page_views_df(spark, rows):
    """Create a page views DataFrame from ``(ip, visitor_id, seconds after midnight)`` tuples."""
    views = [
        (
            event_id,
            ip,
            MIDNIGHT + timedelta(seconds=seconds),
            visitor_id,
            "a.example",
            "/",
            "agent",
            "2018_07_01",
        )
        for event_id, (ip, visitor_id, seconds) in enumerate(rows)
    ]
    return create_df(spark, SCHEMAS["page_views"], views)


def test_region_model_matches_or_beats_subnet_majority_baseline(spark, tables):
    single_region_sql = "SELECT number, min(region_name) FROM valid GROUP BY 1 HAVING count(DISTINCT region_name) = 1"
    examples = dict(
        fetch_sql_rows(tables, f"WITH {sql.DIRECTORY_CTES} {single_region_sql}")
    )
    training = {ip: region for ip, region in examples.items() if ip % 5}
    regions_by_subnet = defaultdict(list)
    for ip, region in training.items():
        regions_by_subnet[ip >> 8].append(region)

    predictions = models.region_from_ip_model(spark, tables).collect()

    assert sorted(row[:2] for row in predictions) == sorted(
        examples.items() - training.items()
    )
    assert {row.predicted_region for row in predictions} <= set(training.values())
    baseline_correct = sum(
        region
        == most_frequent_region(regions_by_subnet.get(ip >> 8) or training.values())
        for ip, region, _ in predictions
    )
    assert (
        sum(region == predicted for _, region, predicted in predictions)
        >= baseline_correct
    )


@pytest.mark.parametrize(
    ("subnets_per_region", "expected"),
    [(20, {3: "c", 60_000: "c", 2**31: "a"}), (1, {3: "b", 60_000: "a", 2**31: "a"})],
)
def test_persisted_region_model_backs_off_only_when_neighbouring_subnets_agree(
    spark, tmp_path, subnets_per_region, expected
):
    examples = [
        (1, "b"),
        (2, "c"),
        (257, "c"),
        (70_000, "a"),
        (70_001, "a"),
        (70_002, "a"),
    ]
    examples += [
        (2**20 + 256 * subnet, "axyz"[subnet // subnets_per_region % 4])
        for subnet in range(80)
    ]
    RegionModel(spark, str(tmp_path)).fit(
        create_df(spark, "ip bigint, region_name string", examples)
    )
    predictions_df = RegionModel(spark, str(tmp_path)).predict(
        create_df(spark, "ip bigint", [(3,), (60_000,), (2**31,)])
    )
    assert dict(predictions_df.collect()) == expected


def test_shared_ip_scores_beat_view_count_baseline(spark, tables, tmp_path):
    held_out = fetch_sql_rows(
        tables,
        f"""WITH {sql.DIRECTORY_CTES}
            SELECT ip, shared, count(*) FROM page_views
            JOIN (SELECT number AS ip, count(*) > 2 AS shared FROM records GROUP BY number) USING (ip)
            WHERE ip % 5 = 0 GROUP BY ALL ORDER BY ip""",
    )
    scores_df = models.shared_ip_classifier(spark, tables, str(tmp_path))
    scored_rows = sorted(scores_df.collect())

    assert [row[:2] for row in scored_rows] == [row[:2] for row in held_out]
    assert all(0 <= row.score <= 1 for row in scored_rows)
    rescored_df = SharedIpModel(spark, str(tmp_path)).score(
        build_ip_features(read_table(spark, tables, "page_views"))
    )
    assert collect_multiset(scores_df.select("ip", "score")) <= collect_multiset(
        rescored_df.select("ip", "score")
    )
    if len(scored_rows) > 100:
        labels = [row.is_shared for row in scored_rows]
        auc = compute_pairwise_auc(labels, [row.score for row in scored_rows])
        assert auc > compute_pairwise_auc(labels, [row[2] for row in held_out])
        assert area_under_roc(scores_df) == pytest.approx(auc)


def test_gateway_visitor_and_day_counts_are_exact_and_use_partial_aggregation(
    spark, capsys
):
    rows = [(1, visitor_id, 86400 * (visitor_id % 200)) for visitor_id in range(5001)]
    rows += [(2, 0, 86400 * day) for day in (0, 64, 128)]
    counts_df = aggregate_ip_counts(create_page_views_df(spark, rows))
    assert collect_multiset(counts_df) == to_multiset(
        [(1, 5001, 1, 5000, 200), (2, 3, 1, 0, 3)]
    )
    counts_df.explain()
    assert "HashAggregate" in capsys.readouterr().out.rpartition("Exchange")[2]


def test_shared_ip_model_falls_back_to_view_count_ranking(spark, tmp_path):
    rng = Random(1)
    views_df = create_page_views_df(
        spark,
        [(ip, rng.randrange(4), 0) for ip in range(600) for _ in range(1 + ip % 6)],
    )
    examples_df = build_ip_features(views_df).selectExpr(
        "*", "ip % 6 >= 3 AND ip % 7 > 0 AS is_shared"
    )
    model = SharedIpModel(spark, str(tmp_path))
    model.fit(examples_df)
    scores = collect_multiset(
        model.score(examples_df).selectExpr("1 + ip % 6", "score").distinct()
    )
    assert scores == to_multiset((count, count / (count + 1)) for count in range(1, 7))


def test_hourly_profile_clusters_converge_and_match_or_beat_peak_period_baseline(
    spark, tables, tmp_path
):
    hourly_views = defaultdict(lambda: np.zeros(24))
    subnet_hours_sql = f"SELECT ip >> 8, hour({sql.UTC_TS_SQL}) FROM page_views WHERE ts NOTNULL AND ip BETWEEN 0 AND 4294967295"
    for prefix, hour in fetch_sql_rows(tables, subnet_hours_sql):
        hourly_views[str(IPv4Network((prefix << 8, 24)))][hour] += 1

    assignments = sorted(
        models.subnet_rhythm_clusters(spark, tables, str(tmp_path)).collect()
    )

    assert [row[:2] for row in assignments] == sorted(
        (subnet, histogram.sum())
        for subnet, histogram in hourly_views.items()
        if histogram.sum() >= 20
    )
    if not assignments:
        return
    counts = np.array([hourly_views[row.subnet] for row in assignments])
    profiles = counts / counts.sum(axis=1, keepdims=True)
    cluster_ids = np.array([row.cluster_id for row in assignments])
    assert set(cluster_ids) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids[None], axis=2)
    assert [row.distance for row in assignments] == pytest.approx(
        distances[np.arange(len(assignments)), cluster_ids]
    )
    assert (distances.argmin(axis=1) == cluster_ids).mean() >= 0.95
    peak_periods = counts.reshape(-1, 4, 6).sum(axis=2).argmax(axis=1)
    baseline_groups = [profiles[peak_periods == period] for period in set(peak_periods)]
    assert sum(row.distance**2 for row in assignments) <= sum(
        ((group - group.mean(axis=0)) ** 2).sum() for group in baseline_groups
    )
    stored_clusters = sorted(
        VersionedFolder(spark, str(tmp_path)).read("clusters").collect()
    )
    assert np.allclose([row.mean_profile for row in stored_clusters], centroids)


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_identical_profiles_share_cluster_and_no_cluster_is_empty(
    spark, tmp_path, kinds
):
    rows = [
        (256 * prefix, 1, 3600 * (view <= prefix % kinds))
        for prefix in range(15)
        for view in range(21)
    ]
    assignments = cluster_subnets(
        create_page_views_df(spark, rows), str(tmp_path)
    ).collect()
    assert (
        len(
            {
                (int(row.subnet.split(".")[2]) % kinds, row.cluster_id)
                for row in assignments
            }
        )
        == kinds
    )
    assert len({row.cluster_id for row in assignments}) == min(kinds, 4)


def test_automation_scores_flag_crawlers_but_not_gateways(spark):
    human_ip, gateway_ip, crawler_ip, poller_ip, cookieless_bot_ip = range(1, 6)
    views_df = create_page_views_df(
        spark,
        [
            *((human_ip, 1, 50 * page) for page in range(12)),
            *(
                (gateway_ip, 100 + visitor, 97 * visitor + 40 * page)
                for visitor in range(800)
                for page in range(4)
            ),
            *((crawler_ip, 2, 6 * page) for page in range(150)),
            *((poller_ip, 3, 1200 * page) for page in range(72)),
            *((cookieless_bot_ip, 0, 2 * page) for page in range(60)),
        ],
    )
    scores_df = compute_automation_scores(views_df)
    assert {row.ip for row in scores_df.where("is_automated").collect()} == {
        crawler_ip,
        poller_ip,
        cookieless_bot_ip,
    }
    assert scores_df.where("score NOT BETWEEN 0 AND 1").isEmpty()
    assert collect_multiset(
        compute_automation_scores(views_df.union(views_df))
    ) == collect_multiset(scores_df)


def test_automation_scores_flag_cookie_rotating_crawler_but_not_gateways(
    spark, sample_tables
):
    top_gateways_sql = "SELECT ip FROM page_views WHERE ip NOTNULL GROUP BY ip ORDER BY count(DISTINCT visitor_id) DESC LIMIT 3"
    crawler_df = create_page_views_df(
        spark, [(7, 10**9 + page, 2 * page) for page in range(20_000)]
    )
    scores_df = compute_automation_scores(
        read_table(spark, sample_tables, "page_views").union(crawler_df)
    )
    flagged_ips = collect_multiset(scores_df.where("is_automated").select("ip"))
    assert (7,) in flagged_ips
    assert flagged_ips.keys().isdisjoint(
        fetch_sql_rows(sample_tables, top_gateways_sql)
    )


def test_every_ip_with_timestamped_views_is_scored(spark, tables):
    expected = fetch_sql_rows(
        tables,
        "SELECT DISTINCT ip FROM page_views WHERE ip NOTNULL AND ts NOTNULL ORDER BY ip",
    )
    scores = sorted(models.automated_ip_scores(spark, tables).collect())
    assert [row[:1] for row in scores] == expected
    assert sum(row.is_automated for row in scores) <= 0.02 * len(scores)


def test_behaviour_signals_match_sql_count_of_active_seconds_per_client(spark, tables):
    statement = """
        WITH timed AS (
            SELECT DISTINCT ip, visitor_id, ua, floor(epoch(ts)) AS second FROM page_views WHERE ip + second NOTNULL),
        cookies AS (SELECT *, count(*) OVER (PARTITION BY ip, ua, visitor_id) = 1 AS is_throwaway FROM timed),
        hits AS (
            SELECT DISTINCT ip, ua, second,
                   if(count_if(is_throwaway) OVER agent >= greatest(20, 0.9 * count(DISTINCT [visitor_id]) OVER agent),
                      NULL, visitor_id) AS visitor_id
            FROM cookies WINDOW agent AS (PARTITION BY ip, ua)),
        seen AS (
            SELECT ip, count(*) OVER (PARTITION BY ip, visitor_id, ua, floor(second / 60)) AS in_minute,
                   count(*) OVER (PARTITION BY ip, visitor_id, ua, floor(second / 3600)) AS in_hour,
                   count(DISTINCT floor(second / 3600))
                       OVER (PARTITION BY ip, visitor_id, ua, floor(second / 86400)) AS hours
            FROM hits)
        SELECT ip, count(*), avg(in_minute), avg(in_hour), avg(hours) FROM seen GROUP BY ip"""
    assert collect_multiset(
        compute_behaviour_signals(read_table(spark, tables, "page_views"))
    ) == to_multiset(fetch_sql_rows(tables, statement))


def test_coverage_is_grouped_by_automation_flag(spark, tables):
    automated_ips = {
        row.ip
        for row in models.automated_ip_scores(spark, tables)
        .where("is_automated")
        .collect()
    }
    totals = defaultdict(lambda: np.zeros(4, int))
    for ip, views, covered in fetch_sql_rows(tables, IP_VIEW_COUNTS_SQL):
        totals[ip in automated_ips] += (views, views * covered, 1, not covered)
    expected = [
        (is_automated, *metrics.tolist(), metrics[1] / metrics[0])
        for is_automated, metrics in totals.items()
    ]
    assert collect_multiset(
        models.coverage_by_automation(spark, tables)
    ) == to_multiset(expected)
