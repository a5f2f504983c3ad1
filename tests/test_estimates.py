"""Tests that approximate results stay within their error bounds of the exact results."""

import math
from collections import Counter
from random import Random

import pytest

from loglocus.jobs.estimates import find_heavy_hitter_ips
from loglocus.operators.bloom import BloomFilterTable
from loglocus.plans import estimates, sql
from loglocus.plans.coverage import IP_VIEW_COUNTS_SQL
from tests.support import create_df, fetch_sql_rows


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=3 if count else 0)


def test_approx_distinct_ips(spark, tables):
    exact_sql = f"""
        WITH {sql.VIEWS_CTES}
        SELECT period, count(*), count(DISTINCT ip), count(DISTINCT ip) FILTER (NOT covered)
        FROM (SELECT *, unnest([strftime(utc, '%Y-%m-%d'), strftime(utc, '%Y-%m'), 'all']) AS period FROM marked)
        WHERE ip IS NOT NULL AND ts IS NOT NULL GROUP BY 1 ORDER BY 1"""
    expected = [
        (period, views, approx_count(ips), approx_count(unknown_ips))
        for period, views, ips, unknown_ips in fetch_sql_rows(tables, exact_sql)
    ]
    assert (
        sorted(map(tuple, estimates.approx_distinct_ips(spark, tables).collect()))
        == expected
    )


def test_approx_heavy_hitter_ips(spark, tables):
    counts = dict(
        fetch_sql_rows(
            tables,
            "SELECT ip, count(*) FROM page_views WHERE ip IS NOT NULL GROUP BY 1",
        )
    )
    total = sum(counts.values())
    heavy_hitters = estimates.approx_heavy_ips(spark, tables).collect()
    assert len(heavy_hitters) == len({row.ip for row in heavy_hitters})
    assert {ip for ip, count in counts.items() if 1000 * count >= total} <= {
        row.ip for row in heavy_hitters
    }
    for row in heavy_hitters:
        assert row.total_views == total
        assert 4000 * counts[row.ip] >= 3 * total
        assert 0 <= row.approx_views - counts[row.ip] <= total / 4000


def test_heavy_hitter_ips_when_cardinality_exceeds_sketch_capacity(spark):
    rng = Random(3)
    counts = Counter(int(rng.paretovariate(0.2)) % 10**6 for _ in range(20_000))
    views_df = create_df(
        spark, "ip bigint", [(ip,) for ip in counts.elements()]
    ).repartition(20)
    heavy_hitters = {
        row.ip: row for row in find_heavy_hitter_ips(views_df, one_in=25).collect()
    }
    assert {
        ip for ip, count in counts.items() if count >= 20_000 / 25
    } <= heavy_hitters.keys()
    assert len(heavy_hitters) >= 3
    for ip, row in heavy_hitters.items():
        assert row.total_views == 20_000
        assert 0 <= row.approx_views - counts[ip] <= 20_000 / 100


def test_approx_coverage_from_sample(spark, tables):
    [(expected_total, exact_coverage)] = fetch_sql_rows(
        tables, f"WITH {sql.VIEWS_CTES} SELECT count(*), avg(covered::INT) FROM marked"
    )
    [(actual_total, sample_size, estimate, margin)] = (
        estimates.approx_coverage_from_sample(spark, tables).collect()
    )
    assert actual_total == expected_total
    assert abs(sample_size - expected_total / 10) <= 1.5 * math.sqrt(expected_total) + 1
    if sample_size:
        assert abs(estimate - exact_coverage) <= 2.5 / math.sqrt(sample_size)
        assert margin == pytest.approx(
            1.96 * math.sqrt(estimate * (1 - estimate) / sample_size)
        )
    else:
        assert (estimate, margin) == (None, None)


def test_approx_views_per_ip_quantiles(spark, tables):
    ip_view_counts = [
        (covered, views)
        for ip, views, covered in fetch_sql_rows(tables, IP_VIEW_COUNTS_SQL)
        if ip is not None
    ]
    actual = sorted(estimates.approx_views_per_ip_quantiles(spark, tables).collect())
    groups = sorted({covered for covered, _ in ip_view_counts})
    assert [row[:2] for row in actual] == [
        (covered, percentile)
        for covered in groups
        for percentile in (50, 75, 90, 95, 99)
    ]
    for covered, percentile, ip_count, estimate in actual:
        counts = [views for group, views in ip_view_counts if group == covered]
        assert ip_count == len(counts)
        assert estimate in counts
        assert (
            sum(count < estimate for count in counts)
            <= (percentile / 100 + 0.002) * ip_count + 1
        )
        assert (
            sum(count <= estimate for count in counts)
            >= (percentile / 100 - 0.002) * ip_count - 1
        )


def test_approx_published_ip_filter(spark, tables):
    exact_sql = "SELECT DISTINCT ip, ip IN (SELECT ip FROM past_entries) FROM ad_requests WHERE ip IS NOT NULL"
    is_published = dict(fetch_sql_rows(tables, exact_sql))
    actual = estimates.approx_published_ip_filter(spark, tables).collect()
    assert sorted(ip for ip, _ in actual) == sorted(is_published)
    assert all(
        might_contain is True for ip, might_contain in actual if is_published[ip]
    )
    false_positive_flags = [
        might_contain for ip, might_contain in actual if not is_published[ip]
    ]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 5


def test_bloom_filter_at_capacity_has_low_false_positive_rate(spark):
    numbers_df = spark.range(100_000).selectExpr(
        "string(id) AS text", "id < 50000 AS member"
    )
    bloom = BloomFilterTable.of(numbers_df.where("member"), "text")
    positives_by_membership = dict(
        bloom.screen(numbers_df, "text", "maybe")
        .where("maybe")
        .groupBy("member")
        .count()
        .collect()
    )
    assert positives_by_membership[True] == 50_000
    assert positives_by_membership[False] < 500
    assert bloom.words.count() < 15_000


def test_approx_distinct_words(spark, tables):
    words_by_file = {None: []}
    for file_name, line in fetch_sql_rows(
        tables, "SELECT file_name, line FROM text_lines"
    ):
        for key in (file_name, None):
            words_by_file.setdefault(key, []).extend(
                line.rstrip(" ").split(" ") if line.strip(" ") or not line else []
            )
    actual = estimates.approx_distinct_words(spark, tables).collect()
    assert len(actual) == len(words_by_file)
    assert {file_name: (total, distinct) for file_name, total, distinct in actual} == {
        file_name: (len(words), approx_count(len(set(words))))
        for file_name, words in words_by_file.items()
    }
