"""Invariants that must hold for any input, checked without a reference implementation."""

from random import Random

import pytest
from pyspark.sql import functions as F

from loglocus.jobs import coverage, directory, range_upkeep, words
from loglocus.jobs.ad_log import get_valid_records
from loglocus.jobs.directory import SelectionRule
from loglocus.operators.range_index import RangeCover
from loglocus.plans.range_proposals import range_additions
from loglocus.sources.tables import read_ranges, read_table
from tests.support import create_df, collect_multiset


@pytest.fixture
def views(spark, awkward_tables):
    return read_table(spark, awkward_tables, "page_views")


@pytest.fixture
def ranges(spark, awkward_tables):
    return read_ranges(spark, awkward_tables)


def test_reordering_duplicating_and_splitting_ranges_preserves_coverage(
    spark, views, ranges
):
    rng, split_ranges = Random(1), []
    for _, low, high, _ in ranges.collect():
        split_point = rng.randint(low, high)
        split_ranges += [(low, split_point), (min(split_point + 1, high), high)] * 2
    rewritten_df = create_df(
        spark,
        "ip_from bigint, ip_to bigint",
        rng.sample(split_ranges, len(split_ranges)),
    )
    expected = collect_multiset(coverage.compute_ip_coverage(views, RangeCover(ranges)))
    assert (
        collect_multiset(coverage.compute_ip_coverage(views, RangeCover(rewritten_df)))
        == expected
    )


def test_first_hit_views_sum_to_covered_rows(views, ranges):
    [report] = coverage.build_coverage_report(
        coverage.compute_ip_coverage(views, RangeCover(ranges))
    ).collect()
    assert (
        range_upkeep.compute_range_usage(ranges, views)
        .agg(F.sum("first_hit_views"))
        .first()[0]
        == report.covered_rows
    )
    assert report.all_rows == views.count()


def test_range_additions_yield_predicted_coverage_gain(spark, sample_tables, tmp_path):
    views = read_table(spark, sample_tables, "page_views")
    ranges = read_ranges(spark, sample_tables)
    predicted_gain = (
        range_additions(spark, sample_tables, str(tmp_path / "lines"))
        .agg(F.sum("views"))
        .first()[0]
    )
    extended_ranges = ranges.unionByName(
        read_ranges(spark, {"range_lines": str(tmp_path / "lines")})
    )
    diff_df = coverage.compare_range_coverage(
        views, RangeCover(ranges), RangeCover(extended_ranges)
    )
    assert diff_df.where("covered_before != covered_after").select(
        "views"
    ).collect() == [(predicted_gain,)]


def test_removing_shadowed_ranges_preserves_labels(ranges):
    unshadowed_ranges = ranges.subtract(range_upkeep.find_shadowed_ranges(ranges))
    assert 0 < unshadowed_ranges.count() < ranges.count()
    assert range_upkeep.diff_range_versions(ranges, unshadowed_ranges).isEmpty()


def test_entries_ignore_duplicate_requests_and_literal_rule_yields_subset(
    spark, awkward_tables
):
    requests = read_table(spark, awkward_tables, "ad_requests")
    entries = collect_multiset(directory.entries(get_valid_records(requests)))
    assert (
        collect_multiset(directory.entries(get_valid_records(requests.union(requests))))
        == entries
    )
    assert (
        collect_multiset(
            directory.entries(get_valid_records(requests), SelectionRule.LITERAL)
        )
        < entries
    )


def test_word_counts_sum_to_text_totals(spark, awkward_tables):
    lines = read_table(spark, awkward_tables, "text_lines")
    counts = dict(words.count_words(lines).collect())
    assert words.compute_text_totals(lines).collect() == [
        (lines.count(), sum(counts.values()), len(counts))
    ]
