"""Compare indexed range lookups with a linear scan of all ranges."""

from random import Random

import pytest

from loglocus.limits import BROADCAST_BYTES_SETTING
from loglocus.operators.cells import split_ranges_into_cells
from loglocus.operators.range_index import RangeCover, RangeLookup
from tests.awkward import MAX, MIN
from tests.support import to_multiset, create_df, collect_multiset, settings

RANGES_SCHEMA = "line_id bigint, ip_from bigint, ip_to bigint, label string"


def generate_mixed_width_ranges(seed):
    rng = Random(seed)

    def sample_near_power_of_two():
        return rng.choice([1, 1, 3]) * 2 ** rng.randrange(61) + rng.choice(
            [-1, 0, 0, 1]
        )

    starts = [rng.choice([-1, 1]) * sample_near_power_of_two() for _ in range(60)]
    bounds = [
        (start, start + min(sample_near_power_of_two(), abs(start) // 2))
        for start in starts
    ]
    bounds += [(MIN, MIN + 2), (MAX - 2**50, MAX), (-3, 3)]
    return [
        (line_id, low, high, f"label {line_id}")
        for line_id, (low, high) in enumerate(bounds)
    ]


def get_boundary_values(ranges):
    candidates = {
        point + offset
        for _, low, high, _ in ranges
        for point in (low, (low + high) // 2, high)
        for offset in (-1, 0, 1)
    }
    return [None, *(ip for ip in candidates if MIN <= ip <= MAX)]


def find_first_matching_range(ranges, ip):
    matches = [
        (line_id, label)
        for line_id, low, high, label in ranges
        if ip is not None and low <= ip <= high
    ]
    return min(matches, default=(None, None))


@pytest.mark.parametrize("seed", [1, 2])
def test_lookups_match_linear_scan(spark, either_scale, seed):
    ranges = generate_mixed_width_ranges(seed)
    ips = get_boundary_values(ranges) + [2] * 200 + [None] * 100
    ranges_df = create_df(spark, RANGES_SCHEMA, ranges)
    ips_df = create_df(spark, "ip bigint", [(ip,) for ip in ips])
    expected = [(ip, *find_first_matching_range(ranges, ip)) for ip in ips]

    assert collect_multiset(
        RangeLookup(ranges_df, "label").attach(ips_df, hot_keys_from=ips_df)
    ) == to_multiset(expected)
    assert collect_multiset(RangeCover(ranges_df).attach(ips_df)) == to_multiset(
        (ip, line_id is not None) for ip, line_id, _ in expected
    )


@pytest.mark.parametrize("ranges", [[], [(1, MIN, MAX, "all")]])
def test_coverage_with_no_ranges_or_full_bigint_range(spark, ranges):
    ips = [MIN, -1, 0, 2**32, MAX]
    coverage_df = RangeCover(create_df(spark, RANGES_SCHEMA, ranges)).attach(
        create_df(spark, "ip bigint", [(ip,) for ip in ips])
    )
    assert dict(coverage_df.collect()) == dict.fromkeys(ips, bool(ranges))


def test_segment_count_is_bounded_and_widths_sum_to_range_width(spark):
    ranges = [*generate_mixed_width_ranges(3), (99, MIN + 1, MAX - 1, "nearly all")]
    segments = split_ranges_into_cells(
        create_df(spark, RANGES_SCHEMA, ranges)
    ).collect()
    for line_id, low, high, _ in ranges:
        range_segments = [segment for segment in segments if segment.line_id == line_id]
        assert (
            sum(
                (segment.last_slot - segment.first_slot + 1) << 16 * (segment.cell % 4)
                for segment in range_segments
            )
            == high - low + 1
        )
        assert len(range_segments) <= 2048


def test_only_tiers_within_size_limit_are_broadcast(spark, capsys):
    ranges = [(n, 1000 * n, 1000 * n + 9, "") for n in range(100)] + [
        (100, 2**20, 2**21 - 1, "")
    ]
    with settings(spark, {BROADCAST_BYTES_SETTING: "1000"}):
        coverage_df = RangeCover(create_df(spark, RANGES_SCHEMA, ranges)).attach(
            spark.range(2**21).toDF("ip")
        )
        coverage_df.explain()
        assert coverage_df.where("covered").count() == 1000 + 2**20
    plan = capsys.readouterr().out
    assert (
        plan.count("SortMergeJoin"),
        plan.count("BroadcastHashJoin"),
        plan.count("NestedLoop"),
    ) == (1, 1, 0)
