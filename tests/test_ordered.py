"""Tests that globally ordered scans return the same rows regardless of partition boundaries."""

from itertools import groupby
from random import Random

from loglocus.operators.intervals import steps_to_intervals, merge_intervals
from loglocus.operators.ordered import (
    OrderedRows,
    max_aggregate,
    min_aggregate,
    sort_and_number,
    total,
)
from tests.awkward import MAX
from tests.support import to_multiset, create_df, collect_multiset


def test_running_aggregates(spark, either_scale):
    rng = Random(1)
    values = [
        None if 40 < key < 160 else rng.choice([None, *range(-50, 50)])
        for key in range(200)
    ]
    df = create_df(
        spark, "key int, value bigint", rng.sample(list(enumerate(values)), len(values))
    )

    scanned = (
        OrderedRows.by(df, "key")
        .before(sum=total("value"), max=max_aggregate("value"))
        .after(min=min_aggregate("value"))
    )

    expected = []
    for key, value in enumerate(values):
        preceding, following = (
            [v for v in frame if v is not None]
            for frame in (values[:key], values[key + 1 :])
        )
        expected.append(
            (
                key,
                value,
                sum(preceding),
                max(preceding, default=None),
                min(following, default=None),
            )
        )
    assert collect_multiset(scanned.rows) == to_multiset(expected)


def test_skewed_leading_key_is_split_across_partitions(spark, large_scale):
    ordered = OrderedRows.by(
        spark.range(5000).selectExpr("if(id < 4000, 7, id) AS key", "id"), "key", "id"
    )
    assert (
        max(size for _, size in ordered.sliced.groupBy("_slice").count().collect())
        < 2000
    )


def test_chained_scans_share_one_partition_per_slice(spark, large_scale):
    scanned = (
        OrderedRows.by(spark.range(5000), "id")
        .before(sum=total("id"))
        .after(next=min_aggregate("id"))
    )
    assert scanned.sliced.where("_slice != spark_partition_id()").isEmpty()


def test_row_numbers_follow_utf8_byte_order_with_nulls_first(spark, either_scale):
    texts = [
        None,
        *sorted(["", "Ａ", "\U0001f3d4", *map(str, range(300))], key=str.encode),
    ]
    df = create_df(spark, "text string", [(text,) for text in reversed(texts)])
    assert sort_and_number(df, ["text"], "position").collect() == [
        (text, n) for n, text in enumerate(texts, 1)
    ]


def test_merge_intervals_returns_contiguous_covered_ranges(spark, either_scale):
    rng = Random(2)
    intervals = [
        (start, start + rng.randrange(6))
        for start in rng.choices(range(-300, 300), k=150)
    ]
    intervals.append((-90, 200))
    covered = sorted(
        {number for low, high in intervals for number in range(low, high + 1)}
    )
    runs = [
        [number for _, number in run]
        for _, run in groupby(enumerate(covered), lambda pair: pair[1] - pair[0])
    ]
    expected = [
        (run[0], run[-1], sum(low in run for low, _ in intervals)) for run in runs
    ]
    assert collect_multiset(
        merge_intervals(create_df(spark, "ip_from bigint, ip_to bigint", intervals))
    ) == to_multiset(expected)


def test_steps_to_intervals_merges_across_partitions_and_distinguishes_null_from_empty(
    spark, large_scale
):
    steps = [
        (0, None),
        (1, None),
        (2, ""),
        *((position, "a") for position in range(3, 100)),
        (100, None),
        (MAX, "a"),
    ]
    intervals_df = steps_to_intervals(
        create_df(spark, "position bigint, label string", steps), ["label"]
    )
    assert collect_multiset(intervals_df) == to_multiset(
        [(0, 1, None), (2, 2, ""), (3, 99, "a"), (100, MAX - 1, None), (MAX, MAX, "a")]
    )
