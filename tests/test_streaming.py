"""Streams end in the batch result, whatever the order of arrival and wherever they are stopped."""

import os
from datetime import UTC, datetime, timedelta
from ipaddress import IPv4Address
from itertools import product
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import input_file_name

from loglocus.limits import ROWS_PER_TASK_SETTING
from loglocus.operators.range_index import RangeCover
from loglocus.plans import sql, streams
from loglocus.sinks.changes import ChangeTable
from loglocus.sinks.day_folders import DayFolders
from loglocus.sources.arrivals import read_parquet_stream
from loglocus.sources.files import Files
from loglocus.sources.logs import PAGE_VIEW_COLUMNS, FolderLog
from loglocus.sources.tables import SCHEMAS, read_ranges, stream_table
from loglocus.streaming.counts import IpBursts, LiveWordCount
from loglocus.streaming.coverage import HourlyCoverage, UnknownIpFeed
from loglocus.streaming.directory import LiveDirectory
from loglocus.streaming.job import STATE_STORE_SETTINGS
from loglocus.streaming.landing import PageViewLanding
from loglocus.streaming.matching import ViewAdMatch
from loglocus.streaming.sessions import IpSessions
from tests import awkward
from tests.support import (
    to_multiset,
    collect_multiset,
    count_scanned_rows,
    settings,
    measure_shuffles,
    fetch_sql_rows,
    write_parquet_file,
    write_tables,
)

UNKNOWN_IPS_SQL = f"WITH {sql.VIEWS_CTES} SELECT DISTINCT ip FROM marked WHERE NOT covered AND ip IS NOT NULL"
JOBS = {
    PageViewLanding: (["page_views"], streams.STREAM_PAGE_VIEW_LANDING_SQL),
    HourlyCoverage: (["page_views"], streams.STREAM_COVERAGE_BY_HOUR_SQL),
    UnknownIpFeed: (["page_views"], UNKNOWN_IPS_SQL),
    LiveDirectory: (["ad_requests"], streams.STREAM_IP_DIRECTORY_SQL),
    IpBursts: (["page_views"], streams.STREAM_IP_BURSTS_SQL),
    IpSessions: (["page_views"], streams.STREAM_IP_SESSIONS_SQL),
    ViewAdMatch: (["page_views", "ad_requests"], streams.STREAM_VIEW_AD_MATCH_SQL),
    LiveWordCount: (["text_lines"], streams.STREAM_WORD_COUNT_SQL),
}
NOON = datetime(2018, 7, 1, 12, tzinfo=UTC)
SMALL_TASKS_CONF = {
    ROWS_PER_TASK_SETTING: "2000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


def read_table_stream(spark, folder, table):
    (folder / table).mkdir(exist_ok=True)
    return read_parquet_stream(
        spark, str(folder / table), SCHEMAS[table], files_per_batch=1
    )


def inject_failure_before_commit(job):
    """Make a job fail once its batch is stored but before Spark has recorded that."""
    store = job.store

    def fail(batch, batch_id):
        store(batch, batch_id)
        raise OSError("power cut")

    job.store = fail
    return job


@pytest.mark.parametrize("kind", JOBS, ids=lambda kind: kind.__name__)
def test_shuffled_batches_and_a_replay_end_in_the_batch_result(
    spark, awkward_tables, tmp_path, monkeypatch, kind
):
    monkeypatch.setattr(ChangeTable, "MERGE_FACTOR", 2)
    inputs, statement = JOBS[kind]
    rows = awkward.tables(seed=1)
    for table in inputs:
        Random(5).shuffle(rows[table])
    uses_ranges = kind in (HourlyCoverage, UnknownIpFeed, IpSessions)
    cover = [RangeCover(read_ranges(spark, awkward_tables))] if uses_ranges else []
    sources = [read_table_stream(spark, tmp_path, table) for table in inputs]

    def deliver_and_restart(part):
        for table in inputs:
            write_parquet_file(
                tmp_path / table / f"{part}.parquet", table, rows[table][part::3]
            )
        return kind(spark, str(tmp_path / "store"), *cover)

    deliver_and_restart(0).catch_up(*sources)
    with pytest.raises(StreamingQueryException, match="power cut"):
        inject_failure_before_commit(deliver_and_restart(1)).catch_up(*sources)
    result = deliver_and_restart(2).catch_up(*sources)

    compared = result.drop("event_id") if kind is UnknownIpFeed else result
    assert collect_multiset(compared) == to_multiset(
        fetch_sql_rows(awkward_tables, statement)
    )


def test_landing_completes_a_half_filed_batch_and_feeds_the_batch_jobs(
    spark, awkward_tables, tmp_path
):
    views = read_table_stream(spark, tmp_path, "page_views")
    write_parquet_file(
        tmp_path / "page_views" / "all.parquet",
        "page_views",
        awkward.tables(seed=1)["page_views"],
    )
    landing = PageViewLanding(spark, str(tmp_path / "store"))
    move = Files.move

    def fail_midway(files, source, target):
        if "2018_07_02" in target:
            raise OSError("power cut")
        move(files, source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Files, "move", fail_midway)
        landing.catch_up(views)

    expected = fetch_sql_rows(awkward_tables, streams.STREAM_PAGE_VIEW_LANDING_SQL)
    assert 0 < landing.read().count() < len(expected)
    assert collect_multiset(landing.catch_up(views)) == to_multiset(expected)
    july = FolderLog(spark, str(tmp_path / "store" / "log"), PAGE_VIEW_COLUMNS).month(
        "2018", "07"
    )
    assert collect_multiset(july) == to_multiset(
        row for row in expected if row[-1].startswith("2018_07")
    )


def test_the_directory_withdraws_entries_even_for_files_that_look_old(spark, tmp_path):
    requests = read_table_stream(spark, tmp_path, "ad_requests")
    job = LiveDirectory(spark, str(tmp_path / "store"))

    def after(name, age_in_days, *records):
        rows = [(*record, None, "2018_07_01") for record in records]
        path = write_parquet_file(
            tmp_path / "ad_requests" / f"{name}.parquet", "ad_requests", rows
        )
        os.utime(path, (0, os.path.getmtime(path) - 86400 * age_in_days))
        return sorted(row.ip for row in job.catch_up(requests).collect())

    assert job.catch_up(requests).isEmpty()
    assert after(
        "a", 0, ("1.1.1.1", "x", "Alva,N,XA"), ("2.2.2.2", "x", "Alva,N,XA")
    ) == ["1.1.1.1", "2.2.2.2"]
    assert after(
        "b", 30, ("1.1.1.1", "x", "Brin,N,XA"), ("2.2.2.2", "y", "Alva,N,XA")
    ) == ["2.2.2.2"]
    assert after("c", 60, ("2.2.2.2", "z", "Alva,N,XA")) == []


def test_the_views_of_one_busy_minute_are_matched_in_several_tasks(
    spark, large_scale, tmp_path
):
    noon = datetime(2018, 7, 1, 12, tzinfo=UTC)
    views = [
        (
            n,
            awkward.HOT_IP,
            noon + timedelta(seconds=n % 60),
            1,
            "",
            "",
            "",
            "2018_07_01",
        )
        for n in range(600)
    ]
    requests = [
        (
            "203.0.113.77",
            "",
            f"City {second},XA",
            noon + timedelta(seconds=second),
            "2018_07_01",
        )
        for second in (0, 20, 40, 350)
    ]
    tables = write_tables(tmp_path, {"page_views": views, "ad_requests": requests})
    matches = streams.stream_view_ad_match(spark, tables)
    assert collect_multiset(matches) == to_multiset(
        fetch_sql_rows(tables, streams.STREAM_VIEW_AD_MATCH_SQL)
    )
    assert (
        max(rows for _, rows in matches.groupBy(input_file_name()).count().collect())
        < 300
    )


def generate_logs_between(first, end, step):
    """Page views and ad requests of ever new addresses at some seconds of July."""
    july = datetime(2018, 7, 1, tzinfo=UTC)
    moments = [
        (2**24 + second, july + timedelta(seconds=second))
        for second in range(first, end, step)
    ]
    return {
        "page_views": [(ip, ip, ts, 1, "", "", "", "2018_07_01") for ip, ts in moments],
        "ad_requests": [
            (str(IPv4Address(ip)), "", "Alva,XA", ts, "2018_07_01")
            for ip, ts in moments
        ],
    }


@pytest.mark.parametrize(
    "kind", [PageViewLanding, UnknownIpFeed, LiveDirectory, ViewAdMatch]
)
def test_a_batch_reads_no_more_after_ten_times_the_history(
    spark, awkward_tables, tmp_path, kind
):
    inputs, _ = JOBS[kind]
    cover = (
        [RangeCover(read_ranges(spark, awkward_tables))]
        if kind is UnknownIpFeed
        else []
    )

    def rows_read_after(history):
        folder = tmp_path / str(history)
        folder.mkdir()
        job = kind(spark, str(folder / "store"), *cover)
        sources = [read_table_stream(spark, folder, table) for table in inputs]

        def deliver(name, logs):
            for table in inputs:
                write_parquet_file(
                    folder / table / f"{name}.parquet", table, logs[table]
                )
            query = job.start(*sources)
            query.awaitTermination()
            assert query.lastProgress.numInputRows == sum(
                len(logs[table]) for table in inputs
            )

        deliver("history", generate_logs_between(0, 2 * history, 2))
        return count_scanned_rows(
            spark,
            folder / "store",
            lambda: deliver("late", generate_logs_between(3000, 3100, 1)),
        )

    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        young = rows_read_after(4000)
        old = rows_read_after(40_000)
    assert old <= 1.1 * young < 4000
    assert (old > 0) == (kind in (PageViewLanding, ViewAdMatch))


def test_landing_shuffles_each_view_once(spark, tmp_path):
    views = read_table_stream(spark, tmp_path, "page_views")
    job = PageViewLanding(spark, str(tmp_path / "store"))
    write_parquet_file(
        tmp_path / "page_views" / "a.parquet",
        "page_views",
        generate_logs_between(0, 20 * 86400, 400)["page_views"],
    )
    assert 4320 <= measure_shuffles(spark, lambda: job.catch_up(views)).rows < 4400
    assert job.read().count() == 4320
    assert len(job.read().inputFiles()) == 20


@pytest.mark.parametrize(
    "crowd",
    [
        lambda n: (n, n, NOON),
        lambda n: (n, n, None),
        lambda n: (1, n, NOON),
        lambda n: (1, 1, NOON),
    ],
    ids=["one time", "no time", "one id", "one view"],
)
def test_landing_spreads_a_crowd_of_views_over_tasks(spark, tmp_path, crowd):
    views = generate_logs_between(0, 80_000, 5)["page_views"] + [
        (*crowd(n), 1, "", "", "", "2018_07_01") for n in range(8000)
    ]
    tables = write_tables(tmp_path, {"page_views": views})
    job = PageViewLanding(spark, str(tmp_path / "store"))
    with settings(spark, SMALL_TASKS_CONF):
        shuffled = measure_shuffles(
            spark, lambda: job.catch_up(stream_table(spark, tables, "page_views"))
        )
    assert shuffled.most_rows_in_a_task <= 2000
    assert collect_multiset(job.read()) == to_multiset(
        fetch_sql_rows(tables, streams.STREAM_PAGE_VIEW_LANDING_SQL)
    )


def test_landing_takes_nulls_as_equal_and_keeps_views_that_differ_in_any_column(
    spark, tmp_path
):
    distinct = list(
        product([1, None], [1, None], [NOON, None], [1, None], *[["", "a", None]] * 3)
    )
    views = read_table_stream(spark, tmp_path, "page_views")
    job = PageViewLanding(spark, str(tmp_path / "store"))
    for name, rows in {
        "a": [],
        "b": distinct[::2] * 2,
        "c": distinct * 2,
        "d": distinct[::3],
        "e": [],
    }.items():
        write_parquet_file(
            tmp_path / "page_views" / f"{name}.parquet",
            "page_views",
            [(*row, name) for row in rows],
        )
        landed = job.catch_up(views)
    assert collect_multiset(landed) == to_multiset(
        (*row, "2018_07_01" if row[2] else "undated") for row in distinct
    )


def test_matching_needs_no_shuffle_to_drop_copies(spark, tmp_path):
    tables = write_tables(tmp_path, generate_logs_between(0, 2000, 1))
    shuffled = measure_shuffles(
        spark, lambda: streams.stream_view_ad_match(spark, tables)
    )
    # Every event goes to its day's file. To be matched, a view goes to one slot and a request to two.
    assert 10_000 <= shuffled.rows < 10_100


@pytest.mark.parametrize("table", ["page_views", "ad_requests"])
def test_the_copies_of_one_event_do_not_fill_a_matching_task(
    spark, tmp_path, monkeypatch, table
):
    monkeypatch.setattr(DayFolders, "append", lambda *_: None)
    logs = generate_logs_between(0, 4000, 1)
    logs[table] += logs[table][:1] * 8000
    tables = write_tables(tmp_path, logs)
    job = ViewAdMatch(spark, str(tmp_path / "store"))
    with settings(spark, SMALL_TASKS_CONF):
        shuffled = measure_shuffles(
            spark,
            lambda: job.catch_up(*(stream_table(spark, tables, name) for name in logs)),
        )
    assert shuffled.most_rows_in_a_task <= 2000
    assert collect_multiset(job.read()) == to_multiset(
        fetch_sql_rows(tables, streams.STREAM_VIEW_AD_MATCH_SQL)
    )


@pytest.mark.parametrize("batches", [1, 2])
def test_matching_with_copies_ties_and_nulls(spark, tmp_path, batches):
    def at(*seconds):
        return [None, *(NOON + timedelta(seconds=second) for second in seconds)]

    views = product(
        [1, 2, None],
        [awkward.HOT_IP, None],
        at(-301, -300, -1, 0, 1, 299, 300, 301, 302),
    )
    requests = product(
        ["203.0.113.77", None],
        ["", None],
        ["Brin,XA", "Alva,XA", "Alva", None],
        at(0, 301),
    )
    logs = {
        "page_views": [
            (*view, 1, "", "", "", "2018_07_01") for view in views for _ in range(3)
        ],
        "ad_requests": [
            (*request, "2018_07_01") for request in requests for _ in range(3)
        ],
    }
    job = ViewAdMatch(spark, str(tmp_path / "store"))
    sources = [read_table_stream(spark, tmp_path, table) for table in logs]
    for table, part in product(logs, range(batches)):
        write_parquet_file(
            tmp_path / table / f"{part}.parquet", table, logs[table][part::batches]
        )
    expected = fetch_sql_rows(
        write_tables(tmp_path / "whole", logs), streams.STREAM_VIEW_AD_MATCH_SQL
    )
    assert len(expected) == 21
    assert collect_multiset(job.catch_up(*sources)) == to_multiset(expected)


def test_the_directory_shuffles_each_address_once_and_without_its_user_agents(
    spark, tmp_path
):
    # Made-up user agents, long and hard to compress.
    agents = (Random(seed).randbytes(1000).hex() for seed in range(1000))
    requests = [
        (ip, next(agents), *rest)
        for ip, _, *rest in generate_logs_between(0, 1000, 1)["ad_requests"]
    ]
    tables = write_tables(tmp_path, {"ad_requests": requests})
    job = LiveDirectory(spark, str(tmp_path / "store"))
    shuffled = measure_shuffles(
        spark, lambda: job.catch_up(stream_table(spark, tables, "ad_requests"))
    )
    assert shuffled.rows == job.read().count() == 1000
    assert shuffled.bytes < 300 * 1000


@pytest.mark.parametrize("batches", [1, 3])
def test_the_directory_counts_records_with_null_and_empty_texts(
    spark, tmp_path, batches
):
    records = list(product([None, "", "x"], ["Alva,N,XA", "Brin,N,XA", ",XA", None]))
    histories = enumerate(product(records, repeat=3), start=2**24)
    rows = [
        (str(IPv4Address(ip)), *record, None, "2018_07_01")
        for ip, history in histories
        for record in history
    ]
    rows += [
        (ip, *record, None, "2018_07_01") for ip in (None, "") for record in records
    ]
    requests = read_table_stream(spark, tmp_path, "ad_requests")
    job = LiveDirectory(spark, str(tmp_path / "store"))
    for part in range(batches):
        write_parquet_file(
            tmp_path / "ad_requests" / f"{part}.parquet",
            "ad_requests",
            rows[part::batches] * 2,
        )
    expected = fetch_sql_rows(
        write_tables(tmp_path / "whole", {"ad_requests": rows}),
        streams.STREAM_IP_DIRECTORY_SQL,
    )
    assert expected
    assert collect_multiset(job.catch_up(requests)) == to_multiset(expected)


def test_bursts_count_views_however_late_they_are(spark, tmp_path):
    views = read_table_stream(spark, tmp_path, "page_views")
    job = IpBursts(spark, str(tmp_path / "store"), min_views=1)
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        for name, days in (("first", [20]), ("late", [1, 19])):
            rows = [
                (
                    day,
                    7,
                    datetime(2018, 7, day, 12, tzinfo=UTC),
                    1,
                    "",
                    "",
                    "",
                    "2018_07_20",
                )
                for day in days
            ]
            write_parquet_file(
                tmp_path / "page_views" / f"{name}.parquet", "page_views", rows
            )
            bursts = job.catch_up(views)
    assert {start.day for _, start, _ in collect_multiset(bursts)} == {1, 19, 20}


def test_state_is_kept_on_disk_and_the_session_is_left_as_it_was(spark, tmp_path):
    lines = read_table_stream(spark, tmp_path, "text_lines")
    write_parquet_file(
        tmp_path / "text_lines" / "a.parquet", "text_lines", [(1, "a.txt", "one word")]
    )
    query = LiveWordCount(spark, str(tmp_path / "store")).start(lines)
    query.awaitTermination()
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    assert [key for key in STATE_STORE_SETTINGS if spark.conf.get(key, None)] == []
