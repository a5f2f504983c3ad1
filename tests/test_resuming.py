"""Check that stateful batch jobs are idempotent and resume correctly after a failure."""

from contextlib import contextmanager
from datetime import date

import pytest

from loglocus.errors import InputError
from loglocus.jobs.archive import ingest_published_lines
from loglocus.jobs.backfill import CoverageBackfill, DirectoryBackfill
from loglocus.jobs.estimates import DailyIpSketches, estimate_distinct_ips
from loglocus.jobs.incremental import IpCounts
from loglocus.jobs.place_history import PlaceHistory
from loglocus.jobs.standing_directory import IncrementalDirectory
from loglocus.operators.range_index import RangeCover
from loglocus.plans.archive import DIRECTORY_HISTORY_SQL
from loglocus.plans.coverage import COVERAGE_MONTHLY_BACKFILL_SQL, UNKNOWN_IP_EXPORT_SQL
from loglocus.plans.directory import DIRECTORY_MONTHLY_BACKFILL_SQL
from loglocus.plans.estimates import approx_distinct_ips
from loglocus.plans.logs import IP_COUNTS_INCREMENTAL_SQL
from loglocus.sinks.versioned import MARKER_SUFFIX
from loglocus.sources.files import Files
from loglocus.sources.logs import TableLog
from loglocus.sources.tables import SCHEMAS, read_log, read_ranges, read_table
from tests.support import (
    to_multiset,
    snapshot_files,
    create_df,
    collect_multiset,
    fetch_sql_rows,
)


@contextmanager
def stopping_before_commit(path_part):
    """Inject a failure after a version's tables are written but before its commit marker makes it visible."""
    original_write_text = Files.write_text

    def fail_on_commit_marker(fs, path, text):
        if path_part in path and path.endswith(MARKER_SUFFIX):
            raise OSError("power cut")
        original_write_text(fs, path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="power cut"
    ):
        patch.setattr(Files, "write_text", fail_on_commit_marker)
        yield


def test_coverage_backfill_resumes(spark, awkward_tables, tmp_path):
    log = read_log(spark, awkward_tables, "page_views")
    coverage_index = RangeCover(read_ranges(spark, awkward_tables))
    with stopping_before_commit("/2018_07/"):
        CoverageBackfill(log, coverage_index, str(tmp_path)).run()

    restarted = CoverageBackfill(log, coverage_index, str(tmp_path))
    assert restarted.finished_months() == ["2018_06", "2018_08"]
    result = restarted.run()

    assert result.stored_months == ["2018_07"]
    assert result.skipped_folders == [
        "007",
        "2018_075_1",
        "2018_13_01",
        "2018_7_09",
        "old copy [1]",
        "staging",
    ]
    assert collect_multiset(restarted.read("report")) == to_multiset(
        fetch_sql_rows(awkward_tables, COVERAGE_MONTHLY_BACKFILL_SQL)
    )
    unknown_ips_df = (
        restarted.read("unknown_ips").where("log_month = '2018_07'").select("ip")
    )
    assert collect_multiset(unknown_ips_df) == to_multiset(
        fetch_sql_rows(awkward_tables, UNKNOWN_IP_EXPORT_SQL)
    )
    assert restarted.run().stored_months == []


def test_reprocessing_overwrites_only_the_requested_month(
    spark, awkward_tables, tmp_path
):
    requests = read_table(spark, awkward_tables, "ad_requests")
    expected = fetch_sql_rows(awkward_tables, DIRECTORY_MONTHLY_BACKFILL_SQL)
    DirectoryBackfill(TableLog(requests), str(tmp_path)).run()
    june_snapshot = snapshot_files(tmp_path / "2018_06")
    corrected_df = create_df(
        spark,
        SCHEMAS["ad_requests"],
        [("9.9.9.9", "one", "Alva,North,XA", None, "2018_07_01")],
    )
    backfill = DirectoryBackfill(TableLog(corrected_df), str(tmp_path))

    with stopping_before_commit("/2018_07/"):
        backfill.run(redo=["2018_07"])
    assert collect_multiset(backfill.read("entries")) == to_multiset(expected)

    backfill.run(redo=["2018_07"])
    other_month_rows = [row for row in expected if row[0] != "2018_07"]
    assert collect_multiset(backfill.read("entries")) == to_multiset(
        [*other_month_rows, ("2018_07", "9.9.9.9", "Alva", "North")]
    )
    assert snapshot_files(tmp_path / "2018_06") == june_snapshot
    with pytest.raises(InputError, match="no folders for 2019_01"):
        backfill.run(redo=["2019_01"])


def test_ip_counts_are_independent_of_batching(spark, awkward_tables, tmp_path):
    log = read_log(spark, awkward_tables, "page_views")
    folders = log.folders()
    counts = IpCounts(spark, str(tmp_path))
    assert counts.catch_up(TableLog(log.read(folders[-4:]))) == folders[-4:]
    with stopping_before_commit("v0000000003"):
        counts.catch_up(log, folders_per_delivery=3)
    assert counts.catch_up(log) == folders[3:-4]
    assert counts.catch_up(log) == []
    assert collect_multiset(counts.read()) == to_multiset(
        fetch_sql_rows(awkward_tables, IP_COUNTS_INCREMENTAL_SQL)
    )


def test_daily_sketches_are_independent_of_batching(spark, awkward_tables, tmp_path):
    sketches = DailyIpSketches(
        spark, str(tmp_path), RangeCover(read_ranges(spark, awkward_tables))
    )
    sketches.catch_up(
        read_log(spark, awkward_tables, "page_views"), folders_per_delivery=5
    )
    assert collect_multiset(
        estimate_distinct_ips(spark, str(tmp_path))
    ) == collect_multiset(approx_distinct_ips(spark, awkward_tables))


def test_incremental_directory_upsert_is_atomic_and_idempotent(spark, tmp_path):
    earlier_date = date(2018, 7, 1)
    run_date = date(2018, 8, 5)
    later_date = date(2018, 9, 1)
    archive_rows = [
        ("1", "a", "r", earlier_date),
        ("1", "b", "s", earlier_date),
        ("2", "a", "r", later_date),
        ("3", None, None, earlier_date),
    ]
    entries = create_df(
        spark,
        "ip string, city_name string, region_name string",
        [(ip, "new", "r") for ip in "124"],
    )
    directory = IncrementalDirectory(spark, str(tmp_path))
    directory.start_from(create_df(spark, SCHEMAS["past_entries"], archive_rows))

    with stopping_before_commit("v0000000002"):
        directory.merge(entries, run_date)
    assert collect_multiset(directory.read()) == to_multiset(archive_rows)

    outcomes = directory.merge(entries, run_date).select("ip", "outcome")
    assert sorted(outcomes.collect()) == [
        ("1", "replaced"),
        ("2", "kept"),
        ("3", "kept"),
        ("4", "inserted"),
    ]
    expected = to_multiset(
        [("1", "new", "r", run_date), *archive_rows[2:], ("4", "new", "r", run_date)]
    )
    assert collect_multiset(directory.read()) == expected
    assert collect_multiset(
        directory.merge(entries, run_date).select("ip", "outcome")
    ) == collect_multiset(outcomes)
    assert collect_multiset(directory.read()) == expected


def test_incremental_history_matches_full_rebuild(spark, awkward_tables, tmp_path):
    archive_df = read_table(spark, awkward_tables, "past_entries")
    history = PlaceHistory(spark, str(tmp_path))
    history.merge(archive_df.where("run_date < '2018-07-01'"))
    assert history.merge(archive_df.where("run_date = '2018-07-01'")) == [
        date(2018, 7, 1)
    ]
    assert len(history.merge(archive_df)) == 3
    assert history.merge(archive_df) == []
    assert collect_multiset(history.read()) == to_multiset(
        fetch_sql_rows(awkward_tables, DIRECTORY_HISTORY_SQL)
    )
    with pytest.raises(InputError, match="2018-01-01 is older"):
        history.merge(
            create_df(
                spark, SCHEMAS["past_entries"], [("1", "a", "r", date(2018, 1, 1))]
            )
        )


def test_reingesting_published_lines_adds_only_missing_rows(
    spark, awkward_tables, tmp_path
):
    lines = read_table(spark, awkward_tables, "export_lines")
    ingest_published_lines(lines.where("line_id % 2 = 0"), str(tmp_path))
    ingest_published_lines(lines, str(tmp_path))
    parsed_df = ingest_published_lines(lines, str(tmp_path))

    for table, condition in (
        ("archive", "status = 'ok'"),
        ("quarantine", "status != 'ok'"),
    ):
        written_df = spark.read.parquet(str(tmp_path / table))
        assert collect_multiset(written_df) == collect_multiset(
            parsed_df.where(condition).select(*written_df.columns)
        )
    assert {path.name for path in tmp_path.glob("archive/run_date=*")} == {
        "run_date=2016-02-29",
        "run_date=2018-02-02",
    }


def test_republished_file_replaces_its_previous_rows(spark, tmp_path):
    def ingest_file(prefix, *ips):
        rows = [
            (line_id, f"{prefix}_2_FEBRUARY_2018.csv", f"{ip},Alva,North")
            for line_id, ip in enumerate(ips)
        ]
        ingest_published_lines(
            create_df(spark, SCHEMAS["export_lines"], rows), str(tmp_path)
        )
        archive_rows = (
            spark.read.schema("ip string").parquet(str(tmp_path / "archive")).collect()
        )
        return (
            sorted(row.ip for row in archive_rows),
            spark.read.parquet(str(tmp_path / "quarantine")).count(),
        )

    assert ingest_file("directory", "1.1.1.1", "2.2.2.2", "broken") == (
        ["1.1.1.1", "2.2.2.2"],
        1,
    )
    assert ingest_file("directory", "broken", "broken") == ([], 2)
    assert ingest_file("other", "5.5.5.5") == (["5.5.5.5"], 2)
    for _ in range(2):
        assert ingest_file("directory", "9.9.9.9", "1.1.1.1", "2.2.2.2") == (
            ["1.1.1.1", "2.2.2.2", "5.5.5.5", "9.9.9.9"],
            0,
        )
    assert ingest_file("directory", "2.2.2.2") == (["2.2.2.2", "5.5.5.5"], 0)
