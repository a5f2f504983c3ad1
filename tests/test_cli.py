"""CLI tests against date-partitioned log folders and real text files."""

from datetime import date
from itertools import groupby
from types import SimpleNamespace

import pytest

from loglocus.cli import main
from loglocus.functions.dates import format_run_date_suffix
from loglocus.functions.locations import PLACE_COLUMNS
from loglocus.jobs.incremental import IpCounts
from loglocus.jobs.locate import build_place_lookup
from loglocus.jobs.place_history import PlaceHistory
from loglocus.jobs.standing_directory import IncrementalDirectory
from loglocus.plans import (
    ad_log,
    archive,
    coverage,
    directory,
    locate,
    logs,
    range_proposals,
    ranges,
    streams,
    words,
)
from loglocus.sources.logs import PAGE_VIEW_COLUMNS, FolderLog
from loglocus.sources.published import ARCHIVE_COLUMNS, read_directory_csv
from loglocus.sources.range_file import read_range_file, parse_valid_ranges
from tests import awkward
from tests.support import (
    to_multiset,
    snapshot_files,
    collect_multiset,
    run_sql,
    fetch_sql_rows,
    text_of,
    write_parquet_file,
    write_log_folders,
)


@pytest.fixture(scope="module")
def site(tmp_path_factory, awkward_tables):
    """Write the edge-case tables in a site's raw file layout and return the paths."""
    base_dir = tmp_path_factory.mktemp("site")
    rows_by_table = awkward.tables(seed=1)
    (base_dir / "ranges.txt").write_text(
        "".join(f"{line}\n" for _, line in rows_by_table["range_lines"]),
        encoding="utf-8",
    )
    (base_dir / "text").mkdir()
    for file_name, lines in groupby(rows_by_table["text_lines"], lambda row: row[1]):
        (base_dir / "text" / file_name).write_text(
            "".join(f"{row[2]}\n" for row in lines), encoding="utf-8"
        )
    return SimpleNamespace(
        tables=awkward_tables,
        ranges=base_dir / "ranges.txt",
        text=base_dir / "text",
        views=write_log_folders(
            base_dir / "views", "page_views", rows_by_table["page_views"]
        ),
        ads=write_log_folders(
            base_dir / "ads", "ad_requests", rows_by_table["ad_requests"]
        ),
    )


@pytest.fixture
def run(spark, capsys):
    """Run a CLI command, assert its exit status, and return stdout (stderr on failure)."""

    def run_command(*arguments, status=0):
        assert main([str(argument) for argument in arguments], spark) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_command


@pytest.fixture
def holds(spark, site):
    """Assert that a Parquet table or DataFrame matches the result of a SQL statement."""

    def assert_matches_sql(table, statement):
        columns, expected = run_sql(site.tables, statement)
        actual_df = (
            table if hasattr(table, "select") else spark.read.parquet(str(table))
        )
        assert collect_multiset(actual_df.select(*columns)) == to_multiset(expected)

    return assert_matches_sql


def format_expected_metrics(site, statement):
    columns, [row] = run_sql(site.tables, statement)
    return "".join(f"{name}: {value}\n" for name, value in zip(columns, row))


@pytest.mark.parametrize(
    "arguments",
    [[], ["coverage", "ranges", "log", "2018"], ["word-count"], ["query", "x", "y"]],
)
def test_missing_or_unknown_argument_is_usage_error(arguments, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)
    assert "usage:" in capsys.readouterr().err


def test_coverage_prints_exports_and_previews(run, site, tmp_path):
    command = ("coverage", site.ranges, site.views, "2018", "07", "--output", tmp_path)
    assert format_expected_metrics(site, coverage.IP_COVERAGE_REPORT_SQL) in run(
        *command
    )
    assert not snapshot_files(tmp_path)

    stdout = run(
        *command, "--write", "--preview", 3, "--quarantine", tmp_path / "lines"
    )
    assert "only showing top 3 rows" in stdout
    assert (tmp_path / "lines" / "part=quarantine").is_dir()
    expected = [
        str(ip) for (ip,) in fetch_sql_rows(site.tables, coverage.UNKNOWN_IP_EXPORT_SQL)
    ]
    assert sorted(text_of(tmp_path / "unknownIP")) == sorted(expected)

    files_before = snapshot_files(tmp_path)
    assert "already exists" in run(*command, "--write", status=1)
    assert snapshot_files(tmp_path) == files_before


def test_preview_truncates_cells_to_100_characters(run, site, tmp_path):
    views_path = write_log_folders(
        tmp_path,
        "page_views",
        [(1, 1, None, 1, "s" * 100, "p" * 101, "", "2018_07_01")],
    )
    stdout = run("coverage", site.ranges, views_path, "2018", "07", "--preview", 1)
    assert f"|{'s' * 100}|{'p' * 97}...|" in stdout


def test_invalid_input_reports_error(run, site):
    assert "is called 2019_01" in run(
        "coverage", site.ranges, site.views, "2019", "01", status=1
    )
    assert "is malformed" in run(
        "coverage", site.ranges, site.views, "2018", "07", "--strict", status=1
    )
    assert "does not exist" in run("word-count", site.text / "missing.txt", status=1)


def test_directory_rerun_with_different_rule_overwrites_output(
    spark, run, site, holds, tmp_path
):
    command = (
        "directory",
        site.ads,
        "2018",
        "07",
        tmp_path,
        "--run-date",
        "2018-08-05",
    )
    output_path = str(tmp_path / "directory_5_AUGUST_2018")
    [summary] = fetch_sql_rows(site.tables, directory.DIRECTORY_RUN_SUMMARY_SQL)

    assert "malformed address" in run(*command, "--strict", status=1)
    assert f"region_keys: {summary[5]}\n" in run(*command)
    holds(read_directory_csv(spark, output_path), directory.IP_DIRECTORY_EXPORT_SQL)
    assert "preview_position" in run(*command, "--rule", "literal", "--preview")
    holds(
        read_directory_csv(spark, output_path),
        directory.IP_DIRECTORY_EXPORT_LITERAL_SQL,
    )


def test_directory_from_binary_file_defaults_to_today_and_loads_into_archive(
    spark, run, sample_tables, tmp_path
):
    today = date.today()
    run(
        "directory-from-file",
        f"{sample_tables}/ad_dump.parquet",
        tmp_path / "published",
    )
    assert (
        tmp_path / "published" / f"directory{format_run_date_suffix(today)}"
    ).is_dir()
    for _ in range(2):
        run("directory-load", tmp_path / "published", tmp_path / "store")
    archive_df = spark.read.parquet(str(tmp_path / "store" / "archive")).select(
        *ARCHIVE_COLUMNS
    )
    entries = directory.ip_directory_from_binary_file(spark, sample_tables).collect()
    assert collect_multiset(archive_df) == to_multiset(
        (*entry, today) for entry in entries
    )


def test_strict_run_on_binary_file_reports_malformed_ip_and_publishes_nothing(
    run, tmp_path
):
    non_blocking_rows = [
        (b"1.1.1.1", b"", b"Alva,XA"),
        (b"::1", b"", b"nowhere"),
        (b"10.0.0.1", b"", b"Alva,XA"),
    ]
    run(
        "directory-from-file",
        write_parquet_file(tmp_path / "a.parquet", "ad_dump", non_blocking_rows),
        tmp_path / "out",
        "--strict",
    )
    files_before = snapshot_files(tmp_path / "out")
    malformed_path = write_parquet_file(
        tmp_path / "b.parquet",
        "ad_dump",
        [*non_blocking_rows, (b"1.2.3", b"", b"Alva,XA")],
    )
    assert "'1.2.3'" in run(
        "directory-from-file", malformed_path, tmp_path / "out", "--strict", status=1
    )
    assert snapshot_files(tmp_path / "out") == files_before


@pytest.mark.parametrize(
    "option", [["--record-columns", "ts"], ["--all-record-columns"]]
)
def test_directory_with_extra_record_columns_matches_impact_query(
    spark, run, site, holds, tmp_path, option
):
    run(
        "directory",
        site.ads,
        "2018",
        "07",
        tmp_path,
        "--run-date",
        "2018-08-05",
        *option,
    )
    impact_sql = directory.DIRECTORY_RECORD_COLUMNS_IMPACT_SQL
    published_df = read_directory_csv(spark, str(tmp_path / "directory_5_AUGUST_2018"))
    holds(
        published_df,
        f"SELECT ip, city_name, region_name FROM ({impact_sql}) WHERE survives",
    )


def test_directory_sql_queries_kept_records_view(run, site, holds, tmp_path):
    command = ("directory-sql", site.ads, "2018", "07")
    record_count = sum(
        count
        for _, count in fetch_sql_rows(site.tables, directory.KEPT_RECORDS_SQL_SQL)
    )
    assert (
        run(*command, "SELECT count(location) AS n FROM kept_records")
        == f"n\n{record_count}\n"
    )
    run(
        *command,
        "SELECT ip, count(*) AS ip_records FROM kept_records GROUP BY ip",
        "--output",
        tmp_path / "answer",
    )
    holds(tmp_path / "answer", directory.KEPT_RECORDS_SQL_SQL)


def test_backfills_report_stored_months_and_skipped_folders(run, site, tmp_path):
    for command in (
        ("coverage-backfill", site.ranges, site.views),
        ("directory-backfill", site.ads),
    ):
        store_path = tmp_path / command[0]
        assert (
            "stored months: 2018_06, 2018_07, 2018_08\nskipped folders: 007, "
            in run(*command, store_path)
        )
        assert "stored months: 2018_08\n" in run(
            *command, store_path, "--redo", "2018_08"
        )


def test_incremental_table_commands(spark, run, site, holds, tmp_path):
    archive_path = f"{site.tables}/past_entries.parquet"
    run(
        "directory-merge",
        site.ads,
        "2018",
        "07",
        tmp_path / "standing",
        "--run-date",
        "2018-08-05",
        "--archive",
        archive_path,
    )
    directory_df = IncrementalDirectory(spark, str(tmp_path / "standing")).read()
    holds(
        directory_df,
        f"SELECT * EXCLUDE (outcome) FROM ({archive.DIRECTORY_UPSERT_SQL})",
    )
    assert "merged runs: 2018-03-01, " in run(
        "directory-history", archive_path, tmp_path / "history"
    )
    holds(
        PlaceHistory(spark, str(tmp_path / "history")).read(),
        archive.DIRECTORY_HISTORY_SQL,
    )
    run("ip-counts", site.views, tmp_path / "counts")
    assert run("ip-counts", site.views, tmp_path / "counts") == "merged folders: none\n"
    holds(
        IpCounts(spark, str(tmp_path / "counts")).read(), logs.IP_COUNTS_INCREMENTAL_SQL
    )


def test_text_commands(run, site, holds, tmp_path):
    distinct_count = len(fetch_sql_rows(site.tables, words.WORD_COUNT_SQL))
    assert f"distinct_words: {distinct_count}\n" in run(
        "word-count", site.text, "--output", tmp_path / "counts"
    )
    holds(tmp_path / "counts", words.WORD_COUNT_SQL)
    assert run("line-matches", site.text) == format_expected_metrics(
        site, words.LINE_MATCH_COUNTS_SQL
    )
    assert "lines_with_.*: 0\n" in run("line-matches", site.text, "--search", ".*")


def test_merged_range_file_preserves_coverage(run, site, tmp_path):
    run("ranges-merge", site.ranges, tmp_path / "merged")
    stdout = run("coverage", tmp_path / "merged", site.views, "2018", "07", "--strict")
    assert format_expected_metrics(site, coverage.IP_COVERAGE_REPORT_SQL) in stdout


def test_range_validation_and_flattening(spark, run, site, holds, tmp_path):
    run("ranges-check", site.ranges, tmp_path / "checked")
    valid_ranges_sql = f"SELECT ip_from, ip_to FROM ({ranges.RANGE_FILE_VALIDATE_SQL}) WHERE status = 'ok'"
    holds(tmp_path / "checked" / "part=accepted", valid_ranges_sql)
    quarantine_df = spark.read.parquet(str(tmp_path / "checked" / "part=quarantine"))
    malformed_rows = quarantine_df.where("status = 'malformed'").collect()
    assert sorted(row.line for row in malformed_rows) == sorted(awkward.BAD_RANGE_LINES)
    run("ranges-flatten", site.ranges, tmp_path / "flat")
    holds(tmp_path / "flat", ranges.RANGE_FLATTEN_SQL)


def test_directory_ranges_geolocate_their_ips(spark, run, site, holds, tmp_path):
    run("directory-ranges", site.ads, tmp_path / "ranges")
    ranges_df = parse_valid_ranges(
        read_range_file(spark, str(tmp_path / "ranges"), strict=True)
    )
    located_df = build_place_lookup(ranges_df).attach(
        ranges_df.select("ip_from", "ip_to"), "ip_from"
    )
    single_line_columns = ", ".join(
        rf"regexp_replace({name}, '[\r\n]', ' ', 'g') AS {name}"
        for name in PLACE_COLUMNS
    )
    holds(
        located_df,
        f"SELECT ip_from, ip_to, {single_line_columns} FROM ({range_proposals.DIRECTORY_TO_RANGES_SQL})",
    )


def test_locate_rerun_overwrites_only_selected_folder(
    spark, run, site, holds, tmp_path
):
    store_path = tmp_path / "located"
    run("locate", site.ranges, site.views, store_path)
    located_log = FolderLog(spark, str(store_path), PAGE_VIEW_COLUMNS)
    holds(
        located_log.read(),
        f"SELECT * EXCLUDE (line_id) FROM ({locate.PAGE_VIEW_LOCATE_SQL})",
    )
    files_before = snapshot_files(store_path / "2018_07_02")
    row_count = located_log.read().count()

    (tmp_path / "one.txt").write_text(f"{awkward.MIN},{awkward.MAX},Corm,XA\n")
    run(
        "locate",
        tmp_path / "one.txt",
        site.views,
        store_path,
        "--folders",
        "2018_07_01",
    )

    reprocessed_df = spark.read.parquet(str(store_path / "2018_07_01"))
    assert {"ts", "visitor_id", "site", "url_path", "ua"} < set(reprocessed_df.columns)
    assert reprocessed_df.where("ip IS NOT NULL").select(
        "city_name"
    ).distinct().collect() == [("Corm",)]
    assert snapshot_files(store_path / "2018_07_02") == files_before
    assert located_log.read().count() == row_count
    assert format_expected_metrics(site, coverage.IP_COVERAGE_REPORT_SQL) in run(
        "coverage", site.ranges, store_path, "2018", "07"
    )


def test_log_inventory_and_ad_log_validation(run, site, holds, tmp_path):
    stdout = run("inventory", site.views, site.ads, "2018", "07")
    inventory = fetch_sql_rows(site.tables, logs.LOG_FOLDER_INVENTORY_SQL)
    assert stdout.count("|true") + stdout.count("|false") == len(inventory)
    assert stdout.count("|true") == sum(row[4] for row in inventory)

    assert "malformed address" in run(
        "ad-log-check", site.ads, tmp_path / "checked", "--strict", status=1
    )
    run("ad-log-check", site.ads, tmp_path / "checked")
    holds(
        tmp_path / "checked" / "part=accepted",
        f"FROM ({ad_log.AD_LOG_VALIDATE_SQL}) WHERE verdict = 'valid'",
    )
    holds(
        tmp_path / "checked" / "part=quarantine",
        f"FROM ({ad_log.AD_LOG_VALIDATE_SQL}) WHERE verdict != 'valid'",
    )


def test_streams_process_backlog_and_export(run, site, holds, tmp_path):
    run(
        "stream-words",
        site.text,
        tmp_path / "words",
        "--files-per-batch",
        3,
        "--export",
        tmp_path / "counts",
    )
    holds(tmp_path / "counts", words.WORD_COUNT_SQL)
    run(
        "stream-match",
        f"{site.views}/*",
        f"{site.ads}/*",
        tmp_path / "match",
        "--export",
        tmp_path / "matches",
    )
    holds(tmp_path / "matches", streams.STREAM_VIEW_AD_MATCH_SQL)


def test_commands_use_persisted_sketches_and_models(spark, run, site, tmp_path):
    run("sketch-days", site.ranges, site.views, tmp_path / "days")
    assert " all|" in run("estimate-ips", tmp_path / "days")
    run(
        "sketch-published",
        f"{site.tables}/past_entries.parquet",
        tmp_path / "published",
    )
    run("screen-ips", site.ads, tmp_path / "published", tmp_path / "screened")
    assert "held-out accuracy: 0." in run(
        "train-regions", site.ads, tmp_path / "regions"
    )
    run("predict-regions", site.views, tmp_path / "regions", tmp_path / "predicted")
    assert "ROC curve: 0." in run(
        "train-shared", site.views, site.ads, tmp_path / "shared"
    )
    run("score-shared", site.views, tmp_path / "shared", tmp_path / "scored")
    for output in ("screened", "predicted", "scored"):
        output_df = spark.read.parquet(str(tmp_path / output))
        assert (
            output_df.count()
            == output_df.dropna().select("ip").distinct().count()
            > 100
        )


def test_named_query_prints_and_writes_result(run, site, holds, tmp_path):
    assert "total_words" in run(
        "query", "word_totals", site.tables, "--output", tmp_path / "totals"
    )
    holds(tmp_path / "totals", words.WORD_TOTALS_SQL)


@pytest.mark.parametrize(
    ("name", "statement"),
    [
        ("coverage_daily_trend", coverage.COVERAGE_DAILY_TREND_SQL),
        ("coverage_with_directory", locate.COVERAGE_WITH_DIRECTORY_SQL),
        ("log_delivery_audit", logs.LOG_DELIVERY_AUDIT_SQL),
        ("page_view_directory_asof", locate.PAGE_VIEW_DIRECTORY_ASOF_SQL),
        ("stream_ip_directory", streams.STREAM_IP_DIRECTORY_SQL),
        ("top_words_per_file", words.TOP_WORDS_PER_FILE_SQL),
    ],
    ids=lambda value: value if value.isidentifier() else "sql",
)
def test_named_queries_run_on_raw_input_files(
    run, site, holds, tmp_path, name, statement
):
    inputs = {
        "--page-views": site.views,
        "--ad-requests": site.ads,
        "--range-lines": site.ranges,
        "--past-entries": f"{site.tables}/past_entries.parquet",
        "--text-lines": site.text,
    }
    run(
        "query",
        name,
        *(f"{option}={path}" for option, path in inputs.items()),
        "--output",
        tmp_path / "result",
    )
    holds(tmp_path / "result", statement)


def test_named_query_accepts_month_override_and_persists_tables(
    run, site, holds, tmp_path
):
    run(
        "query",
        "directory_upsert",
        site.tables,
        "--month",
        "08",
        "--store",
        tmp_path / "store",
    )
    run("stored", tmp_path / "store", "entries", "--output", tmp_path / "copy")
    holds(tmp_path / "copy", archive.DIRECTORY_UPSERT_SQL.replace("2018_07", "2018_08"))
    assert "has no table report" in run(
        "stored", tmp_path / "store", "report", status=1
    )


def test_named_query_reports_missing_inputs_and_unsupported_options(run, site):
    assert "give either" in run("query", "word_count", status=1)
    assert "range_lines is needed" in run(
        "query", "ip_view_counts", "--page-views", site.views, status=1
    )
    assert "word_count has no month" in run(
        "query", "word_count", site.tables, "--month", "08", status=1
    )
