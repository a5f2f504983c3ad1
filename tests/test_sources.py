"""Tests for reading date-partitioned folders, text files and range files."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from loglocus.errors import InputError
from loglocus.sources.logs import (
    AD_REQUEST_COLUMNS,
    PAGE_VIEW_COLUMNS,
    FolderLog,
    group_folders_by_month,
    month_after,
)
from loglocus.sources.range_file import read_range_file
from loglocus.sources.text import path_element, read_lines, read_numbered_lines
from tests.support import to_multiset, collect_multiset, settings


def make_folder(base_dir, name, **columns):
    (base_dir / name).mkdir()
    pq.write_table(pa.table(columns), base_dir / name / "part.parquet")


def test_month_reads_only_matching_folders(spark, tmp_path):
    matching_folders = ["2018_07", "2018_07_01", "2018_07_14_retry"]
    for index, name in enumerate(matching_folders):
        make_folder(tmp_path, name, ip=[index])
    for name in ("2018_7_09", "2018_075_1", "2017_07_03", "2018_08_01", "staging"):
        (tmp_path / name).mkdir()
        (tmp_path / name / "part.parquet").write_text(
            "not Parquet: opening this would fail"
        )
    df = FolderLog(spark, str(tmp_path), PAGE_VIEW_COLUMNS).month("2018", "07")
    assert collect_multiset(df) == to_multiset(enumerate(matching_folders))


def test_missing_month_or_log_path_raises_input_error(spark, tmp_path):
    make_folder(tmp_path, "2018_07_01", ip=[1])
    with pytest.raises(InputError, match="no folder .* is called 2018_7 "):
        FolderLog(spark, str(tmp_path), PAGE_VIEW_COLUMNS).month("2018", "7")
    with pytest.raises(InputError, match="elsewhere does not exist"):
        FolderLog(spark, str(tmp_path / "elsewhere"), PAGE_VIEW_COLUMNS).month(
            "2018", "07"
        )


def test_int32_ips_are_widened_to_bigint(spark, tmp_path):
    make_folder(tmp_path, "2018_07_01", ip=pa.array([-5], pa.int32()))
    make_folder(tmp_path, "2018_07_02", ip=[2**40])
    df = (
        FolderLog(spark, str(tmp_path), PAGE_VIEW_COLUMNS)
        .month("2018", "07")
        .select("ip")
    )
    assert df.dtypes == [("ip", "bigint")]
    assert collect_multiset(df) == to_multiset([(-5,), (2**40,)])


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        ({"ip": ["a"], "ua": ["b"]}, "no column location"),
        ({"ip": [1], "ua": ["b"], "location": ["c"]}, "ip must be string"),
    ],
)
def test_ad_request_log_requires_string_columns(spark, tmp_path, columns, complaint):
    make_folder(tmp_path, "2018_07_01", **columns)
    with pytest.raises(InputError, match=complaint):
        FolderLog(spark, str(tmp_path), AD_REQUEST_COLUMNS).month("2018", "07")


@pytest.mark.parametrize("missing", AD_REQUEST_COLUMNS)
@pytest.mark.parametrize(
    "place", ["2018_07_02/part.parquet", "2018_07_01/second.parquet"]
)
def test_missing_column_in_later_folder_or_file_reports_path(
    spark, tmp_path, missing, place
):
    make_folder(tmp_path, "2018_07_01", ip=["a"], ua=["b"], location=["c"])
    (tmp_path / "2018_07_02").mkdir()
    pq.write_table(
        pa.table({name: ["x"] for name in AD_REQUEST_COLUMNS if name != missing}),
        tmp_path / place,
    )
    with pytest.raises(
        InputError,
        match=f"{place.removesuffix('/part.parquet')} has no column {missing}",
    ):
        FolderLog(spark, str(tmp_path), AD_REQUEST_COLUMNS).month("2018", "07")


def test_merges_schemas_across_folders_and_rejects_type_conflicts(spark, tmp_path):
    make_folder(tmp_path, "2018_07_01", ip=[1], port=pa.array([80], pa.int16()))
    make_folder(
        tmp_path,
        "2018_07_02",
        ip=pa.array([None], pa.int64()),
        port=[2**40],
        referrer=["b.example"],
    )
    log = FolderLog(spark, str(tmp_path), PAGE_VIEW_COLUMNS)
    assert collect_multiset(log.read()) == to_multiset(
        [(1, 80, None, "2018_07_01"), (None, 2**40, "b.example", "2018_07_02")]
    )
    make_folder(tmp_path, "2018_07_03", ip=[3], port=["http"])
    with pytest.raises(InputError, match="port is string in .*2018_07_03"):
        log.read()


def test_corrupt_file_in_dated_folder_reports_path(spark, tmp_path):
    make_folder(tmp_path, "2018_07_01", ip=list(range(1000)))
    # Simulate a corrupt file with a truncated copy.
    (tmp_path / "2018_07_01" / "cut.parquet").write_bytes(
        (tmp_path / "2018_07_01" / "part.parquet").read_bytes()[:-50]
    )
    with pytest.raises(InputError, match="2018_07_01/cut.parquet is damaged"):
        FolderLog(spark, str(tmp_path), PAGE_VIEW_COLUMNS).folder_sizes()


def test_folder_names_with_special_characters_are_listed_and_read(spark, tmp_path):
    names = [
        "a b",
        "a+b",
        "100%",
        "%41",
        "[x]",
        "{a,b}",
        "st*r",
        "day=1",
        "09:30",
        "_held",
        ".hidden",
        "back\\slash",
    ]
    for name in names:
        make_folder(tmp_path, name, ip=[1, 2])
    (tmp_path / "empty").mkdir()
    (tmp_path / "loose file").write_text("")
    sizes_df = FolderLog(spark, str(tmp_path), PAGE_VIEW_COLUMNS).folder_sizes()
    assert dict(sizes_df.collect()) == {**dict.fromkeys(names, 2), "empty": 0}


def test_folder_sizes_include_undated_folders_regardless_of_content(spark, tmp_path):
    make_folder(tmp_path, "2018_07_01", ip=[1, 2])
    make_folder(tmp_path, "0_other_table", word=["a", "b", "c"])
    (tmp_path / "notes").mkdir()
    (tmp_path / "notes" / "todo.txt").write_text("this file is not Parquet")
    sizes_df = FolderLog(spark, str(tmp_path), PAGE_VIEW_COLUMNS).folder_sizes()
    assert dict(sizes_df.collect()) == {"2018_07_01": 2, "0_other_table": 3, "notes": 0}


def test_group_folders_by_month_skips_undated_folders():
    undated = [
        "2018_7_09",
        "2018_075_1",
        "2018_13",
        "2018_00_01",
        "2018_07\n",
        "staging",
    ]
    months, skipped = group_folders_by_month(
        ["2018_07", "2018_07_14_retry", "2017_12_", *undated]
    )
    assert months == {
        "2018_07": ["2018_07", "2018_07_14_retry"],
        "2017_12": ["2017_12_"],
    }
    assert skipped == undated


def test_month_after_handles_year_rollover():
    assert (month_after("2018", "07"), month_after("2018", "12")) == (
        ("2018", "08"),
        ("2019", "01"),
    )


def test_read_lines_preserves_whitespace_and_file_name(spark, tmp_path):
    (tmp_path / "my notes.txt").write_bytes(b" a \r\n\nb")
    assert collect_multiset(read_lines(spark, str(tmp_path))) == to_multiset(
        ("my notes.txt", line) for line in (" a ", "", "b")
    )


def test_lines_are_numbered_across_splits_and_files(spark, tmp_path):
    (tmp_path / "a").write_text("".join(f"{number}\n" for number in range(1, 301)))
    (tmp_path / "b").write_text("".join(f"{number}\n" for number in range(301, 1001)))
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        numbered_globally = read_numbered_lines(
            spark, str(tmp_path), lit("whole")
        ).collect()
        numbered_per_file = read_numbered_lines(
            spark, str(tmp_path), path_element(-1)
        ).collect()
    assert sorted((row.line_id, int(row.line)) for row in numbered_globally) == [
        (n, n) for n in range(1, 1001)
    ]
    assert {
        (row.file_name, int(row.line) - row.line_id) for row in numbered_per_file
    } == {("a", 0), ("b", 300)}


def test_read_range_file_reports_first_malformed_line_in_strict_mode(spark, tmp_path):
    path = tmp_path / "ranges.txt"
    path.write_text("+1,005,a,b\n9,2\n3, 4\n\n")
    assert sorted(
        read_range_file(spark, str(path)).drop("line", "label").collect()
    ) == [
        (1, "ok", 1, 5),
        (2, "inverted", 9, 2),
        (3, "malformed", None, None),
        (4, "malformed", None, None),
    ]
    with pytest.raises(InputError, match="line 3 is malformed: '3, 4'"):
        read_range_file(spark, str(path), strict=True)
