"""Test file exports and fault-tolerant table writes."""

import csv
from datetime import date
from io import StringIO
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from loglocus.errors import InputError
from loglocus.sinks.changes import ChangeTable
from loglocus.sinks.exports import write_directory_csv
from loglocus.sinks.replace import SUPERSEDED
from loglocus.sinks.versioned import VersionedFolder
from loglocus.sources.files import Files
from loglocus.sources.published import read_directory_csv
from tests.support import to_multiset, create_df, collect_multiset

ENTRIES_SCHEMA = "ip string, city_name string, region_name string"
RUN_DATE = date(2018, 8, 5)


def read_csv_bytes(output_dir):
    return b"".join(part.read_bytes() for part in Path(output_dir).glob("*.csv"))


def test_directory_csv_matches_expected_bytes(spark, tmp_path):
    entries = create_df(
        spark,
        ENTRIES_SCHEMA,
        [("1.1.1.1", ' Alva "Old" ', ""), ("2.2.2.2", " - ", "a\\b")],
    ).coalesce(1)
    output_dir = write_directory_csv(entries, str(tmp_path), RUN_DATE)
    assert Path(output_dir).name == "directory_5_AUGUST_2018"
    assert (
        read_csv_bytes(output_dir)
        == b'ip,city_name,region_name\r\n1.1.1.1," Alva ""Old"" ",\r\n2.2.2.2, - ,a\\b\r\n'
    )


def test_rerun_overwrites_only_its_run_date(spark, tmp_path):
    entries = create_df(spark, ENTRIES_SCHEMA, [("1.1.1.1", "Alva", "North")])
    previous_day_dir = write_directory_csv(entries, str(tmp_path), date(2018, 8, 4))
    write_directory_csv(entries, str(tmp_path), RUN_DATE)
    assert (
        read_csv_bytes(write_directory_csv(entries.limit(0), str(tmp_path), RUN_DATE))
        == b"ip,city_name,region_name\r\n"
    )
    assert b"Alva" in read_csv_bytes(previous_day_dir)


def test_export_is_preserved_on_failure_and_backed_up_on_overwrite(spark, tmp_path):
    entries = create_df(spark, ENTRIES_SCHEMA, [("1.1.1.1", "Alva", "North")])
    output_dir = write_directory_csv(entries, str(tmp_path), RUN_DATE)
    with pytest.raises(Exception, match="power cut"):
        write_directory_csv(
            entries.repartition(2).where("raise_error('power cut') IS NULL"),
            str(tmp_path),
            RUN_DATE,
        )
    assert b"Alva" in read_csv_bytes(output_dir)

    write_directory_csv(entries.limit(0), str(tmp_path), RUN_DATE)
    [backup_dir] = tmp_path.glob(f"{SUPERSEDED}/*/directory_5_AUGUST_2018")
    assert b"Alva" in read_csv_bytes(backup_dir)


def test_export_rolls_back_if_move_from_staging_fails(spark, tmp_path, monkeypatch):
    entries = create_df(spark, ENTRIES_SCHEMA, [("1.1.1.1", "Alva", "North")])
    output_dir = write_directory_csv(entries, str(tmp_path), RUN_DATE)
    original_move = Files.move

    def fail_on_staging_move(fs, source, target):
        if "_staging" in source:
            raise OSError("quota exceeded")
        original_move(fs, source, target)

    monkeypatch.setattr(Files, "move", fail_on_staging_move)
    with pytest.raises(OSError, match="quota exceeded"):
        write_directory_csv(entries.limit(0), str(tmp_path), RUN_DATE)
    assert b"Alva" in read_csv_bytes(output_dir)


def test_csv_round_trips_special_characters_and_long_names(spark, tmp_path):
    names = [
        "".join(chars)
        for chars in product(
            ["", "a", " ", '"', "\\", "\n", "\r", "\t", "#", "\x00"], repeat=3
        )
    ]
    entries = [("1.1.1.1", name, name) for name in [*names, "x" * 2_000_000]]
    output_dir = write_directory_csv(
        create_df(spark, ENTRIES_SCHEMA, entries), str(tmp_path), RUN_DATE
    )
    assert collect_multiset(read_directory_csv(spark, output_dir)) == to_multiset(
        entries
    )


def test_export_is_compatible_with_standard_csv_reader(spark, tmp_path):
    names = [
        "".join(chars)
        for chars in product(["", "á", " ", '"', "\\", "\n", "\r", "\t", ","], repeat=3)
    ]
    entries = [["1.1.1.1", name, name] for name in names]
    output_dir = write_directory_csv(
        create_df(spark, ENTRIES_SCHEMA, entries).repartition(3),
        str(tmp_path),
        RUN_DATE,
    )
    parts = [
        list(csv.reader(StringIO(part.read_bytes().decode(), newline="")))
        for part in Path(output_dir).glob("*.csv")
    ]
    assert [part[0] for part in parts] == [["ip", "city_name", "region_name"]] * 3
    assert sorted(row for part in parts for row in part[1:]) == sorted(entries)


def test_failed_commit_preserves_previous_version(spark, tmp_path):
    store = VersionedFolder(spark, str(tmp_path / "v1 [store]"))
    with pytest.raises(InputError, match="nothing is stored"):
        store.read("first")
    store.commit({"first": spark.range(1), "second": spark.range(1)}, {"run": 1})
    with pytest.raises(Exception, match="power cut"):
        store.commit(
            {
                "first": spark.range(2),
                "second": spark.range(2).where("raise_error('power cut') IS NULL"),
            }
        )
    assert (store.read("first").count(), store.notes()) == (1, {"run": 1})
    store.commit({"first": spark.range(3), "second": spark.range(3)}, {"run": 3})
    assert (store.read("first").count(), store.notes()) == (3, {"run": 3})


def test_merge_on_read_table_deduplicates_batches_and_compacts_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ChangeTable, "MERGE_FACTOR", 2)
    table = ChangeTable(
        spark,
        str(tmp_path),
        "total bigint",
        lambda df: df.agg(F.sum("total").alias("total")),
    )
    assert table.read().isEmpty()
    for batch_id in range(9):
        for _ in range(2):
            table.add(batch_id, create_df(spark, "total bigint", [(2**batch_id,)]))
        assert table.read().collect() == [(2 ** (batch_id + 1) - 1,)]
        assert len(table.read().inputFiles()) == (batch_id + 1).bit_count()


def test_merge_on_read_table_rejects_stream_with_lost_checkpoint(spark, tmp_path):
    table = ChangeTable(spark, str(tmp_path), "id bigint", lambda df: df.distinct())
    for batch_id in range(2):
        table.add(batch_id, spark.range(3))
    with pytest.raises(InputError, match="holds 2 batches"):
        table.add(0, spark.range(3))


def test_finds_latest_version_with_multi_digit_number(spark, tmp_path):
    store = VersionedFolder(spark, str(tmp_path))
    for run in range(1, 13):
        store.commit({}, {"run": run})
    assert (store.newest_number(), store.notes()) == (12, {"run": 12})


def create_running_total_table(spark, path):
    return ChangeTable(
        spark,
        str(path),
        "total bigint",
        lambda df: df.agg(F.sum("total").alias("total")),
    )


def test_running_stream_avoids_listing_version_history(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ChangeTable, "MERGE_FACTOR", 2)
    batch_df = create_df(spark, "total bigint", [(1,)])
    table = create_running_total_table(spark, tmp_path)
    create_running_total_table(spark, tmp_path).add(0, batch_df)
    table.add(1, batch_df)
    with monkeypatch.context() as patch:
        patch.delattr(Files, "last_matching")
        for batch_id in range(2, 7):
            assert not table.is_replay(batch_id)
            table.add(batch_id, batch_df)
    assert table.is_replay(6)
    assert collect_multiset(
        create_running_total_table(spark, tmp_path).read()
    ) == to_multiset([(7,)])


def test_retry_after_unacknowledged_commit_is_idempotent(spark, tmp_path, monkeypatch):
    batch_df = create_df(spark, "total bigint", [(1,)])
    table = create_running_total_table(spark, tmp_path)
    original_commit = VersionedFolder.commit

    def commit_then_time_out(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise OSError("timed out")

    table.add(0, batch_df)
    monkeypatch.setattr(VersionedFolder, "commit", commit_then_time_out)
    with pytest.raises(OSError, match="timed out"):
        table.add(1, batch_df)
    table.add(1, batch_df)
    assert collect_multiset(table.read()) == to_multiset([(2,)])


def test_read_error_reports_missing_version(spark, tmp_path):
    VersionedFolder(spark, str(tmp_path)).commit(
        {"rows": create_df(spark, "total bigint", [(1,)])}, number=2
    )
    with pytest.raises(InputError, match="lacks version 1"):
        create_running_total_table(spark, tmp_path).read()


def test_move_all_moves_every_file_without_overwriting(spark, tmp_path):
    for index in range(40):
        (tmp_path / f"{index}.old").write_text(str(index))
    Files(spark).move_all(
        {str(path): str(path.with_suffix(".new")) for path in tmp_path.iterdir()}
    )
    with pytest.raises(OSError, match="could not move"):
        Files(spark).move_all({f"{tmp_path}/0.new": f"{tmp_path}/1.new"})
    assert {path.name: path.read_text() for path in tmp_path.iterdir()} == {
        f"{n}.new": str(n) for n in range(40)
    }
