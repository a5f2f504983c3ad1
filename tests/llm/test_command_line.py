"""Tests for the CLI that runs a single query."""

from loglocus.llm import queries
from loglocus.llm.__main__ import main
from tests.support import collect_multiset


def test_writes_full_result_and_does_not_overwrite(
    spark, small_tables, tmp_path, capsys
):
    output = str(tmp_path / "shards")
    assert main(["balanced_shards", small_tables, output], spark) == 0
    assert main(["balanced_shards", small_tables, output], spark) == 1
    assert "already exists" in capsys.readouterr().err
    assert collect_multiset(spark.read.parquet(output)) == collect_multiset(
        queries.balanced_shards(spark, small_tables)
    )


def test_reports_missing_table_name(spark, tmp_path, capsys):
    assert main(["page_main_text", str(tmp_path), str(tmp_path / "texts")], spark) == 1
    assert "pages.parquet" in capsys.readouterr().err
