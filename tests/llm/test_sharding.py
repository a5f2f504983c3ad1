"""Test that shards are contiguous, balanced and numbered without gaps."""

import zlib
from collections import Counter
from itertools import accumulate
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from loglocus.llm import queries
from loglocus.llm.sharding import assign_shards, write_shards
from tests.llm.support import EDGE_CASE_DOCS, documents, with_conflicting_columns
from tests.support import to_multiset, create_df, collect_multiset

DOC_SIZES_SCHEMA = "doc_id bigint, bytes bigint"


def compute_expected_shards(sizes, num_shards):
    """Yield the expected (shard, slot) for each row, given the row sizes in order."""
    row_counts = Counter()
    for size, end_offset in zip(sizes, accumulate(sizes), strict=True):
        shard = min(
            (2 * end_offset - size) * num_shards // (2 * sum(sizes)), num_shards - 1
        )
        yield shard, row_counts[shard]
        row_counts[shard] += 1


@pytest.mark.parametrize("shards", [1, 16, 900])
def test_shard_assignments_match_cumulative_sum_reference(spark, either_scale, shards):
    rng = Random(shards)
    skewed_rows = [
        (rng.randrange(999), int(rng.paretovariate(1) * 2**40)) for _ in range(400)
    ]
    rows = sorted(skewed_rows + [(500, 2**40)] * 200)
    actual_df = assign_shards(
        create_df(spark, DOC_SIZES_SCHEMA, rows).repartition(4),
        shards,
        ["doc_id", "bytes"],
        "bytes",
    )
    assignments = compute_expected_shards([size for _, size in rows], shards)
    assert collect_multiset(actual_df) == to_multiset(
        (*row, *assignment) for row, assignment in zip(rows, assignments, strict=True)
    )


def test_handles_zero_weight_rows_and_conflicting_columns(spark):
    df = with_conflicting_columns(
        create_df(spark, DOC_SIZES_SCHEMA, [(None, None), (1, -5), (2, 0)])
    )
    actual_df = assign_shards(df, 4, ["doc_id"], "bytes").select(
        "doc_id", "row", "`a.b`", "shard", "slot"
    )
    assert collect_multiset(actual_df) == to_multiset(
        (doc_id, "own row", "own a.b", 0, slot)
        for slot, doc_id in enumerate([None, 1, 2])
    )
    assert assign_shards(df.limit(0), 4, ["doc_id"], "bytes").isEmpty()


def test_write_shards_preserves_row_order(spark, large_scale, tmp_path):
    df = spark.range(300).withColumn("bytes", lit(2)).repartition(4)
    write_shards(assign_shards(df, 3, ["id"], "bytes"), str(tmp_path / "shards"))
    part_files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    assert [
        row_id
        for path in part_files
        for row_id in pq.read_table(path)["id"].to_pylist()
    ] == list(range(100, 200))


def test_query_shards_edge_case_rows_without_python_udfs(spark, tmp_path, capsys):
    documents(spark, EDGE_CASE_DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    actual_df = queries.balanced_shards(spark, str(tmp_path))
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_DOCS]
    encoded_rows.sort(
        key=lambda row: (row[0] is not None, row[0] or 0, zlib.crc32(row[1]))
    )
    assignments = compute_expected_shards(
        [len(text) + 1 for _, text in encoded_rows], 16
    )
    assert collect_multiset(actual_df) == to_multiset(
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", *assignment, None)
        for (doc_id, text), assignment in zip(encoded_rows, assignments, strict=True)
    )
    actual_df.explain()
    assert not any(
        keyword in capsys.readouterr().out for keyword in ("Python", "Arrow", "Pandas")
    )
