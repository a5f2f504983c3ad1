"""Test that records round-trip byte for byte through the content-addressed archive and WARC files."""

import gzip
import hashlib
from datetime import UTC, datetime
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loglocus.errors import InputError
from loglocus.llm import queries
from loglocus.llm.archive import ContentArchive
from loglocus.llm.warc import build_warc_records, read_warc_files, write_warc_files
from loglocus.sources.files import Files
from tests.llm.support import query_multiset, with_conflicting_columns
from tests.support import to_multiset, create_df, collect_multiset

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_warc_record(block, content_type="application/http; msgtype=response"):
    header = f"WARC/1.0\r\nWARC-Type:  response\r\ncontent-type: {content_type}\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


# Synthetic records with binary, empty, duplicate and header-like payloads.
RECORDS = [
    *(
        make_warc_record(
            f"HTTP/1.1 200 OK\r\nETag: {etag}\r\n\r\n".encode() + bytes(range(256))
        )
        for etag in range(60)
    ),
    make_warc_record(bytes(range(256)), "image/png"),
    make_warc_record(b"HTTP/1.1 200 OK\r\nX: \xff\xf0\r\n\r\n\r\n\r\nWARC/1.0\r\n\r\n"),
    make_warc_record(b"HTTP/1.1 200 cut short"),
    make_warc_record(b""),
    make_warc_record(b""),
]


def create_records_df(spark, records):
    return create_df(
        spark, "record binary", [(record,) for record in records]
    ).repartition(3)


def test_archive_round_trips_records_and_deduplicates_payloads(
    spark, either_scale, tmp_path
):
    ContentArchive(spark, str(tmp_path)).store(create_records_df(spark, RECORDS))
    assert collect_multiset(
        ContentArchive(spark, str(tmp_path)).records()
    ) == to_multiset((record,) for record in RECORDS)
    payload_rows = pq.read_table(tmp_path / "payloads").to_pylist()
    assert sorted(row["payload"] for row in payload_rows) == [
        b"",
        bytes(range(256)),
        b"\r\n\r\nWARC/1.0\r\n\r\n",
    ]
    assert all(
        row["digest"] == hashlib.sha256(row["payload"]).hexdigest()
        for row in payload_rows
    )


def test_incremental_crawl_stores_only_new_payloads(spark, tmp_path):
    archive = ContentArchive(spark, str(tmp_path))
    june_records = [RECORDS[0], make_warc_record(b"new", "text/plain")]
    archive.store(create_records_df(spark, RECORDS), "may")
    archive.store(create_records_df(spark, june_records), "june")
    archive.store(create_records_df(spark, []), "july")
    assert archive.crawls() == ["july", "june", "may"]
    assert pq.read_table(tmp_path / "payloads").num_rows == 4
    assert collect_multiset(archive.records("june")) == to_multiset(
        (record,) for record in june_records
    )
    assert collect_multiset(archive.records()) == to_multiset(
        (record,) for record in RECORDS + june_records
    )
    for invalid_name in ("may", "../elsewhere"):
        with pytest.raises(InputError):
            archive.store(create_records_df(spark, june_records), invalid_name)


def test_store_can_be_retried_after_failure_before_commit_marker(spark, tmp_path):
    archive = ContentArchive(spark, str(tmp_path))
    with patch.object(Files, "write_text", side_effect=OSError), pytest.raises(OSError):
        archive.store(create_records_df(spark, RECORDS))
    assert archive.crawls() == []
    archive.store(create_records_df(spark, RECORDS))
    assert collect_multiset(archive.records()) == to_multiset(
        (record,) for record in RECORDS
    )


def test_rejects_corrupt_or_incomplete_archive(spark, tmp_path):
    archive = ContentArchive(spark, str(tmp_path / "damaged"))
    with pytest.raises(InputError, match="no complete archive"):
        archive.records()
    # Simulate corruption with a payload that does not match its digest.
    for table, columns in {
        "heads": {"head": [b"WARC/1.0"]},
        "payloads": {"payload": [b"altered"]},
    }.items():
        (tmp_path / "damaged" / table / "main.1").mkdir(parents=True)
        digest = {"digest": [hashlib.sha256(b"original").hexdigest()]}
        pq.write_table(
            pa.table(columns | digest),
            tmp_path / "damaged" / table / "main.1" / "part.parquet",
        )
    (tmp_path / "damaged" / "_complete").mkdir()
    (tmp_path / "damaged" / "_complete" / "main.1").touch()
    with pytest.raises(Exception, match="damaged payload"):
        archive.records().collect()


@pytest.mark.parametrize("compress", [True, False])
def test_warc_files_round_trip(spark, tmp_path, compress):
    write_warc_files(
        create_records_df(spark, RECORDS), str(tmp_path / "files"), compress
    )
    assert collect_multiset(
        read_warc_files(spark, str(tmp_path / "files"))
    ) == to_multiset((record,) for record in RECORDS)


def test_reads_multi_member_gzip_and_rejects_truncated_file(spark, tmp_path):
    (tmp_path / "whole.warc.gz").write_bytes(b"".join(map(gzip.compress, RECORDS)))
    (tmp_path / "cut.warc").write_bytes(RECORDS[0][:-9])
    assert read_warc_files(spark, str(tmp_path / "whole.warc.gz")).count() == len(
        RECORDS
    )
    with pytest.raises(Exception, match="Content-Length"):
        read_warc_files(spark, str(tmp_path / "cut.warc")).count()


def test_builds_well_formed_record_from_page(spark):
    pages_df = create_df(
        spark, PAGES_SCHEMA, [(7, "http://a.example/x y\r\nWARC-Type: forged", "é")]
    )
    [(record,)] = build_warc_records(
        pages_df, captured=datetime(2020, 1, 2, tzinfo=UTC)
    ).collect()
    header, _, block = bytes(record).removesuffix(b"\r\n\r\n").partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    assert (fields["WARC-Type"], fields["WARC-Date"]) == (
        "response",
        "2020-01-02T00:00:00Z",
    )
    assert (
        fields["WARC-Target-URI"] == "http://a.example/x%20y%0D%0AWARC-Type:%20forged"
    )
    assert int(fields["Content-Length"]) == len(block)
    assert block.endswith("Content-Length: 2\r\n\r\né".encode())


def test_max_page_id_is_response_record_for_large_duplicate_payloads(
    spark, either_scale, tmp_path
):
    large = "é" * 500
    small = "x" * 999
    huge = "<p>\r\n\r\n" * 400_000
    expected = [(page_id, large, 70) for page_id in (None, -3, *range(60))]
    expected += [(70, large, None)] * 2 + [
        (71, small, None),
        (72, small, None),
        (73, None, None),
        (74, "", None),
    ]
    expected += [(75, huge, 76), (76, huge, None)]
    pages_df = create_df(
        spark, PAGES_SCHEMA, [(page_id, None, html) for page_id, html, _ in expected]
    )
    with_conflicting_columns(pages_df).write.parquet(str(tmp_path / "pages.parquet"))
    encoded_rows = [
        (page_id, (html or "").encode(), original_id)
        for page_id, html, original_id in expected
    ]
    assert collect_multiset(
        queries.archived_pages(spark, str(tmp_path))
    ) == to_multiset(
        (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            "revisit" if original_id else "response",
            original_id,
        )
        for page_id, payload, original_id in encoded_rows
    )


def test_empty_input_produces_empty_archive(spark, tmp_path):
    create_df(spark, PAGES_SCHEMA, []).write.parquet(str(tmp_path / "pages.parquet"))
    assert queries.archived_pages(spark, str(tmp_path)).isEmpty()


def test_query_matches_reference_sql(spark, sample_tables):
    assert collect_multiset(
        queries.archived_pages(spark, sample_tables)
    ) == query_multiset(sample_tables, queries.ARCHIVED_PAGES_SQL)
