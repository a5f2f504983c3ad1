"""Build and parse WARC records (ISO 28500), and read and write WARC files.

A records DataFrame has a binary ``record`` column. Each value is a complete record, including its trailing blank lines.
"""

import gzip
import io
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    get,
    least,
    length,
    lit,
    lower,
    md5,
    octet_length,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    replace,
    sha1,
    sha2,
    struct,
    substring_index,
    when,
)

from loglocus.llm.arrays import BATCH_BYTES
from loglocus.llm.corpus import to_utf8_bytes
from loglocus.operators.skew import lookup_join, skew_join
from loglocus.workspace import materialize

# Terminates both header blocks and records.
BLANK_LINE = "\r\n\r\n"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_MAGIC = b"\x1f\x8b"


def build_warc_records(
    pages: DataFrame, revisit_bytes: int = 1000, captured: datetime | None = None
) -> DataFrame:
    """Build a ``record`` for each row of ``page_id``, ``url`` and ``html``, dated ``captured`` (default: now).

    Identical payloads of at least ``revisit_bytes`` are deduplicated: the page with the largest ID becomes
    the response record and the others become revisit records. Null IDs sort lowest. Duplicate rows produce
    duplicate records. A null ``html`` becomes an empty payload, and a null ``url`` becomes ``about:blank``.
    """
    url = coalesce(col("url").cast("string"), lit("about:blank"))
    for character in " \t\r\n":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    payloads = pages.select(
        "page_id", url.alias("url"), to_utf8_bytes("html").alias("payload")
    )
    suffix = md5(concat("digest", "url"))
    captures = payloads.withColumn("digest", sha2("payload", 256)).withColumn(
        "record_id",
        concat_ws(
            "",
            lit("<urn:page:"),
            col("page_id").cast("string"),
            lit(":"),
            suffix,
            lit(">"),
        ),
    )
    original = F.max(struct("page_id", "record_id", "url")).alias("original")
    by_digest = captures.where(length("payload") >= revisit_bytes).groupBy("digest")
    originals = (
        by_digest.agg(original, count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    joined = lookup_join(
        captures, originals, ["digest"], octet_length("original.url") + 200
    )
    return joined.select(_build_record(captured or datetime.now(UTC)).alias("record"))


def split_records(records: DataFrame) -> DataFrame:
    """Split each record into ``head`` (the WARC header plus any HTTP header) and ``payload``."""
    text = col("record").cast("string")
    size = length("record") - len(BLANK_LINE)
    is_http = lower(header_field("record", "Content-Type")).startswith(
        "application/http"
    )
    headers = when(is_http, substring_index(text, BLANK_LINE, 2)).otherwise(
        substring_index(text, BLANK_LINE, 1)
    )
    is_terminated = col("record").substr(size + 1, lit(len(BLANK_LINE))) == lit(
        BLANK_LINE.encode()
    )
    offset = when(is_terminated, least(octet_length(headers) + len(BLANK_LINE), size))
    with_offset = records.select(
        "record",
        offset.otherwise(raise_error("a WARC record lacks its end")).alias("cut"),
    )
    return with_offset.select(
        col("record").substr(lit(1), col("cut")).alias("head"),
        col("record").substr(col("cut") + 1, size - col("cut")).alias("payload"),
    )


def header_field(record_col: str, name: str) -> Column:
    """Extract a WARC header field from a record or its head. Return null if the field is missing."""
    header = substring_index(col(record_col).cast("string"), BLANK_LINE, 1)
    return get(
        regexp_extract_all(header, lit(rf"(?i)\n\Q{name}\E:[ \t]*([^\r\n]*)")), 0
    )


def extract_page_metadata(records: DataFrame) -> DataFrame:
    """Extract ``page_id``, ``payload_bytes``, ``payload_digest`` (SHA-1), ``record_type`` and ``refers_to`` per record.

    A revisit record reports the payload of its original response, with that response's page ID in ``refers_to``.
    """
    parsed = split_records(records).select(
        header_field("head", "WARC-Record-ID").alias("record_id"),
        header_field("head", "WARC-Type").alias("record_type"),
        header_field("head", "WARC-Refers-To").alias("original_id"),
        struct(
            length("payload").cast("bigint").alias("bytes"),
            sha1("payload").alias("digest"),
        ).alias("own"),
    )
    parsed = materialize(parsed)
    responses = (
        parsed.where("original_id IS NULL")
        .selectExpr("record_id AS holder", "own AS payload")
        .distinct()
    )
    with_join_key = parsed.drop("own").withColumn(
        "holder", coalesce("original_id", "record_id")
    )
    return skew_join(with_join_key, responses, ["holder"]).select(
        _parse_page_id("record_id").alias("page_id"),
        col("payload.bytes").alias("payload_bytes"),
        col("payload.digest").alias("payload_digest"),
        "record_type",
        _parse_page_id("original_id").alias("refers_to"),
    )


def write_warc_files(records: DataFrame, path: str, compress: bool = True) -> None:
    """Write one WARC file per partition to a new directory. With ``compress``, each file is a single gzip stream."""
    unterminated = (
        col("record").substr(lit(1), length("record") - len(BLANK_LINE)).cast("string")
    )
    records.select(unterminated).write.text(
        path, compression="gzip" if compress else "none", lineSep=BLANK_LINE
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files. Tasks load each raw file into memory; a corrupt file fails the job."""

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for content in (
            value.as_py() for batch in batches for value in batch["content"]
        ):
            stream = io.BytesIO(content)
            for record in _iter_records(
                gzip.open(stream) if content.startswith(_GZIP_MAGIC) else stream
            ):
                buffer.append(record)
                if (buffer_bytes := buffer_bytes + len(record)) >= BATCH_BYTES:
                    yield pa.record_batch({"record": buffer})
                    buffer, buffer_bytes = [], 0
        yield pa.record_batch({"record": pa.array(buffer, pa.binary())})

    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("content")
        .mapInArrow(parse_files, "record binary")
    )


def _build_record(captured: datetime) -> Column:
    def format_field(name: str, value: Column | str) -> Column:
        return concat(lit(f"{name}: "), lit(value).cast("string"))

    def build_header(*lines: Column) -> Column:
        return concat(concat_ws("\r\n", *lines), lit(BLANK_LINE)).cast("binary")

    is_revisit = col("original.record_id") != col("record_id")
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    http_header = build_header(
        lit("HTTP/1.1 200 OK"),
        format_field("Content-Type", "text/html; charset=utf-8"),
        format_field("Content-Length", length("payload")),
    )
    warc_header = build_header(
        lit("WARC/1.1"),
        format_field("WARC-Type", when(is_revisit, "revisit").otherwise("response")),
        format_field("WARC-Record-ID", col("record_id")),
        format_field("WARC-Date", f"{captured.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        format_field("WARC-Target-URI", col("url")),
        format_field("WARC-Payload-Digest", concat(lit("sha256:"), "digest")),
        when(is_revisit, format_field("WARC-Profile", _REVISIT_PROFILE)),
        when(is_revisit, format_field("WARC-Refers-To", col("original.record_id"))),
        when(
            is_revisit, format_field("WARC-Refers-To-Target-URI", col("original.url"))
        ),
        format_field("Content-Type", "application/http; msgtype=response"),
        format_field("Content-Length", length(http_header) + length(body)),
    )
    return concat(warc_header, http_header, body, lit(BLANK_LINE.encode()))


def _parse_page_id(record_id_col: str) -> Column:
    return regexp_extract(record_id_col, r"^<urn:page:(-?\d+):", 1).try_cast("bigint")


def _iter_records(stream: BinaryIO) -> Iterator[bytes]:
    while version := stream.readline():
        lines = [version]
        while lines[-1].strip():
            lines.append(stream.readline())
        content_lengths = [
            line.partition(b":")[2]
            for line in lines
            if line.lower().startswith(b"content-length:")
        ]
        if not version.startswith(b"WARC/") or not content_lengths:
            raise ValueError(f"a WARC header was expected, not {version[:40]!r}")
        expected_size = int(content_lengths[0]) + len(BLANK_LINE)
        body = stream.read(expected_size)
        if len(body) < expected_size or not body.endswith(BLANK_LINE.encode()):
            raise ValueError("a WARC record does not end where its Content-Length says")
        yield b"".join([*lines, body])
