"""A lossless, content-addressed store for WARC records that deduplicates payloads."""

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, sha2

from loglocus.errors import InputError
from loglocus.llm.warc import BLANK_LINE, split_records
from loglocus.operators.skew import skew_join
from loglocus.sources.files import Files, escape_glob
from loglocus.workspace import write_table

_SCHEMAS = {
    "heads": "head binary, digest string",
    "payloads": "digest string, payload binary",
}


class ContentArchive:
    """Two Parquet tables in ``path``: ``payloads`` keyed by SHA-256, and the verbatim ``heads`` that reference them.

    Each attempt to store a crawl writes a new *part* to both tables and commits it with a marker file in
    ``_complete``, so an interrupted run is safe to retry. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._markers = f"{path}/_complete"

    def store(self, records: DataFrame, crawl: str = "main") -> None:
        """Store ``records``, scanning them twice. Fails on a null or unterminated record, or an existing ``crawl``.

        Payloads are deduplicated by their bytes, map-side first, and then checked for digest collisions.
        Payloads from earlier crawls are matched by digest only and are not written again.
        """
        if not re.fullmatch(r"[A-Za-z0-9][\w-]*", crawl):
            raise InputError(
                f"a crawl is named by letters, digits, _ and -, not {crawl!r}"
            )
        existing_parts = self._parts()
        if crawl in existing_parts:
            raise InputError(f"{self._path} already holds the crawl {crawl}")
        split_df = split_records(records)
        digest = sha2("payload", 256).alias("digest")
        new_payloads = split_df.select("payload").distinct().select(digest, "payload")
        if existing_parts:
            new_payloads = new_payloads.join(
                self._table("payloads", *existing_parts.values()).select("digest"),
                "digest",
                "left_anti",
            )
        part = f"{crawl}.{uuid.uuid4().hex}"
        payloads = write_table(new_payloads, f"{self._path}/payloads/{part}")
        if collision := payloads.groupBy("digest").count().where("count > 1").first():
            raise InputError(f"different payloads have the digest {collision.digest}")
        write_table(split_df.select("head", digest), f"{self._path}/heads/{part}")
        Files(self._spark).write_text(f"{self._markers}/{part}", "")

    def crawls(self) -> list[str]:
        """Return the sorted names of all committed crawls."""
        return sorted(self._parts())

    def records(self, crawl: str | None = None) -> DataFrame:
        """Every ``record`` of one crawl or of all, byte for byte. A missing or damaged payload fails the job."""
        parts = self._parts()
        selected_parts = [part for name, part in parts.items() if crawl in (None, name)]
        if not selected_parts:
            raise InputError(
                f"{self._path} holds no complete archive of {crawl or 'any crawl'}"
            )
        valid_payloads = self._table("payloads", *parts.values()).where(
            sha2("payload", 256) == col("digest")
        )
        payload_error = raise_error(
            concat(lit("missing or damaged payload "), "digest")
        )
        record = concat(
            "head", coalesce("payload", payload_error), lit(BLANK_LINE.encode())
        )
        return skew_join(
            self._table("heads", *selected_parts), valid_payloads, ["digest"]
        ).select(record.alias("record"))

    def _parts(self) -> dict[str, str]:
        return {
            part.partition(".")[0]: part
            for part in Files(self._spark).matching(self._markers, "[^.]*")
        }

    def _table(self, name: str, *parts: str) -> DataFrame:
        paths = (escape_glob(f"{self._path}/{name}/{part}") for part in parts)
        return self._spark.read.schema(_SCHEMAS[name]).parquet(*paths)
