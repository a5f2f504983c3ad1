"""Validation and cleaning of the ad-server log.

A request is *valid* if its ``ip`` is a dotted-quad address outside the private ranges and its
``location`` has at least two fields. A *record* is a distinct ``(ip, ua, location)``; timestamp and
source are not part of the deduplication key. Strings are compared exactly and never trimmed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, size, when

from loglocus.errors import InputError
from loglocus.functions.addresses import (
    ip_to_long,
    long_to_ip,
    is_dotted_quad,
    is_private,
    is_public_dotted_quad,
    parse_dotted_quad,
)
from loglocus.functions.aggregates import single_value_or_null
from loglocus.functions.locations import (
    PLACE_COLUMNS,
    is_valid_location,
    parse_location,
)
from loglocus.functions.text import decode_utf8, split_fields
from loglocus.operators.skew import quoted
from loglocus.sinks.exports import write_with_quarantine

RECORD_COLUMNS = ("ip", "ua", "location")


def is_valid() -> Column:
    """Return a predicate for requests with a valid location and a public IP; null counts as invalid."""
    return is_valid_location("location") & is_public_dotted_quad("ip")


def get_valid_records(
    requests: DataFrame, extra_key_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the valid records, deduplicated on the record columns plus ``extra_key_columns``."""
    if missing_columns := [
        name for name in extra_key_columns if name not in requests.columns
    ]:
        raise InputError(
            f"the log has no column {missing_columns[0]}; it has {', '.join(requests.columns)}"
        )
    return (
        requests.select(
            *map(quoted, dict.fromkeys([*RECORD_COLUMNS, *extra_key_columns]))
        )
        .where(is_valid())
        .distinct()
    )


def get_valid_binary_records(raw: DataFrame) -> DataFrame:
    """Return the valid records of a binary log. Deduplication runs first because decoding is lossy."""
    decoded = (
        raw.select(*RECORD_COLUMNS)
        .distinct()
        .withColumns({name: decode_utf8(name) for name in RECORD_COLUMNS})
    )
    return decoded.where(is_valid())


def with_place(df: DataFrame) -> DataFrame:
    """Add ``city_name`` and ``region_name``, parsed from ``location``."""
    return df.withColumns(parse_location("location"))


def with_numeric_ip(df: DataFrame) -> DataFrame:
    """Convert a well-formed dotted-quad ``ip`` to a number, so that equivalent representations compare equal."""
    return df.withColumn("ip", parse_dotted_quad("ip"))


def get_reported_places(requests: DataFrame) -> DataFrame:
    """Return the numeric ``ip``, ``city_name`` and ``region_name`` of every valid request."""
    return with_numeric_ip(with_place(requests.where(is_valid()))).select(
        "ip", *PLACE_COLUMNS
    )


def get_ip_regions(requests: DataFrame) -> DataFrame:
    """Return each numeric ``ip`` with the ``region_name`` of its valid requests, or null if they conflict."""
    return (
        get_reported_places(requests)
        .groupBy("ip")
        .agg(single_value_or_null("region_name").alias("region_name"))
    )


def summarize_records(requests: DataFrame) -> DataFrame:
    """Return every record, valid or not, with its row count (``copies``) and first and last timestamps."""
    return requests.groupBy(*RECORD_COLUMNS).agg(
        count("*").alias("copies"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def with_validation_status(requests: DataFrame) -> DataFrame:
    """Add ``verdict``: either ``valid`` or the first validation failure."""
    status = (
        when(isnull("location") | ~is_valid_location("location"), "bad_location")
        .when(is_public_dotted_quad("ip"), "valid")
        .when(is_dotted_quad("ip"), "private_ip")
        .when(col("ip") != "", "bad_ip")
        .otherwise("empty_ip")
    )
    return requests.withColumn("verdict", status)


def raise_on_bad_ips(requests: DataFrame) -> None:
    """Raise ``InputError`` with an example if any request fails validation as ``bad_ip``."""
    bad_row = (
        with_validation_status(requests)
        .where("verdict = 'bad_ip'")
        .select("ip", "log_dir")
        .first()
    )
    if bad_row:
        raise InputError(
            f"folder {bad_row.log_dir} has a malformed address: {bad_row.ip!r}"
        )


def find_bad_binary_ips(raw: DataFrame) -> DataFrame:
    """Return each ``bad_ip`` in a binary log as ``ip_hex`` and decoded ``ip_text``, with its ``row_count``."""
    decoded = raw.select(
        col("ip").alias("bytes"),
        *(decode_utf8(name).alias(name) for name in ("ip", "location")),
    )
    ip_counts = (
        with_validation_status(decoded)
        .where("verdict = 'bad_ip'")
        .groupBy("bytes")
        .agg(count("*").alias("row_count"))
    )
    return ip_counts.select(
        F.hex("bytes").alias("ip_hex"),
        decode_utf8("bytes").alias("ip_text"),
        "row_count",
    )


def raise_on_bad_binary_ips(raw: DataFrame) -> None:
    """Raise ``InputError`` with an example if :func:`find_bad_binary_ips` returns any rows."""
    if bad_row := find_bad_binary_ips(raw).first():
        raise InputError(
            f"the file has a malformed address: {bad_row.ip_text!r} (bytes {bad_row.ip_hex})"
        )


def write_validated_requests(
    requests: DataFrame, output: str, strict: bool = False
) -> DataFrame:
    """Write the valid requests and quarantine the rest. With ``strict``, any ``bad_ip`` fails the job."""
    if strict:
        raise_on_bad_ips(requests)
    return write_with_quarantine(
        with_validation_status(requests), col("verdict") == "valid", output
    )


def build_ip_dimension(requests: DataFrame) -> DataFrame:
    """Return each distinct ``ip`` string with its numeric value, canonical form and private flag (null if malformed)."""
    distinct_ips = requests.where("ip IS NOT NULL").select("ip").distinct()
    return distinct_ips.withColumn("ip_number", ip_to_long("ip")).withColumns(
        {"canonical_ip": long_to_ip("ip_number"), "is_private": is_private("ip_number")}
    )


def count_requests_by_location(requests: DataFrame) -> DataFrame:
    """Count ``requests`` per non-null ``location`` string."""
    return (
        requests.where("location IS NOT NULL")
        .groupBy("location")
        .agg(count("*").alias("requests"))
    )


def build_location_dimension(requests: DataFrame) -> DataFrame:
    """Return each distinct ``location`` string with its field count, parsed place and number of ``requests``."""
    field_count = size(split_fields("location", ",")).alias("field_count")
    return with_place(count_requests_by_location(requests)).select(
        "location", field_count, *PLACE_COLUMNS, "requests"
    )
