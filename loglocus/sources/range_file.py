"""Read and parse the file of known IP ranges. Each line is ``ip_from,ip_to[,label]``, with inclusive bounds.

A line is ``malformed`` unless its first two fields, untrimmed, are signed 64-bit decimal integers, and
``inverted`` if ``ip_from > ip_to``. All other lines are ``ok``; jobs refer to these as *ranges*.
The label is everything after the second comma.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, substr, substring_index, when

from loglocus.errors import InputError
from loglocus.functions.text import extract_field
from loglocus.sources.text import read_numbered_lines

# A cast alone would accept whitespace-padded bounds. The cast is still needed to reject 64-bit overflow.
_RANGE_BOUNDS_PATTERN = r"^[+-]?[0-9]++,[+-]?[0-9]++(?:,|\z)"


def parse_valid_ranges(lines: DataFrame) -> DataFrame:
    """Parse numbered lines into ``line_id``, ``ip_from``, ``ip_to`` and ``label``, keeping only ``ok`` lines."""
    line = col("line")
    ranges = lines.where(line.rlike(_RANGE_BOUNDS_PATTERN)).select(
        "line_id",
        extract_field(line, ",", 1).try_cast("bigint").alias("ip_from"),
        extract_field(line, ",", 2).try_cast("bigint").alias("ip_to"),
        substr(line, length(substring_index(line, ",", 2)) + 2).alias("label"),
    )
    return ranges.where("ip_from <= ip_to")


def parse_range_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Return each ``line_id`` and ``line`` with its ``status``, plus ``ip_from`` and ``ip_to`` (null if malformed).

    If ``strict`` is set, raise ``InputError`` for the first malformed line.
    """
    line = col("line")
    low = col("low")
    high = col("high")
    has_numeric_bounds = line.rlike(_RANGE_BOUNDS_PATTERN)
    bounds = {
        "low": when(has_numeric_bounds, extract_field(line, ",", 1).try_cast("bigint")),
        "high": when(
            has_numeric_bounds, extract_field(line, ",", 2).try_cast("bigint")
        ),
    }
    parsed = lines.withColumns(bounds).select(
        "line_id",
        "line",
        when(low <= high, "ok")
        .when(low > high, "inverted")
        .otherwise("malformed")
        .alias("status"),
        when(high.isNotNull(), low).alias("ip_from"),
        when(low.isNotNull(), high).alias("ip_to"),
    )
    if strict and (
        first_malformed := parsed.where("status = 'malformed'")
        .orderBy("line_id")
        .first()
    ):
        raise InputError(
            f"range line {first_malformed.line_id} is malformed: {first_malformed.line!r}"
        )
    return parsed


def read_range_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a range file, or a folder of part files, as ``line_id`` (1-based) and ``line``."""
    return read_numbered_lines(spark, path, lit(path)).select("line_id", "line")


def read_range_file(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Read a range file, or a folder of part files, and parse it with :func:`parse_range_lines`."""
    return parse_range_lines(read_range_lines(spark, path), strict)
