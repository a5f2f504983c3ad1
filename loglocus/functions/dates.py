"""UTC date arithmetic independent of the session time zone, and helpers for run dates in file names."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    date_from_unix_date,
    find_in_set,
    floor,
    lit,
    rlike,
    substring_index,
    timestamp_seconds,
    trunc,
    unix_seconds,
    when,
)

from loglocus.functions import ColumnOrName, as_column
from loglocus.functions.text import extract_field

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Locale-independent month names used in published file names.
MONTH_NAMES = "JANUARY FEBRUARY MARCH APRIL MAY JUNE JULY AUGUST SEPTEMBER OCTOBER NOVEMBER DECEMBER".split()

_DATED_CSV_PATTERN = (
    rf"_[1-9][0-9]?_(?:{'|'.join(MONTH_NAMES)})_(?!0000)[0-9]{{4}}\.csv\z"
)


def to_time_bucket(ts: ColumnOrName, bucket_seconds: int) -> Column:
    """Return a timestamp's bucket index: the number of whole ``bucket_seconds`` intervals since the epoch."""
    return floor(unix_seconds(ts) / bucket_seconds)


def get_bucket_start(bucket: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the start timestamp of a bucket from :func:`to_time_bucket`."""
    return timestamp_seconds(as_column(bucket) * bucket_seconds)


def utc_date(ts: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(to_time_bucket(ts, DAY).cast("int"))


def utc_month(ts: ColumnOrName) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_date(ts), "month")


def format_month(day: ColumnOrName) -> Column:
    """Format a date as ``YYYY-MM``."""
    return substring_index(as_column(day).cast("string"), "-", 2)


def format_run_date_suffix(run_date: date) -> str:
    """Format a run date as the suffix of a published file name, such as ``_5_AUGUST_2018``."""
    return f"_{run_date.day}_{MONTH_NAMES[run_date.month - 1]}_{run_date.year:04d}"


def parse_run_date(file_name: ColumnOrName) -> Column:
    """Parse the date from a file name suffix like ``_5_AUGUST_2018.csv``. Return null if it is missing or invalid."""
    suffix = substring_index(file_name, "_", -3)
    day = extract_field(suffix, "_", 1)
    month_name = extract_field(suffix, "_", 2)
    year = extract_field(extract_field(suffix, "_", 3), ".", 1)
    month = find_in_set(month_name, lit(",".join(MONTH_NAMES)))
    return when(
        rlike(file_name, lit(_DATED_CSV_PATTERN)),
        concat_ws("-", year, month, day).try_cast("date"),
    )
