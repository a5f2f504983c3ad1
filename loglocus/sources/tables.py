"""Readers for the input tables of the named queries. Inputs can be specified in two ways:

* A folder of Parquet tables, each a file or folder named ``<name>.parquet``.
* A mapping from table names to raw source paths: date-partitioned folders for the two logs, text for
  range files, published CSV files and plain text, and Parquet for ``ad_dump`` and ``past_entries``.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from loglocus.errors import InputError
from loglocus.sources.arrivals import read_parquet_stream, read_text_stream
from loglocus.sources.files import escape_glob
from loglocus.sources.logs import (
    AD_REQUEST_COLUMNS,
    PAGE_VIEW_COLUMNS,
    DatedLog,
    FolderLog,
    TableLog,
    read_binary_ad_log,
)
from loglocus.sources.published import read_archive, read_published
from loglocus.sources.range_file import read_range_lines, parse_valid_ranges
from loglocus.sources.text import read_lines

Tables = str | Mapping[str, str]

SCHEMAS = {
    "page_views": (
        "event_id bigint, ip bigint, ts timestamp, visitor_id bigint, "
        "site string, url_path string, ua string, log_dir string"
    ),
    "ad_requests": "ip string, ua string, location string, ts timestamp, log_dir string",
    "ad_dump": "ip binary, ua binary, location binary",
    "range_lines": "line_id bigint, line string",
    "range_lines_next": "line_id bigint, line string",
    "past_entries": "ip string, city_name string, region_name string, run_date date",
    "export_lines": "line_id bigint, file_name string, line string",
    "text_lines": "line_id bigint, file_name string, line string",
}

_LOG_COLUMNS = {"page_views": PAGE_VIEW_COLUMNS, "ad_requests": AD_REQUEST_COLUMNS}
_FILE_READERS = {
    "ad_dump": read_binary_ad_log,
    "range_lines": read_range_lines,
    "range_lines_next": read_range_lines,
    "past_entries": read_archive,
    "export_lines": read_published,
    "text_lines": read_lines,
}


def read_table(spark: SparkSession, tables: Tables, name: str) -> DataFrame:
    """Read all rows of the named input table."""
    if not isinstance(tables, Mapping):
        return spark.read.schema(SCHEMAS[name]).parquet(
            escape_glob(f"{tables}/{name}.parquet")
        )
    if name in _LOG_COLUMNS:
        return read_log(spark, tables, name).read()
    return _FILE_READERS[name](spark, _get_table_path(tables, name))


def read_log(spark: SparkSession, tables: Tables, name: str) -> DatedLog:
    """Return the named log as a :class:`DatedLog`, for jobs that read only some of its folders."""
    if isinstance(tables, Mapping):
        return FolderLog(spark, _get_table_path(tables, name), _LOG_COLUMNS[name])
    return TableLog(read_table(spark, tables, name))


def read_ranges(
    spark: SparkSession, tables: Tables, name: str = "range_lines"
) -> DataFrame:
    """Read the valid IP ranges from a range file."""
    return parse_valid_ranges(read_table(spark, tables, name))


def stream_table(spark: SparkSession, tables: Tables, name: str) -> DataFrame:
    """Read a log or ``text_lines`` as a streaming file source."""
    if not isinstance(tables, Mapping):
        # The file source accepts a folder or a glob, and only a glob can also match a single file.
        return read_parquet_stream(
            spark, f"{escape_glob(str(tables))}/{{{name}.parquet}}", SCHEMAS[name]
        )
    if name in _LOG_COLUMNS:
        return read_parquet_stream(
            spark, f"{escape_glob(_get_table_path(tables, name))}/*", SCHEMAS[name]
        )
    return read_text_stream(spark, _get_table_path(tables, name))


def _get_table_path(paths: Mapping[str, str], name: str) -> str:
    if name not in paths:
        raise InputError(f"the input {name} is needed, but no path was given for it")
    return paths[name]
