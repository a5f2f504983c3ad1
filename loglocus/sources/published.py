"""Readers for previously published IP directories: the CSV exports and the archive table they are loaded into."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, when

from loglocus.functions.csv_lines import CRLF
from loglocus.functions.locations import PLACE_COLUMNS
from loglocus.sources.files import escape_glob
from loglocus.sources.text import path_element, read_numbered_lines

DIRECTORY_COLUMNS = ("ip", *PLACE_COLUMNS)
ARCHIVE_COLUMNS = (*DIRECTORY_COLUMNS, "run_date")


def read_directory_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read directory entries from a CSV folder published by this library."""
    schema = ", ".join(f"{name} string" for name in DIRECTORY_COLUMNS)
    # Without an explicit charToEscapeQuoteEscaping, the parser uses NUL and drops that character.
    # Without an explicit lineSep, it normalizes a CRLF inside a name to LF.
    reader = spark.read.options(
        header=True,
        escape='"',
        charToEscapeQuoteEscaping='"',
        multiLine=True,
        lineSep=CRLF,
    )
    return reader.csv(escape_glob(folder), schema).fillna("")


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files under ``path`` as numbered raw lines, treating a folder of part files as ``<folder>.csv``."""
    file_name = path_element(-1)
    logical_name = when(
        file_name.startswith("part-"), concat(path_element(-2), lit(".csv"))
    ).otherwise(file_name)
    return read_numbered_lines(spark, path, logical_name)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read directory entries and their ``run_date`` from an archive table."""
    return spark.read.parquet(escape_glob(path)).select(*ARCHIVE_COLUMNS)
