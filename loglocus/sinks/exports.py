"""Exports for downstream consumers. Each export is a folder of part files written in parallel."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    concat,
    concat_ws,
    monotonically_increasing_id,
    regexp_replace,
    when,
)

from loglocus.errors import InputError
from loglocus.functions.csv_lines import CRLF, format_csv_line
from loglocus.functions.dates import format_run_date_suffix
from loglocus.sinks.replace import replacing_folders
from loglocus.sources.files import Files, escape_glob
from loglocus.sources.published import DIRECTORY_COLUMNS

# monotonically_increasing_id() starts each partition at a multiple of this value.
_IDS_PER_PARTITION = 2**33


def require_output_available(spark: SparkSession, folder: str) -> None:
    """Fail fast if the output folder already exists."""
    if Files(spark).exists(folder):
        raise InputError(f"the output folder {folder} already exists")


def write_addresses(addresses: DataFrame, folder: str) -> DataFrame:
    """Write ``ip`` as text to a new folder, one decimal number per line, and return the written rows."""
    addresses.selectExpr("cast(ip AS string)").write.text(folder)
    return addresses.sparkSession.read.text(escape_glob(folder)).selectExpr(
        "cast(value AS bigint) AS ip"
    )


def write_range_file(ranges: DataFrame, folder: str) -> None:
    """Write ``ip_from``, ``ip_to`` and, if present, ``label`` as a new range file.

    The format has no quoting, so line breaks in labels are replaced with spaces.
    """
    fields = [name for name in ("ip_from", "ip_to", "label") if name in ranges.columns]
    ranges.select(regexp_replace(concat_ws(",", *fields), "[\r\n]", " ")).write.text(
        folder
    )


def write_with_quarantine(df: DataFrame, is_valid: Column, folder: str) -> DataFrame:
    """Write the tables ``part=accepted`` and ``part=quarantine`` in one pass, and return both."""
    partition_value = when(is_valid, "accepted").otherwise("quarantine")
    df.withColumn("part", partition_value).write.partitionBy("part").parquet(folder)
    return (
        df.sparkSession.read.schema(df.schema).parquet(escape_glob(folder)).drop("part")
    )


def write_directory_csv(
    entries: DataFrame, output: str, run_date: date, name: str = "directory"
) -> str:
    """Publish entries to a dated folder such as ``<output>/<name>_5_AUGUST_2018``, replacing any run for that date.

    Each part file is RFC 4180 CSV with a header, and all names are preserved verbatim.
    """
    dated_name = f"{name}{format_run_date_suffix(run_date)}"
    fs = Files(entries.sparkSession)
    header = ",".join(DIRECTORY_COLUMNS) + CRLF
    is_partition_start = monotonically_increasing_id() % _IDS_PER_PARTITION == 0
    line = concat(
        when(is_partition_start, header).otherwise(""),
        format_csv_line(*DIRECTORY_COLUMNS),
    )
    with replacing_folders(entries.sparkSession, output) as staging:
        folder = f"{staging}/{dated_name}"
        # sample(1.0) prevents Spark from assigning row IDs to a local relation before it is partitioned.
        lines = entries.sample(1.0).select(line)
        lines.write.option("maxRecordsPerFile", 0).text(
            folder, compression="none", lineSep=CRLF
        )
        # The first task writes a file even if its partition is empty, and that file still needs a header.
        for part in fs.matching(folder, "part-00000-*.txt"):
            if not fs.size(f"{folder}/{part}"):
                fs.write_text(f"{folder}/{part}", header, overwrite=True)
        parts = (f"{folder}/{part}" for part in fs.matching(folder, "part-*.txt"))
        fs.move_all({part: f"{part.removesuffix('txt')}csv" for part in parts})
    return f"{output}/{dated_name}"
