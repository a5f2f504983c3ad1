"""Archive the CSV lines of published directories in a typed table partitioned by run date."""

from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, isnull, size, struct, when

from loglocus.functions.addresses import is_dotted_quad
from loglocus.functions.aggregates import single_value_or_null
from loglocus.functions.csv_lines import parse_csv_line
from loglocus.functions.dates import parse_run_date
from loglocus.functions.locations import PLACE_COLUMNS
from loglocus.sinks.replace import replacing_folders
from loglocus.sources.files import Files, escape_glob
from loglocus.sources.published import ARCHIVE_COLUMNS, DIRECTORY_COLUMNS
from loglocus.workspace import materialize


def parse_published_lines(lines: DataFrame) -> DataFrame:
    """Add ``run_date``, ``status`` and, for ``ok`` lines, the three directory columns.

    Each line is parsed independently, so an unclosed quote cannot corrupt subsequent lines.
    """
    line, fields = col("line"), col("fields")
    status = (
        when(line == ",".join(DIRECTORY_COLUMNS), "header")
        .when(isnull("run_date"), "bad_file_name")
        .when(size(fields) != len(DIRECTORY_COLUMNS), "malformed")
        .when(is_dotted_quad(get(fields, 0)), "ok")
        .otherwise("bad_ip")
    )
    is_ok = col("status") == "ok"
    return (
        lines.withColumns(
            {"run_date": parse_run_date("file_name"), "fields": parse_csv_line(line)}
        )
        .withColumn("status", status)
        .withColumns(
            {
                name: when(is_ok, get(fields, index))
                for index, name in enumerate(DIRECTORY_COLUMNS)
            }
        )
        .drop("fields")
    )


def ingest_published_lines(lines: DataFrame, output: str) -> DataFrame:
    """Load CSV lines into ``<output>/archive``, partitioned by run date, or into ``<output>/quarantine``.

    For each input file, the tables end up holding exactly the incoming lines. Loads are therefore idempotent
    and resumable, and a republished file replaces its previous rows. Returns the parsed lines.
    """
    parsed = materialize(parse_published_lines(lines))
    accepted = parsed.where("status = 'ok'").select(
        "file_name", "line_id", *ARCHIVE_COLUMNS
    )
    rejected = parsed.where("status != 'ok'").select(
        "file_name", "line_id", "line", "status"
    )
    input_files = materialize(parsed.select("file_name", "run_date").distinct())
    _update_archive(accepted, input_files, f"{output}/archive")
    _update_quarantine(rejected, input_files, output)
    return parsed


def get_ip_places_by_run(archive: DataFrame) -> DataFrame:
    """Return one row per ``ip`` and ``run_date`` with a ``place`` struct, which is null if the run lists several."""
    return archive.groupBy("ip", "run_date").agg(
        single_value_or_null(struct(*PLACE_COLUMNS)).alias("place")
    )


def _update_archive(lines: DataFrame, input_files: DataFrame, path: str) -> None:
    """Update the archive, reading and writing only the partitions for the input files' run dates."""
    spark = lines.sparkSession
    run_dates = [
        run_date
        for (run_date,) in input_files.select("run_date").dropna().distinct().collect()
    ]
    rows, overwrite = _get_rows_to_write(
        lines,
        input_files,
        _read_existing_rows(lines, path).where(col("run_date").isin(run_dates)),
    )
    with replacing_folders(spark, path) if overwrite else nullcontext(path) as target:
        rows.hint("rebalance", "run_date").write.partitionBy("run_date").parquet(
            target, mode="append"
        )
        # A partition with no remaining rows is replaced by an empty folder.
        for run_date in run_dates if overwrite else ():
            Files(spark).make_folder(f"{target}/run_date={run_date}")


def _update_quarantine(lines: DataFrame, input_files: DataFrame, output: str) -> None:
    rows, overwrite = _get_rows_to_write(
        lines, input_files, _read_existing_rows(lines, f"{output}/quarantine")
    )
    with (
        replacing_folders(lines.sparkSession, output)
        if overwrite
        else nullcontext(output)
    ) as target:
        rows.hint("rebalance").write.parquet(f"{target}/quarantine", mode="append")


def _get_rows_to_write(
    lines: DataFrame, input_files: DataFrame, existing_rows: DataFrame
) -> tuple[DataFrame, bool]:
    """Return the rows to write and an overwrite flag, which is set if any existing rows are stale."""
    previously_loaded = existing_rows.join(input_files, "file_name", "left_semi")
    if previously_loaded.exceptAll(lines).isEmpty():
        return (
            lines.join(previously_loaded, ["file_name", "line_id"], "left_anti"),
            False,
        )
    return (
        existing_rows.join(input_files, "file_name", "left_anti").unionByName(lines),
        True,
    )


def _read_existing_rows(lines: DataFrame, path: str) -> DataFrame:
    spark = lines.sparkSession
    if not Files(spark).exists(path):
        return lines.limit(0)
    return spark.read.schema(lines.schema).parquet(escape_glob(path))
