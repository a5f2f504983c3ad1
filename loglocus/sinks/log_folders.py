"""Write logs in the layout the library reads: one folder per ``log_dir``, named after its value."""

from urllib.parse import unquote

from pyspark.sql import DataFrame

from loglocus.sources.files import Files


def write_log_folders(df: DataFrame, base_path: str) -> None:
    """Write rows to ``<base_path>/<log_dir>/*.parquet``. ``base_path`` must be empty or not yet exist."""
    df.write.partitionBy("log_dir").parquet(base_path, mode="append")
    fs = Files(df.sparkSession)
    for name in fs.folder_names(base_path):
        fs.move(
            f"{base_path}/{name}",
            f"{base_path}/{unquote(name.removeprefix('log_dir='))}",
        )
