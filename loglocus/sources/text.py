"""Read text files as DataFrames with one row per line."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    replace,
    struct,
    substring_index,
    url_decode,
    when,
)

from loglocus.workspace import materialize


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, folder or glob pattern as ``file_name`` and ``line``."""
    return spark.read.text(path).select(
        path_element(-1).alias("file_name"), col("value").alias("line")
    )


def read_numbered_lines(spark: SparkSession, path: str, file_name: Column) -> DataFrame:
    """Read text as ``line_id``, ``file_name`` and ``line``, numbering the lines of each file from 1.

    Files with the same value of the ``file_name`` expression are treated as parts of one file, in path
    order. Splits are read and numbered in parallel, then offset using only their line counts.
    """
    lines = materialize(
        spark.read.text(path, recursiveFileLookup=True).select(
            file_name.alias("file_name"),
            struct("_metadata.file_path", "_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line"),
        )
    )
    split_stats = lines.groupBy("file_name", "split").agg(
        count("*").alias("lines"), F.max("serial").alias("last")
    )
    cumulative_line_count = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    offsets = split_stats.select(
        "split", (cumulative_line_count - col("last")).alias("offset")
    )
    return lines.join(offsets, "split").selectExpr(
        "serial + offset AS line_id", "file_name", "line"
    )


def path_element(position: int) -> Column:
    """Return a component of the row's source file path: -1 for the file name, -2 for its parent folder."""
    encoded = substring_index(
        substring_index("_metadata.file_path", "/", position), "/", 1
    )
    # Paths are percent-encoded, but "+" is literal. Escape it so url_decode does not turn it into a space.
    decoded = url_decode(replace(encoded, lit("+"), lit("%2B")))
    return when(encoded.contains("%"), decoded).otherwise(encoded)
