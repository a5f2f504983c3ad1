"""File sources for Structured Streaming."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

# By default, Spark skips files more than a week older than the latest file seen.
_MAX_FILE_AGE = "36500d"
# Cap the micro-batch size so that a restart during a large backlog reprocesses only one batch.
BYTES_PER_BATCH = 256 * 2**30


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a folder or glob pattern with an explicit schema."""
    return _create_stream_reader(spark, files_per_batch).schema(schema).parquet(path)


def read_text_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream text files from a folder or glob pattern into a ``line`` column."""
    return _create_stream_reader(spark, files_per_batch).text(path).toDF("line")


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    )
    return spark.readStream.options(maxFileAge=_MAX_FILE_AGE, **rate_limit)
