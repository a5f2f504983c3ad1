"""Size limits used to choose between execution plans. Both are Spark settings, and neither affects results."""

import math
from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from loglocus.session import default_settings

BROADCAST_BYTES_SETTING = "spark.loglocus.broadcastBytes"
ROWS_PER_TASK_SETTING = "spark.loglocus.rowsPerTask"

DEFAULT_BROADCAST_BYTES = 128 * 2**20
# Lower default for sessions that have disabled Spark's automatic broadcast joins.
CONSERVATIVE_BROADCAST_BYTES = 256 * 2**10
DEFAULT_ROWS_PER_TASK = 500_000
# Spark's default for spark.sql.autoBroadcastJoinThreshold.
_SPARK_BROADCAST_BYTES = 10 * 2**20


def fits_broadcast(spark: SparkSession, size_in_bytes: int) -> bool:
    """Return whether a table of the given measured size is small enough to broadcast.

    Unless ``spark.loglocus.broadcastBytes`` is set, lowering Spark's broadcast threshold also lowers this limit.
    """
    spark_threshold = (
        spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    )
    default_limit = DEFAULT_BROADCAST_BYTES
    if spark_threshold < _SPARK_BROADCAST_BYTES:
        default_limit = (
            CONSERVATIVE_BROADCAST_BYTES if spark_threshold < 0 else spark_threshold
        )
    return size_in_bytes <= int(
        spark.conf.get(BROADCAST_BYTES_SETTING, str(default_limit))
    )


def get_max_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task may process."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_num_partitions(spark: SparkSession, num_rows: int) -> int:
    """Return the session's shuffle partition count, increased if needed to respect the per-task row limit."""
    return max(
        get_shuffle_partitions(spark),
        math.ceil(num_rows / get_max_rows_per_task(spark)),
    )


def scale_shuffle_partitions(
    spark: SparkSession, num_rows: int
) -> AbstractContextManager[None]:
    """Return a context manager that sizes initial shuffle partitions for ``num_rows``. AQE coalesces small ones."""
    num_partitions = str(compute_num_partitions(spark, num_rows))
    return default_settings(
        spark,
        {"spark.sql.adaptive.coalescePartitions.initialPartitionNum": num_partitions},
    )
