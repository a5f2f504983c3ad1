"""Helpers for materializing intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from loglocus.errors import InputError
from loglocus.session import default_settings
from loglocus.sources.files import Files, escape_glob

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. If none is set, fall back to a temporary one in local mode only."""
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or active_dir
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise InputError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = _create_temp_dir(spark, tempfile.gettempdir())
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return an unused path under the checkpoint directory. Its contents are deleted when the application exits."""
    return f"{_create_temp_dir(spark, get_checkpoint_dir(spark))}/output"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage with a reliable checkpoint."""
    get_checkpoint_dir(rows.sparkSession)
    with releasing_shuffles(rows.sparkSession):
        # A DataFrame captures the shuffle cleanup setting on creation, so create a new one with select("*").
        return _with_bounded_size_estimate(rows.select("*").checkpoint())


def write_table(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` as Parquet to a new directory (a scratch path by default) and read them back."""
    spark = rows.sparkSession
    path = path or new_scratch_path(spark)
    with releasing_shuffles(spark):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(escape_glob(path))


@contextmanager
def kept_on_disk(rows: DataFrame) -> Iterator[None]:
    """Persist ``rows`` to executor disks for reuse within a ``with`` block, and unpersist them on exit.

    The columnar cache takes less space than a checkpoint. Lost partitions are recomputed
    from lineage, so this is best suited to DataFrames read directly from files.
    """
    # Disk blocks are already compressed. Adding columnar compression would cost more than rereading the files.
    with default_settings(
        rows.sparkSession, {"spark.sql.inMemoryColumnarStorage.compressed": "false"}
    ):
        rows.persist(StorageLevel.DISK_ONLY)
        try:
            yield
        finally:
            rows.unpersist()


def releasing_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable shuffle file cleanup after each job in a ``with`` block. Use for jobs that store their results."""
    return default_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` and compute the aggregate ``metric`` in the same pass."""
    observation = Observation()
    checkpointed = materialize(rows.observe(observation, metric.alias("value")))
    return checkpointed, observation.get["value"]


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them in the same pass."""
    return materialize_with_metric(rows, count("*"))


def _with_bounded_size_estimate(checkpointed: DataFrame) -> DataFrame:
    """Reset a checkpoint's ``sizeInBytes`` estimate if it is unrealistically large.

    A checkpoint inherits its plan's estimate, and a join multiplies the estimates of its inputs. In an iterative
    job the number of digits would grow exponentially, until query planning took longer than execution.
    """
    spark = checkpointed.sparkSession
    plan = checkpointed._jdf.queryExecution().logical()
    if plan.stats().sizeInBytes() < 2**63:
        return checkpointed
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(plan.rdd(), plan.schema(), False),
        spark,
    )


def _create_temp_dir(spark: SparkSession, parent_dir: str) -> str:
    temp_dir = f"{parent_dir.rstrip('/')}/loglocus-{uuid.uuid4().hex}"
    Files(spark).make_temporary_folder(temp_dir)
    return temp_dir
