"""Replace published folders, keeping the previous versions as backups."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from loglocus.sources.files import Files, escape_glob

# Spark and Hive skip folders whose names begin with an underscore.
SUPERSEDED = "_superseded"
_STAGING = "_staging-"


def is_internal_folder(name: str) -> bool:
    """Return whether ``name`` is a staging or backup folder used by :func:`replacing_folders`."""
    return name == SUPERSEDED or name.startswith(_STAGING)


@contextmanager
def replacing_folders(spark: SparkSession, output: str) -> Iterator[str]:
    """Yield an empty staging folder whose subfolders replace those of the same name in ``output`` on success.

    A failed write leaves published data unchanged. Replaced folders are moved to ``<output>/_superseded``
    so a bad run can be rolled back; the owner of ``output`` is responsible for their retention.
    """
    fs = Files(spark)
    run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    staging = f"{output}/{_STAGING}{run_id}"
    backup = f"{output}/{SUPERSEDED}/{run_id}"
    fs.make_temporary_folder(staging)
    yield staging
    for name in fs.folder_names(staging):
        source = f"{staging}/{name}"
        target = f"{output}/{name}"
        if not fs.exists(target):
            fs.move(source, target)
            continue
        fs.make_folder(backup)
        fs.move(target, f"{backup}/{name}")
        try:
            fs.move(source, target)
        except BaseException:
            fs.move(f"{backup}/{name}", target)
            raise


def replace_table(df: DataFrame, output: str, name: str) -> DataFrame:
    """Create or replace the Parquet table ``<output>/<name>`` and return the written rows."""
    with replacing_folders(df.sparkSession, output) as staging:
        df.write.parquet(f"{staging}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(
        escape_glob(f"{output}/{name}")
    )
