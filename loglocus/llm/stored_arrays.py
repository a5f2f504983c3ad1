"""Persist a fitted model's bounded-size arrays as a Parquet table on any file system that Spark can access."""

import io

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from loglocus.sources.files import escape_glob


def write_arrays(spark: SparkSession, path: str, **arrays: np.typing.ArrayLike) -> None:
    """Write a new Parquet directory with one row per array: its ``name`` and its ``content`` in ``.npy`` format."""
    table = pa.table(
        {
            "name": list(arrays),
            "content": [_serialize_array(array) for array in arrays.values()],
        }
    )
    spark.createDataFrame(table).write.parquet(path)


def read_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Read the arrays written by :func:`write_arrays`, keyed by name."""
    return {
        row.name: np.load(io.BytesIO(row.content))
        for row in spark.read.parquet(escape_glob(path)).collect()
    }


def _serialize_array(array: np.typing.ArrayLike) -> bytes:
    stream = io.BytesIO()
    np.save(stream, array, allow_pickle=False)
    return stream.getvalue()
