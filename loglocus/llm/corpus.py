"""Helpers for document tables, which have at least the columns ``doc_id`` and ``text``."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    crc32,
    lit,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from loglocus.workspace import materialize


def to_utf8_bytes(column: str) -> Column:
    """Cast a text column to binary, treating null as empty."""
    return coalesce(col(column).cast("binary"), lit(b""))


def is_in_fold(fold: int, num_folds: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


@dataclass(frozen=True)
class Corpus:
    """Documents with a unique integer key ``doc`` and their original columns nested in the struct ``row``.

    ``doc`` follows ``doc_id`` order, nulls last. Rows with duplicate or null ids are separate documents, so a
    repeated row is an exact duplicate. Nesting prevents name collisions with the columns that operators add.
    """

    rows: DataFrame
    text_bytes: int

    @classmethod
    def of(cls, docs: DataFrame) -> Self:
        """Build and measure a corpus. Rows are sorted, keyed and materialized only if ids are not unique integers."""
        num_rows, num_ids, text_bytes = docs.agg(
            count("*"), count_distinct("doc_id"), F.sum(octet_length("text"))
        ).first()
        rows = docs.select(struct("*").alias("row"))
        if num_rows == num_ids and isinstance(
            docs.select("doc_id").schema[0].dataType, IntegralType
        ):
            return cls(
                rows.withColumn("doc", col("row.doc_id").cast("bigint")),
                text_bytes or 0,
            )
        # Including the source partition id lets the sort spread a heavily duplicated row across partitions.
        sort_keys = (asc_nulls_last("row.doc_id"), xxhash64("row.text"), "origin")
        sorted_rows = rows.withColumn("origin", spark_partition_id()).orderBy(
            *sort_keys
        )
        return cls(
            materialize(
                sorted_rows.select("row", monotonically_increasing_id().alias("doc"))
            ),
            text_bytes or 0,
        )

    @property
    def texts(self) -> DataFrame:
        """Each ``doc`` key with its ``text`` as bytes."""
        return self.rows.select("doc", to_utf8_bytes("row.text").alias("text"))

    @property
    def ids(self) -> DataFrame:
        """Each ``doc`` key with its original ``doc_id``."""
        return self.rows.select("doc", "row.doc_id")
