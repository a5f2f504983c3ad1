"""Shared aggregates. Each uses a fixed-size buffer, so hot keys are partially aggregated before the shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    isnotnull,
    lit,
    min_by,
    negative,
    pmod,
    struct,
    when,
)

from loglocus.functions import ColumnOrName, as_column


def sum_or_zero(value: ColumnOrName, where: ColumnOrName | None = None) -> Column:
    """Sum ``value`` over all rows, or only those matching ``where``. Return 0 if there is nothing to sum."""
    filtered_value = (
        value if where is None else when(as_column(where), as_column(value))
    )
    return coalesce(F.sum(filtered_value), lit(0))


def single_value_or_null(value: ColumnOrName) -> Column:
    """Return the group's only distinct non-null value, or null if there is not exactly one."""
    min_value = F.min(value)
    return when(min_value == F.max(value), min_value)


def weighted_mode(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Return the non-null value with the highest ``weight``, or the smallest on a tie. Expects one row per value."""
    return min_by(value, when(isnotnull(value), struct(negative(weight), value)))


def count_distinct_mod_64(value: ColumnOrName) -> Column:
    """Count distinct values modulo 64 using a bitmask.

    The count is exact for small ranges such as the seconds of a minute; for hashes it
    saturates at 64. Unlike ``count_distinct``, it needs no extra shuffle.
    """
    bit = call_function("shiftleft", lit(1).cast("bigint"), pmod(value, 64).cast("int"))
    return coalesce(bit_count(bit_or(bit)), lit(0))
