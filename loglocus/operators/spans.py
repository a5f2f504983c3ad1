"""Summarize a column's values as a few ranges for predicate pushdown against Parquet page statistics."""

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, expr, shiftright

# Values are bucketed into at most roughly _MAX_GROUPS groups; the closest are merged to leave at most _MAX_SPANS spans.
_MAX_GROUPS = 8192
_MAX_SPANS = 128
_GROUP_BITS = range(0, 64, 7)


def compute_covering_spans(df: DataFrame, column: Column) -> list[tuple[int, int]]:
    """Return a few closed ranges that cover every non-null value of an integer column and exclude its widest gaps."""
    values = df.select(column.alias("value")).dropna()
    group_counts = values.agg(
        *(approx_count_distinct(shiftright("value", bits)) for bits in _GROUP_BITS)
    ).first()
    bits = next(
        bits
        for bits, num_groups in zip(_GROUP_BITS, group_counts, strict=True)
        if num_groups <= _MAX_GROUPS
    )
    groups = values.groupBy(shiftright("value", bits)).agg(
        F.min("value"), F.max("value")
    )
    bounds = sorted((low, high) for _, low, high in groups.collect())
    indices_by_gap = sorted(
        range(1, len(bounds)), key=lambda i: bounds[i - 1][1] - bounds[i][0]
    )
    split_indices = sorted({0, *indices_by_gap[: _MAX_SPANS - 1], len(bounds)})
    return [
        (bounds[start][0], bounds[end - 1][1]) for start, end in pairwise(split_indices)
    ]


def is_in_spans(
    column: str,
    spans: Sequence[tuple[int, int]],
    format_literal: Callable[[int], str] = "{}L".format,
) -> Column:
    """Check whether a column falls in any span; ``format_literal`` renders bounds as SQL literals of the column's type."""
    predicates = [
        f"({column} >= {format_literal(low)} AND {column} <= {format_literal(high)})"
        for low, high in spans
    ]
    return expr(" OR ".join(predicates) or "false")
