"""Hierarchical binning that turns a range join into an equi-join, for ranges of any width.

The 64-bit integer space is binned at four *tiers*, with *units* of 1, 2^16, 2^32 and 2^48 values.
A *cell* is a bin of 256 consecutive units, called its *slots*; at the lowest tier a cell is a /24 block.

A range is split into *segments* (contiguous slots in one cell) using the widest units it fully covers.
A typical range yields one or two segments, and even a range of 2^63 values yields fewer than 2,000.
A value maps to one cell per tier, and is in a range if and only if one of the range's segments has
the same cell and includes the value's slot.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pmod

TIERS = range(4)
SLOTS_PER_CELL = 256


def split_ranges_into_cells(ranges: DataFrame) -> DataFrame:
    """Split each range into disjoint segments, adding ``cell``, ``first_slot`` and ``last_slot``."""
    covered_units = (
        _explode_tiers(ranges)
        .selectExpr(
            "*", "16 * tier AS bits", "shiftleft(1L, 16 * tier) - 1 AS low_bits"
        )
        .selectExpr(
            "*",
            "shiftright(ip_from, bits) + if((ip_from & low_bits) = 0, 0, 1) AS first_unit",
            "shiftright(ip_to, bits) - if((ip_to & low_bits) = low_bits, 0, 1) AS last_unit",
        )
        .where("first_unit <= last_unit")
    )
    # Full groups of 65,536 units are covered by the next tier, so keep only the remainder at each end.
    remainders = (
        covered_units.selectExpr(
            "*",
            "explode(array_distinct(array(first_unit & -65536, last_unit & -65536))) AS base",
        )
        .selectExpr(
            "*",
            "greatest(first_unit, base) AS low",
            "least(last_unit, base + 65535) AS high",
        )
        .where("high - low < 65535")
    )
    blocks = remainders.selectExpr(
        "*", "explode(sequence(shiftright(low, 8), shiftright(high, 8))) AS block"
    )
    return blocks.selectExpr(
        *ranges.columns,
        f"{_cell_key_sql('block', 'tier')} AS cell",
        "cast(greatest(low - block * 256, 0) AS int) AS first_slot",
        "cast(least(high - block * 256, 255) AS int) AS last_slot",
    )


def explode_cell_slots(df: DataFrame, value_col: str) -> DataFrame:
    """Explode each row into one row per tier, adding the ``cell`` and ``slot`` of ``value_col``."""
    cell, slot = cell_and_slot_sql(value_col, "tier")
    return _explode_tiers(df).selectExpr(
        *df.columns, f"{cell} AS cell", f"{slot} AS slot"
    )


def cell_and_slot_sql(value_col: str, tier: int | str) -> tuple[str, str]:
    """Return SQL expressions for the cell and slot of ``value_col``. ``tier`` is an integer or a column name."""
    unit = f"shiftright(cast({value_col} AS bigint), 16 * {tier})"
    return _cell_key_sql(f"shiftright({unit}, 8)", tier), f"cast({unit} & 255 AS int)"


def tier_of(cell_col: str) -> Column:
    """Extract the tier from a cell key."""
    return pmod(cell_col, len(TIERS))


def _cell_key_sql(block: str, tier: int | str) -> str:
    """Return SQL that packs a 256-unit block and its tier into one integer, so all tiers share a single join key."""
    return f"{block} * {len(TIERS)} + {tier}"


def _explode_tiers(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", f"explode(sequence(0, {TIERS[-1]})) AS tier")
