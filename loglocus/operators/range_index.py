"""Range lookups implemented as equi-joins, supporting arbitrarily wide, nested or duplicate ranges.

Ranges are split into per-cell pieces by :mod:`loglocus.operators.cells`, and each cell's pieces are
made disjoint. A value then matches at most one row per tier, so a lookup never duplicates rows
and never compares a value with ranges outside its cell.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    inline,
    isnull,
    least,
    lit,
    octet_length,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from loglocus.limits import fits_broadcast
from loglocus.operators.cells import (
    SLOTS_PER_CELL,
    TIERS,
    cell_and_slot_sql,
    split_ranges_into_cells,
    tier_of,
)
from loglocus.operators.skew import skew_join
from loglocus.workspace import materialize_with_metric

# Estimated broadcast overhead per index row and per string value.
_ROW_OVERHEAD_BYTES = 96
_STRING_OVERHEAD_BYTES = 16
# Up to this size, one broadcast of the whole index is cheaper than one per tier.
_SHARED_BYTES = 8 * 2**20


class RangeIndex(ABC):
    """A materialized table of ``cell`` and ``entry``, whose size is measured as it is built.

    Tiers within the broadcast limit use a broadcast join; the others use a shuffle join.
    """

    def __init__(self, cells: DataFrame, row_bytes: Column):
        size_metric = array(
            *(expr(f"sum(if(tier = {tier}, bytes, 0))") for tier in TIERS)
        )
        with_sizes = cells.withColumns({"tier": tier_of("cell"), "bytes": row_bytes})
        self._cells, tier_sizes = materialize_with_metric(with_sizes, size_metric)
        # Skip empty tiers, but keep at least one so the output schema includes the lookup columns.
        self._tier_bytes = {
            tier: size for tier, size in enumerate(tier_sizes) if size
        } or {0: 0}
        self.is_broadcast = fits_broadcast(
            cells.sparkSession, sum(self._tier_bytes.values())
        )

    def attach(
        self,
        df: DataFrame,
        lookup_col: str = "ip",
        *,
        hot_keys_from: DataFrame | None = None,
    ) -> DataFrame:
        """Look up ``lookup_col`` in the index and add the result columns, preserving the input rows.

        If the column may be skewed, pass ``hot_keys_from``: either ``df`` or the log it was derived from.
        When the index is too large to broadcast, that DataFrame is sampled to find the hot keys to salt.
        """
        joined = df
        entry_cols = {tier: f"_entry{tier}" for tier in self._tier_bytes}
        for tier, entry_col in entry_cols.items():
            # Above the lowest tier, even distinct values can all fall in one cell and skew the join.
            sample_source = df if hot_keys_from is None and tier > 0 else hot_keys_from
            joined = self._join_tier(joined, lookup_col, tier, entry_col, sample_source)
        return joined.withColumns(self._answer(list(entry_cols.values()))).drop(
            *entry_cols.values()
        )

    def tally(self, df: DataFrame, count_col: str = "views") -> DataFrame:
        """Run :meth:`attach` ahead of an aggregation; each output row represents ``count_col`` input rows.

        A broadcast index is joined map-side. Otherwise duplicate rows are pre-aggregated,
        so that a high-traffic address is shuffled only once.
        """
        if self.is_broadcast:
            return self.attach(df.withColumn(count_col, lit(1)))
        return self.attach(
            df.groupBy(*df.columns).agg(count("*").alias(count_col)), hot_keys_from=df
        )

    def _join_tier(
        self,
        df: DataFrame,
        lookup_col: str,
        tier: int,
        entry_col: str,
        sample_source: DataFrame | None,
    ) -> DataFrame:
        """Add ``entry_col`` with the tier's entry that contains the lookup value, or null if none matches."""
        cell, slot = cell_and_slot_sql(lookup_col, tier)
        contains_slot = self._holds(entry_col, slot)
        # A small index reuses one broadcast for all tiers. A large one is filtered to the tier being joined.
        is_shared = (
            self.is_broadcast and sum(self._tier_bytes.values()) <= _SHARED_BYTES
        )
        cells = self._cells if is_shared else self._cells.where(col("tier") == tier)
        cells = cells.selectExpr("cell AS _cell", f"entry AS {entry_col}")
        can_broadcast = self.is_broadcast or fits_broadcast(
            df.sparkSession, self._tier_bytes[tier]
        )
        cells = broadcast(cells) if can_broadcast else cells.hint("merge")
        if can_broadcast or sample_source is None:
            return df.join(
                cells, expr(f"{cell} = _cell AND {contains_slot}"), "left"
            ).drop("_cell")
        keyed = df.withColumn("_cell", expr(cell))
        key_rows = sample_source.select(expr(cell).alias("_cell"))
        return skew_join(
            keyed, cells, ["_cell"], condition=expr(contains_slot), key_rows=key_rows
        ).drop("_cell")

    @abstractmethod
    def _holds(self, entry_col: str, slot: str) -> str:
        """Return a SQL predicate that checks whether an entry contains the given slot of its cell."""

    @abstractmethod
    def _answer(self, entry_cols: Sequence[str]) -> dict[str, Column]:
        """Build the output columns from each tier's matching entry, which is null if the tier has no match."""


class RangeCover(RangeIndex):
    """Adds ``covered``: whether any range contains the lookup value (false for null).

    Each cell's entry is a bitmap of its slots, stored as four 64-bit words.
    """

    def __init__(self, ranges: DataFrame):
        bitmap = array(
            *(
                bit_or(_slot_bitmask(word_index))
                for word_index in range(SLOTS_PER_CELL // 64)
            )
        )
        super().__init__(
            split_ranges_into_cells(ranges).groupBy("cell").agg(bitmap.alias("entry")),
            lit(_ROW_OVERHEAD_BYTES),
        )

    def _holds(self, entry_col: str, slot: str) -> str:
        return f"bit_get({entry_col}[shiftright({slot}, 6)], {slot} & 63) = 1"

    def _answer(self, entry_cols: Sequence[str]) -> dict[str, Column]:
        return {"covered": coalesce(*entry_cols).isNotNull()}


class RangeLookup(RangeIndex):
    """Adds the lowest matching ``line_id`` and its string ``payload_cols``, or nulls if no range matches.

    A cell has one entry per *segment*: a run of slots that resolve to the same line. Many lines share a
    payload. If the distinct payloads can be broadcast, segments store only a payload hash, so that the
    index stays small enough to be broadcast too.
    """

    def __init__(self, ranges: DataFrame, *payload_cols: str):
        self._texts, self._held = None, payload_cols
        segments = _split_into_segments(split_ranges_into_cells(ranges))
        row_bytes = lit(_ROW_OVERHEAD_BYTES)
        if payload_cols:
            lines = ranges.withColumn(
                "_texts", xxhash64(*payload_cols, *map(isnull, payload_cols))
            )
            payloads, payload_bytes = materialize_with_metric(
                lines.select("_texts", *payload_cols).distinct(),
                F.sum(_estimate_row_bytes(*payload_cols)),
            )
            if fits_broadcast(ranges.sparkSession, payload_bytes or 0):
                self._texts = broadcast(payloads)
                self._held = ("_texts",)
            else:
                row_bytes = _estimate_row_bytes(
                    *(f"entry.{name}" for name in payload_cols)
                )
            segments = segments.join(
                lines.select("line_id", *self._held), "line_id", "left"
            )
        cells = segments.select(
            "cell",
            struct("line_id", *self._held, "first_slot", "last_slot").alias("entry"),
        )
        super().__init__(cells, row_bytes)

    def attach(
        self,
        df: DataFrame,
        lookup_col: str = "ip",
        *,
        hot_keys_from: DataFrame | None = None,
    ) -> DataFrame:
        joined = super().attach(df, lookup_col, hot_keys_from=hot_keys_from)
        return (
            joined
            if self._texts is None
            else joined.join(self._texts, "_texts", "left").drop("_texts")
        )

    def _holds(self, entry_col: str, slot: str) -> str:
        return f"{entry_col}.first_slot <= {slot} AND {slot} <= {entry_col}.last_slot"

    def _answer(self, entry_cols: Sequence[str]) -> dict[str, Column]:
        first_match = least(*entry_cols) if len(entry_cols) > 1 else col(entry_cols[0])
        return {name: first_match[name] for name in ("line_id", *self._held)}


def _estimate_row_bytes(*string_cols: str) -> Column:
    """Estimate the broadcast size in bytes of a row with these string columns."""
    return sum(
        (
            _STRING_OVERHEAD_BYTES + zeroifnull(octet_length(name))
            for name in string_cols
        ),
        start=lit(_ROW_OVERHEAD_BYTES),
    )


def _slot_bitmask(word_index: int) -> Column:
    """Return the mask of slots that a piece covers in one 64-bit word of its cell's bitmap."""
    low, high = 64 * word_index, 64 * word_index + 63
    return expr(f"""CASE WHEN last_slot < {low} OR first_slot > {high} THEN 0L
                 ELSE shiftleft(-1L, greatest(first_slot - {low}, 0))
                      & shiftrightunsigned(-1L, greatest({high} - last_slot, 0)) END""")


def _split_into_segments(pieces: DataFrame) -> DataFrame:
    """Split each cell at piece boundaries and assign each segment the lowest ``line_id`` that covers it."""
    deduplicated = pieces.groupBy("cell", "first_slot", "last_slot").agg(
        F.min("line_id").alias("line_id")
    )
    # 256 slots allow 32,896 distinct pieces, which bounds the list no matter how many ranges overlap a cell.
    cells = deduplicated.groupBy("cell").agg(
        collect_list(struct("first_slot", "last_slot", "line_id")).alias("pieces")
    )
    split_points = expr(
        "sort_array(array_union(pieces.first_slot, transform(pieces, piece -> piece.last_slot + 1)))"
    )
    segments = expr(
        """transform(cuts, (cut, index) -> struct(
               cut AS first_slot,
               get(cuts, index + 1) - 1 AS last_slot,
               array_min(filter(pieces, p -> p.first_slot <= cut AND cut <= p.last_slot).line_id) AS line_id))"""
    )
    # Most cells have a single piece and need no splitting.
    has_multiple_pieces = F.size("pieces") > 1
    return (
        cells.withColumn("cuts", when(has_multiple_pieces, split_points))
        .select(
            "cell", inline(when(has_multiple_pieces, segments).otherwise(col("pieces")))
        )
        .where("line_id IS NOT NULL")
    )
