"""A distributed Bloom filter stored as a DataFrame.

Spark's built-in filter is a single value that one task must build and every task must hold in memory.
"""

import math
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    col,
    expr,
    lit,
    pmod,
    xxhash64,
)

# Four values share a 64-bit word and set six bits each. This costs two bytes per value
# and gives a false positive rate of about 0.4%.
VALUES_PER_WORD = 4
BITS_PER_VALUE = 6
MIN_WORDS = 1024


@dataclass(frozen=True)
class BloomFilterTable:
    """A blocked Bloom filter stored as ``word`` and ``bits`` columns. A lookup is an equi-join on ``word``."""

    words: DataFrame
    word_count: int

    @classmethod
    def of(cls, df: DataFrame, column: str) -> Self:
        """Build a filter over ``column``, sized by its approximate distinct count."""
        distinct_count = df.agg(approx_count_distinct(column)).first()[0]
        word_count = max(math.ceil(distinct_count / VALUES_PER_WORD), MIN_WORDS)
        words = (
            _with_word_and_mask(df, column, word_count)
            .groupBy("word")
            .agg(bit_or("mask").alias("bits"))
        )
        return cls(words, word_count)

    def screen(self, distinct_df: DataFrame, column: str, output_col: str) -> DataFrame:
        """Add the membership flag ``output_col``, which is false only for values definitely not in the filter."""
        joined = _with_word_and_mask(distinct_df, column, self.word_count).join(
            self.words, "word", "left"
        )
        has_all_bits = col("bits").bitwiseAND(col("mask")).eqNullSafe(col("mask"))
        return joined.select(*distinct_df.columns, has_all_bits.alias(output_col))


def _with_word_and_mask(df: DataFrame, column: str, word_count: int) -> DataFrame:
    """Add each value's ``word`` index and ``mask``, taking bit positions from 6-bit slices of a second hash."""
    bits = (
        expr(f"shiftleft(1L, int(shiftright(bit_hash, {6 * n}) & 63))")
        for n in range(BITS_PER_VALUE)
    )
    return df.withColumn("bit_hash", xxhash64(lit(1), column)).withColumns(
        {
            "word": pmod(xxhash64(column), word_count),
            "mask": reduce(lambda a, b: a.bitwiseOR(b), bits),
        }
    )
