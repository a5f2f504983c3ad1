"""Column expressions for splitting and decoding strings. Separators must be single characters."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    lit,
    make_valid_utf8,
    rtrim,
    split,
    substring_index,
    when,
)

from loglocus.functions import ColumnOrName, as_column


def extract_field(text: ColumnOrName, separator: str, position: int) -> Column:
    """Extract the field at the 1-based ``position``. The string must have at least that many fields.

    This only scans bytes, whereas ``split_part`` compiles a pattern for every row.
    """
    prefix = substring_index(text, separator, position)
    return prefix if position == 1 else substring_index(prefix, separator, -1)


def strip_trailing_separators(text: ColumnOrName, separator: str) -> Column:
    """Strip trailing separators. Most strings have none, so check first to skip the more expensive trim."""
    text = as_column(text)
    return when(text.endswith(separator), rtrim(text, lit(separator))).otherwise(text)


def split_fields(text: ColumnOrName, separator: str) -> Column:
    """Split a string and drop its trailing empty fields.

    Leading and inner empty fields are preserved. An empty string yields one empty field, while
    a string containing only separators yields an empty array.
    """
    text = as_column(text)
    trimmed = strip_trailing_separators(text, separator)
    # The JVM splits without a regex engine when the pattern is one plain or one escaped character.
    pattern = separator if separator.isalnum() else f"\\{separator}"
    return when(text.endswith(separator) & (trimmed == ""), array()).otherwise(
        split(trimmed, pattern)
    )


def decode_utf8(raw_bytes: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, replacing each maximal ill-formed subpart with one U+FFFD."""
    return make_valid_utf8(as_column(raw_bytes).cast("string"))
