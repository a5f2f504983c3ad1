"""Column expressions for three-field RFC 4180 CSV. Unlike Spark's CSV writer, they always preserve line breaks."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    regexp_extract,
    replace,
    split,
    transform,
    when,
)

CRLF = "\r\n"

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_CSV_FIELD_PATTERN = '("(?:[^"]++|"")*+"|[^",]*+)'
_CSV_LINE_PATTERN = (
    rf"^{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN}\z"
)


def format_csv_line(*column_names: str) -> Column:
    """Format string columns as one CSV record without a line terminator. Nulls become empty fields."""
    return concat_ws(
        ",", *(_quote_field(coalesce(name, lit(""))) for name in column_names)
    )


def parse_csv_line(line: Column) -> Column:
    """Parse a line into unquoted fields. A line with quotes yields ``[]`` unless it is exactly three valid fields."""
    raw_fields = array(
        *(regexp_extract(line, _CSV_LINE_PATTERN, group) for group in (1, 2, 3))
    )
    return (
        when(~line.contains('"'), split(line, ","))
        .when(line.rlike(_CSV_LINE_PATTERN), transform(raw_fields, _unquote_field))
        .otherwise(array())
    )


def _quote_field(field: Column) -> Column:
    quoted = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
    return when(field.rlike(r'[",\r\n]'), quoted).otherwise(field)


def _unquote_field(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
