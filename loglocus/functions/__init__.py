"""Column expressions for IP addresses, locations, strings and timestamps. All of them run in the JVM."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged, as Spark's built-in functions do."""
    return col(column) if isinstance(column, str) else column
