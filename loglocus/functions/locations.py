"""Parsing of ``city,region,country`` and ``city,country`` location strings. Fields are always kept verbatim."""

from pyspark.sql import Column
from pyspark.sql.functions import octet_length, substring_index, when

from loglocus.functions import ColumnOrName
from loglocus.functions.text import extract_field, strip_trailing_separators

# The two columns that identify a place.
PLACE_COLUMNS = ("city_name", "region_name")


def is_valid_location(location: ColumnOrName) -> Column:
    """Check whether the location has at least two fields after dropping trailing empty ones."""
    return strip_trailing_separators(location, ",").contains(",")


def parse_location(location: ColumnOrName) -> dict[str, Column]:
    """Parse a location into ``city_name`` and ``region_name``. Both are null if the location is invalid.

    A two-field location has no region, so ``region_name`` falls back to the city.
    """
    trimmed = strip_trailing_separators(location, ",")
    has_third_field = octet_length(trimmed) > octet_length(
        substring_index(location, ",", 2)
    )
    city = when(trimmed.contains(","), extract_field(location, ",", 1))
    return {
        "city_name": city,
        "region_name": when(has_third_field, extract_field(location, ",", 2)).otherwise(
            city
        ),
    }
