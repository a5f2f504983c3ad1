"""Clean place names and detect region changes in the ad log."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    count,
    get,
    lag,
    regexp_replace,
    trim,
    when,
)

from loglocus.functions.aggregates import weighted_mode, sum_or_zero
from loglocus.functions.dates import utc_date
from loglocus.functions.locations import is_valid_location
from loglocus.functions.text import split_fields
from loglocus.jobs.ad_log import is_valid, count_requests_by_location, with_place
from loglocus.operators.skew import with_group_totals
from loglocus.workspace import materialize


def find_spelling_variants(requests: DataFrame) -> DataFrame:
    """Map each city to its most frequent spelling among variants that differ only in case, spaces or accents."""
    located = with_place(count_requests_by_location(requests)).where(
        "city_name IS NOT NULL"
    )
    city_counts = located.groupBy("city_name").agg(F.sum("requests").alias("requests"))
    normalized = materialize(
        city_counts.withColumn("folded_name", _normalize_name("city_name"))
    ).where("folded_name != ''")
    variants = with_group_totals(
        normalized,
        ["folded_name"],
        preferred_name=weighted_mode("city_name", "requests"),
    )
    return variants.select("city_name", "folded_name", "preferred_name", "requests")


def infer_missing_regions(requests: DataFrame) -> DataFrame:
    """Infer the region of each ``city,country`` location from the city's most frequent region in full locations."""
    fields = split_fields("location", ",")
    city, second_field, third_field = (get(fields, index) for index in range(3))
    region_counts = (
        count_requests_by_location(requests)
        .where(is_valid_location("location"))
        .groupBy(
            city.alias("city_name"),
            coalesce(third_field, second_field).alias("country"),
            third_field.isNull().alias("is_short"),
            when(third_field.isNotNull() & (second_field != ""), second_field).alias(
                "region"
            ),
        )
        .agg(F.sum("requests").alias("requests"))
    )
    cities = region_counts.groupBy("city_name", "country").agg(
        sum_or_zero("requests", where="is_short").alias("short_requests"),
        count("region").alias("candidate_regions"),
        weighted_mode("region", "requests").alias("region_name"),
    )
    return cities.where("short_requests > 0")


def detect_region_changes(requests: DataFrame) -> DataFrame:
    """Find the UTC days on which an IP's most frequent region differs from that of its previous active day."""
    daily_regions = (
        with_place(requests.where("ts IS NOT NULL").where(is_valid()))
        .groupBy("ip", utc_date("ts").alias("move_date"), "region_name")
        .agg(count("*").alias("requests"))
        .groupBy("ip", "move_date")
        .agg(weighted_mode("region_name", "requests").alias("new_region"))
    )
    # Each IP's window partition has one row per day, regardless of request volume.
    ip_window = Window.partitionBy("ip").orderBy("move_date")
    with_previous = daily_regions.select(
        "ip",
        "move_date",
        lag("move_date").over(ip_window).alias("previous_date"),
        lag("new_region").over(ip_window).alias("old_region"),
        "new_region",
    )
    return with_previous.where("old_region != new_region")


def _normalize_name(column_name: str) -> Column:
    """Lowercase a name and strip accents and extra spaces. Uses a UDF because Spark lacks Unicode decomposition."""

    @arrow_udf("string")
    def strip_accents_and_lowercase(names: pa.Array) -> pa.Array:
        decomposed = (unicodedata.normalize("NFD", text) for text in names.to_pylist())
        unaccented = (
            "".join(char for char in text if unicodedata.category(char) != "Mn")
            for text in decomposed
        )
        return pa.array([text.lower() for text in unaccented], pa.string())

    return trim(regexp_replace(strip_accents_and_lowercase(column_name), " +", " "))
