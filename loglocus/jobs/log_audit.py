"""Inventory and data quality checks for the raw logs."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    get,
    isnull,
    lit,
    row_number,
    split,
    translate,
    when,
)

from loglocus.functions.addresses import is_dotted_quad, is_ipv4
from loglocus.functions.aggregates import sum_or_zero
from loglocus.functions.dates import utc_date
from loglocus.jobs.ad_log import with_numeric_ip
from loglocus.limits import compute_num_partitions
from loglocus.operators.skew import to_comparable, collapse_hot_key_duplicates, quoted
from loglocus.sources.logs import DatedLog, in_month

_DAY_FOLDER_PATTERN = r"^(?!0000)[0-9]{4}_[0-9]{2}_[0-9]{2}\z"


def build_folder_inventory(
    logs: Mapping[str, DatedLog], year: str, month: str
) -> DataFrame:
    """List every folder of the given logs with its ``row_count`` and whether a run for the month reads it."""
    folder_sizes = (
        log.folder_sizes().withColumn("log_name", lit(name))
        for name, log in logs.items()
    )
    name_parts = split("log_dir", "_")
    return reduce(DataFrame.unionByName, folder_sizes).select(
        "log_name",
        "log_dir",
        get(name_parts, 0).alias("year_text"),
        get(name_parts, 1).alias("month_text"),
        in_month(year, month).alias("selected"),
        "row_count",
    )


def audit_deliveries(views: DataFrame) -> DataFrame:
    """Count duplicate, late-arriving and undated rows per folder.

    Rows that match on every column except ``log_dir`` are duplicates; one in the first folder is the original.
    A single shuffle co-locates duplicates, with the partition count scaled to the size of the log.
    Only hot keys whose duplicates would overload a task are pre-aggregated before the shuffle.
    """
    data_fields = [field for field in views.schema if field.name != "log_dir"]
    dedup_keys = {
        f"_value{index}": to_comparable(quoted(field.name), field.dataType)
        for index, field in enumerate(data_fields)
    }
    keyed_views = views.withColumns(
        {**dedup_keys, "_view_date": utc_date("ts")}
    ).select(*dedup_keys, "_view_date", "log_dir")
    num_partitions = compute_num_partitions(views.sparkSession, views.count())
    partitioned = collapse_hot_key_duplicates(
        keyed_views, list(dedup_keys), "_views"
    ).repartition(num_partitions, *dedup_keys)
    dedup_window = Window.partitionBy(*dedup_keys).orderBy(asc_nulls_last("log_dir"))
    daily_counts = (
        partitioned.withColumn("_is_original", row_number().over(dedup_window) == 1)
        .groupBy("log_dir", "_view_date")
        .agg(
            F.sum("_views").alias("views"), count_if("_is_original").alias("originals")
        )
    )
    return (
        daily_counts.withColumn("folder_date", _parse_folder_date(col("log_dir")))
        .groupBy("log_dir", "folder_date")
        .agg(
            F.sum("views").alias("row_count"),
            (F.sum("views") - F.sum("originals")).alias("repeat_rows"),
            sum_or_zero("views", where=col("_view_date") < col("folder_date")).alias(
                "late_rows"
            ),
            sum_or_zero("views", where=isnull("_view_date")).alias("undated_rows"),
        )
    )


def compute_ip_overlap(views: DataFrame, requests: DataFrame) -> DataFrame:
    """Count IPv4 addresses, views and requests by the IP's presence in the logs: ``both``, ``views_only`` or ``ads_only``."""
    view_ips = views.where(is_ipv4("ip")).select("ip", lit(True).alias("is_view"))
    request_ips = with_numeric_ip(requests.where(is_dotted_quad("ip"))).select(
        "ip", lit(False).alias("is_view")
    )
    ip_counts = (
        view_ips.unionByName(request_ips)
        .groupBy("ip")
        .agg(
            count_if("is_view").alias("views"),
            count_if(~col("is_view")).alias("requests"),
        )
    )
    presence = (
        when(col("requests") == 0, "views_only")
        .when(col("views") == 0, "ads_only")
        .otherwise("both")
    )
    return ip_counts.groupBy(presence.alias("presence")).agg(
        count("*").alias("ips"),
        F.sum("views").alias("views"),
        F.sum("requests").alias("requests"),
    )


def _parse_folder_date(folder_name: Column) -> Column:
    """Parse a folder name that is exactly ``YYYY_MM_DD``; return null for other formats or invalid dates."""
    return when(
        folder_name.rlike(_DAY_FOLDER_PATTERN),
        translate(folder_name, "_", "-").try_cast("date"),
    )
