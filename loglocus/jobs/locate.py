"""Geolocate page views using the range file or the directory."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    grouping,
    isnotnull,
    isnull,
    lag,
    last,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from loglocus.functions.addresses import is_dotted_quad
from loglocus.functions.aggregates import weighted_mode, sum_or_zero
from loglocus.functions.dates import utc_date
from loglocus.functions.locations import PLACE_COLUMNS, parse_location
from loglocus.jobs.ad_log import with_numeric_ip
from loglocus.jobs.archive import get_ip_places_by_run
from loglocus.jobs.coverage import with_view_percent
from loglocus.jobs.page_views import filter_views_with_ip_and_ts, count_views_per_ip
from loglocus.limits import (
    get_max_rows_per_task,
    scale_shuffle_partitions,
    compute_num_partitions,
)
from loglocus.operators.intervals import boundaries, steps_to_intervals
from loglocus.operators.lanes import GroupTaskAllocation
from loglocus.operators.range_index import RangeLookup
from loglocus.operators.skew import (
    HotKeys,
    explode_salts,
    assign_salt,
    join_by_task,
    with_parts,
)
from loglocus.sinks.log_folders import write_log_folders
from loglocus.sinks.replace import replacing_folders
from loglocus.sources.files import escape_glob
from loglocus.sources.logs import PAGE_VIEW_COLUMNS, FolderLog
from loglocus.sources.text import path_element
from loglocus.workspace import materialize


def build_place_lookup(ranges: DataFrame) -> RangeLookup:
    """Build a lookup from an IP to the ``line_id``, ``city_name`` and ``region_name`` of its first matching range."""
    return RangeLookup(ranges.withColumns(parse_location("label")), *PLACE_COLUMNS)


def geolocate_views(views: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add place columns to the views, partitioned so each task has a bounded number of rows from few folders.

    Writing by folder sorts each task's rows, so the views are shuffled once into tasks allocated to their
    folder. If the lookup is broadcast, a log that fits in one task skips the shuffle. Without a broadcast,
    only the distinct IPs of each folder are looked up.
    """
    spark = views.sparkSession
    place_lookup = build_place_lookup(ranges)
    row_count = views.count()
    if place_lookup.is_broadcast and row_count <= get_max_rows_per_task(spark):
        return place_lookup.attach(views)
    allocation = GroupTaskAllocation(
        views, "log_dir", compute_num_partitions(spark, row_count)
    )
    if place_lookup.is_broadcast:
        return place_lookup.attach(allocation.deal(views))
    ip_counts = materialize(
        views.groupBy("log_dir", "ip").agg(count("*").alias("views"))
    )
    hot_ips = HotKeys.of(ip_counts, ["log_dir", "ip"], col("views"))

    def with_salt_and_task(df: DataFrame, salt: Column) -> DataFrame:
        salted = with_parts(df, hot_ips).withColumn("_salt", salt).drop("_parts")
        return allocation.with_task(salted, xxhash64("ip"), col("_salt"))

    replicated_ips = with_salt_and_task(
        place_lookup.attach(ip_counts.drop("views")), explode_salts(col("_parts"))
    )
    salted_views = with_salt_and_task(views, assign_salt(views, col("_parts")))
    return join_by_task(
        salted_views,
        replicated_ips,
        ["log_dir", "ip", "_salt"],
        allocation.tasks,
        "left",
    )


def write_geolocated_views(
    views: DataFrame, ranges: DataFrame, output: str
) -> DataFrame:
    """Write geolocated views to ``<output>/<log_dir>`` as a separate log and return the full stored log.

    Only folders present in ``views`` are overwritten.
    """
    spark = views.sparkSession
    with scale_shuffle_partitions(spark, views.count()):
        located = geolocate_views(views.drop("line_id", *PLACE_COLUMNS), ranges)
        with replacing_folders(spark, output) as staging:
            write_log_folders(located, staging)
    folders = (
        escape_glob(f"{output}/{name}")
        for name in FolderLog(spark, output, PAGE_VIEW_COLUMNS).folders()
    )
    return (
        spark.read.schema(located.drop("log_dir").schema)
        .parquet(*folders)
        .withColumn("log_dir", path_element(-2))
    )


def aggregate_traffic_by_place(views: DataFrame, ranges: DataFrame) -> DataFrame:
    """Count ``views``, distinct ``ips`` and distinct ``visitors`` per city, per region and in total.

    An IP has one place, so IP counts are additive across rollup levels. A visitor may have several places,
    so at each level it is attributed to just one of its cities to make visitor counts additive too.
    """
    place_lookup = build_place_lookup(ranges)
    located_ips = place_lookup.attach(count_views_per_ip(views))
    ip_counts = located_ips.groupBy(*PLACE_COLUMNS).agg(
        F.sum("views").alias("views"), count("ip").alias("ips")
    )

    located_visitors = place_lookup.tally(
        views.where("visitor_id IS NOT NULL").select("ip", "visitor_id")
    )
    # Each visitor's window partition has one row per city.
    visitor_window = Window.partitionBy("visitor_id").orderBy("region_name")
    region = struct("region_name")
    visitor_counts = (
        located_visitors.select("visitor_id", *PLACE_COLUMNS)
        .distinct()
        .withColumn("previous", lag(region).over(visitor_window))
        .groupBy(*PLACE_COLUMNS)
        .agg(
            count("*").alias("city_visitors"),
            count_if(~region.eqNullSafe(col("previous"))).alias("region_visitors"),
            count_if(isnull("previous")).alias("total_visitors"),
        )
    )
    levels = ("city", "region", "total")
    return (
        ip_counts.unionByName(visitor_counts, allowMissingColumns=True)
        .rollup("region_name", "city_name")
        .agg(
            _select_by_rollup_level(*map(lit, levels)).alias("breakdown"),
            F.sum("views").alias("views"),
            F.sum("ips").alias("ips"),
            _select_by_rollup_level(
                *(sum_or_zero(f"{level}_visitors") for level in levels)
            ).alias("visitors"),
        )
        .select("breakdown", "region_name", "city_name", "views", "ips", "visitors")
    )


def geolocate_by_directory(ip_counts: DataFrame, entries: DataFrame) -> DataFrame:
    """Look up directory places for ``ip_counts``, which has one row per numeric ``ip`` with its ``views``."""
    return (
        with_numeric_ip(entries)
        .join(ip_counts, "ip")
        .select("ip", *PLACE_COLUMNS, "views")
        .distinct()
    )


def summarize_geolocation_sources(
    ip_coverage: DataFrame, entries: DataFrame
) -> DataFrame:
    """Count IPs and views per ``located_by`` source: ``range``, ``directory`` (as a fallback) or ``nothing``.

    ``ip_coverage`` has one row per numeric ``ip``, including null, with its ``views`` and ``covered`` flag.
    """
    directory_ips = (
        with_numeric_ip(entries).select("ip", lit(True).alias("listed")).distinct()
    )
    located_by = (
        when(col("covered"), "range")
        .when(col("listed"), "directory")
        .otherwise("nothing")
    )
    return with_view_percent(
        ip_coverage.join(directory_ips, "ip", "left")
        .groupBy(located_by.alias("located_by"))
        .agg(count("ip").alias("ips"), F.sum("views").alias("views"))
    )


def geolocate_daily_views(views: DataFrame, archive: DataFrame) -> DataFrame:
    """Count ``views`` per IP and UTC day, with the place from the latest run listing the IP as of that day.

    The place is null if that run has several places for the IP. The as-of lookup uses a union and a
    time-ordered window instead of a join, so an IP has at most two rows per day in the window.
    """
    daily_views = (
        filter_views_with_ip_and_ts(views)
        .groupBy("ip", utc_date("ts").alias("view_date"))
        .agg(count("*").alias("views"))
    )
    run_places = get_ip_places_by_run(
        with_numeric_ip(archive.where(is_dotted_quad("ip")))
    ).select(
        "ip",
        col("run_date").alias("view_date"),
        struct("run_date", "place").alias("listing"),
    )
    # Archive rows have null views, so they sort before the view counts for the same day.
    as_of_window = (
        Window.partitionBy("ip")
        .orderBy("view_date", "views")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        daily_views.unionByName(run_places, allowMissingColumns=True)
        .withColumn("latest", last("listing", ignorenulls=True).over(as_of_window))
        .where("views IS NOT NULL")
        .select("ip", "view_date", "views", "latest.run_date", "latest.place.*")
    )


def build_lookup_table(ranges: DataFrame, archive: DataFrame) -> DataFrame:
    """Build disjoint, maximal ranges with a place and its ``source``: ``directory``, falling back to ``range``.

    The directory takes precedence if the IP's latest run has exactly one place, with non-null city and region.
    """
    run_places = get_ip_places_by_run(
        with_numeric_ip(archive.where(is_dotted_quad("ip")))
    )
    latest_places = run_places.groupBy("ip").agg(
        F.max(struct("run_date", "place"))["place"].alias("listed")
    )
    directory_places = materialize(
        latest_places.where(
            "listed.city_name IS NOT NULL AND listed.region_name IS NOT NULL"
        )
    )
    positions = boundaries(
        ranges.select("ip_from", "ip_to").union(directory_places.select("ip", "ip"))
    )
    range_places = build_place_lookup(ranges).attach(positions, "position")
    steps = range_places.join(
        directory_places.withColumnRenamed("ip", "position"), "position", "left"
    )
    source = when(isnotnull("listed"), "directory").when(isnotnull("line_id"), "range")
    located = steps.withColumns(
        {
            "source": source,
            **{name: coalesce(f"listed.{name}", name) for name in PLACE_COLUMNS},
        }
    )
    return steps_to_intervals(located, [*PLACE_COLUMNS, "source"]).where(
        "source IS NOT NULL"
    )


def infer_visitor_home_locations(views: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return the place where each visitor was seen on the most UTC days, with ``home_days`` and total ``located_days``.

    Ties are broken by region, then city, ascending. The placeholder cookie ID 0 is excluded.
    """
    visitor_views = (
        filter_views_with_ip_and_ts(views)
        .where("visitor_id != 0")
        .select("ip", "visitor_id", utc_date("ts").alias("day"))
    )
    located = (
        build_place_lookup(ranges).tally(visitor_views).where("city_name IS NOT NULL")
    )
    # Set size is bounded by the range file's places. Attribute each day to one place to keep day counts additive.
    daily_places = located.groupBy("visitor_id", "day").agg(
        collect_set(struct("region_name", "city_name")).alias("places")
    )
    exploded = daily_places.select(
        "visitor_id", posexplode("places").alias("position", "place")
    )
    place_counts = exploded.groupBy("visitor_id", "place").agg(
        count("*").alias("days"), count_if(col("position") == 0).alias("own_days")
    )
    home_locations = place_counts.groupBy("visitor_id").agg(
        weighted_mode("place", "days").alias("home"),
        F.max("days").alias("home_days"),
        F.sum("own_days").alias("located_days"),
    )
    return home_locations.select(
        "visitor_id", "home.city_name", "home.region_name", "home_days", "located_days"
    )


def _select_by_rollup_level(city: Column, region: Column, total: Column) -> Column:
    """Select the value for the row's grouping level in a rollup by region and city."""
    return (
        when(grouping("city_name") == 0, city)
        .when(grouping("region_name") == 0, region)
        .otherwise(total)
    )
