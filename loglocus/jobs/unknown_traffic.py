"""Where the traffic that the range file misses comes from, and so which ranges to add or extend."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    desc,
    least,
    lit,
    row_number,
    struct,
    when,
)

from loglocus.functions.addresses import (
    IPV4_MAX,
    format_cidr,
    is_ipv4,
    is_private,
    format_subnet,
    get_subnet_id,
)
from loglocus.functions.aggregates import sum_or_zero
from loglocus.jobs.coverage import compute_ip_coverage, unknown_ips
from loglocus.jobs.page_views import count_views_per_ip
from loglocus.operators.ordered import OrderedRows, max_aggregate, min_aggregate
from loglocus.operators.prefixes import heavy_prefixes
from loglocus.operators.range_index import RangeCover


def get_top_unknown_subnets(
    views: DataFrame, cover: RangeCover, limit: int = 100
) -> DataFrame:
    """The public /24 blocks with most unknown views, and the coverage that adding them in turn would gain."""
    unknown = unknown_ips(
        compute_ip_coverage(views.where(is_ipv4("ip") & ~is_private("ip")), cover)
    )
    blocks = unknown.groupBy(get_subnet_id("ip").alias("block")).agg(
        F.sum("views").alias("views"), count("*").alias("ips")
    )
    best_first = (desc("views"), "block")
    best = (
        blocks.orderBy(*best_first)
        .limit(limit)
        .withColumn("all_views", views.agg(count("*")).scalar())
    )
    # This window holds ``limit`` rows.
    by_rank = Window.orderBy(*best_first)
    return best.select(
        row_number().over(by_rank).alias("subnet_rank"),
        format_subnet("block").alias("subnet"),
        "views",
        "ips",
        (100 * F.sum("views").over(by_rank) / col("all_views")).alias("gain_percent"),
    )


def find_nearest_ranges(views: DataFrame, ranges: DataFrame) -> DataFrame:
    """For each unknown address, the range that ends closest below it and the one that starts closest above.

    Addresses and the starts of ranges are put in one order. An address is unknown if no range that
    starts before it reaches it, and the range that comes closest to that is its neighbour below.
    """
    addresses = (
        views.where("ip IS NOT NULL")
        .select("ip", lit(True).alias("is_address"))
        .distinct()
    )
    starts = ranges.select(
        col("ip_from").alias("ip"), lit(False).alias("is_address"), "line_id", "ip_to"
    )
    is_start = ~col("is_address")
    # Flipping the bits reverses the order of ids without overflow, so that ties go to the lowest.
    end = struct("ip_to", bitwise_not("line_id").alias("flipped_id"))
    scanned = (
        OrderedRows.by(
            addresses.unionByName(starts, allowMissingColumns=True),
            "ip",
            "is_address",
            "line_id",
        )
        .before(below=max_aggregate(when(is_start, end)))
        .after(above=min_aggregate(when(is_start, struct("ip", "line_id"))))
    )
    return scanned.rows.where(
        "is_address AND (below IS NULL OR below.ip_to < ip)"
    ).select(
        "ip",
        col("below.ip_to").alias("below_end"),
        bitwise_not("below.flipped_id").alias("below_line_id"),
        col("above.ip").alias("above_start"),
        col("above.line_id").alias("above_line_id"),
    )


def find_range_gaps(views: DataFrame, ranges: DataFrame) -> DataFrame:
    """Every hole that the ranges leave in the IPv4 space, with the views and addresses inside it.

    Addresses and the starts of ranges are put in one order. Those that lie beyond the *reach* of
    all earlier ranges belong to the hole that begins there, and the range among them closes it.
    """
    inside = ranges.where((col("ip_to") >= 0) & (col("ip_from") <= IPV4_MAX)).select(
        "ip_from", "ip_to"
    )
    # A range just beyond the last address closes the last hole.
    beyond = ranges.sparkSession.range(
        IPV4_MAX + 1, IPV4_MAX + 2, numPartitions=1
    ).select("id", "id")
    starts = (
        inside.union(beyond)
        .groupBy(col("ip_from").alias("ip"))
        .agg(F.max("ip_to").alias("ip_to"))
    )
    marks = starts.unionByName(
        count_views_per_ip(views.where(is_ipv4("ip"))), allowMissingColumns=True
    )
    # Nulls sort first, so a range comes before the address at which it starts.
    scanned = (
        OrderedRows.by(marks, "ip", "views").before(reach=max_aggregate("ip_to")).rows
    )
    return (
        scanned.withColumn(
            "gap_from", least(coalesce("reach", lit(-1)), lit(IPV4_MAX)) + 1
        )
        .where("ip >= gap_from")
        .groupBy("gap_from")
        .agg(
            (F.max("ip") - 1).alias("gap_to"),
            sum_or_zero("views").alias("views"),
            count("views").alias("ips"),
        )
        .where("gap_from <= gap_to")
    )


def find_heavy_hitter_prefixes(
    views: DataFrame, cover: RangeCover, one_in: int = 200
) -> DataFrame:
    """Unknown IPv4 traffic as the prefixes that each carry one view in ``one_in`` on their own."""
    blocks = heavy_prefixes(
        unknown_ips(compute_ip_coverage(views.where(is_ipv4("ip")), cover)), one_in
    )
    return blocks.select(
        format_cidr("block_start", "prefix_length").alias("cidr"), "views", "own_views"
    )
