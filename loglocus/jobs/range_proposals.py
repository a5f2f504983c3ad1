"""Infer subnet locations from the ad log to propose new ranges and validate existing ones."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    isnull,
    lit,
    shiftleft,
    struct,
    when,
    zeroifnull,
)

from loglocus.functions.addresses import format_cidr, format_subnet, get_subnet_id
from loglocus.functions.aggregates import single_value_or_null, sum_or_zero
from loglocus.functions.locations import PLACE_COLUMNS
from loglocus.jobs.ad_log import (
    get_ip_regions,
    with_numeric_ip,
    get_reported_places,
    with_place,
)
from loglocus.jobs.locate import build_place_lookup
from loglocus.operators.ordered import assign_run_ids
from loglocus.operators.prefixes import find_single_label_prefixes
from loglocus.operators.range_index import RangeCover
from loglocus.sinks.exports import write_range_file

# The directory has no countries, but a label's second field is only parsed as a region if a third is present.
UNKNOWN_COUNTRY = "-"
# Minimum number of distinct IPs required for consensus in a /24 block.
MIN_VOTERS = 3


def compute_subnet_consensus(
    requests: DataFrame, ranges: DataFrame, min_voters: int = MIN_VOTERS
) -> DataFrame:
    """Find /24 blocks where one place wins a majority vote. Each IP votes once per place it reports."""
    return _get_consensus_blocks(requests, ranges, min_voters).select(
        format_subnet("block").alias("subnet"),
        *PLACE_COLUMNS,
        "votes",
        "total_votes",
        "is_listed"
    )


def propose_new_ranges(
    requests: DataFrame,
    ranges: DataFrame,
    views: DataFrame,
    min_voters: int = MIN_VOTERS,
) -> DataFrame:
    """Return fully uncovered :func:`compute_subnet_consensus` blocks as ranges, with the ``views`` each would cover."""
    block_views = views.groupBy(get_subnet_id("ip").alias("block")).agg(
        count("*").alias("views")
    )
    uncovered_blocks = _get_consensus_blocks(requests, ranges, min_voters).where(
        "NOT is_listed"
    )
    start_ip = shiftleft("block", 8)
    return uncovered_blocks.join(block_views, "block", "left").select(
        start_ip.alias("ip_from"),
        (start_ip + 255).alias("ip_to"),
        *PLACE_COLUMNS,
        zeroifnull("views").alias("views")
    )


def compute_range_agreement(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """For each range with a place, count all ``records``, those matching its region, and those also matching its city."""
    reported_places = (
        with_numeric_ip(with_place(records))
        .select("ip", *PLACE_COLUMNS)
        .toDF("ip", "reported_city", "reported_region")
    )
    same_region = col("reported_region") == col("region_name")
    same_city = col("reported_city") == col("city_name")
    return (
        build_place_lookup(ranges)
        .tally(reported_places, "records")
        .where("city_name IS NOT NULL")
        .groupBy("line_id")
        .agg(
            F.sum("records").alias("records"),
            sum_or_zero("records", where=same_region).alias("same_region"),
            sum_or_zero("records", where=same_region & same_city).alias("same_place"),
        )
    )


def build_ranges_from_directory(entries: DataFrame) -> DataFrame:
    """Merge successive listed IPs with the same place and /24 block into ranges, ignoring IPs with several places."""
    ip_places = (
        with_numeric_ip(entries)
        .withColumn("block", get_subnet_id("ip"))
        # All steps reuse this shuffle. A block has 256 IPs, each with at most a few string forms and entries.
        .repartition("block")
        .groupBy("block", "ip")
        .agg(single_value_or_null(struct(*PLACE_COLUMNS)).alias("place"))
        .where("place IS NOT NULL")
    )
    return (
        assign_run_ids(
            ip_places, col("place"), Window.partitionBy("block").orderBy("ip")
        )
        .groupBy("block", "run", "place.city_name", "place.region_name")
        .agg(
            F.min("ip").alias("ip_from"),
            F.max("ip").alias("ip_to"),
            count("*").alias("ips"),
        )
        .select("ip_from", "ip_to", *PLACE_COLUMNS, "ips")
    )


def write_located_ranges(ranges: DataFrame, folder: str) -> None:
    """Write a range file with labels built from ``city_name`` and ``region_name``."""
    write_range_file(
        ranges.withColumn(
            "label", concat_ws(",", *PLACE_COLUMNS, lit(UNKNOWN_COUNTRY))
        ),
        folder,
    )


def find_region_prefixes(requests: DataFrame) -> DataFrame:
    """Find the largest CIDR blocks, up to /16, whose valid requests all report the same region."""
    blocks = find_single_label_prefixes(
        get_ip_regions(requests).withColumnRenamed("region_name", "label")
    )
    return blocks.select(
        format_cidr("block_start", "prefix_length").alias("cidr"),
        col("label").alias("region_name"),
        "ips",
    )


def _get_consensus_blocks(
    requests: DataFrame, ranges: DataFrame, min_voters: int
) -> DataFrame:
    votes = (
        get_reported_places(requests)
        .distinct()
        .withColumn("block", get_subnet_id("ip"))
    )
    # In a single pass, produce one row per (block, IP) and one row, with a null ip, per (block, place).
    vote_counts = votes.groupingSets(
        [("block", "ip"), ("block", *PLACE_COLUMNS)], "block", "ip", *PLACE_COLUMNS
    ).agg(count("*").alias("votes"))
    is_place_row = isnull("ip")
    blocks = vote_counts.groupBy("block").agg(
        count("ip").alias("voters"),
        sum_or_zero("votes", where=is_place_row).alias("total_votes"),
        F.max(when(is_place_row, struct("votes", *PLACE_COLUMNS))).alias("winner"),
    )
    consensus_blocks = blocks.where(col("voters") >= min_voters).where(
        "2 * winner.votes > total_votes"
    )
    coverage_index = RangeCover(
        ranges.withColumns(
            {bound: get_subnet_id(bound) for bound in ("ip_from", "ip_to")}
        )
    )
    with_coverage = coverage_index.attach(consensus_blocks, "block")
    return with_coverage.select(
        "block", "winner.*", "total_votes", col("covered").alias("is_listed")
    )
