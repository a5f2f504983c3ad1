"""Validate and transform the range file. Where ranges overlap, the lowest ``line_id`` takes precedence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from loglocus.functions.addresses import IPV4_MAX, format_cidr
from loglocus.functions.aggregates import sum_or_zero
from loglocus.jobs.page_views import count_views_per_ip
from loglocus.limits import get_shuffle_partitions
from loglocus.operators.cells import split_ranges_into_cells, explode_cell_slots
from loglocus.operators.intervals import (
    split_into_cidr_blocks,
    boundaries,
    steps_to_intervals,
    merge_intervals,
)
from loglocus.operators.ordered import OrderedRows, total
from loglocus.operators.range_index import RangeLookup
from loglocus.operators.skew import (
    HotKeys,
    explode_salts,
    join_by_task,
    with_group_totals,
    with_parts,
)
from loglocus.sinks.exports import write_with_quarantine
from loglocus.workspace import materialize

_LINES_PER_CHUNK = 256


def write_validated_ranges(parsed: DataFrame, output: str) -> DataFrame:
    """Write the ``ok`` lines as a typed table and quarantine the others with their raw text."""
    return write_with_quarantine(parsed, col("status") == "ok", output)


def coalesce_ranges(ranges: DataFrame) -> DataFrame:
    """Merge ranges into the minimal set covering the same IPs, each with its ``source_lines`` count."""
    return merge_intervals(ranges).withColumnRenamed("parts", "source_lines")


def flatten_ranges(ranges: DataFrame) -> DataFrame:
    """Return disjoint, maximal ranges that preserve each IP's effective ``label``."""
    steps = _with_label(boundaries(ranges), ranges, "label")
    return steps_to_intervals(steps, ["label"]).where("label IS NOT NULL")


def diff_range_versions(old_ranges: DataFrame, new_ranges: DataFrame) -> DataFrame:
    """Return the IP intervals ``added``, ``removed`` or ``relabelled`` between two versions of the range file."""
    positions = boundaries(old_ranges.unionByName(new_ranges))
    steps = _with_label(
        _with_label(positions, old_ranges, "old_label"), new_ranges, "new_label"
    )
    change_kind = (
        when(isnull("old_label"), "added")
        .when(isnull("new_label"), "removed")
        .otherwise("relabelled")
    )
    return (
        steps_to_intervals(steps, ["old_label", "new_label"])
        .where("old_label IS DISTINCT FROM new_label")
        .withColumn("change_kind", change_kind)
    )


def find_shadowed_ranges(ranges: DataFrame) -> DataFrame:
    """Find ranges fully covered by earlier lines. All can be deleted without changing any lookup result."""
    # The first matching line can only change at a boundary, so checking the boundaries is sufficient.
    matched_line_ids = (
        RangeLookup(ranges)
        .attach(boundaries(ranges), "position")
        .select("line_id")
        .distinct()
    )
    return ranges.join(matched_line_ids, "line_id", "left_anti")


def find_label_conflicts(ranges: DataFrame) -> DataFrame:
    """Find pairs of overlapping ranges with different, non-empty labels.

    Two ranges overlap if and only if one, the *inner*, starts inside the other. Starts and segments are chunked
    by cell, slots and label. Only chunk pairs with different labels are exploded, so same-label ranges are
    never paired. Each cell is salted according to its candidate pair count, even if it has few input rows.
    """
    labelled = materialize(
        ranges.where("label != ''").select("line_id", "ip_from", "ip_to", "label")
    )
    segments = _chunk_lines(
        split_ranges_into_cells(labelled), "first_slot", "last_slot"
    )
    starts = _chunk_lines(
        explode_cell_slots(labelled, "ip_from").join(
            segments.select("cell").distinct(), "cell"
        ),
        "slot",
    )
    hot_cells = HotKeys.of(
        _count_candidate_pairs(starts, segments), ["cell"], col("pairs")
    )
    starts = with_parts(starts, hot_cells)
    segments = with_parts(segments, hot_cells)
    base_task = F.hash("cell").cast("bigint")
    num_salts = col("_parts")
    lines_for_salt = F.filter(
        "lines", lambda line: pmod(xxhash64(line.line_id), num_salts) == col("part")
    )
    used_salts = array_distinct(
        transform("lines", lambda line: pmod(xxhash64(line.line_id), num_salts))
    )
    salted = starts.withColumn("part", explode(used_salts)).select(
        "cell",
        "slot",
        col("label").alias("inner_label"),
        lines_for_salt.alias("inners"),
        "part",
    )
    replicated = segments.withColumn("part", explode_salts(num_salts))
    salted, replicated = (
        df.withColumn("_task", base_task + col("part")).drop("part")
        for df in (salted, replicated)
    )

    is_conflict = expr("slot BETWEEN first_slot AND last_slot AND inner_label != label")
    num_partitions = max(
        get_shuffle_partitions(ranges.sparkSession),
        hot_cells.most_parts if hot_cells else 1,
    )
    joined = join_by_task(
        salted, replicated, ["cell"], num_partitions, "inner", is_conflict
    )
    inner_ranges = joined.select(
        "lines", inline("inners").alias("inner_id", "inner_from", "inner_to")
    )
    # Ranges with the same start match in both directions; keep only one of the two pairs.
    pairs = inner_ranges.select("*", inline("lines")).where(
        "inner_from > ip_from OR inner_id > line_id"
    )
    return pairs.select(
        least("line_id", "inner_id").alias("first_line_id"),
        greatest("line_id", "inner_id").alias("second_line_id"),
        col("inner_from").alias("overlap_from"),
        least("ip_to", "inner_to").alias("overlap_to"),
    )


def compute_range_usage(ranges: DataFrame, views: DataFrame) -> DataFrame:
    """Count the ``views`` and ``ips`` in each range, and the ``first_hit_views`` not matched by an earlier line.

    A range's traffic is the difference between the running totals at its end and start, which avoids
    joining each IP to every range that contains it.
    """
    ip_counts = materialize(count_views_per_ip(views.where("ip IS NOT NULL")))
    # ``side`` orders rows at the same IP (range start, address, range end) and gives the sign of the running total.
    side = col("side")
    bounds = ranges.selectExpr(
        "line_id", "stack(2, ip_from, -1, ip_to, 1) AS (ip, side)"
    )
    sweep_events = bounds.unionByName(
        ip_counts.withColumns({"side": lit(0), "ips": lit(1)}), allowMissingColumns=True
    )
    running_totals = OrderedRows.by(sweep_events, "ip", "side", "line_id").before(
        all_views=total("views"), all_ips=total("ips")
    )
    signed_totals = running_totals.rows.where(side != 0).select(
        "line_id",
        (side * col("all_views")).alias("views"),
        (side * col("all_ips")).alias("ips"),
    )
    matched_ips = RangeLookup(ranges).attach(ip_counts).where("line_id IS NOT NULL")
    first_hits = matched_ips.select("line_id", col("views").alias("first_hit_views"))
    aggregates = (
        sum_or_zero(name).alias(name) for name in ("views", "ips", "first_hit_views")
    )
    return (
        signed_totals.unionByName(first_hits, allowMissingColumns=True)
        .groupBy("line_id")
        .agg(*aggregates)
    )


def ranges_to_cidr(ranges: DataFrame) -> DataFrame:
    """Split the IPv4 part of each range into the minimal set of CIDR blocks, each with its ``addresses`` count."""
    clamped_bounds = {
        "ip_from": greatest("ip_from", lit(0)),
        "ip_to": least("ip_to", lit(IPV4_MAX)),
    }
    blocks = split_into_cidr_blocks(
        ranges.withColumns(clamped_bounds).where("ip_from <= ip_to")
    )
    return blocks.select(
        "line_id",
        format_cidr("block_start", "prefix_length").alias("cidr"),
        "addresses",
    )


def _chunk_lines(lines: DataFrame, *slot_columns: str) -> DataFrame:
    """Collect lines with the same cell, slots and label into arrays of up to roughly ``_LINES_PER_CHUNK`` lines."""
    group_keys = ["cell", *slot_columns, "label"]
    with_counts = with_group_totals(lines, group_keys, bundles=count("*"))
    chunk_id = pmod(F.hash("line_id"), ceil(col("bundles") / _LINES_PER_CHUNK)).alias(
        "bundle"
    )
    collected_lines = collect_list(struct("line_id", "ip_from", "ip_to")).alias("lines")
    return materialize(
        with_counts.groupBy(*group_keys, chunk_id).agg(collected_lines).drop("bundle")
    )


def _count_candidate_pairs(starts: DataFrame, segments: DataFrame) -> DataFrame:
    """Estimate ``pairs`` per ``cell``: start/segment pairs with different labels, plus same-label chunk comparisons."""
    line_count = size("lines").cast("double")
    combined = starts.withColumn("starts", line_count).unionByName(
        segments.withColumn("claims", line_count), allowMissingColumns=True
    )
    label_counts = combined.groupBy("cell", "label").agg(
        *(sum_or_zero(side).alias(side) for side in ("starts", "claims"))
    )
    pairs_sql = f"sum(starts) * sum(claims) - sum(starts * claims) * (1 - 1 / {_LINES_PER_CHUNK**2})"
    return label_counts.groupBy("cell").agg(expr(pairs_sql).alias("pairs"))


def _with_label(
    positions: DataFrame, ranges: DataFrame, output_column: str
) -> DataFrame:
    """Add ``output_column`` with the label of the first range matching each ``position``, or null if none matches."""
    return (
        RangeLookup(ranges, "label")
        .attach(positions, "position")
        .withColumnRenamed("label", output_column)
        .drop("line_id")
    )
