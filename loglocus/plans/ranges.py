"""Query plans for range file maintenance."""

from pyspark.sql import DataFrame, SparkSession

from loglocus.jobs import range_upkeep
from loglocus.plans import sql
from loglocus.sinks.exports import write_range_file
from loglocus.sources.range_file import parse_range_lines
from loglocus.sources.tables import Tables, read_ranges, read_table
from loglocus.workspace import materialize, new_scratch_path, write_table


def range_file_validate(
    spark: SparkSession, tables: Tables, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Write the valid lines of the range file, quarantine the invalid ones, and return each line's status."""
    parsed = parse_range_lines(read_table(spark, tables, "range_lines"), strict)
    validated = range_upkeep.write_validated_ranges(
        parsed, output or new_scratch_path(spark)
    )
    return validated.select("line_id", "status", "ip_from", "ip_to")


RANGE_FILE_VALIDATE_SQL = f"""
WITH {sql.RANGES_CTES}
SELECT line_id,
       CASE WHEN ip_from <= ip_to THEN 'ok' WHEN ip_from > ip_to THEN 'inverted' ELSE 'malformed' END AS status,
       ip_from, ip_to
FROM range_lines LEFT JOIN ranges_lines USING (line_id)"""


def range_merge(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Merge ranges into the minimal set covering the same IPs, write it as a range file, and return it."""
    merged = materialize(range_upkeep.coalesce_ranges(read_ranges(spark, tables)))
    write_range_file(merged, output or new_scratch_path(spark))
    return merged


RANGE_MERGE_SQL = f"""
WITH {sql.RANGES_CTES}, {sql.label_runs_ctes("FROM ranges", sql.label_lookup_sql("ranges") + " IS NOT NULL")}
SELECT first::BIGINT AS ip_from, last::BIGINT AS ip_to, count(*) AS source_lines
FROM runs JOIN ranges ON ranges.ip_from BETWEEN first AND last GROUP BY first, last"""


def range_flatten(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Write and return a lookup table of non-overlapping ranges, so each IP has at most one label."""
    return write_table(
        range_upkeep.flatten_ranges(read_ranges(spark, tables)),
        output or new_scratch_path(spark),
    )


RANGE_FLATTEN_SQL = f"""
WITH {sql.RANGES_CTES}, {sql.label_runs_ctes("FROM ranges", sql.label_lookup_sql("ranges"))}
SELECT first::BIGINT AS ip_from, last::BIGINT AS ip_to, labels[1] AS label FROM runs WHERE labels[1] IS NOT NULL"""


def range_edition_diff(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the IP ranges added, removed or relabelled in the next version of the range file."""
    return range_upkeep.diff_range_versions(
        read_ranges(spark, tables), read_ranges(spark, tables, "range_lines_next")
    )


RANGE_EDITION_DIFF_SQL = f"""
WITH {sql.RANGES_CTES}, {sql.NEXT_RANGES_CTES},
{sql.label_runs_ctes("FROM ranges UNION ALL FROM next_ranges", sql.label_lookup_sql("ranges") + ", " + sql.label_lookup_sql("next_ranges"))}
SELECT first::BIGINT AS ip_from, last::BIGINT AS ip_to, labels[1] AS old_label, labels[2] AS new_label,
       CASE WHEN old_label IS NULL THEN 'added' WHEN new_label IS NULL THEN 'removed'
            ELSE 'relabelled' END AS change_kind
FROM runs WHERE labels[1] IS DISTINCT FROM labels[2]"""


def range_overlap_conflicts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return pairs of overlapping ranges with conflicting labels."""
    return range_upkeep.find_label_conflicts(read_ranges(spark, tables))


RANGE_OVERLAP_CONFLICTS_SQL = f"""
WITH {sql.RANGES_CTES}
SELECT a.line_id AS first_line_id, b.line_id AS second_line_id,
       greatest(a.ip_from, b.ip_from) AS overlap_from, least(a.ip_to, b.ip_to) AS overlap_to
FROM ranges a JOIN ranges b ON a.ip_from <= b.ip_to AND b.ip_from <= a.ip_to
WHERE a.line_id < b.line_id AND a.label != b.label AND a.label != '' AND b.label != ''"""


def range_shadowed_lines(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return lines fully shadowed by earlier lines, which can be deleted without affecting any lookup."""
    return range_upkeep.find_shadowed_ranges(read_ranges(spark, tables))


RANGE_SHADOWED_LINES_SQL = f"""
WITH {sql.RANGES_CTES},
openings AS (
    SELECT line_id, ip_from AS position FROM ranges
    UNION
    SELECT own.line_id, earlier.ip_to + 1 FROM ranges own JOIN ranges earlier
        ON earlier.line_id < own.line_id AND earlier.ip_to >= own.ip_from AND earlier.ip_to < own.ip_to),
exposed AS (
    SELECT line_id FROM openings WHERE NOT EXISTS (
        SELECT 1 FROM ranges WHERE ranges.line_id < openings.line_id AND position BETWEEN ip_from AND ip_to))
SELECT * FROM ranges ANTI JOIN exposed USING (line_id)"""


def range_usage(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute traffic per range to identify high-traffic, unused and shadowed lines."""
    return range_upkeep.compute_range_usage(
        read_ranges(spark, tables), read_table(spark, tables, "page_views")
    )


RANGE_USAGE_SQL = f"""
WITH {sql.VIEWS_CTES}
SELECT ranges.line_id, count(ip) AS views, count(DISTINCT ip) AS ips,
       count(*) FILTER (marked.line_id = ranges.line_id) AS first_hit_views
FROM ranges LEFT JOIN marked ON ip BETWEEN ip_from AND ip_to GROUP BY 1"""


def range_to_cidr(spark: SparkSession, tables: Tables) -> DataFrame:
    """Convert each range to CIDR blocks for tools that accept only prefixes."""
    return range_upkeep.ranges_to_cidr(read_ranges(spark, tables))
