"""Query plans for traffic not covered by the range file."""

from pyspark.sql import DataFrame, SparkSession

from loglocus.jobs import linked_ips, unknown_traffic
from loglocus.operators.range_index import RangeCover
from loglocus.plans import sql
from loglocus.sources.tables import Tables, read_ranges, read_table


def top_unknown_subnets(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the 100 subnets that would increase coverage most if added to the range file."""
    return unknown_traffic.get_top_unknown_subnets(
        read_table(spark, tables, "page_views"), RangeCover(read_ranges(spark, tables))
    )


TOP_UNKNOWN_SUBNETS_SQL = f"""
WITH {sql.VIEWS_CTES},
blocks AS (
    SELECT ip - ip % 256 AS start, count(*) AS views, count(DISTINCT ip) AS ips FROM marked
    WHERE NOT covered AND ip BETWEEN 0 AND 4294967295 AND NOT {sql.is_private_sql("ip")} GROUP BY 1)
SELECT (row_number() OVER best)::INT AS subnet_rank, {sql.dotted_ip_sql("start")} || '/24' AS subnet, views, ips,
       100 * sum(views) OVER best / (SELECT count(*) FROM page_views) AS gain_percent
FROM blocks WINDOW best AS (ORDER BY views DESC, start) QUALIFY subnet_rank <= 100"""


def unknown_ip_nearest_range(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the nearest known range below and above each unknown IP."""
    return unknown_traffic.find_nearest_ranges(
        read_table(spark, tables, "page_views"), read_ranges(spark, tables)
    )


UNKNOWN_IP_NEAREST_RANGE_SQL = f"""
WITH {sql.VIEWS_CTES},
ends AS (SELECT ip_to AS below_end, min(line_id) AS below_line_id FROM ranges GROUP BY 1),
starts AS (SELECT ip_from AS above_start, min(line_id) AS above_line_id FROM ranges GROUP BY 1)
SELECT * FROM (SELECT DISTINCT ip FROM marked WHERE NOT covered AND ip IS NOT NULL)
ASOF LEFT JOIN ends ON ip > below_end ASOF LEFT JOIN starts ON ip < above_start"""


def range_gaps_by_traffic(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the gaps in the range file's IPv4 coverage, with traffic counts for each."""
    return unknown_traffic.find_range_gaps(
        read_table(spark, tables, "page_views"), read_ranges(spark, tables)
    )


RANGE_GAPS_BY_TRAFFIC_SQL = f"""
WITH {sql.RANGES_CTES},
gaps AS (
    SELECT gap_from, least((SELECT min(ip_from) - 1 FROM ranges WHERE ip_from > gap_from), 4294967295) AS gap_to
    FROM (SELECT 0::BIGINT AS gap_from UNION SELECT ip_to + 1 FROM ranges WHERE ip_to BETWEEN 0 AND 4294967294)
    WHERE NOT EXISTS (SELECT 1 FROM ranges WHERE gap_from BETWEEN ip_from AND ip_to))
SELECT gap_from, gap_to, count(ip) AS views, count(DISTINCT ip) AS ips
FROM gaps LEFT JOIN page_views ON ip BETWEEN gap_from AND gap_to GROUP BY ALL"""


def heavy_unknown_prefixes(spark: SparkSession, tables: Tables) -> DataFrame:
    """Summarize unknown traffic as hierarchical heavy hitters: variable-length prefixes with a 0.5% threshold."""
    return unknown_traffic.find_heavy_hitter_prefixes(
        read_table(spark, tables, "page_views"), RangeCover(read_ranges(spark, tables))
    )


_HOPS = f"""links AS (
    SELECT * FROM (SELECT DISTINCT ip, visitor_id FROM page_views)
    WHERE visitor_id IS NOT NULL AND NOT {sql.is_private_sql("ip")}
    QUALIFY count(*) OVER (PARTITION BY ip) <= 20 AND count(*) OVER (PARTITION BY visitor_id) <= 20),
steps AS (SELECT DISTINCT a.ip, b.ip AS neighbour FROM links a JOIN links b USING (visitor_id))"""


def linked_ip_groups(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the connected components of IPs linked by shared visitors, directly or transitively."""
    return linked_ips.find_ip_components(read_table(spark, tables, "page_views"))


LINKED_IP_GROUPS_SQL = f"""
WITH RECURSIVE {_HOPS},
reach(origin, ip) AS (SELECT ip, ip FROM links UNION SELECT origin, neighbour FROM reach JOIN steps USING (ip))
SELECT origin AS ip, min(reach.ip) AS group_ip, count(DISTINCT reach.ip) AS group_size FROM reach GROUP BY origin"""


def unknown_ip_label_spread(spark: SparkSession, tables: Tables) -> DataFrame:
    """Propagate labels to unknown IPs from the nearest known IP reachable through shared visitors."""
    return linked_ips.propagate_labels(
        read_table(spark, tables, "page_views"), read_ranges(spark, tables)
    )


UNKNOWN_IP_LABEL_SPREAD_SQL = f"""
WITH RECURSIVE {sql.VIEWS_CTES}, {_HOPS},
reach(ip, hops, source_ip) USING KEY (ip) AS (
    SELECT ip, 0, ip FROM first_lines
    UNION ALL
    SELECT neighbour, min(hops) + 1, min(source_ip) FROM reach JOIN steps USING (ip)
    WHERE neighbour NOT IN (SELECT ip FROM recurring.reach) GROUP BY neighbour)
SELECT unknown.ip, hops, source_ip, label
FROM (SELECT ip FROM links EXCEPT SELECT ip FROM first_lines) AS unknown
LEFT JOIN reach USING (ip) LEFT JOIN first_lines ON first_lines.ip = source_ip LEFT JOIN ranges USING (line_id)"""
