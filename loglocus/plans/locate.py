"""Geolocation queries for page views."""

from pyspark.sql import DataFrame, SparkSession

from loglocus.jobs import coverage, directory, locate
from loglocus.jobs.ad_log import get_valid_records
from loglocus.operators.range_index import RangeCover
from loglocus.plans import MONTH, YEAR, sql
from loglocus.sinks.replace import replace_table
from loglocus.sources.tables import Tables, read_log, read_ranges, read_table
from loglocus.workspace import new_scratch_path

_LOCATED = f"""{sql.VIEWS_CTES},
located AS (SELECT * FROM marked LEFT JOIN (SELECT line_id, {sql.parse_location_sql("label")} FROM ranges) USING (line_id))"""


def page_view_locate(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Write page views enriched with city and region from the range file and return each view's location."""
    views = read_table(spark, tables, "page_views")
    ranges = read_ranges(spark, tables)
    geolocated_views = locate.write_geolocated_views(
        views, ranges, output or new_scratch_path(spark)
    )
    return geolocated_views.select(
        "event_id", "ip", "log_dir", "line_id", "city_name", "region_name"
    )


PAGE_VIEW_LOCATE_SQL = f"WITH {_LOCATED} SELECT event_id, ip, log_dir, line_id, city_name, region_name FROM located"


def traffic_by_place(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count page views, distinct IPs and distinct visitors by city and region, with a grand total."""
    return locate.aggregate_traffic_by_place(
        read_table(spark, tables, "page_views"), read_ranges(spark, tables)
    )


TRAFFIC_BY_PLACE_SQL = f"""
WITH {_LOCATED}
SELECT ['city', 'region', 'total'][grouping(region_name) + grouping(city_name) + 1] AS breakdown,
       region_name, city_name, count(*) AS views, count(DISTINCT ip) AS ips, count(DISTINCT visitor_id) AS visitors
FROM located GROUP BY ROLLUP (region_name, city_name) HAVING views > 0"""


def unknown_ips_located(spark: SparkSession, tables: Tables) -> DataFrame:
    """Geolocate page-view IPs not covered by the range file, using the directory built from the ad log."""
    ip_coverage = coverage.compute_ip_coverage(
        read_table(spark, tables, "page_views"), RangeCover(read_ranges(spark, tables))
    )
    entries = directory.entries(
        get_valid_records(read_table(spark, tables, "ad_requests"))
    )
    return locate.geolocate_by_directory(coverage.unknown_ips(ip_coverage), entries)


UNKNOWN_IPS_LOCATED_SQL = f"""
WITH {sql.VIEWS_CTES}, {sql.DIRECTORY_CTES}
SELECT ip, city_name, region_name, count(*) AS views
FROM (SELECT DISTINCT number AS ip, city_name, region_name FROM entries) JOIN marked USING (ip)
WHERE NOT covered GROUP BY ALL"""


def coverage_with_directory(
    spark: SparkSession, tables: Tables, year: str = YEAR, month: str = MONTH
) -> DataFrame:
    """Report the share of one month's traffic covered by the range file and the share added by that month's directory."""
    views = read_log(spark, tables, "page_views").month(year, month)
    entries = directory.entries(
        get_valid_records(read_log(spark, tables, "ad_requests").month(year, month))
    )
    return locate.summarize_geolocation_sources(
        coverage.compute_ip_coverage(views, RangeCover(read_ranges(spark, tables))),
        entries,
    )


COVERAGE_WITH_DIRECTORY_SQL = f"""
WITH {sql.VIEWS_CTES}, {sql.MONTH_DIRECTORY_CTES}
SELECT CASE WHEN covered THEN 'range' WHEN ip IN (SELECT number FROM entries) THEN 'directory'
            ELSE 'nothing' END AS located_by,
       count(DISTINCT ip) AS ips, count(*) AS views, 100 * views / sum(views) OVER () AS view_percent
FROM marked WHERE {sql.IN_MONTH_SQL} GROUP BY 1"""


def page_view_directory_asof(spark: SparkSession, tables: Tables) -> DataFrame:
    """Geolocate each IP's daily page views with an as-of join to the directory entry in effect that day."""
    return locate.geolocate_daily_views(
        read_table(spark, tables, "page_views"),
        read_table(spark, tables, "past_entries"),
    )


PAGE_VIEW_DIRECTORY_ASOF_SQL = f"""
WITH days AS (
    SELECT ip, {sql.UTC_TS_SQL}::DATE AS view_date, count(*) AS views
    FROM page_views WHERE ip IS NOT NULL AND ts IS NOT NULL GROUP BY ALL),
listings AS (
    SELECT {sql.IP_NUMBER_SQL} AS number, run_date, count(DISTINCT [city_name, region_name]) AS places,
           min(city_name) AS city, min(region_name) AS region
    FROM past_entries GROUP BY ALL)
SELECT days.*, run_date, if(places = 1, city, NULL) AS city_name, if(places = 1, region, NULL) AS region_name
FROM days ASOF LEFT JOIN listings ON ip = number AND view_date >= run_date"""


def location_lookup_publish(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Publish the `lookup` table: the range file with overrides and additions from the published directories."""
    lookup = locate.build_lookup_table(
        read_ranges(spark, tables), read_table(spark, tables, "past_entries")
    )
    return replace_table(lookup, output or new_scratch_path(spark), "lookup")


_PLACE_AT = """coalesce(
    (SELECT ['directory', city_name, region_name] FROM listed WHERE number = position),
    (SELECT arg_min(['range', city_name, region_name], line_id)
     FROM placed WHERE position BETWEEN ip_from AND ip_to))"""

LOCATION_LOOKUP_PUBLISH_SQL = f"""
WITH {sql.RANGES_CTES},
placed AS (SELECT *, {sql.parse_location_sql("label")} FROM ranges),
latest AS (
    SELECT DISTINCT {sql.IP_NUMBER_SQL} AS number, city_name, region_name FROM past_entries
    WHERE number IS NOT NULL QUALIFY run_date = max(run_date) OVER (PARTITION BY number)),
listed AS (FROM latest QUALIFY count(*) OVER (PARTITION BY number) = 1 AND city_name || region_name IS NOT NULL),
{sql.label_runs_ctes("SELECT ip_from, ip_to FROM ranges UNION ALL SELECT number, number FROM listed", _PLACE_AT)}
SELECT first::BIGINT AS ip_from, coalesce(last, 9223372036854775807)::BIGINT AS ip_to,
       labels[1][2] AS city_name, labels[1][3] AS region_name, labels[1][1] AS source
FROM runs WHERE source IS NOT NULL"""


def visitor_home_place(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Write the `homes` table: the location where each visitor was seen on the most days."""
    home_locations = locate.infer_visitor_home_locations(
        read_table(spark, tables, "page_views"), read_ranges(spark, tables)
    )
    return replace_table(home_locations, output or new_scratch_path(spark), "homes")


VISITOR_HOME_PLACE_SQL = f"""
WITH {_LOCATED},
seen AS (
    SELECT DISTINCT visitor_id, city_name, region_name, utc::DATE AS day FROM located
    WHERE visitor_id != 0 AND ts IS NOT NULL AND city_name IS NOT NULL),
visitors AS (SELECT visitor_id, count(DISTINCT day) AS located_days FROM seen GROUP BY 1)
SELECT visitor_id, city_name, region_name, count(*) AS home_days, located_days
FROM seen JOIN visitors USING (visitor_id) GROUP BY visitor_id, city_name, region_name, located_days
QUALIFY row_number() OVER (PARTITION BY visitor_id ORDER BY home_days DESC, region_name, city_name) = 1"""
