"""Query plans for the streaming jobs. Each runs until all available input files are processed."""

from pyspark.sql import DataFrame, SparkSession

from loglocus.operators.range_index import RangeCover
from loglocus.plans import sql
from loglocus.plans.words import WORD_COUNT_SQL
from loglocus.sources.tables import Tables, read_ranges, stream_table
from loglocus.streaming.counts import IpBursts, LiveWordCount
from loglocus.streaming.coverage import HourlyCoverage, UnknownIpFeed
from loglocus.streaming.directory import LiveDirectory
from loglocus.streaming.landing import PageViewLanding
from loglocus.streaming.matching import ViewAdMatch
from loglocus.streaming.sessions import IpSessions
from loglocus.workspace import new_scratch_path


def stream_page_view_landing(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Ingest page views partitioned by event date, deduplicating redelivered rows."""
    return PageViewLanding(spark, output or new_scratch_path(spark)).catch_up(
        stream_table(spark, tables, "page_views")
    )


STREAM_PAGE_VIEW_LANDING_SQL = f"""
SELECT DISTINCT event_id, ip, utc AS ts, visitor_id, site, url_path, ua,
       coalesce(strftime(utc, '%Y_%m_%d'), 'undated') AS day_dir
FROM (SELECT *, {sql.UTC_TS_SQL} AS utc FROM page_views)"""


def stream_coverage_by_hour(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Incrementally update a table of hourly range coverage."""
    job = HourlyCoverage(
        spark, output or new_scratch_path(spark), RangeCover(read_ranges(spark, tables))
    )
    return job.catch_up(stream_table(spark, tables, "page_views"))


STREAM_COVERAGE_BY_HOUR_SQL = f"""
WITH {sql.VIEWS_CTES}
SELECT date_trunc('hour', utc) AS hour_start, count(*) AS views, count(*) FILTER (covered) AS covered_views,
       covered_views / views AS coverage
FROM marked WHERE ts IS NOT NULL GROUP BY 1"""


def stream_unknown_ips(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Emit each IP outside the known ranges once, when it is first seen."""
    job = UnknownIpFeed(
        spark, output or new_scratch_path(spark), RangeCover(read_ranges(spark, tables))
    )
    return job.catch_up(stream_table(spark, tables, "page_views"))


def stream_ip_directory(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Incrementally update the IP directory, retracting entries later found to be shared or conflicting."""
    return LiveDirectory(spark, output or new_scratch_path(spark)).catch_up(
        stream_table(spark, tables, "ad_requests")
    )


STREAM_IP_DIRECTORY_SQL = (
    f"WITH {sql.DIRECTORY_CTES} SELECT ip, city_name, region_name FROM entries"
)


def stream_ip_bursts(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Maintain a table of ten-minute sliding windows in which an IP has at least 20 page views."""
    return IpBursts(spark, output or new_scratch_path(spark)).catch_up(
        stream_table(spark, tables, "page_views")
    )


STREAM_IP_BURSTS_SQL = f"""
WITH steps AS (
    SELECT ip, time_bucket(INTERVAL 5 MINUTES, {sql.UTC_TS_SQL}) AS step
    FROM page_views WHERE ip IS NOT NULL AND ts IS NOT NULL)
SELECT ip, window_start, count(*) AS views
FROM (SELECT ip, unnest([step, step - INTERVAL 5 MINUTES]) AS window_start FROM steps)
GROUP BY ALL HAVING views >= 20"""


def stream_ip_sessions(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Maintain a table of sessions per IP and visitor, each with a range coverage flag."""
    job = IpSessions(
        spark, output or new_scratch_path(spark), RangeCover(read_ranges(spark, tables))
    )
    return job.catch_up(stream_table(spark, tables, "page_views"))


STREAM_IP_SESSIONS_SQL = f"""
WITH {sql.VIEWS_CTES},
paused AS (
    SELECT *, utc > lag(utc) OVER (PARTITION BY ip, visitor_id ORDER BY utc) + INTERVAL 30 MINUTES AS pause
    FROM marked WHERE ip IS NOT NULL AND ts IS NOT NULL),
numbered AS (SELECT *, count(*) FILTER (pause) OVER (PARTITION BY ip, visitor_id ORDER BY utc) AS visit FROM paused)
SELECT ip, visitor_id, min(utc) AS first_ts, max(utc) AS last_ts, count(*) AS views, covered
FROM numbered GROUP BY ip, visitor_id, visit, covered"""


def stream_view_ad_match(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Geolocate each page view by joining it to the next ad request from the same IP within five minutes."""
    job = ViewAdMatch(spark, output or new_scratch_path(spark))
    return job.catch_up(
        stream_table(spark, tables, "page_views"),
        stream_table(spark, tables, "ad_requests"),
    )


STREAM_VIEW_AD_MATCH_SQL = f"""
WITH {sql.DIRECTORY_CTES}
SELECT event_id, viewed.ip, view_ts, {sql.UTC_TS_SQL} AS request_ts, city_name, region_name
FROM (SELECT DISTINCT event_id, ip, {sql.UTC_TS_SQL} AS view_ts FROM page_views) AS viewed
JOIN valid ON number = viewed.ip AND {sql.UTC_TS_SQL} BETWEEN view_ts AND view_ts + INTERVAL 5 MINUTES
QUALIFY row_number() OVER (PARTITION BY event_id, viewed.ip, view_ts ORDER BY ts, location) = 1"""


def stream_word_count(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Incrementally update a table of word counts."""
    return LiveWordCount(spark, output or new_scratch_path(spark)).catch_up(
        stream_table(spark, tables, "text_lines")
    )


STREAM_WORD_COUNT_SQL = WORD_COUNT_SQL
