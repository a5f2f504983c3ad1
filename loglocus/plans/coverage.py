"""IP range coverage queries for the page-view log."""

from pyspark.sql import DataFrame, SparkSession

from loglocus.jobs import coverage, visits
from loglocus.jobs.backfill import CoverageBackfill
from loglocus.operators.range_index import RangeCover
from loglocus.plans import MONTH, YEAR, sql
from loglocus.sources.tables import Tables, read_log, read_ranges, read_table
from loglocus.workspace import new_scratch_path

_REPORT_COLUMNS = """count(*) AS all_rows, count(*) FILTER (covered) AS covered_rows,
    count(DISTINCT [ip]) FILTER (NOT covered) AS unknown_ips,
    100 * covered_rows / nullif(all_rows, 0) AS coverage_percent"""


def ip_coverage_report(
    spark: SparkSession, tables: Tables, year: str = YEAR, month: str = MONTH
) -> DataFrame:
    """Report the percentage of one month's page views whose IP falls within a known range."""
    views = read_log(spark, tables, "page_views").month(year, month)
    return coverage.build_coverage_report(
        coverage.compute_ip_coverage(views, RangeCover(read_ranges(spark, tables)))
    )


IP_COVERAGE_REPORT_SQL = f"WITH {sql.VIEWS_CTES} SELECT {_REPORT_COLUMNS} FROM marked WHERE {sql.IN_MONTH_SQL}"


def unknown_ip_export(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    year: str = YEAR,
    month: str = MONTH,
) -> DataFrame:
    """Export one month's unknown IPs as text and return the exported lines."""
    views = read_log(spark, tables, "page_views").month(year, month)
    ip_coverage = coverage.compute_ip_coverage(
        views, RangeCover(read_ranges(spark, tables))
    )
    return coverage.export_unknown_ips(ip_coverage, output or new_scratch_path(spark))


UNKNOWN_IP_EXPORT_SQL = f"""
WITH {sql.VIEWS_CTES}
SELECT DISTINCT ip FROM marked WHERE {sql.IN_MONTH_SQL} AND NOT covered AND ip IS NOT NULL"""


def coverage_monthly_backfill(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Backfill the coverage report and unknown IPs for each pending month and return all reports."""
    range_index = RangeCover(read_ranges(spark, tables))
    backfill = CoverageBackfill(
        read_log(spark, tables, "page_views"),
        range_index,
        output or new_scratch_path(spark),
    )
    backfill.run()
    return backfill.read("report")


COVERAGE_MONTHLY_BACKFILL_SQL = f"""
WITH {sql.VIEWS_CTES}
SELECT {sql.LOG_MONTH_SQL} AS log_month, {_REPORT_COLUMNS} FROM marked WHERE log_month IS NOT NULL GROUP BY 1"""


def ip_view_counts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count page views per IP and flag IPs that fall within a known range."""
    return coverage.compute_ip_coverage(
        read_table(spark, tables, "page_views"), RangeCover(read_ranges(spark, tables))
    )


IP_VIEW_COUNTS_SQL = f"WITH {sql.VIEWS_CTES} SELECT ip, count(*) AS views, covered FROM marked GROUP BY ALL"


def coverage_edition_change(spark: SparkSession, tables: Tables) -> DataFrame:
    """Measure the traffic that gains or loses coverage with the next version of the range file."""
    current_index, next_index = (
        RangeCover(read_ranges(spark, tables, name))
        for name in ("range_lines", "range_lines_next")
    )
    return coverage.compare_range_coverage(
        read_table(spark, tables, "page_views"), current_index, next_index
    )


COVERAGE_EDITION_CHANGE_SQL = f"""
WITH {sql.VIEWS_CTES}, {sql.NEXT_RANGES_CTES}
SELECT covered AS covered_before,
       EXISTS (SELECT 1 FROM next_ranges WHERE ip BETWEEN ip_from AND ip_to) AS covered_after,
       count(DISTINCT ip) AS ips, count(*) AS views, 100 * views / (SELECT count(*) FROM page_views) AS view_percent
FROM marked GROUP BY 1, 2"""


def coverage_daily_trend(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute daily coverage and flag sharp drops relative to the preceding seven days."""
    return coverage.compute_daily_trend(
        read_table(spark, tables, "page_views"), RangeCover(read_ranges(spark, tables))
    )


COVERAGE_DAILY_TREND_SQL = f"""
WITH {sql.VIEWS_CTES},
days AS (
    SELECT utc::DATE AS view_date, count(*) AS views, count(*) FILTER (covered) AS covered_views
    FROM marked WHERE ts IS NOT NULL GROUP BY 1)
SELECT *, covered_views / views AS coverage, sum(covered_views) OVER week / sum(views) OVER week AS prior_coverage,
       coalesce(5 * covered_views * sum(views) OVER week < 4 * views * sum(covered_views) OVER week, false) AS is_drop
FROM days
WINDOW week AS (ORDER BY view_date RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)"""


def coverage_by_site_and_month(spark: SparkSession, tables: Tables) -> DataFrame:
    """Aggregate coverage by site and month, with subtotals and a grand total."""
    return coverage.aggregate_by_site_and_month(
        read_table(spark, tables, "page_views"), RangeCover(read_ranges(spark, tables))
    )


COVERAGE_BY_SITE_AND_MONTH_SQL = f"""
WITH {sql.VIEWS_CTES}
SELECT ['site_month', 'site', 'month', 'total'][grouping(site, view_month) + 1] AS breakdown, site, view_month,
       count(*) AS views, count(*) FILTER (covered) AS covered_views,
       count(DISTINCT [ip]) FILTER (NOT covered) AS unknown_ips, covered_views / views AS coverage
FROM (SELECT *, strftime(utc, '%Y-%m') AS view_month FROM marked)
GROUP BY CUBE (site, view_month) HAVING views > 0"""


def coverage_by_address_class(spark: SparkSession, tables: Tables) -> DataFrame:
    """Aggregate coverage by address class: public, missing, out of range, private or reserved."""
    return coverage.aggregate_by_address_class(ip_view_counts(spark, tables))


COVERAGE_BY_ADDRESS_CLASS_SQL = f"""
WITH {sql.VIEWS_CTES}
SELECT CASE WHEN ip IS NULL THEN 'missing'
            WHEN ip NOT BETWEEN 0 AND 4294967295 THEN 'out_of_range'
            WHEN {sql.is_private_sql("ip")} THEN 'private'
            WHEN ip >> 24 IN (0, 127) OR ip >> 16 = 169 * 256 + 254 OR ip >> 24 >= 224 THEN 'reserved'
            ELSE 'public' END AS address_class,
       count(*) AS views, count(*) FILTER (covered) AS covered_views,
       count(DISTINCT [ip]) AS ips, count(DISTINCT [ip]) FILTER (NOT covered) AS unknown_ips
FROM marked GROUP BY 1"""


def ip_monthly_churn(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count active, new and retained IPs per month, separately for known and unknown IPs."""
    return coverage.compute_monthly_churn(
        read_table(spark, tables, "page_views"), RangeCover(read_ranges(spark, tables))
    )


IP_MONTHLY_CHURN_SQL = f"""
WITH {sql.VIEWS_CTES},
active AS (
    SELECT DISTINCT ip, covered, date_trunc('month', utc) AS start FROM marked WHERE ip IS NOT NULL AND ts IS NOT NULL)
SELECT strftime(start, '%Y-%m') AS view_month, covered, count(*) AS active_ips,
       count(*) FILTER (NOT EXISTS (SELECT 1 FROM active e WHERE e.ip = a.ip AND e.start < a.start)) AS new_ips,
       count(*) FILTER (EXISTS (
           SELECT 1 FROM active e WHERE e.ip = a.ip AND e.start + INTERVAL 1 MONTH = a.start)) AS retained_ips
FROM active a GROUP BY 1, 2"""


def visit_coverage_by_day(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute daily coverage over visits (sessions) rather than page views, so a few high-traffic clients do not skew it."""
    return visits.compute_daily_visit_coverage(
        read_table(spark, tables, "page_views"), RangeCover(read_ranges(spark, tables))
    )


VISIT_COVERAGE_BY_DAY_SQL = f"""
WITH {sql.VIEWS_CTES},
first_views AS (
    SELECT * FROM marked WHERE ip IS NOT NULL AND ts IS NOT NULL
    QUALIFY coalesce(utc > lag(utc) OVER (PARTITION BY ip, visitor_id ORDER BY utc) + INTERVAL 30 MINUTES, true))
SELECT utc::DATE AS visit_date, count(*) AS visits, count(*) FILTER (covered) AS covered_visits,
       covered_visits / visits AS coverage
FROM first_views GROUP BY 1"""
