"""Log audits and incremental counts."""

from pyspark.sql import DataFrame, SparkSession

from loglocus.jobs import log_audit
from loglocus.jobs.incremental import IpCounts
from loglocus.plans import MONTH, YEAR, sql
from loglocus.sources.tables import Tables, read_log, read_table
from loglocus.workspace import new_scratch_path


def log_folder_inventory(
    spark: SparkSession, tables: Tables, year: str = YEAR, month: str = MONTH
) -> DataFrame:
    """List the folders of both logs with their row counts and flag those selected for the given month."""
    logs = {
        name: read_log(spark, tables, name) for name in ("page_views", "ad_requests")
    }
    return log_audit.build_folder_inventory(logs, year, month)


LOG_FOLDER_INVENTORY_SQL = f"""
SELECT log_name, log_dir, string_split(log_dir, '_')[1] AS year_text, string_split(log_dir, '_')[2] AS month_text,
       coalesce(year_text = '{YEAR}' AND month_text = '{MONTH}', false) AS selected, count(*) AS row_count
FROM (SELECT 'page_views' AS log_name, log_dir FROM page_views UNION ALL SELECT 'ad_requests', log_dir FROM ad_requests)
GROUP BY log_name, log_dir"""


def log_delivery_audit(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count duplicate, late-arriving and null-timestamp rows in each page-view folder."""
    return log_audit.audit_deliveries(read_table(spark, tables, "page_views"))


LOG_DELIVERY_AUDIT_SQL = f"""
WITH copies AS (
    SELECT *, row_number() OVER (PARTITION BY event_id, ip, ts, visitor_id, site, url_path, ua ORDER BY log_dir) AS nth,
           try_strptime(log_dir, '%Y_%m_%d')::DATE AS day,
           if(strftime(day, '%Y_%m_%d') = log_dir AND year(day) > 0, day, NULL) AS folder_date
    FROM page_views)
SELECT log_dir, folder_date, count(*) AS row_count, count(*) FILTER (nth > 1) AS repeat_rows,
       count(*) FILTER ({sql.UTC_TS_SQL}::DATE < folder_date) AS late_rows, count(*) FILTER (ts IS NULL) AS undated_rows
FROM copies GROUP BY ALL"""


def log_ip_overlap(spark: SparkSession, tables: Tables) -> DataFrame:
    """Measure IP overlap between the two logs to show how much page-view traffic the ad log could geolocate."""
    return log_audit.compute_ip_overlap(
        read_table(spark, tables, "page_views"),
        read_table(spark, tables, "ad_requests"),
    )


LOG_IP_OVERLAP_SQL = f"""
WITH viewing AS (SELECT ip AS number, count(*) AS n FROM page_views WHERE ip BETWEEN 0 AND 4294967295 GROUP BY 1),
requesting AS (SELECT {sql.IP_NUMBER_SQL} AS number, count(*) AS n FROM ad_requests WHERE number IS NOT NULL GROUP BY 1)
SELECT CASE WHEN viewing.n IS NULL THEN 'ads_only' WHEN requesting.n IS NULL THEN 'views_only'
            ELSE 'both' END AS presence,
       count(*) AS ips, coalesce(sum(viewing.n), 0)::BIGINT AS views, coalesce(sum(requesting.n), 0)::BIGINT AS requests
FROM viewing FULL JOIN requesting USING (number) GROUP BY 1"""


def ip_counts_incremental(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    folders_per_delivery: int = 35,
) -> DataFrame:
    """Incrementally merge new page-view folders into the table of view counts per IP and return it."""
    counts = IpCounts(spark, output or new_scratch_path(spark))
    counts.catch_up(read_log(spark, tables, "page_views"), folders_per_delivery)
    return counts.read()


IP_COUNTS_INCREMENTAL_SQL = f"""
SELECT ip, count(*) AS views, count(DISTINCT log_dir) AS folders,
       min({sql.UTC_TS_SQL}) AS first_ts, max({sql.UTC_TS_SQL}) AS last_ts
FROM page_views GROUP BY ip"""
