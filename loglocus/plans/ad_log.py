"""Cleaning queries for the ad log and its location names."""

from pyspark.sql import DataFrame, SparkSession

from loglocus.jobs import ad_log, places
from loglocus.plans import sql
from loglocus.sources.tables import Tables, read_table
from loglocus.workspace import new_scratch_path


def ad_log_distinct_records(spark: SparkSession, tables: Tables) -> DataFrame:
    """Deduplicate the ad log, returning each record's count and first and last timestamps."""
    return ad_log.summarize_records(read_table(spark, tables, "ad_requests"))


AD_LOG_DISTINCT_RECORDS_SQL = f"""
SELECT ip, ua, location, count(*) AS copies, min({sql.UTC_TS_SQL}) AS first_ts, max({sql.UTC_TS_SQL}) AS last_ts
FROM ad_requests GROUP BY ALL"""


def ad_log_validate(
    spark: SparkSession, tables: Tables, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Write valid ad requests, quarantine invalid ones, and return each request's validation result."""
    validated = ad_log.write_validated_requests(
        read_table(spark, tables, "ad_requests"),
        output or new_scratch_path(spark),
        strict,
    )
    return validated.select("ip", "ua", "location", "log_dir", "verdict")


AD_LOG_VALIDATE_SQL = f"""
WITH {sql.DIRECTORY_CTES}
SELECT ip, ua, location, log_dir,
       CASE WHEN city_name IS NULL THEN 'bad_location' WHEN coalesce(ip, '') = '' THEN 'empty_ip'
            WHEN number IS NULL THEN 'bad_ip' WHEN {sql.is_private_sql("number")} THEN 'private_ip'
            ELSE 'valid' END AS verdict
FROM requests"""


def ad_dump_preflight(spark: SparkSession, tables: Tables) -> DataFrame:
    """The malformed addresses in a log file of raw bytes, at which a strict run of its directory would stop."""
    return ad_log.find_bad_binary_ips(read_table(spark, tables, "ad_dump"))


def ip_text_to_number(spark: SparkSession, tables: Tables) -> DataFrame:
    """Convert the ad log's dotted-decimal IPs to integers and flag private IPs."""
    return ad_log.build_ip_dimension(read_table(spark, tables, "ad_requests"))


IP_TEXT_TO_NUMBER_SQL = f"""
WITH {sql.DIRECTORY_CTES}
SELECT DISTINCT ip, number AS ip_number, {sql.dotted_ip_sql("number")} AS canonical_ip, {sql.is_private_sql("number")} AS is_private
FROM requests WHERE ip IS NOT NULL"""


def location_split(spark: SparkSession, tables: Tables) -> DataFrame:
    """Parse each distinct location string in the ad log into city and region."""
    return ad_log.build_location_dimension(read_table(spark, tables, "ad_requests"))


LOCATION_SPLIT_SQL = f"""
WITH {sql.DIRECTORY_CTES}
SELECT location,
       if(regexp_full_match(location, ',+'), 0, len(string_split(rtrim(location, ','), ',')))::INT AS field_count,
       city_name, region_name, count(*) AS requests
FROM requests WHERE location IS NOT NULL GROUP BY ALL"""


def city_spelling_variants(spark: SparkSession, tables: Tables) -> DataFrame:
    """Choose a canonical spelling for city names that differ only in case, whitespace or accents."""
    return places.find_spelling_variants(read_table(spark, tables, "ad_requests"))


def short_location_region_fill(spark: SparkSession, tables: Tables) -> DataFrame:
    """Infer the missing region of ``city,country`` locations from complete locations in the log."""
    return places.infer_missing_regions(read_table(spark, tables, "ad_requests"))


SHORT_LOCATION_REGION_FILL_SQL = """
WITH split AS (SELECT string_split(rtrim(location, ','), ',') AS fields FROM ad_requests),
short AS (
    SELECT fields[1] AS city_name, fields[2] AS country, count(*) AS short_requests
    FROM split WHERE len(fields) = 2 GROUP BY ALL),
complete AS (
    SELECT fields[1] AS city_name, fields[3] AS country, fields[2] AS region, count(*) AS requests
    FROM split WHERE len(fields) > 2 AND fields[2] != '' GROUP BY ALL)
SELECT city_name, country, short_requests, count(region) AS candidate_regions,
       first(region ORDER BY requests DESC, region) AS region_name
FROM short LEFT JOIN complete USING (city_name, country) GROUP BY ALL"""


def ip_location_moves(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find the days on which an IP's reported region differs from that of its previous active day."""
    return places.detect_region_changes(read_table(spark, tables, "ad_requests"))


IP_LOCATION_MOVES_SQL = f"""
WITH {sql.DIRECTORY_CTES},
days AS (
    SELECT ip, {sql.UTC_TS_SQL}::DATE AS move_date, region_name FROM valid WHERE ts IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY ip, move_date ORDER BY count(*) DESC, region_name) = 1)
SELECT ip, move_date, lag(move_date) OVER by_day AS previous_date, lag(region_name) OVER by_day AS old_region,
       region_name AS new_region
FROM days WINDOW by_day AS (PARTITION BY ip ORDER BY move_date) QUALIFY old_region != new_region"""
