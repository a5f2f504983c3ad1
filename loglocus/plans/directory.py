"""Queries that publish and audit the IP-to-location directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loglocus.jobs import directory, directory_review
from loglocus.jobs.ad_log import get_valid_binary_records, get_valid_records
from loglocus.jobs.backfill import DirectoryBackfill
from loglocus.jobs.directory import SelectionRule
from loglocus.plans import MONTH, RUN_DATE, YEAR, sql
from loglocus.sources.logs import month_after
from loglocus.sources.published import read_directory_csv
from loglocus.sources.tables import Tables, read_log, read_table
from loglocus.workspace import new_scratch_path


def ip_directory_export(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    year: str = YEAR,
    month: str = MONTH,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Publish one month's directory as CSV, dropping (IP, region) keys with conflicting cities, and return its rows."""
    requests = read_log(spark, tables, "ad_requests").month(year, month)
    return _publish_and_read(
        get_valid_records(requests), SelectionRule.AGREE, output, run_date
    )


IP_DIRECTORY_EXPORT_SQL = (
    f"WITH {sql.MONTH_DIRECTORY_CTES} SELECT ip, city_name, region_name FROM entries"
)


def ip_directory_export_literal(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    year: str = YEAR,
    month: str = MONTH,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Publish one month's directory, dropping (IP, region) keys that appear in more than one record."""
    requests = read_log(spark, tables, "ad_requests").month(year, month)
    return _publish_and_read(
        get_valid_records(requests), SelectionRule.LITERAL, output, run_date
    )


IP_DIRECTORY_EXPORT_LITERAL_SQL = f"{IP_DIRECTORY_EXPORT_SQL} WHERE records = 1"


def ip_directory_from_binary_file(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Publish a directory from a single log file whose strings are stored as binary."""
    return _publish_and_read(
        get_valid_binary_records(read_table(spark, tables, "ad_dump")),
        SelectionRule.AGREE,
        output,
        run_date,
    )


def directory_run_summary(
    spark: SparkSession, tables: Tables, year: str = YEAR, month: str = MONTH
) -> DataFrame:
    """Report record counts after each cleaning step for one month of the ad log."""
    return directory_review.build_run_summary(
        read_log(spark, tables, "ad_requests").month(year, month)
    )


DIRECTORY_RUN_SUMMARY_SQL = f"""
WITH {sql.MONTH_DIRECTORY_CTES}
SELECT (SELECT count(*) FROM requests) AS rows_read,
       (SELECT count(DISTINCT [ip, ua, location]) FROM requests) AS distinct_records,
       (SELECT count(*) FROM records) AS valid_records,
       (SELECT count(DISTINCT ip) FROM records WHERE ip_records > 2) AS overfrequent_ips,
       (SELECT count(*) FROM records WHERE ip_records <= 2) AS kept_records,
       (SELECT count(*) FROM keys WHERE ip_records <= 2) AS region_keys,
       (SELECT count(*) FROM keys WHERE ip_records <= 2 AND cities > 1) AS conflicting_keys"""


def directory_monthly_backfill(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Backfill the directory for each pending month and return the entries for all months."""
    backfill = DirectoryBackfill(
        read_log(spark, tables, "ad_requests"), output or new_scratch_path(spark)
    )
    backfill.run()
    return backfill.read("entries")


DIRECTORY_MONTHLY_BACKFILL_SQL = f"""
WITH {sql.directory_ctes("ad_requests", scope=sql.LOG_MONTH_SQL)}
SELECT scope AS log_month, ip, city_name, region_name FROM entries WHERE scope IS NOT NULL"""


def overfrequent_ips(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find shared IPs excluded from the directory for having too many distinct records."""
    return directory_review.find_high_frequency_ips(_read_valid_records(spark, tables))


OVERFREQUENT_IPS_SQL = f"""
WITH {sql.DIRECTORY_CTES}
SELECT ip, ip_records AS records, count(*) AS regions FROM keys WHERE ip_records > 2 GROUP BY 1, 2"""


def rare_ip_records_sorted(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return sorted records for IPs seen once or twice, also registered as the SQL view ``rare_ip_records``."""
    return directory_review.sort_rare_records(_read_valid_records(spark, tables))


RARE_IP_RECORDS_SORTED_SQL = f"""
WITH {sql.DIRECTORY_CTES}
SELECT ip, ua, location, ip_records, row_number() OVER (ORDER BY ip, ua NULLS FIRST, location) AS sort_position
FROM records WHERE ip_records <= 2"""


def kept_records_sql(
    spark: SparkSession,
    tables: Tables,
    year: str = YEAR,
    month: str = MONTH,
    statement: str = "SELECT ip, count(*) AS ip_records FROM kept_records GROUP BY ip",
) -> DataFrame:
    """Run a SQL statement against one month's `kept_records`; the default counts records per IP."""
    records = get_valid_records(
        read_log(spark, tables, "ad_requests").month(year, month)
    )
    return directory_review.query_rare_records(records, statement)


KEPT_RECORDS_SQL_SQL = f"WITH {sql.MONTH_DIRECTORY_CTES} SELECT DISTINCT ip, ip_records FROM records WHERE ip_records <= 2"


def directory_record_columns_impact(
    spark: SparkSession, tables: Tables, year: str = YEAR, month: str = MONTH
) -> DataFrame:
    """Flag which of one month's entries would remain if the log were deduplicated on all columns, including the timestamp."""
    return directory_review.measure_dedup_key_impact(
        read_log(spark, tables, "ad_requests").month(year, month)
    )


DIRECTORY_RECORD_COLUMNS_IMPACT_SQL = f"""
WITH {sql.MONTH_DIRECTORY_CTES},
wide AS (SELECT ip, count(*) AS wide_records FROM (SELECT DISTINCT ip, ua, location, ts FROM valid) GROUP BY ip)
SELECT ip, city_name, region_name, ip_records AS records, wide_records, wide_records <= 2 AS survives
FROM entries JOIN wide USING (ip)"""


def rare_ip_preview(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the first 1000 records for IPs seen once and the first 1000 for IPs seen twice."""
    return directory_review.preview(_read_valid_records(spark, tables))


RARE_IP_PREVIEW_SQL = f"""
WITH {sql.DIRECTORY_CTES}
SELECT ip_records,
       (row_number() OVER (PARTITION BY ip_records ORDER BY ip, ua NULLS FIRST, location))::INT AS preview_position,
       ip, ua, location
FROM records WHERE ip_records <= 2 QUALIFY preview_position <= 1000"""


def directory_conflicts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find IPs excluded from the directory because their records list two cities in the same region."""
    return directory_review.find_city_conflicts(_read_valid_records(spark, tables))


DIRECTORY_CONFLICTS_SQL = f"""
WITH {sql.DIRECTORY_CTES}
SELECT ip, region_name, first_city, second_city FROM keys WHERE ip_records = 2 AND cities = 2"""


def directory_cutoff_sweep(spark: SparkSession, tables: Tables) -> DataFrame:
    """Measure how directory size and conflict count vary with the maximum number of records per IP."""
    return directory_review.sweep_max_records(_read_valid_records(spark, tables))


DIRECTORY_CUTOFF_SWEEP_SQL = f"""
WITH {sql.DIRECTORY_CTES}
SELECT cutoff::INT AS max_records, count(DISTINCT ip) AS kept_ips, count(*) FILTER (cities = 1) AS entries,
       count(*) FILTER (records = 1) AS single_entries, count(*) FILTER (cities > 1) AS conflicts
FROM generate_series(1, 10) AS cutoffs(cutoff) LEFT JOIN keys ON ip_records <= cutoff GROUP BY cutoff"""


def ip_majority_location(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the most common location among each high-frequency IP's records."""
    return directory_review.get_most_common_places(_read_valid_records(spark, tables))


IP_MAJORITY_LOCATION_SQL = f"""
WITH {sql.DIRECTORY_CTES}
SELECT ip, city_name, region_name, count(*) AS votes, ip_records AS records, 2 * votes > ip_records AS has_majority
FROM records WHERE ip_records > 2 GROUP BY ip, city_name, region_name, ip_records
QUALIFY row_number() OVER (PARTITION BY ip ORDER BY votes DESC, region_name, city_name) = 1"""


def directory_backtest(
    spark: SparkSession, tables: Tables, year: str = YEAR, month: str = MONTH
) -> DataFrame:
    """Backtest one month's entries against the next month's directory, grouped by supporting record count."""
    log = read_log(spark, tables, "ad_requests")
    requests = log.month(year, month)
    next_month_requests = log.month(*month_after(year, month))
    return directory_review.backtest_directory(
        get_valid_records(requests), get_valid_records(next_month_requests)
    )


DIRECTORY_BACKTEST_SQL = f"""
WITH {sql.directory_ctes("ad_requests", scope=sql.LOG_MONTH_SQL)},
later AS (SELECT * FROM entries WHERE scope = '2018_08')
SELECT records, count(*) AS entries, count(*) FILTER (ip IN (SELECT ip FROM later)) AS listed_again,
       count(*) FILTER ([ip, region_name] IN (SELECT [ip, region_name] FROM later)) AS same_region,
       count(*) FILTER ([ip, region_name, city_name] IN (SELECT [ip, region_name, city_name] FROM later)) AS same_place
FROM entries WHERE scope = '2018_07' GROUP BY records"""


def _read_valid_records(spark: SparkSession, tables: Tables) -> DataFrame:
    return get_valid_records(read_table(spark, tables, "ad_requests"))


def _publish_and_read(
    records: DataFrame, rule: SelectionRule, output: str | None, run_date: date
) -> DataFrame:
    spark = records.sparkSession
    return read_directory_csv(
        spark,
        directory.publish_directory(
            records, output or new_scratch_path(spark), run_date, rule
        ).folder,
    )
