"""Ingestion, upserts and change history for published IP directories."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loglocus.jobs import archive, directory
from loglocus.jobs.ad_log import get_valid_records
from loglocus.jobs.place_history import PlaceHistory, count_changes_by_run
from loglocus.jobs.standing_directory import IncrementalDirectory
from loglocus.plans import MONTH, RUN_DATE, YEAR, sql
from loglocus.sources.tables import Tables, read_log, read_table
from loglocus.workspace import new_scratch_path


def directory_csv_load(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Load published CSV lines into the archive, quarantine invalid ones, and return each line's status."""
    parsed = archive.ingest_published_lines(
        read_table(spark, tables, "export_lines"), output or new_scratch_path(spark)
    )
    return parsed.select(
        "line_id", "run_date", "status", "ip", "city_name", "region_name"
    )


_FIELD = '([^",]*|"(?:[^"]|"")*")'
_UNQUOTED = """if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)"""

DIRECTORY_CSV_LOAD_SQL = rf"""
WITH split AS (
    SELECT line_id, line, regexp_extract(file_name, '_([0-9]+_[A-Z]+_[0-9]{{4}})\.csv$', 1) AS stamp,
           try_strptime(stamp, '%d_%B_%Y')::DATE AS day,
           if(upper(strftime(day, '%-d_%B_%Y')) = stamp AND year(day) > 0, day, NULL) AS run_date,
           regexp_extract(line, '^{_FIELD},{_FIELD},{_FIELD}$', ['ip', 'city', 'region']) AS raw,
           [{_UNQUOTED} FOR field IN [raw['ip'], raw['city'], raw['region']]] AS fields, fields[1] AS ip
    FROM export_lines),
judged AS (
    SELECT *, CASE WHEN line = 'ip,city_name,region_name' THEN 'header' WHEN run_date IS NULL THEN 'bad_file_name'
                   WHEN NOT regexp_full_match(line, '{_FIELD},{_FIELD},{_FIELD}') THEN 'malformed'
                   WHEN {sql.IP_NUMBER_SQL} IS NULL THEN 'bad_ip' ELSE 'ok' END AS status,
           if(status = 'ok', fields, NULL) AS kept
    FROM split)
SELECT line_id, run_date, status, kept[1] AS ip, kept[2] AS city_name, kept[3] AS region_name FROM judged"""


def directory_upsert(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    year: str = YEAR,
    month: str = MONTH,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Upsert one month's entries into the incremental directory and return it with each row's outcome."""
    incremental_directory = IncrementalDirectory(
        spark, output or new_scratch_path(spark)
    )
    incremental_directory.start_from(read_table(spark, tables, "past_entries"))
    requests = read_log(spark, tables, "ad_requests").month(year, month)
    return incremental_directory.merge(
        directory.entries(get_valid_records(requests)), run_date
    )


DIRECTORY_UPSERT_SQL = f"""
WITH {sql.MONTH_DIRECTORY_CTES},
standing AS (SELECT DISTINCT * FROM past_entries QUALIFY run_date = max(run_date) OVER (PARTITION BY ip))
SELECT ip, city_name, region_name, run_date, 'kept' AS outcome
FROM standing WHERE run_date > DATE '{RUN_DATE}' OR ip NOT IN (SELECT ip FROM entries)
UNION ALL
SELECT ip, city_name, region_name, DATE '{RUN_DATE}', if(ip IN (SELECT ip FROM standing), 'replaced', 'inserted')
FROM entries WHERE ip NOT IN (SELECT ip FROM standing WHERE run_date > DATE '{RUN_DATE}')"""


def directory_history(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Write and return each IP's location history with validity intervals (SCD Type 2)."""
    history = PlaceHistory(spark, output or new_scratch_path(spark))
    history.merge(read_table(spark, tables, "past_entries"))
    return history.read()


DIRECTORY_HISTORY_SQL = """
WITH observed AS (
    SELECT * FROM (SELECT DISTINCT * FROM past_entries) QUALIFY count(*) OVER (PARTITION BY ip, run_date) = 1),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ip ORDER BY run_date)
              - row_number() OVER (PARTITION BY ip, city_name, region_name ORDER BY run_date) AS series
    FROM observed)
SELECT ip, city_name, region_name, min(run_date) AS valid_from,
       lead(min(run_date)) OVER (PARTITION BY ip ORDER BY min(run_date)) AS valid_to, count(*) AS observations
FROM numbered GROUP BY ip, city_name, region_name, series"""


def directory_run_changes(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count new, moved, unchanged and ambiguous IPs in each published run."""
    return count_changes_by_run(read_table(spark, tables, "past_entries"))


DIRECTORY_RUN_CHANGES_SQL = """
WITH listed AS (
    SELECT ip, run_date, count(DISTINCT place) AS places, min(place) AS place
    FROM (SELECT *, to_json([city_name, region_name])::VARCHAR AS place FROM past_entries) GROUP BY ALL)
SELECT listed.run_date, count(*) AS listed_ips, count(*) FILTER (listed.places > 1) AS ambiguous_ips,
       count(*) FILTER (listed.places = 1 AND earlier.ip IS NULL) AS new_ips,
       count(*) FILTER (listed.places = 1 AND listed.place != earlier.place) AS moved_ips,
       count(*) FILTER (listed.places = 1 AND listed.place = earlier.place) AS unchanged_ips
FROM listed ASOF LEFT JOIN (FROM listed WHERE places = 1) AS earlier
    ON listed.ip = earlier.ip AND listed.run_date > earlier.run_date
GROUP BY 1"""
