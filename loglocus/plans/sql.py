"""Common table expressions (CTEs) and SQL fragments shared across queries."""

_OCTET_PATTERN = "(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"

IN_MONTH_SQL = "(log_dir = '2018_07' OR starts_with(log_dir, '2018_07_'))"
LOG_MONTH_SQL = (
    "nullif(regexp_extract(log_dir, '^([0-9]{4}_(0[1-9]|1[0-2]))(_|$)', 1), '')"
)
UTC_TS_SQL = "make_timestamp(epoch_us(ts))"
IP_NUMBER_SQL = rf"""CASE WHEN regexp_full_match(ip, '({_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN}') THEN
    split_part(ip, '.', 1)::BIGINT * 16777216 + split_part(ip, '.', 2)::BIGINT * 65536
    + split_part(ip, '.', 3)::BIGINT * 256 + split_part(ip, '.', 4)::BIGINT END"""


def is_private_sql(ip_number: str) -> str:
    """Build a predicate that checks whether a numeric IP is private."""
    return f"""({ip_number} BETWEEN 167772160 AND 184549375 OR {ip_number} BETWEEN 2886729728 AND 2887778303
        OR {ip_number} BETWEEN 3232235520 AND 3232301055)"""


def dotted_ip_sql(ip_number: str) -> str:
    """Build an expression that formats a numeric IP in dotted-decimal notation."""
    return " || '.' || ".join(
        f"((({ip_number}) >> {shift}) & 255)" for shift in (24, 16, 8, 0)
    )


def parse_location_sql(location: str) -> str:
    """Build expressions that parse a location string into ``city_name`` and ``region_name``."""
    fields = f"string_split(rtrim({location}, ','), ',')"
    return f"""CASE WHEN len({fields}) >= 2 THEN {fields}[1] END AS city_name,
        CASE WHEN len({fields}) = 2 THEN {fields}[1] WHEN len({fields}) > 2 THEN {fields}[2] END AS region_name"""


def ranges(name: str, table: str) -> str:
    """Build the CTEs for a range file: ``<name>_lines`` (well-formed lines) and ``<name>`` (valid ranges)."""
    return f"""{name}_lines AS (
        SELECT line_id, try_cast(fields[1] AS BIGINT) AS ip_from, try_cast(fields[2] AS BIGINT) AS ip_to,
               coalesce(array_to_string(fields[3:], ','), '') AS label
        FROM (SELECT line_id, string_split(line, ',') AS fields FROM {table})
        WHERE regexp_full_match(fields[1], '[+-]?[0-9]+') AND regexp_full_match(fields[2], '[+-]?[0-9]+')
          AND ip_from IS NOT NULL AND ip_to IS NOT NULL),
    {name} AS (SELECT * FROM {name}_lines WHERE ip_from <= ip_to)"""


def directory_ctes(source: str, scope: str = "0") -> str:
    """Build the ad log CTEs ``requests``, ``valid``, ``records``, ``keys`` and ``entries``, computed per ``scope``."""
    return f"""requests AS (SELECT *, {scope} AS scope, {IP_NUMBER_SQL} AS number, {parse_location_sql("location")} FROM {source}),
    valid AS (SELECT * FROM requests WHERE NOT {is_private_sql("number")} AND city_name IS NOT NULL),
    records AS (
        SELECT *, count(*) OVER (PARTITION BY scope, ip) AS ip_records
        FROM (SELECT DISTINCT scope, ip, ua, location, number, city_name, region_name FROM valid)),
    keys AS (
        SELECT scope, ip, number, ip_records, region_name, count(*) AS records, count(DISTINCT city_name) AS cities,
               min(city_name) AS first_city, max(city_name) AS second_city
        FROM records GROUP BY ALL),
    entries AS (SELECT *, first_city AS city_name FROM keys WHERE ip_records <= 2 AND cities = 1)"""


def label_runs_ctes(ranges_query: str, label_exprs: str) -> str:
    """Build the ``runs`` CTE: maximal intervals of ``position`` over which ``label_exprs`` are constant."""
    return f"""positions AS (
        SELECT DISTINCT unnest([ip_from::HUGEINT, ip_to::HUGEINT + 1]) AS position FROM ({ranges_query})),
    changes AS (
        SELECT * FROM (SELECT position, [{label_exprs}] AS labels FROM positions)
        QUALIFY labels IS DISTINCT FROM lag(labels) OVER (ORDER BY position)),
    runs AS (SELECT position AS first, lead(position) OVER (ORDER BY position) - 1 AS last, labels FROM changes)"""


def label_lookup_sql(ranges_table: str) -> str:
    """Build a subquery for the label of the first line in ``ranges_table`` that contains ``position``."""
    return f"(SELECT arg_min(label, line_id) FROM {ranges_table} WHERE position BETWEEN ip_from AND ip_to)"


RANGES_CTES = ranges("ranges", "range_lines")
NEXT_RANGES_CTES = ranges("next_ranges", "range_lines_next")
DIRECTORY_CTES = directory_ctes("ad_requests")
MONTH_DIRECTORY_CTES = directory_ctes(f"ad_requests WHERE {IN_MONTH_SQL}")

# Left join each page view to the first range line that contains its IP.
VIEWS_CTES = f"""{RANGES_CTES},
    first_lines AS (
        SELECT ip, min(line_id) AS line_id
        FROM (SELECT DISTINCT ip FROM page_views) JOIN ranges ON ip BETWEEN ip_from AND ip_to GROUP BY ip),
    marked AS (
        SELECT *, line_id IS NOT NULL AS covered, {UTC_TS_SQL} AS utc FROM page_views LEFT JOIN first_lines USING (ip))"""
