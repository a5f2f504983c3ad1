"""Proposed range file updates derived from the ad log."""

from pyspark.sql import DataFrame, SparkSession

from loglocus.jobs import directory, range_proposals
from loglocus.jobs.ad_log import get_valid_records
from loglocus.plans import sql
from loglocus.sources.tables import Tables, read_ranges, read_table
from loglocus.workspace import materialize, new_scratch_path


def subnet_location_consensus(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find /24 subnets with a majority location and flag those that overlap a known range."""
    return range_proposals.compute_subnet_consensus(
        read_table(spark, tables, "ad_requests"), read_ranges(spark, tables)
    )


_AGREED = f"""{sql.DIRECTORY_CTES}, {sql.RANGES_CTES},
ballots AS (SELECT DISTINCT number, number - number % 256 AS start, city_name, region_name FROM valid),
blocks AS (SELECT start, count(*) AS total_votes FROM ballots GROUP BY 1 HAVING count(DISTINCT number) >= 3),
agreed AS (
    SELECT *, EXISTS (SELECT 1 FROM ranges WHERE ip_from <= start + 255 AND ip_to >= start) AS is_listed
    FROM (SELECT start, city_name, region_name, count(*) AS votes FROM ballots GROUP BY ALL) JOIN blocks USING (start)
    WHERE 2 * votes > total_votes)"""

SUBNET_LOCATION_CONSENSUS_SQL = f"""
WITH {_AGREED}
SELECT {sql.dotted_ip_sql("start")} || '/24' AS subnet, city_name, region_name, votes, total_votes, is_listed FROM agreed"""


def range_additions(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Write unlisted consensus subnets as lines to append to the range file and return the page views each would cover."""
    requests = read_table(spark, tables, "ad_requests")
    views = read_table(spark, tables, "page_views")
    additions = materialize(
        range_proposals.propose_new_ranges(requests, read_ranges(spark, tables), views)
    )
    range_proposals.write_located_ranges(additions, output or new_scratch_path(spark))
    return additions


RANGE_ADDITIONS_SQL = f"""
WITH {_AGREED}
SELECT start AS ip_from, start + 255 AS ip_to, city_name, region_name, count(ip) AS views
FROM agreed LEFT JOIN page_views ON ip BETWEEN start AND start + 255 WHERE NOT is_listed GROUP BY ALL"""


def ad_location_vs_ranges(spark: SparkSession, tables: Tables) -> DataFrame:
    """Measure agreement between the ad log and each range's location to find stale or incorrect ranges."""
    records = get_valid_records(read_table(spark, tables, "ad_requests"))
    return range_proposals.compute_range_agreement(records, read_ranges(spark, tables))


AD_LOCATION_VS_RANGES_SQL = f"""
WITH {sql.DIRECTORY_CTES}, {sql.RANGES_CTES},
seen AS (SELECT *, (SELECT min(line_id) FROM ranges WHERE number BETWEEN ip_from AND ip_to) AS line_id FROM records),
listed AS (SELECT line_id, {sql.parse_location_sql("label")} FROM ranges)
SELECT line_id, count(*) AS records, count(*) FILTER (seen.region_name = listed.region_name) AS same_region,
       count(*) FILTER (seen.region_name = listed.region_name AND seen.city_name = listed.city_name) AS same_place
FROM seen JOIN listed USING (line_id) WHERE listed.city_name IS NOT NULL GROUP BY 1"""


def directory_to_ranges(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Merge directory entries into labelled IP ranges, write them as a range file, and return them."""
    entries = directory.entries(
        get_valid_records(read_table(spark, tables, "ad_requests"))
    )
    ranges = materialize(range_proposals.build_ranges_from_directory(entries))
    range_proposals.write_located_ranges(ranges, output or new_scratch_path(spark))
    return ranges


DIRECTORY_TO_RANGES_SQL = f"""
WITH {sql.DIRECTORY_CTES},
single AS (
    SELECT * FROM (SELECT DISTINCT number, number >> 8 AS block, city_name, region_name FROM entries)
    QUALIFY count(*) OVER (PARTITION BY number) = 1),
runs AS (
    SELECT *, row_number() OVER (ORDER BY number)
              - row_number() OVER (PARTITION BY city_name, region_name ORDER BY number) AS run
    FROM single)
SELECT min(number) AS ip_from, max(number) AS ip_to, city_name, region_name, count(*) AS ips
FROM runs GROUP BY block, run, city_name, region_name"""


def region_prefix_aggregation(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find the largest CIDR blocks whose observed IPs all map to a single region."""
    return range_proposals.find_region_prefixes(
        read_table(spark, tables, "ad_requests")
    )


REGION_PREFIX_AGGREGATION_SQL = f"""
WITH {sql.DIRECTORY_CTES},
pure AS (
    SELECT bits, number >> bits AS prefix, min(region_name) AS region_name, count(DISTINCT number) AS ips
    FROM (SELECT number, region_name, unnest(range(17)) AS bits FROM valid)
    GROUP BY 1, 2 HAVING count(DISTINCT region_name) = 1)
SELECT {sql.dotted_ip_sql("prefix << bits")} || '/' || (32 - bits) AS cidr, region_name, ips
FROM pure WHERE NOT EXISTS (SELECT 1 FROM pure AS up WHERE up.bits = pure.bits + 1 AND up.prefix = pure.prefix >> 1)"""
