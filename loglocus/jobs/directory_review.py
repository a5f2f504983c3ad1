"""Data quality reports for directory maintainers: retained records, dropped records and accuracy over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    sequence,
    struct,
    when,
)

from loglocus.functions.aggregates import (
    weighted_mode,
    single_value_or_null,
    sum_or_zero,
)
from loglocus.functions.locations import PLACE_COLUMNS
from loglocus.jobs.ad_log import RECORD_COLUMNS, is_valid, get_valid_records, with_place
from loglocus.jobs.directory import (
    MAX_RECORDS,
    SelectionRule,
    get_rare_ip_records,
    region_keys,
)
from loglocus.operators.ordered import sort_and_number
from loglocus.operators.skew import top_n_per_group

RARE_RECORDS_VIEW = "rare_ip_records"
KEPT_RECORDS_VIEW = "kept_records"


def build_run_summary(requests: DataFrame) -> DataFrame:
    """Return one row with the counts after each cleaning step, computed in a single pass over the log."""
    records = with_place(
        requests.groupBy(*RECORD_COLUMNS).agg(count("*").alias("copies"))
    ).withColumn("valid", is_valid())
    place = when(col("valid"), struct(*PLACE_COLUMNS))
    # A rare IP has at most two records, so min and max capture all of its places.
    ip_stats = records.groupBy("ip").agg(
        F.sum("copies").alias("copies"),
        count("*").alias("records"),
        count_if("valid").alias("valid_records"),
        F.min(place).alias("one"),
        F.max(place).alias("other"),
    )
    is_rare = col("valid_records").between(1, MAX_RECORDS)
    is_same_region = col("one.region_name") == col("other.region_name")
    is_different_city = col("one.city_name") != col("other.city_name")
    return ip_stats.agg(
        sum_or_zero("copies").alias("rows_read"),
        sum_or_zero("records").alias("distinct_records"),
        sum_or_zero("valid_records").alias("valid_records"),
        count_if(col("valid_records") > MAX_RECORDS).alias("overfrequent_ips"),
        sum_or_zero("valid_records", where=is_rare).alias("kept_records"),
        sum_or_zero(when(is_same_region, 1).otherwise(2), where=is_rare).alias(
            "region_keys"
        ),
        count_if(is_rare & is_same_region & is_different_city).alias(
            "conflicting_keys"
        ),
    )


def find_high_frequency_ips(
    records: DataFrame, max_records: int = MAX_RECORDS
) -> DataFrame:
    """Return the IPs excluded for exceeding ``max_records``, with their counts of ``records`` and ``regions``."""
    return (
        with_place(records)
        .groupBy("ip")
        .agg(
            count("*").alias("records"), count_distinct("region_name").alias("regions")
        )
        .where(col("records") > max_records)
    )


def get_most_common_places(
    records: DataFrame, max_records: int = MAX_RECORDS
) -> DataFrame:
    """Return the most common place for each high-frequency IP, breaking ties by ascending region and city."""
    place_counts = (
        with_place(records).groupBy("ip", *PLACE_COLUMNS).agg(count("*").alias("votes"))
    )
    ip_stats = place_counts.groupBy("ip").agg(
        weighted_mode(struct("region_name", "city_name", "votes"), "votes").alias(
            "winner"
        ),
        F.sum("votes").alias("records"),
    )
    return (
        ip_stats.where(col("records") > max_records)
        .select(
            "ip", "winner.city_name", "winner.region_name", "winner.votes", "records"
        )
        .withColumn("has_majority", 2 * col("votes") > col("records"))
    )


def sort_rare_records(
    records: DataFrame, view_name: str = RARE_RECORDS_VIEW
) -> DataFrame:
    """Sort rare-IP records lexicographically, add ``sort_position`` and register the temp view ``view_name``."""
    sorted_records = sort_and_number(
        get_rare_ip_records(records), RECORD_COLUMNS, "sort_position"
    )
    sorted_records.createOrReplaceTempView(view_name)
    return sorted_records


def query_rare_records(
    records: DataFrame, query: str, view_name: str = KEPT_RECORDS_VIEW
) -> DataFrame:
    """Register rare-IP records (``ip``, ``ua``, ``location``) as the temp view ``view_name`` and run a SQL query."""
    get_rare_ip_records(records).select(*RECORD_COLUMNS).createOrReplaceTempView(
        view_name
    )
    return records.sparkSession.sql(query)


def measure_dedup_key_impact(requests: DataFrame) -> DataFrame:
    """Report whether each entry ``survives`` when the deduplication key includes every column.

    ``records`` and ``wide_records`` are the IP's record counts under the default and the wider key.
    The log is read once, and a gateway IP's rows are counted in two stages that both use map-side aggregation.
    """
    wide_records = get_valid_records(requests, requests.drop("log_dir").columns)
    rare_records = with_place(
        get_rare_ip_records(
            wide_records.groupBy(*RECORD_COLUMNS).agg(count("*").alias("variants"))
        )
    )
    records_with_counts = rare_records.withColumn(
        "wide_records", F.sum("variants").over(Window.partitionBy("ip"))
    )
    grouped = records_with_counts.groupBy(
        "ip", "region_name", col("ip_records").alias("records"), "wide_records"
    )
    entries = grouped.agg(single_value_or_null("city_name").alias("city_name")).where(
        "city_name IS NOT NULL"
    )
    is_retained = col("wide_records") <= MAX_RECORDS
    return entries.select(
        "ip", *PLACE_COLUMNS, "records", "wide_records", is_retained.alias("survives")
    )


def preview(
    records: DataFrame, rows_per_group: int = 1000, max_records: int = MAX_RECORDS
) -> DataFrame:
    """Return the first ``rows_per_group`` rare-IP records in lexicographic order for each ``ip_records`` value."""
    top_records = top_n_per_group(
        get_rare_ip_records(records, max_records),
        "ip_records",
        RECORD_COLUMNS,
        rows_per_group,
        "preview_position",
    )
    return top_records.select("ip_records", "preview_position", *RECORD_COLUMNS)


def find_city_conflicts(records: DataFrame) -> DataFrame:
    """Return the IPs whose two records have different cities in the same region."""
    return (
        region_keys(records)
        .where(~SelectionRule.AGREE.accepts())
        .select(
            "ip",
            "region_name",
            col("city_name").alias("first_city"),
            col("last_city").alias("second_city"),
        )
    )


def sweep_max_records(records: DataFrame, max_threshold: int = 10) -> DataFrame:
    """Compute directory size and conflicts for each ``max_records`` from 1 to ``max_threshold`` in one run."""
    ip_metrics = {
        "kept_ips": lit(1),
        "entries": count_if(SelectionRule.AGREE.accepts()),
        "single_entries": count_if(SelectionRule.LITERAL.accepts()),
        "conflicts": count_if(~SelectionRule.AGREE.accepts()),
    }
    sum_exprs = [sum_or_zero(name).alias(name) for name in ip_metrics]
    totals_by_record_count = (
        region_keys(records, max_threshold)
        .groupBy("ip", "ip_records")
        .agg(*(metric.alias(name) for name, metric in ip_metrics.items()))
        .groupBy("ip_records")
        .agg(*sum_exprs)
    )
    # A placeholder row with null metrics passes every threshold, so all thresholds appear even for an empty log.
    placeholder = records.sparkSession.range(1, 2, numPartitions=1).toDF("ip_records")
    thresholds = explode(sequence(col("ip_records").cast("int"), lit(max_threshold)))
    exploded = totals_by_record_count.unionByName(
        placeholder, allowMissingColumns=True
    ).withColumn("max_records", thresholds)
    return exploded.groupBy("max_records").agg(*sum_exprs)


def backtest_directory(records: DataFrame, later_records: DataFrame) -> DataFrame:
    """Evaluate the entries built from ``records`` against the directory built from ``later_records``.

    Results are grouped by an entry's number of supporting ``records``, to show whether entries kept
    only by the ``agree`` rule are as accurate as the rest. ``listed_again`` counts the entries whose
    IP is in the later directory; ``same_region`` and ``same_place`` count those that also match on region or place.
    """
    baseline_entries = region_keys(records).where(SelectionRule.AGREE.accepts())
    # Each IP has at most two entries, so the collected lists stay small.
    later_places = (
        region_keys(later_records)
        .where(SelectionRule.AGREE.accepts())
        .groupBy("ip")
        .agg(collect_list(struct(*PLACE_COLUMNS)).alias("later"))
    )
    return (
        baseline_entries.join(later_places, "ip", "left")
        .groupBy("records")
        .agg(
            count("*").alias("entries"),
            count("later").alias("listed_again"),
            count_if(array_contains("later.region_name", col("region_name"))).alias(
                "same_region"
            ),
            count_if(array_contains("later", struct(*PLACE_COLUMNS))).alias(
                "same_place"
            ),
        )
    )
