"""Incrementally update the IP directory from a stream of ad requests."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_and,
    bit_or,
    col,
    collect_list,
    explode,
    inline,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from loglocus.functions.locations import PLACE_COLUMNS
from loglocus.jobs import directory
from loglocus.jobs.ad_log import RECORD_COLUMNS, is_valid
from loglocus.sinks.changes import ChangeTable
from loglocus.streaming.job import StreamJob
from loglocus.workspace import materialize

_UPDATE_SCHEMA = "ip string, places array<struct<city_name: string, region_name: string>>, batch_id bigint"


class LiveDirectory(StreamJob):
    """Upserts the directory entries for each IP in a batch. An update with no entries acts as a delete.

    The state store keeps a fixed-size summary per IP, so a batch touches only the IPs it contains,
    and requests for a hot key, such as a gateway IP, are partially aggregated before the shuffle.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self._statements = ChangeTable(
            spark, f"{output}/entries", _UPDATE_SCHEMA, _get_latest_updates
        )

    def prepare(self, requests: DataFrame) -> DataFrame:
        """Aggregate ``locations`` per ``address``, or null once the address has more than two distinct records.

        The state holds the min and max record, plus the bitwise OR and AND of all record hashes.
        A third record changes the OR or AND, except with probability (3/4) ** 256, or about 1e-32.
        The user agent is only needed for hashing, so each record is stored as its hashes and location.
        """
        hashes = {
            f"hash{seed}": _record_hash(seed, struct(*RECORD_COLUMNS))
            for seed in range(4)
        }
        record = struct(*hashes, "location")
        min_record = F.min(record)
        max_record = F.max(record)
        bit_or_checks = [
            min_record[name].bitwiseOR(max_record[name]) == bit_or(name)
            for name in hashes
        ]
        bit_and_checks = [
            min_record[name].bitwiseAND(max_record[name]) == bit_and(name)
            for name in hashes
        ]
        has_at_most_two_records = reduce(operator.and_, bit_or_checks + bit_and_checks)
        locations = when(
            has_at_most_two_records,
            array_distinct(array(min_record, max_record))["location"],
        )
        hashed = requests.select(*RECORD_COLUMNS).where(is_valid()).withColumns(hashes)
        # Without the alias, Spark loses track in ``store`` that the batch is already partitioned by this key.
        return hashed.groupBy(col("ip").alias("address")).agg(
            locations.alias("locations")
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        # Evaluating the batch updates the state store, so materialize it first, even on replay.
        summaries = materialize(batch).withColumnRenamed("address", "ip")
        records = summaries.select("ip", explode("locations").alias("location"))
        batch_ips = summaries.select("ip")
        entries = directory.entries(records)
        # collect_list is bounded: each IP has at most two entries.
        places = entries.groupBy("ip").agg(
            collect_list(struct(*PLACE_COLUMNS)).alias("places")
        )
        updates = batch_ips.join(places, "ip", "left").withColumn(
            "batch_id", lit(batch_id).cast("bigint")
        )
        self._statements.add(batch_id, updates)

    def read(self) -> DataFrame:
        return self._statements.read().select("ip", inline("places"))


def _record_hash(seed: int, record: Column) -> Column:
    return xxhash64(lit(seed), record["ua"].isNull(), record["ua"], record["location"])


def _get_latest_updates(statements: DataFrame) -> DataFrame:
    return statements.groupBy("ip").agg(
        max_by("places", "batch_id").alias("places"),
        F.max("batch_id").alias("batch_id"),
    )
