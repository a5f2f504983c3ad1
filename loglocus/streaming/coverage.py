"""Streaming jobs that check the IP coverage of page views against a static range file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from loglocus.functions.dates import HOUR, get_bucket_start, to_time_bucket
from loglocus.jobs.coverage import aggregate_coverage, with_coverage
from loglocus.operators.range_index import RangeCover
from loglocus.sinks.changes import ChangeTable
from loglocus.sinks.replace import replacing_folders
from loglocus.sources.files import Files, escape_glob
from loglocus.streaming.job import StreamJob
from loglocus.workspace import materialize


class HourlyCoverage(StreamJob):
    """Tracks ``views``, ``covered_views`` and ``coverage`` per UTC hour. Late rows are counted by event time."""

    def __init__(self, spark: SparkSession, output: str, coverage_index: RangeCover):
        super().__init__(spark, output)
        self._cover = coverage_index
        schema = "hour_start timestamp, views bigint, covered_views bigint"
        self._hours = ChangeTable(spark, f"{output}/hours", schema, _sum_hourly_counts)

    def prepare(self, views: DataFrame) -> DataFrame:
        return views.where("ts IS NOT NULL").select(
            "ip", get_bucket_start(to_time_bucket("ts", HOUR), HOUR).alias("hour_start")
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._hours.add(batch_id, aggregate_coverage(batch, self._cover, "hour_start"))

    def read(self) -> DataFrame:
        return with_coverage(self._hours.read())


class UnknownIpFeed(StreamJob):
    """Writes each unknown ``ip`` once to ``<output>/announced/batch=<n>``, with a sample ``event_id``.

    The state store tracks the first and last batch time per IP, so a batch touches only the IPs it
    contains. Partial aggregation combines the views of a hot key, such as a gateway IP, before the
    shuffle, whereas Spark's streaming ``dropDuplicates`` would send them all to one task.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, output: str, coverage_index: RangeCover):
        super().__init__(spark, output)
        self._cover = coverage_index
        self._folder = f"{output}/announced"
        Files(spark).make_folder(self._folder)

    def prepare(self, views: DataFrame) -> DataFrame:
        # In a streaming query, current_timestamp() is the batch timestamp and does not change on replay.
        timestamped_views = views.where("ip IS NOT NULL").withColumn(
            "batch_time", current_timestamp()
        )
        is_new = F.min("batch_time") == F.max("batch_time")
        return timestamped_views.groupBy("ip").agg(
            F.min("event_id").alias("event_id"), is_new.alias("is_new")
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        # Evaluating the batch updates the state store, so materialize it first, even on replay.
        new_ips = materialize(batch.where("is_new").drop("is_new"))
        partition = f"batch={batch_id}"
        if not Files(self._spark).exists(f"{self._folder}/{partition}"):
            with replacing_folders(self._spark, self._folder) as staging:
                self._cover.attach(new_ips).where("NOT covered").drop(
                    "covered"
                ).write.parquet(f"{staging}/{partition}")

    def read(self) -> DataFrame:
        return (
            self._spark.read.schema("ip bigint, event_id bigint")
            .parquet(escape_glob(self._folder))
            .drop("batch")
        )


def _sum_hourly_counts(hours: DataFrame) -> DataFrame:
    return hours.groupBy("hour_start").agg(
        F.sum("views").alias("views"), F.sum("covered_views").alias("covered_views")
    )
