"""Ingest streaming page views into the date-partitioned folders that the batch jobs read."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, isnull, lag, lit, xxhash64

from loglocus.limits import scale_shuffle_partitions
from loglocus.operators.skew import collapse_hot_key_duplicates
from loglocus.operators.spans import compute_covering_spans, is_in_spans
from loglocus.sinks.day_folders import UNDATED, DayFolders, day_folder
from loglocus.streaming.job import StreamJob
from loglocus.workspace import kept_on_disk, materialize

VIEW_SCHEMA = "event_id bigint, ip bigint, ts timestamp, visitor_id bigint, site string, url_path string, ua string"

# All page view columns, starting with the sort keys of the output files.
_SORT_COLUMNS = ("ts", "event_id", "ip", "visitor_id", "site", "url_path", "ua")
# Page view rows are wide, so use more partitions than the row count suggests. AQE coalesces them by size.
_SPLITS_PER_TASK = 3


class PageViewLanding(StreamJob):
    """Deduplicates page views and writes them to ``<output>/log/<event date>``, however late they arrive.

    Duplicates share a timestamp, so a batch only needs to be checked against existing rows with the
    same timestamps. This also makes replays idempotent: only missing rows are appended.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self._log = DayFolders(spark, f"{output}/log", VIEW_SCHEMA)

    def prepare(self, views: DataFrame) -> DataFrame:
        return views.select(
            "event_id", "ip", "ts", "visitor_id", "site", "url_path", "ua"
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with kept_on_disk(batch):
            row_count = batch.count()
            views = (
                collapse_hot_key_duplicates(batch, ["event_id"], "copies")
                .drop("copies")
                .withColumn("is_new", lit(True))
            )
            if self._log.days():
                existing_views = materialize(self._landed_lookalikes(batch))
                views = views.unionByName(
                    existing_views.withColumn("is_new", lit(False))
                )
            with scale_shuffle_partitions(
                batch.sparkSession, _SPLITS_PER_TASK * row_count
            ):
                self._log.append(_deduplicate_new_views(views), is_placed=True)

    def read(self) -> DataFrame:
        return self._log.read().withColumn("day_dir", day_folder("ts"))

    def _landed_lookalikes(self, batch: DataFrame) -> DataFrame:
        """Return existing views whose hash matches a row in the batch. Only these candidates are compared in full."""
        fingerprint = xxhash64(*batch.columns)
        batch_fingerprints = batch.select(fingerprint.alias("fingerprint")).distinct()
        undated_id_spans = compute_covering_spans(
            batch.where("ts IS NULL"), col("event_id")
        )
        undated = self._log.read([UNDATED]).where(
            is_in_spans("event_id", undated_id_spans) | isnull("event_id")
        )
        existing_views = self._log.read_near(batch).unionByName(undated)
        return existing_views.join(
            batch_fingerprints, fingerprint == col("fingerprint"), "left_semi"
        )


def _deduplicate_new_views(views: DataFrame) -> DataFrame:
    """Return the distinct views that are not yet stored, with a ``day`` column, range-partitioned by time.

    The shuffle and sort needed for the output file order also make duplicates adjacent.
    """
    dedup_window = Window.partitionBy("day", *_SORT_COLUMNS).orderBy("is_new")
    return (
        views.repartitionByRange(*_SORT_COLUMNS)
        .withColumn("day", day_folder("ts"))
        .withColumn("is_first", lag("is_new").over(dedup_window).isNull())
        .where("is_first AND is_new")
        .drop("is_first", "is_new")
    )
