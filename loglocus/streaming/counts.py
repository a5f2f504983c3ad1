"""Stateful streaming counts: word occurrences, and page views per IP address and sliding window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, posexplode, window

from loglocus.functions.dates import HOUR, MINUTE, get_bucket_start, to_time_bucket
from loglocus.jobs.page_views import filter_views_with_ip_and_ts
from loglocus.jobs.words import count_words
from loglocus.sinks.changes import ChangeTable
from loglocus.streaming.job import StreamJob

# Slide interval for burst windows. Each window is two intervals long.
_WINDOW_SLIDE = 5 * MINUTE


class RunningCount(StreamJob):
    """A streaming aggregation whose last column is a count. Each micro-batch writes the counts it updated."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, output: str, schema: str):
        super().__init__(spark, output)
        self._counts = ChangeTable(
            spark, f"{output}/counts", schema, _max_count_per_key
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        if self._counts.is_replay(batch_id):
            # The counts are already written, but the batch must still be evaluated to update the state store.
            batch.write.format("noop").mode("append").save()
        else:
            self._counts.add(batch_id, batch)

    def read(self) -> DataFrame:
        return self._counts.read()


class LiveWordCount(RunningCount):
    """Maintains a running count of ``occurrences`` for each ``word`` in a stream of lines."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output, "word string, occurrences bigint")

    def prepare(self, lines: DataFrame) -> DataFrame:
        return count_words(lines)


class IpBursts(RunningCount):
    """Finds ten-minute windows, sliding every five minutes, in which an IP has at least ``min_views`` views.

    There is no watermark, so late views are always counted and the state grows without bound.
    """

    def __init__(self, spark: SparkSession, output: str, min_views: int = 20):
        super().__init__(
            spark, output, "ip bigint, window_start timestamp, views bigint"
        )
        self._min_views = min_views

    def prepare(self, views: DataFrame) -> DataFrame:
        events = filter_views_with_ip_and_ts(views).select("ip", "ts")
        # Views are clustered in time, so one state row holds all the windows that start in the same hour.
        # It extends one slide interval into the next hour, where the last of those windows ends.
        windowed = events.withColumn(
            "hour", window("ts", f"{HOUR + _WINDOW_SLIDE} seconds", f"{HOUR} seconds")
        )
        bucketed = windowed.withColumn(
            "step",
            to_time_bucket("ts", _WINDOW_SLIDE)
            - to_time_bucket("hour.start", _WINDOW_SLIDE),
        )
        window_counts = array(
            *(
                count_if(col("step").between(step, step + 1))
                for step in range(HOUR // _WINDOW_SLIDE)
            )
        )
        window_start = get_bucket_start(
            to_time_bucket("hour.start", _WINDOW_SLIDE) + col("first_step"),
            _WINDOW_SLIDE,
        )
        return (
            bucketed.groupBy("ip", "hour")
            .agg(window_counts.alias("counts"))
            .select("ip", "hour", posexplode("counts").alias("first_step", "views"))
            .where(col("views") >= self._min_views)
            .select("ip", window_start.alias("window_start"), "views")
        )


def _max_count_per_key(counts: DataFrame) -> DataFrame:
    """Return the maximum count for each key. Counts only increase, so this is also the latest."""
    *keys, count_column = counts.columns
    return counts.groupBy(*keys).agg(F.max(count_column).alias(count_column))
