"""Geolocate page views by matching each one to the ad request it triggered.

Both logs are unioned into one stream of *events*: views have an ``event_id`` and requests have a ``location``.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    desc_nulls_last,
    explode,
    isnull,
    last,
    lead,
    lit,
    pmod,
    sequence,
    struct,
    unix_micros,
    when,
)

from loglocus.functions.dates import MINUTE, to_time_bucket
from loglocus.functions.locations import PLACE_COLUMNS
from loglocus.jobs.ad_log import is_valid, with_numeric_ip, with_place
from loglocus.jobs.page_views import filter_views_with_ip_and_ts
from loglocus.limits import scale_shuffle_partitions
from loglocus.operators.skew import HotKeys, find_hot_keys, collapse_hot_key_duplicates
from loglocus.sinks.changes import ChangeTable
from loglocus.sinks.day_folders import DayFolders
from loglocus.streaming.job import StreamJob
from loglocus.workspace import materialize_with_count

_EVENT_SCHEMA = "ip bigint, ts timestamp, event_id bigint, location string"
_MATCH_SCHEMA = (
    "event_id bigint, ip bigint, view_ts timestamp, "
    "request_ts timestamp, location string, city_name string, region_name string"
)


class ViewAdMatch(StreamJob):
    """Enriches each view with the location of the next valid request from the same IP within ``wait`` seconds.

    Either side may arrive first, and a late request with an earlier event time corrects the match.
    A stream-stream join would pair every view from a gateway IP with every request from it. Instead,
    each IP's events are grouped into time buckets (``slot``) of ``wait`` seconds and merged in time order.
    Buckets that are still too large for one task are salted to spread their views across tasks.
    """

    def __init__(self, spark: SparkSession, output: str, wait: int = 5 * MINUTE):
        super().__init__(spark, output)
        self._wait = wait
        self._events = DayFolders(spark, f"{output}/events", _EVENT_SCHEMA)
        self._matches = ChangeTable(
            spark, f"{output}/matches", _MATCH_SCHEMA, _get_earliest_matches
        )

    def prepare(self, views: DataFrame, requests: DataFrame) -> DataFrame:
        valid_requests = with_numeric_ip(
            filter_views_with_ip_and_ts(requests).where(is_valid())
        ).select("ip", "ts", "location")
        return (
            filter_views_with_ip_and_ts(views)
            .select("ip", "ts", "event_id")
            .unionByName(valid_requests, allowMissingColumns=True)
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        batch, row_count = materialize_with_count(batch)
        events = batch.withColumn("is_new", lit(True))
        if self._events.days():
            existing_events, existing_count = materialize_with_count(
                self._earlier_events_near(batch)
            )
            events = events.unionByName(
                existing_events.withColumn("is_new", lit(False))
            )
            row_count += existing_count
        with scale_shuffle_partitions(batch.sparkSession, row_count):
            self._matches.add(batch_id, self._new_matches(events))
        self._events.append(batch)

    def read(self) -> DataFrame:
        return self._matches.read().drop("location")

    def _earlier_events_near(self, batch: DataFrame) -> DataFrame:
        """Return stored events that could match a batch event: same IP, and the same or an adjacent time bucket."""
        bucket = to_time_bucket("ts", self._wait)
        candidate_keys = batch.select(
            "ip", explode(sequence(bucket - 1, bucket + 1)).alias("slot")
        ).distinct()
        nearby_events = self._events.read_near(batch, self._wait)
        return (
            nearby_events.withColumn("slot", bucket)
            .join(candidate_keys, ["ip", "slot"], "left_semi")
            .drop("slot")
        )

    def _new_matches(self, events: DataFrame) -> DataFrame:
        """Return the matches whose view or request comes from the current batch."""
        is_view = isnull("location")
        bucket = col("slot")
        bucketed = events.withColumn("slot", to_time_bucket("ts", self._wait))
        hot_keys = find_hot_keys(bucketed.where(is_view), ["ip", "slot"])
        collapsed = collapse_hot_key_duplicates(bucketed, ["ip", "slot"], "copies")
        # A request can also match views in the previous time bucket.
        target_buckets = when(is_view, array(bucket)).otherwise(
            array(bucket, bucket - 1)
        )
        salted = _with_salt(
            collapsed.withColumn("slot", explode(target_buckets)), hot_keys, is_view
        )
        # Spark drops a constant salt from window keys but not from repartition keys, causing a second shuffle.
        keys = ["ip", "slot", "salt"] if hot_keys else ["ip", "slot"]
        is_within_wait = (
            unix_micros("request.ts") - unix_micros("ts") <= self._wait * 10**6
        )
        matches = (
            _views_with_next_request(salted, keys, is_view)
            .where(is_within_wait & (col("is_new") | col("request.is_new")))
            .selectExpr(
                "event_id",
                "ip",
                "ts AS view_ts",
                "request.ts AS request_ts",
                "request_location AS location",
            )
        )
        return with_place(matches)


def _views_with_next_request(
    events: DataFrame, keys: list[str], is_view: Column
) -> DataFrame:
    """As-of join each distinct view to the next ``request`` with the same ``keys``, adding ``request_location``.

    Events are sorted by descending time, so the next request is the last one in the window frame. Duplicates, such
    as events written twice by a replayed batch, are adjacent. The last is kept, and is new if any of them is new.
    """
    window = Window.partitionBy(*keys).orderBy(
        desc("ts"), desc_nulls_last("location"), "event_id", "is_new"
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    same_time, same_id = (
        lead(name).over(window).eqNullSafe(col(name)) for name in ("ts", "event_id")
    )
    window_columns = {
        "request": last(when(~is_view, struct("ts", "is_new")), ignorenulls=True).over(
            running_window
        ),
        "request_location": last("location", ignorenulls=True).over(running_window),
        "is_last_copy": ~(same_time & same_id),
    }
    # Repartition explicitly, since the window's own shuffle would also include the struct column.
    return (
        events.repartition(*keys)
        .withColumns(window_columns)
        .where(is_view & col("is_last_copy"))
    )


def _with_salt(
    events: DataFrame, hot_keys: HotKeys | None, is_view: Column
) -> DataFrame:
    """Add a ``salt`` column. For hot keys, each view gets one salt and each request is replicated to all salts."""
    if not hot_keys:
        return events.withColumn("salt", lit(0))
    view_salt = pmod(F.hash("event_id", "ts"), "_parts")
    all_salts = sequence(lit(0), col("_parts") - 1)
    return hot_keys.with_parts(events).withColumn(
        "salt", explode(when(is_view, array(view_salt)).otherwise(all_salts))
    )


def _get_earliest_matches(matches: DataFrame) -> DataFrame:
    request = F.min(struct("request_ts", "location", *PLACE_COLUMNS)).alias("request")
    return (
        matches.groupBy("event_id", "ip", "view_ts")
        .agg(request)
        .select("event_id", "ip", "view_ts", "request.*")
    )
