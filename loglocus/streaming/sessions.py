"""Streaming sessionization of page views."""

from pyspark.sql import DataFrame, SparkSession

from loglocus.jobs.visits import (
    SESSION_GAP_SECONDS,
    merge_partial_visits,
    sessionize_views,
)
from loglocus.operators.range_index import RangeCover
from loglocus.sinks.changes import ChangeTable
from loglocus.streaming.job import StreamJob

_SESSION_SCHEMA = "ip bigint, visitor_id bigint, first_ts timestamp, last_ts timestamp, views bigint, covered boolean"


class IpSessions(StreamJob):
    """Sessionizes views by IP and visitor. A session ends after more than ``gap`` seconds of inactivity.

    Each batch writes its own sessions, including open ones. Sessions from different batches are merged using
    the same gap rule as individual views, so a late view can bridge two sessions. Spark's session windows
    would either withhold open sessions and drop late views, or rewrite all sessions in every batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        coverage_index: RangeCover,
        gap: int = SESSION_GAP_SECONDS,
    ):
        super().__init__(spark, output)
        self._cover = coverage_index
        self._gap = gap
        self._sessions = ChangeTable(
            spark,
            f"{output}/sessions",
            _SESSION_SCHEMA,
            lambda df: merge_partial_visits(df, gap),
        )

    def prepare(self, views: DataFrame) -> DataFrame:
        return views.select("ip", "visitor_id", "ts")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._sessions.add(batch_id, sessionize_views(batch, self._cover, self._gap))

    def read(self) -> DataFrame:
        return self._sessions.read()
