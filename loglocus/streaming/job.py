"""Base class and shared settings for streaming jobs.

Log rows can arrive days late, and no job drops late data. Per-key state is kept in Spark's state
store. Jobs that compare late rows with complete earlier rows, as in deduplication and matching,
keep that history in Parquet instead, since the state store would end up holding the entire log.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loglocus.session import default_settings

# State never expires, so use RocksDB to keep it on disk rather than on the JVM heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that writes its results and checkpoint to ``output``, and resumes from there on restart."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, output: str):
        self._spark = spark
        self._output = output

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming part of the query plan. Columns dropped here are pruned from the file scan."""

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, since Spark can replay the last batch after a restart."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current results."""

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval``. With no interval, process the available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self._output}/checkpoint")
            .foreachBatch(self.store)
            .trigger(**trigger)
        )
        # The query copies the session config on start, so the settings are only needed for this call.
        with default_settings(self._spark, STATE_STORE_SETTINGS):
            return writer.start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the results."""
        self.start(*streams).awaitTermination()
        return self.read()
