"""Merge-on-read streaming sink that appends each micro-batch without rewriting the table."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from loglocus.errors import InputError
from loglocus.sinks.versioned import Version, VersionedFolder
from loglocus.sources.files import escape_glob


class ChangeTable:
    """A table that stores only each micro-batch's changes and merges them on read.

    ``merge`` reduces the changes from multiple batches to one row per key, for example by summing
    counts; it must accept its own output. Every 8th batch is compacted with the previous 7, every
    64th with the previous 63, and so on. Both the number of folders read and the write amplification
    therefore grow logarithmically with the batch count. A running stream caches its committed
    versions and lists the folder only on startup or when a batch is replayed.
    """

    MERGE_FACTOR = 8

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
    ):
        self._spark = spark
        self._path = path
        self._store = VersionedFolder(spark, path)
        self._schema = schema
        self._merge = merge
        self._remembered: list[Version] = []

    def is_replay(self, batch_id: int) -> bool:
        """Return whether this is the last committed batch, which Spark may replay after a restart."""
        return _committed_batch_count(self._versions_met_by(batch_id)) == batch_id + 1

    def add(self, batch_id: int, changes: DataFrame) -> None:
        """Commit a batch's changes, which must have one row per key. A replayed batch is ignored."""
        live_versions = self._versions_met_by(batch_id)
        number = batch_id + 1
        committed_count = _committed_batch_count(live_versions)
        if number == committed_count:
            return
        if number != committed_count + 1:
            raise InputError(
                f"{self._path} holds {committed_count} batches, but the stream's checkpoint is at batch {number}"
            )
        to_compact = [
            version
            for version in live_versions
            if version.number > number - self._batches_in(number)
        ]
        if to_compact:
            changes = self._merge(changes.unionByName(self._rows_of(to_compact)))
        # Invalidate the cache first: if the commit raises, only storage shows whether it took effect.
        self._remembered = []
        self._remembered = [
            self._store.commit({"rows": changes}, number=number),
            *live_versions[len(to_compact) :],
        ]

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        versions = self._live_versions()
        df = self._rows_of(versions)
        return self._merge(df) if len(versions) > 1 else df

    def _rows_of(self, versions: Sequence[Version]) -> DataFrame:
        folders = (f"{version.folder}/rows" for version in versions)
        return self._spark.read.schema(self._schema).parquet(*map(escape_glob, folders))

    def _batches_in(self, version_number: int) -> int:
        batch_count = 1
        while version_number % (batch_count * self.MERGE_FACTOR) == 0:
            batch_count *= self.MERGE_FACTOR
        return batch_count

    def _versions_met_by(self, batch_id: int) -> list[Version]:
        is_next_batch = (
            self._remembered and _committed_batch_count(self._remembered) == batch_id
        )
        return self._remembered if is_next_batch else self._live_versions()

    def _live_versions(self) -> list[Version]:
        """Return the versions that together cover all committed batches, newest first."""
        versions, number = [], self._store.newest_number()
        while number:
            if not (version := self._store.version(number)):
                raise InputError(
                    f"{self._path} lacks version {number}, whose rows no later version holds"
                )
            versions.append(version)
            number -= self._batches_in(number)
        return versions


def _committed_batch_count(versions: Sequence[Version]) -> int:
    return versions[0].number if versions else 0
