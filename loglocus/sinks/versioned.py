"""Versioned Parquet tables with atomic commits.

Each version is written to a new folder and becomes visible only once its commit marker exists. This
requires no atomic rename or delete, so it is as safe on an object store as on HDFS. Only one job may
write to a path at a time. The owner of the path is responsible for the retention of older versions.
"""

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loglocus.errors import InputError
from loglocus.sources.files import Files, escape_glob

MARKER_SUFFIX = ".committed"

_MANIFEST = "_manifest.json"


@dataclass(frozen=True)
class Version:
    """A committed version: its 1-based number and the folder containing its tables."""

    number: int
    folder: str


class VersionedFolder:
    """Tables and metadata (``notes``) committed atomically, stored as ``<path>/v<number>-<attempt>/<table>``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._files = Files(spark)
        self._path = path

    def version(self, number: int | None = None) -> Version | None:
        """Return the committed version with this number (the latest by default), or None if there is none."""
        pattern = "v*" if number is None else f"{_version_name(number)}-*"
        marker = self._files.last_matching(self._path, f"{pattern}{MARKER_SUFFIX}")
        if marker is None:
            return None
        name = marker.removesuffix(MARKER_SUFFIX)
        return Version(
            int(name.removeprefix("v").partition("-")[0]), f"{self._path}/{name}"
        )

    def newest_number(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        latest = self.version()
        return latest.number if latest else 0

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.version() is not None

    def commit(
        self,
        tables: Mapping[str, DataFrame],
        notes: Mapping[str, Any] | None = None,
        number: int | None = None,
    ) -> Version:
        """Commit a new version. Readers see the previous version until the commit completes."""
        number = number or self.newest_number() + 1
        folder = f"{self._path}/{_version_name(number)}-{uuid.uuid4().hex[:8]}"
        for name, df in tables.items():
            df.write.parquet(f"{folder}/{name}")
        schemas = {name: df.schema.jsonValue() for name, df in tables.items()}
        self._files.write_text(
            f"{folder}/{_MANIFEST}",
            json.dumps({"schemas": schemas, "notes": notes or {}}),
        )
        self._files.write_text(f"{folder}{MARKER_SUFFIX}", "")
        return Version(number, folder)

    def read(self, table: str) -> DataFrame:
        """Read a table from the latest version. The result is a snapshot unaffected by later commits."""
        folder, manifest = self._newest_manifest()
        if table not in manifest["schemas"]:
            raise InputError(
                f"{self._path} has no table {table}; it has {', '.join(manifest['schemas']) or 'none'}"
            )
        schema = StructType.fromJson(manifest["schemas"][table])
        return self._spark.read.schema(schema).parquet(escape_glob(f"{folder}/{table}"))

    def notes(self) -> dict[str, Any]:
        """Return the metadata committed with the latest version."""
        _, manifest = self._newest_manifest()
        return manifest["notes"]

    def _newest_manifest(self) -> tuple[str, dict[str, Any]]:
        latest = self.version()
        if not latest:
            raise InputError(f"nothing is stored in {self._path} yet")
        return latest.folder, json.loads(
            self._files.read_text(f"{latest.folder}/{_MANIFEST}")
        )


def _version_name(number: int) -> str:
    # Zero-pad so that lexicographic order matches numeric order.
    return f"v{number:010d}"
