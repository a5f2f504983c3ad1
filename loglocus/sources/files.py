"""File system operations that Spark's readers and writers do not provide."""

import re
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_MAX_CONCURRENT_MOVES = 16


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark and Hadoop treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Files:
    """Wrapper around the Hadoop FileSystem API that resolves the file system from each path."""

    def __init__(self, spark: SparkSession):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsc.hadoopConfiguration()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def folder_names(self, folder: str) -> list[str]:
        """Return the sorted names of the immediate subfolders of ``folder``."""
        fs, hadoop_path = self._locate(folder)
        return sorted(
            status.getPath().getName()
            for status in fs.listStatus(hadoop_path)
            if status.isDirectory()
        )

    def matching(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted names in ``folder`` that match a glob pattern."""
        return [status.getPath().getName() for status in self._glob(folder, pattern)]

    def last_matching(self, folder: str, pattern: str) -> str | None:
        """Return the last name :meth:`matching` would list, or None, without fetching the others from the JVM."""
        statuses = self._glob(folder, pattern)
        return statuses[-1].getPath().getName() if statuses else None

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def size(self, path: str) -> int:
        """Return the file size in bytes."""
        fs, hadoop_path = self._locate(path)
        return fs.getFileStatus(hadoop_path).getLen()

    def write_text(self, path: str, text: str, overwrite: bool = False) -> None:
        """Write a small UTF-8 file. Fail if it already exists, unless ``overwrite`` is set."""
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path, overwrite)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. The target must not exist."""
        fs, source_path = self._locate(source)
        target_path = self._path(target)
        if fs.exists(target_path) or not fs.rename(source_path, target_path):
            raise OSError(f"could not move {source} to {target}")

    def move_all(self, moves: Mapping[str, str]) -> None:
        """Move each source to its target, running concurrently to hide remote file system latency."""
        with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
            list(pool.map(self.move, moves.keys(), moves.values()))

    def make_folder(self, folder: str) -> None:
        """Create a folder and its parents if they do not exist."""
        fs, hadoop_path = self._locate(folder)
        fs.mkdirs(hadoop_path)

    def make_temporary_folder(self, folder: str) -> None:
        """Create a folder that is deleted when the application exits. Fail if the path already exists."""
        fs, hadoop_path = self._locate(folder)
        if fs.exists(hadoop_path):
            raise FileExistsError(folder)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)

    def _glob(self, folder: str, pattern: str) -> Sequence[JavaObject]:
        fs, hadoop_path = self._locate(f"{escape_glob(folder)}/{pattern}")
        return fs.globStatus(hadoop_path) or ()

    def _locate(self, path: str) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path
