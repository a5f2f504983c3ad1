"""Readers for logs stored in date-partitioned folders such as ``2018_07_14``."""

import re
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from operator import or_

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, struct, when
from pyspark.sql.types import (
    BinaryType,
    DataType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from loglocus.errors import InputError
from loglocus.sinks.replace import is_internal_folder
from loglocus.sources.files import Files, escape_glob
from loglocus.sources.text import path_element
from loglocus.workspace import materialize

# Required columns for each log. Any other columns are passed through unchanged.
PAGE_VIEW_COLUMNS = {"ip": LongType()}
AD_REQUEST_COLUMNS = {"ip": StringType(), "ua": StringType(), "location": StringType()}

_MONTH_FOLDER_PATTERN = re.compile(r"([0-9]{4}_(?:0[1-9]|1[0-2]))(?:_|\Z)")
# Default values for a column that is missing from a file. They never occur in the logs and sort at the extremes
# of their types, so min/max statistics let Spark skip the data in files that do have the column.
_MISSING_NUMBER_SENTINEL = -(2**63) + 0x0AB5E47
_MISSING_STRING_SENTINEL = "\U0010ffff absent column"
_MAX_CONCURRENT_FOLDERS = 16


def in_month(year: str, month: str) -> Column:
    """Return whether ``log_dir`` is in the given month. Values are compared as strings, so ``7`` is not ``07``."""
    folder = col("log_dir")
    return (folder == f"{year}_{month}") | folder.startswith(f"{year}_{month}_")


def month_after(year: str, month: str) -> tuple[str, str]:
    """Return the next month as ``(year, month)``, zero-padded as in folder names."""
    year_carry, month_index = divmod(int(month), 12)
    return f"{int(year) + year_carry:04d}", f"{month_index + 1:02d}"


def group_folders_by_month(
    folders: Sequence[str],
) -> tuple[dict[str, list[str]], list[str]]:
    """Return folder names grouped by their ``YYYY_MM`` prefix, and a list of those without one."""
    folders_by_month, undated_folders = {}, []
    for name in folders:
        if match := _MONTH_FOLDER_PATTERN.match(name):
            folders_by_month.setdefault(match[1], []).append(name)
        else:
            undated_folders.append(name)
    return folders_by_month, undated_folders


class DatedLog(ABC):
    """A log partitioned by folder. The ``log_dir`` column holds each row's folder name."""

    spark: SparkSession

    @abstractmethod
    def folders(self) -> list[str]:
        """Return all folder names in sorted order."""

    @abstractmethod
    def read(self, folders: Sequence[str] | None = None) -> DataFrame:
        """Read the given folders, or all folders by default."""

    @abstractmethod
    def month(self, year: str, month: str) -> DataFrame:
        """Read the folders named ``<year>_<month>`` or ``<year>_<month>_...``."""

    @abstractmethod
    def folder_sizes(self) -> DataFrame:
        """Return ``log_dir`` and ``row_count`` for each folder."""


class TableLog(DatedLog):
    """A log backed by a single table."""

    def __init__(self, rows: DataFrame):
        self.spark = rows.sparkSession
        self._rows = rows

    def folders(self) -> list[str]:
        return sorted(
            row.log_dir for row in self._rows.select("log_dir").distinct().collect()
        )

    def read(self, folders: Sequence[str] | None = None) -> DataFrame:
        return (
            self._rows
            if folders is None
            else self._rows.where(col("log_dir").isin(list(folders)))
        )

    def month(self, year: str, month: str) -> DataFrame:
        return self._rows.where(in_month(year, month))

    def folder_sizes(self) -> DataFrame:
        return self._rows.groupBy("log_dir").agg(count("*").alias("row_count"))


class FolderLog(DatedLog):
    """A log stored as ``<base_path>/<folder>/*.parquet``. Only the requested folders are scanned."""

    def __init__(
        self, spark: SparkSession, base_path: str, required: Mapping[str, DataType]
    ):
        self.spark = spark
        self._base = base_path.rstrip("/")
        self._required = required

    def folders(self) -> list[str]:
        fs = Files(self.spark)
        if not fs.exists(self._base):
            raise InputError(f"the log folder {self._base} does not exist")
        return [
            name for name in fs.folder_names(self._base) if not is_internal_folder(name)
        ]

    def read(self, folders: Sequence[str] | None = None) -> DataFrame:
        names = self.folders() if folders is None else folders
        df = _read_with_schema_validation(
            self.spark, [f"{self._base}/{name}" for name in names], self._required
        )
        return df.withColumn("log_dir", path_element(-2))

    def month(self, year: str, month: str) -> DataFrame:
        names = [
            name for name in self.folders() if name.split("_")[:2] == [str(year), month]
        ]
        if not names:
            raise InputError(
                f"no folder in {self._base} is called {year}_{month} or {year}_{month}_..."
            )
        return self.read(names)

    def folder_sizes(self) -> DataFrame:
        """Count rows per folder. Corrupt or non-Parquet files are skipped in undated folders but fail in dated ones."""
        names = self.folders()
        _, undated = group_folders_by_month(names)
        dated = [name for name in names if name not in undated]
        try:
            sizes = materialize(
                self._sizes(dated, tolerant=False).unionByName(
                    self._sizes(undated, tolerant=True)
                )
            )
        except Py4JJavaError as error:
            if corrupt_file_match := re.search(
                r"error while reading file (\S+)\.", str(error)
            ):
                raise InputError(
                    f"{corrupt_file_match[1]} is damaged or is not Parquet"
                ) from error
            raise
        all_folders = self.spark.createDataFrame(
            [(name,) for name in names], "log_dir string"
        )
        return all_folders.join(sizes, "log_dir", "left").fillna(0)

    def _sizes(self, names: Sequence[str], tolerant: bool) -> DataFrame:
        reader = self.spark.read.schema(StructType()).option(
            "ignoreCorruptFiles", tolerant
        )
        df = reader.parquet(*(escape_glob(f"{self._base}/{name}") for name in names))
        return df.groupBy(path_element(-2).alias("log_dir")).agg(
            count("*").alias("row_count")
        )


def read_binary_ad_log(spark: SparkSession, path: str) -> DataFrame:
    """Read ``ip``, ``ua`` and ``location`` from an ad log file as binary, even if they are stored as strings."""
    return _read_with_schema_validation(
        spark, [path], dict.fromkeys(AD_REQUEST_COLUMNS, BinaryType())
    ).select(*AD_REQUEST_COLUMNS)


def _read_with_schema_validation(
    spark: SparkSession, paths: Sequence[str], required: Mapping[str, DataType]
) -> DataFrame:
    """Read all paths with a merged schema, validating that every file has the required columns."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_FOLDERS) as pool:
        schemas = list(
            pool.map(partial(_infer_and_validate_schema, spark, required), paths)
        )
    fields: dict[str, StructField] = {}
    for path, column_types in zip(paths, schemas, strict=True):
        for name, dtype in column_types.items():
            field = fields.setdefault(name.lower(), StructField(name, dtype))
            if (
                isinstance(field.dataType, IntegralType)
                and isinstance(dtype, IntegralType)
                and field.dataType != dtype
            ):
                field.dataType = LongType()
            elif field.dataType != dtype:
                raise InputError(
                    f"column {name} is {dtype.simpleString()} in {path}, unlike in earlier folders"
                )
    schema = StructType(
        list(fields.values()) or [StructField(*column) for column in required.items()]
    )
    _reject_files_missing_columns(spark, paths, required)
    return spark.read.schema(schema).parquet(*map(escape_glob, paths))


def _infer_and_validate_schema(
    spark: SparkSession, required: Mapping[str, DataType], path: str
) -> dict[str, DataType]:
    """Infer and validate column types from one file at ``path``, returning ``{}`` if there are no files.

    Required columns are returned with their expected types.
    """
    try:
        actual_types = {
            field.name: field.dataType
            for field in spark.read.parquet(escape_glob(path)).schema
        }
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return {}
    for name, expected_type in required.items():
        if name not in actual_types:
            raise InputError(
                f"{path} has no column {name}; it has {', '.join(actual_types)}"
            )
        if not _is_compatible_type(actual_types[name], expected_type):
            mismatch = f"{expected_type.simpleString()}, not {actual_types[name].simpleString()}"
            raise InputError(f"in {path}, column {name} must be {mismatch}")
    return actual_types | dict(required)


def _reject_files_missing_columns(
    spark: SparkSession, paths: Sequence[str], required: Mapping[str, DataType]
) -> None:
    """Raise ``InputError`` with the path of a file that is missing a required column, if there is one.

    Spark would silently read a missing column as nulls, so a sentinel default is used to detect it.
    """
    probe_schema, missing_checks = StructType(), {}
    for name, dtype in required.items():
        sentinel = (
            _MISSING_NUMBER_SENTINEL
            if isinstance(dtype, LongType)
            else _MISSING_STRING_SENTINEL
        )
        default_sql = f"CAST('{sentinel}' AS {dtype.simpleString()})"
        probe_schema.add(name, dtype, metadata={"EXISTS_DEFAULT": default_sql})
        missing_checks[name] = col(name) == expr(default_sql)
    invalid_rows = (
        spark.read.schema(probe_schema)
        .parquet(*map(escape_glob, paths))
        .where(reduce(or_, missing_checks.values()))
    )
    missing_column = coalesce(
        *(when(is_missing, name) for name, is_missing in missing_checks.items())
    )
    if violation := invalid_rows.agg(
        F.min(struct("_metadata.file_path", missing_column.alias("name")))
    ).first()[0]:
        raise InputError(f"{violation.file_path} has no column {violation.name}")


def _is_compatible_type(actual_type: DataType, expected_type: DataType) -> bool:
    if isinstance(expected_type, LongType):
        return isinstance(actual_type, IntegralType)
    if isinstance(expected_type, BinaryType):
        return isinstance(actual_type, BinaryType | StringType)
    return actual_type == expected_type
