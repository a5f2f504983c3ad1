"""Helpers for building inputs and comparing results."""

from collections import Counter, defaultdict
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loglocus.limits import BROADCAST_BYTES_SETTING, ROWS_PER_TASK_SETTING

# Disable broadcasts and partition coalescing, lower the hot-key threshold, and use a time zone far from UTC.
LARGE_SCALE_CONF = {
    BROADCAST_BYTES_SETTING: "0",
    ROWS_PER_TASK_SETTING: "25",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.session.timeZone": "Pacific/Chatham",
}

_INT = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_RANGE_LINE_COLUMNS = {"line_id": _INT, "line": _TEXT}
_FILE_LINE_COLUMNS = {"line_id": _INT, "file_name": _TEXT, "line": _TEXT}
TABLE_COLUMNS = {
    "page_views": {
        "event_id": _INT,
        "ip": _INT,
        "ts": _TIME,
        "visitor_id": _INT,
        "site": _TEXT,
        "url_path": _TEXT,
        "ua": _TEXT,
        "log_dir": _TEXT,
    },
    "ad_requests": {
        "ip": _TEXT,
        "ua": _TEXT,
        "location": _TEXT,
        "ts": _TIME,
        "log_dir": _TEXT,
    },
    "ad_dump": dict.fromkeys(("ip", "ua", "location"), pa.binary()),
    "range_lines": _RANGE_LINE_COLUMNS,
    "range_lines_next": _RANGE_LINE_COLUMNS,
    "past_entries": {
        "ip": _TEXT,
        "city_name": _TEXT,
        "region_name": _TEXT,
        "run_date": pa.date32(),
    },
    "export_lines": _FILE_LINE_COLUMNS,
    "text_lines": _FILE_LINE_COLUMNS,
}


def create_arrow_table(schema, rows):
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_parquet_file(path, table_name, rows):
    """Write rows of a table in ``TABLE_COLUMNS`` to a single Parquet file, as a non-Spark writer would."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(pa.schema(TABLE_COLUMNS[table_name]), rows), path)
    return str(path)


def write_tables(tables_dir, rows_by_table):
    for table_name in TABLE_COLUMNS:
        write_parquet_file(
            Path(tables_dir) / f"{table_name}.parquet",
            table_name,
            rows_by_table.get(table_name, []),
        )
    return str(tables_dir)


def write_log_folders(base_dir, table_name, rows):
    """Lay a log out as ``<base>/<log_dir>/part.parquet``, without the column ``log_dir``."""
    rows_by_log_dir = defaultdict(list)
    for row in rows:
        rows_by_log_dir[row[-1]].append(row)
    for log_dir, partition_rows in rows_by_log_dir.items():
        (Path(base_dir) / log_dir).mkdir(parents=True, exist_ok=True)
        arrow_table = create_arrow_table(
            pa.schema(TABLE_COLUMNS[table_name]), partition_rows
        ).drop_columns("log_dir")
        pq.write_table(arrow_table, Path(base_dir) / log_dir / "part.parquet")
    return str(base_dir)


def create_df(spark, schema, rows):
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        create_arrow_table(to_arrow_schema(struct_type), rows), struct_type
    )


def to_multiset(rows):
    """Return rows as a multiset, with timestamps in UTC and floats rounded to 12 significant digits."""
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def collect_multiset(df):
    return to_multiset(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def run_sql(tables_dir, query):
    """Run a DuckDB query over a directory of Parquet tables and return the column names and rows."""
    with duckdb.connect() as conn:
        for table_name in TABLE_COLUMNS:
            conn.read_parquet(f"{tables_dir}/{table_name}.parquet").create_view(
                table_name
            )
        result = conn.sql(query)
        return result.columns, result.fetchall()


def fetch_sql_rows(tables_dir, query):
    return run_sql(tables_dir, query)[1]


def text_of(directory):
    """Return the lines of all part files in a text output directory."""
    return [
        line
        for path in sorted(Path(directory).glob("part-*"))
        for line in path.read_text().splitlines()
    ]


def snapshot_files(directory):
    """Map every file under a directory to its contents, so tests can assert that nothing changed."""
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def count_scanned_rows(spark, directory, action):
    """Run ``action`` and return the number of rows output by file scans under ``directory``."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    as_list = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_latest_execution_id():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    first_execution_id = get_latest_execution_id() + 1
    action()
    row_counts = {}
    for execution_id in range(first_execution_id, get_latest_execution_id() + 1):
        values = {
            pair._1(): pair._2()
            for pair in as_list(status_store.executionMetrics(execution_id).toSeq())
        }
        for node in as_list(status_store.planGraph(execution_id).allNodes()):
            if node.name().startswith("Scan") and str(directory) in node.desc():
                metric_ids = (
                    metric.accumulatorId()
                    for metric in as_list(node.metrics())
                    if "output rows" in metric.name()
                )
                row_counts |= {
                    metric_id: int(values[metric_id].replace(",", ""))
                    for metric_id in metric_ids
                    if metric_id in values
                }
    return sum(row_counts.values())


class ShuffleMetrics(NamedTuple):
    rows: int
    bytes: int
    most_rows_in_a_task: int


def measure_shuffles(spark, action):
    """Run ``action`` and return shuffle metrics aggregated across all of its jobs."""
    sc = spark._jsc.sc()
    status_store = sc.statusStore()
    as_list = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_latest_job_id():
        sc.listenerBus().waitUntilEmpty()
        jobs = status_store.jobsList(None)
        return -1 if jobs.isEmpty() else jobs.head().jobId()

    first_job_id = get_latest_job_id() + 1
    action()
    stage_ids = {
        stage_id
        for job_id in range(first_job_id, get_latest_job_id() + 1)
        for stage_id in as_list(status_store.job(job_id).stageIds())
    }
    task_metrics = [
        task.taskMetrics().get()
        for stage_id in stage_ids
        for task in as_list(status_store.taskList(stage_id, 0, 10_000))
    ]
    return ShuffleMetrics(
        sum(metrics.shuffleWriteMetrics().recordsWritten() for metrics in task_metrics),
        sum(metrics.shuffleWriteMetrics().bytesWritten() for metrics in task_metrics),
        max(metrics.shuffleReadMetrics().recordsRead() for metrics in task_metrics),
    )


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.12g}")
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value
