"""Tests that the delivery audit is exact and its task size is bounded, regardless of log size or duplicate skew."""

import uuid
from datetime import date

import pytest

from loglocus.jobs.log_audit import audit_deliveries
from loglocus.limits import ROWS_PER_TASK_SETTING
from tests.support import to_multiset, collect_multiset, settings


def collect_with_max_task_rows(df):
    """Return the collected rows and the maximum number of shuffle records read by any task."""
    sc = df.sparkSession.sparkContext
    tag = uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        rows = to_multiset(df.collect())
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    as_java = sc._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    jvm_sc.listenerBus().waitUntilEmpty()
    tracker = jvm_sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForTag(tag)
        for stage_id in tracker.getJobInfo(job_id).get().stageIds()
    }
    tasks = [
        task
        for stage_id in stage_ids
        for task in as_java(jvm_sc.statusStore().taskList(stage_id, 0, 1000))
    ]
    return rows, max(
        task.taskMetrics().get().shuffleReadMetrics().recordsRead() for task in tasks
    )


@pytest.mark.parametrize("size", [20_000, 60_000])
def test_audit_task_size_stays_bounded_as_log_grows(spark, size):
    # The first folder has distinct views. Half of the second duplicates one hot key; the rest duplicates other views once each.
    half = size // 2
    views_df = spark.range(size, numPartitions=2).selectExpr(
        f"CASE WHEN id < {half} THEN id WHEN id % 2 = 0 THEN 0 ELSE id - {half} END AS event_id",
        "timestamp '2018-07-01 12:00:00Z' AS ts",
        f"if(id < {half}, '2018_07_01', '2018_07_02') AS log_dir",
    )
    with settings(spark, {ROWS_PER_TASK_SETTING: "1000"}):
        rows, max_task_rows = collect_with_max_task_rows(audit_deliveries(views_df))
    assert rows == to_multiset(
        [
            ("2018_07_01", date(2018, 7, 1), half, 0, 0, 0),
            ("2018_07_02", date(2018, 7, 2), half, half, half, 0),
        ]
    )
    assert 0 < max_task_rows <= 1000


def test_audit_compares_extra_columns_with_dotted_names_and_nested_types(
    spark, either_scale
):
    views_df = spark.range(160).selectExpr(
        "timestamp(NULL) AS ts",
        """CASE id % 4 WHEN 0 THEN map('a', 1, 'b', 2) WHEN 1 THEN map('b', 2, 'a', 1)
                       WHEN 2 THEN map('a', 2, 'b', 1) END AS `query.terms`""",
        "array(named_struct('headers', map('a', if(id = 159, 1, 0))), NULL) AS hops",
        "if(id < 100, 'first', 'second') AS log_dir",
    )
    assert collect_multiset(audit_deliveries(views_df)) == to_multiset(
        [("first", None, 100, 97, 0, 100), ("second", None, 60, 59, 0, 60)]
    )
