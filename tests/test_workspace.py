"""Tests that intermediate results are stored in the shared checkpoint directory, so they survive executor loss."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import StorageLevel

from loglocus.errors import InputError
from loglocus.session import default_settings
from loglocus.workspace import (
    CHECKPOINT_DIR_KEY,
    kept_on_disk,
    materialize,
    materialize_with_count,
    new_scratch_path,
    get_checkpoint_dir,
)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert Path(new_scratch_path(spark)).is_relative_to(
        spark.conf.get(CHECKPOINT_DIR_KEY)
    )
    assert new_scratch_path(spark) != new_scratch_path(spark)


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(InputError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(cluster_session)


def test_materialized_df_is_independent_of_source_and_executor_storage(spark, tmp_path):
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    source_path = tmp_path / "lines.txt"
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    source_path.write_text("a\nb\na\n")

    df, count = materialize_with_count(spark.read.text(str(source_path)).distinct())
    source_path.write_text("changed\n")

    assert (count, sorted(df.collect())) == (2, [("a",), ("b",)])
    assert len(set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints) == 1


def test_kept_on_disk_unpersists_on_exception(spark):
    df = spark.range(3)
    with pytest.raises(OSError, match="power cut"), kept_on_disk(df):
        assert df.storageLevel == StorageLevel.DISK_ONLY
        raise OSError("power cut")
    assert df.storageLevel == StorageLevel.NONE


def test_size_estimates_stay_bounded_across_iterations(spark):
    df = spark.range(3)
    for _ in range(6):
        df = materialize(df.join(df, "id").join(df, "id"))
    assert df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2**63
    assert df.count() == 3


def test_default_settings_respect_session_config_and_are_unset_on_exit(spark):
    defaults = {
        "spark.sql.shuffle.partitions": "77",
        "spark.sql.files.maxRecordsPerFile": "5",
    }
    with default_settings(spark, defaults):
        assert [spark.conf.get(key) for key in defaults] == ["8", "5"]
    assert [spark.conf.get(key, None) for key in defaults] == ["8", None]
