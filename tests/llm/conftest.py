"""Settings and tables for the tests of the training-data operators."""

import os
from pathlib import Path

import pytest
from pyspark.cloudpickle import cloudpickle

from tests.support import settings


@pytest.fixture(scope="module", autouse=True)
def few_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture(autouse=True)
def tasks_carry_their_code(monkeypatch):
    """Fail a test whose tasks would have to import this library, which executors need not have."""
    is_imported = cloudpickle._should_pickle_by_reference
    imported = []

    def watch(sent, name=None):
        by_reference = is_imported(sent, name)
        if by_reference and (
            getattr(sent, "__module__", None) or sent.__name__
        ).startswith("loglocus"):
            imported.append(sent)
        return by_reference

    monkeypatch.setattr(cloudpickle, "_should_pickle_by_reference", watch)
    yield
    assert imported == []


@pytest.fixture(scope="session")
def small_tables():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")
