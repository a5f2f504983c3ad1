"""Shared fixtures for the Spark session and input table directories."""

import os
from pathlib import Path

import pytest

from loglocus.session import build_session
from tests import awkward
from tests.support import LARGE_SCALE_CONF, settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "loglocus tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # The optimizing JIT compiler is not worth its overhead on tiny inputs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def large_scale(spark):
    """Force small inputs through the large-scale code paths."""
    with settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(params=["small_scale", "large_scale"])
def either_scale(request):
    if request.param == "large_scale":
        request.getfixturevalue("large_scale")


@pytest.fixture(scope="session")
def sample_tables():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward.tables(seed=1))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "awkward", "empty"])
def tables(request):
    """Parametrize over the table directories, using the large-scale config for the edge-case tables."""
    if request.param == "awkward":
        request.getfixturevalue("large_scale")
    return request.getfixturevalue(f"{request.param}_tables")
