"""Query registry for tools that run queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loglocus.plans import (
    ad_log,
    archive,
    coverage,
    directory,
    estimates,
    locate,
    logs,
    models,
    range_proposals,
    ranges,
    streams,
    unknown_traffic,
    words,
)
from loglocus.sources.tables import Tables

Query = Callable[[SparkSession, Tables], DataFrame]

MODULES = (
    coverage,
    unknown_traffic,
    ranges,
    locate,
    ad_log,
    directory,
    archive,
    range_proposals,
    logs,
    words,
    streams,
    estimates,
    models,
)


def named_queries() -> dict[str, Query]:
    """Return the public functions defined in :data:`MODULES`, keyed by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
