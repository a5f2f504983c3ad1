"""Compare each named query with its reference SQL statement, where one is defined."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from loglocus.plans.catalog import named_queries
from tests.support import (
    LARGE_SCALE_CONF,
    to_multiset,
    collect_multiset,
    run_sql,
    settings,
)

QUERIES = named_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}
SCENARIOS = {
    "sample": ("sample_tables", {}),
    "awkward": ("awkward_tables", {}),
    "awkward_at_large_scale": ("awkward_tables", LARGE_SCALE_CONF),
    "empty": ("empty_tables", {}),
}


@pytest.fixture(scope="module", params=SCENARIOS)
def run(request, spark):
    """Return the table directory and a future per selected query. The queries are small, so run them concurrently."""
    fixture_name, conf = SCENARIOS[request.param]
    tables = request.getfixturevalue(fixture_name)
    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }

    def run_query(name):
        result_df = QUERIES[name](spark, tables)
        return result_df.columns, collect_multiset(result_df)

    with settings(spark, conf), ThreadPoolExecutor(6) as pool:
        futures = {name: pool.submit(run_query, name) for name in selected_names}
    return tables, futures


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(run, name):
    tables, futures = run
    columns, expected = run_sql(tables, SQL_STATEMENTS[name])
    assert futures[name].result() == (columns, to_multiset(expected))


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_reference_sql_returns_rows_for_edge_case_tables(awkward_tables, name):
    assert run_sql(awkward_tables, SQL_STATEMENTS[name])[1]
