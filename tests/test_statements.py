"""Test that every query with a SQL spec matches the result of running that spec in DuckDB."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import (
    create_large_input_session,
    assert_same_table,
    physical_plan,
    run_sql,
)
from tillstream import sql_specs
from tillstream.catalog import QUERIES

QUERIES_WITH_SQL = [name for name in QUERIES if sql_specs.has_statement(name)]
DATASET_FIXTURES = ("sample_tables", "awkward_tables", "empty_tables")

# Query planning dominates the runtime on small tables, so run several queries concurrently.
_MAX_CONCURRENT_QUERIES = 6


def _assert_query_result(session, name: str, tables: str) -> None:
    result_df = QUERIES[name](session, tables)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", physical_plan(result_df)
    )
    if name in QUERIES_WITH_SQL:
        assert_same_table(result_df, run_sql(sql_specs.build_statement(name), tables))
    else:
        assert result_df.isEmpty()


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Submit each selected case to a thread pool and yield futures keyed by query and dataset."""
    module_items = [item for item in request.session.items if item.path == request.path]
    tests = [item for item in module_items if "comparisons" in item.fixturenames]
    pool = ThreadPoolExecutor(_MAX_CONCURRENT_QUERIES)
    futures = {}
    for test in tests:
        name = test.callspec.params["name"]
        folder = test.callspec.params["folder"]
        session = (
            create_large_input_session(spark)
            if folder == "awkward_tables"
            else spark.newSession()
        )
        tables = request.getfixturevalue(folder)
        futures[name, folder] = pool.submit(_assert_query_result, session, name, tables)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", DATASET_FIXTURES)
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_spec(comparisons, name, folder):
    comparisons[name, folder].result()


@pytest.mark.parametrize("folder", ["empty_tables"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_query_without_sql_spec_returns_no_rows_for_empty_input(
    comparisons, name, folder
):
    comparisons[name, folder].result()
