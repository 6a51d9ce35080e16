"""Check that catalog queries match their reference SQL and have docstrings."""

from __future__ import annotations

import inspect
import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from candlelake.plans.catalog import all_queries
from tests.compare import assert_same_table, run_sql, get_reference_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
RAW_INPUT_QUERIES = (
    "hour_range_scan",
    "previous_hour_scan",
)


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield result futures for the selected tests. The queries are small, so run them concurrently."""

    def run_query(name: str, input_dir: str) -> pa.Table:
        return QUERIES[name](spark, input_dir).toArrow()

    selected_tests = (
        item for item in request.session.items if "results" in item.fixturenames
    )
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected_tests
    ]
    cases = [
        case for case in cases if case[1] != "data_dir" or "TEST_DATA_DIR" in os.environ
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        case: pool.submit(run_query, case[0], request.getfixturevalue(case[1]))
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "tables", ["odd_dir", pytest.param("data_dir", marks=pytest.mark.dataset)]
)
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(request, results, name, tables):
    expected = run_sql(
        request.getfixturevalue(tables), get_reference_sql(QUERIES[name])
    )
    assert_same_table(results[name, tables].result(), expected)


def test_every_query_has_docstring():
    assert all(inspect.getdoc(query) for query in QUERIES.values())
