"""Compare every query that has a SQL equivalent with its DuckDB reference statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from barloom.plans.catalog import discover_queries
from barloom.plans.statements import list_statement_names
from tests.support import assert_same_rows, run_duckdb_statement

QUERIES = discover_queries()


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Submit the selected queries to a thread pool up front, since each barely uses one core on small tables."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(lambda query: query(spark, data_dir).toArrow(), QUERIES[name])
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() & list_statement_names()))
def test_query_matches_duckdb_reference(results, duck, name):
    assert_same_rows(results[name].result(), run_duckdb_statement(duck, name))
