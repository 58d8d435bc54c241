"""Test each query against its reference SQL statement and on empty tables.

Query planning dominates the runtime on tables this small, so queries run concurrently. This also
verifies that queries sharing a session do not interfere with each other.
"""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tallyhouse.catalog import discover_queries
from tallyhouse.session import MIN_HOT_KEY_ROWS
from tallyhouse.statements import has_sql_statement, statement
from tests.support import assert_matches_sql

QUERIES = discover_queries()
SQL_QUERY_NAMES = [name for name in QUERIES if has_sql_statement(name)]

# Reports that return one row per check, model or measure even when the input is empty.
FIXED_ROW_COUNTS = {"measure_profile": 15}


def run_queries_concurrently(
    request: pytest.FixtureRequest, run_query: Callable
) -> Iterator[dict[str, Future]]:
    """Submit ``run_query`` for each selected test that uses the requesting fixture."""
    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    query_names = [test.callspec.params["name"] for test in tests]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


def comparison(spark, data_dir: str) -> Callable[[str], None]:
    def compare(name: str) -> None:
        assert_matches_sql(QUERIES[name](spark, data_dir), statement(name), data_dir)

    return compare


@pytest.fixture(scope="module")
def compared_on_odd_rows(request, spark, odd_dir):
    hot_key_session = spark.newSession()
    hot_key_session.conf.set(MIN_HOT_KEY_ROWS, "80")
    yield from run_queries_concurrently(request, comparison(hot_key_session, odd_dir))


@pytest.fixture(scope="module")
def compared_on_samples(request, spark, data_root):
    yield from run_queries_concurrently(
        request, comparison(spark, f"{data_root}/sf0.001")
    )


@pytest.fixture(scope="module")
def rows_from_nothing(request, spark, empty_dir):
    yield from run_queries_concurrently(
        request, lambda name: QUERIES[name](spark, empty_dir).collect()
    )


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_matches_reference_sql_on_edge_cases(compared_on_odd_rows, name):
    compared_on_odd_rows[name].result()


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_matches_reference_sql_on_sample_tables(compared_on_samples, name):
    compared_on_samples[name].result()


@pytest.mark.parametrize("name", QUERIES)
def test_runs_on_empty_tables(rows_from_nothing, name):
    assert len(rows_from_nothing[name].result()) == FIXED_ROW_COUNTS.get(name, 0)
