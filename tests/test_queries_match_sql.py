"""Compare each query with its reference SQL, where available, on sample and edge-case tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from stationflow.plans.catalog import discover_queries, load_sql_statement
from tests.comparison import assert_expected_schema, assert_same_rows, run_named_sql

QUERIES = discover_queries()


@pytest.fixture(scope="module")
def results(request, spark, sample_dir, awkward_dir):
    """Run the selected cases concurrently, since queries on small tables are latency-bound."""
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir}
    callspecs = [
        test.callspec for test in request.session.items if test.parent is request.node
    ]
    cases = [
        (spec.params["name"], data_dirs[spec.params["data_dir"]]) for spec in callspecs
    ]

    def run_query(name, data_dir):
        return QUERIES[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if load_sql_statement(name)])
def test_query_matches_reference_sql(results, data_dir, name):
    expected = run_named_sql(name, data_dir)
    assert expected.num_rows > 0
    actual = results[name, data_dir].result()
    assert_expected_schema(name, actual)
    assert_same_rows(actual, expected)
