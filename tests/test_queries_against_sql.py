"""Test that every query expressible in plain SQL matches its reference query on DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from starmart import crosscheck
from starmart.cli import discover_queries
from tests.support import assert_same_rows, collect_sorted_rows, run_reference_query

QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if name in crosscheck.names()
}
DATASETS = ("messy", "empty", "sf0.001")
SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


@pytest.fixture(scope="module")
def answers(request, spark, tables_named):
    """Run the selected cases concurrently, since queries on such small tables are latency-bound."""

    def run_query(name, dataset):
        result_df = QUERIES[name](spark, tables_named(dataset))
        return result_df.dtypes, collect_sorted_rows(result_df)

    selected_tests = (
        test for test in request.session.items if test.module is request.module
    )
    cases = [test.callspec.params for test in selected_tests]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["dataset"]): pool.submit(run_query, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(answers, tables_named, name, dataset):
    dtypes, rows = answers[name, dataset].result()
    expected = run_reference_query(tables_named(dataset), name)
    expected_types = (
        SPARK_TYPES.get(str(duckdb_type), str(duckdb_type).lower())
        for duckdb_type in expected.types
    )
    assert dtypes == list(zip(expected.columns, expected_types, strict=True))
    assert_same_rows(rows, expected.fetchall())
