"""Check that each query with a SQL equivalent returns the same columns, types and rows as that SQL does in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.helpers import assert_same_rows, run_sql
from tickerframe.queries.catalog import all_queries, all_statements


@pytest.fixture(scope="session")
def results(spark, data_dir, request):
    """Yield a future for each selected query, keyed by query name.

    Queries run concurrently because a single query on small tables leaves most cores idle.
    """

    def run_query_and_reference(name):
        return all_queries()[name](spark, data_dir).toArrow(), run_sql(
            all_statements()[name], data_dir
        )

    selected_tests = [
        item
        for item in request.session.items
        if item.function is test_query_matches_its_statement
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_query_and_reference, name)
        for name in dict.fromkeys(
            item.callspec.params["name"] for item in selected_tests
        )
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", all_statements())
def test_query_matches_its_statement(results, name):
    actual, expected = results[name].result()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
