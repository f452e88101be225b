"""Compare every query expressible in SQL with its reference statement, using edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from brackish import catalogue
from brackish.statements import has_statement
from tests.compare import assert_same_rows, run_statement

QUERIES = catalogue.queries()

# Queries that produce the same result as another query's SQL statement with a different implementation.
EQUIVALENT_QUERIES = {
    "stream_harmonise_observations": "harmonise_observations",
    "sink_table": "harmonise_wide_sheet",
    "pivot_fractions": "sample_fractions",
}


@pytest.fixture(scope="module")
def results(request, spark, odd_dir):
    """Yield futures for the selected queries, run concurrently as one small query leaves most cores idle."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, spark, odd_dir, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


def run_query(spark, folder, name):
    return QUERIES[name](spark, folder).toArrow()


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if has_statement(name)] + [*EQUIVALENT_QUERIES]
)
def test_query_matches_reference_sql(odd_dir, results, name):
    expected = run_statement(EQUIVALENT_QUERIES.get(name, name), odd_dir)
    assert expected.num_rows > 0
    assert_same_rows(results[name].result(), expected)
