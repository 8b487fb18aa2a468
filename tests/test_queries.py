"""Test every catalog query against its reference SQL and on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rollcall.queries.catalog import all_queries, get_expected_sql
from tests.helpers import assert_matches_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_expected_sql(query)]
CASES = [
    (name, tables) for tables in ("sample", "awkward") for name in QUERIES_WITH_SQL
]
CASES += [(name, "empty") for name in QUERIES]

EXPECTED_ROWS_FOR_EMPTY_INPUT = {
    "approx_list_reach": [("total", "(all)", 0, 0)],
    "key_usage": [(1, 0, 0, True), (2, 0, 0, True), (3, 0, 0, False)],
}


def check(spark, name, data_dir):
    result_df = QUERIES[name](spark, data_dir)
    if name in QUERIES_WITH_SQL:
        assert_matches_sql(result_df, data_dir, get_expected_sql(QUERIES[name]))
    else:
        assert sorted(result_df.collect()) == EXPECTED_ROWS_FOR_EMPTY_INPUT.get(
            name, []
        )


@pytest.fixture(scope="module")
def checks(request, spark):
    """Run the selected cases concurrently and yield their futures. On tables this small, each uses one core."""
    pool = ThreadPoolExecutor(max_workers=5)
    futures = {}
    for item in request.session.items:
        if item.module is request.module:
            name = item.callspec.params["name"]
            tables = item.callspec.params["tables"]
            data_dir = request.getfixturevalue(f"{tables}_dir")
            futures[name, tables] = pool.submit(check, spark, name, data_dir)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_query_returns_expected_rows(checks, name, tables):
    checks[name, tables].result()
