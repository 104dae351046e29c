"""Tests for archive queries, using a reference implementation where an exact result exists."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests import brute_force
from tests.helpers import assert_same_rows
from wordtide.queries import discover_queries, sql

QUERIES = discover_queries()
SQL_STATEMENTS = sql.load_statements(sql.SQL_FOLDER)
BRUTE_FORCE_QUERIES = sorted(name for name in QUERIES if hasattr(brute_force, name))
QUERIES_WITHOUT_ORACLE = sorted(
    QUERIES.keys() - SQL_STATEMENTS.keys() - {*BRUTE_FORCE_QUERIES}
)

parametrize_archives = pytest.mark.parametrize("archive", ["sample", "odd", "empty"])


@pytest.fixture(scope="module")
def results(request, spark, archives):
    """Run all selected queries concurrently, since each spends most of its time waiting."""

    def run_query(name, archive):
        result_df = QUERIES[name](spark, archives[archive])
        return result_df.columns, result_df.collect()

    cases = [
        (item.callspec.params["name"], item.callspec.params["archive"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@parametrize_archives
@pytest.mark.parametrize("name", BRUTE_FORCE_QUERIES)
def test_query_matches_brute_force(results, archives, name, archive):
    _, rows = results[name, archive].result()
    assert_same_rows(
        rows, getattr(brute_force, name)(archives[archive]), tolerance=1e-7
    )


@pytest.mark.parametrize("archive", ["odd", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_ORACLE)
def test_query_without_oracle_returns_rows_unless_input_is_empty(
    results, name, archive
):
    _, rows = results[name, archive].result()
    assert bool(rows) == (archive == "odd")
