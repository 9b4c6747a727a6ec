"""Check query results against their reference SQL statements run in DuckDB."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.odd_rows import LOOKUP_TABLES
from tests.support import append_feed_rows, collect_rows, sample_rows
from zonelake import statements
from zonelake.queries import QUERIES
from zonelake.schemas import RAW_TABLES

QUERIES_WITH_SQL = [name for name in QUERIES if name in statements.names()]

# Reports that return a fixed number of rows, even on empty input.
FIXED_ROW_COUNTS = {
    "cleaning_row_counts": 5,
    "daily_lake_refresh": 19,
    "suicide_rate_regression": 9,
}


def collect_failures(
    check: Callable[[str], None], names: Iterable[str]
) -> dict[str, BaseException]:
    """Return exceptions by query name. Checks run concurrently, as no single query saturates Spark."""
    with ThreadPoolExecutor(4) as pool:
        futures = {name: pool.submit(check, name) for name in names}
    return {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    }


@pytest.fixture(scope="module")
def sample_results(request, spark, sample) -> Iterator[dict[str, Future]]:
    """Run the selected tests' queries concurrently and yield their futures by query name."""

    def run_query(name: str) -> list[dict]:
        return collect_rows(QUERIES[name](spark, sample))

    tests = (
        test for test in request.session.items if "sample_results" in test.fixturenames
    )
    names = [test.callspec.params["name"] for test in tests]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in names}
    pool.shutdown(cancel_futures=True)


def test_all_queries_handle_empty_feeds(spark, sample, tmp_path):
    for table in RAW_TABLES:
        append_feed_rows(
            tmp_path,
            table,
            sample_rows(sample, table) if table in LOOKUP_TABLES else [],
        )
    disorders = {row["canonical"] for row in sample_rows(sample, "disorder_terms")}
    expected_counts = FIXED_ROW_COUNTS | {"disorder_evidence_profile": len(disorders)}

    def assert_row_count(name: str) -> None:
        assert len(
            collect_rows(QUERIES[name](spark, str(tmp_path)))
        ) == expected_counts.get(name, 0)

    assert collect_failures(assert_row_count, QUERIES) == {}
