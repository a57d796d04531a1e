"""Tests that every query with a DuckDB SQL equivalent returns the same results in both engines."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from loanlens.crosscheck import build_duckdb_sql, has_duckdb_sql
from loanlens.registry import all_queries
from tests.support import assert_matches_sql, connect_duckdb

QUERIES = {name: query for name, query in all_queries().items() if has_duckdb_sql(name)}


def _assert_query_matches_duckdb(spark, name: str, data_dir: str) -> None:
    with connect_duckdb(data_dir) as connection:
        assert_matches_sql(
            QUERIES[name](spark, data_dir), connection, build_duckdb_sql(name)
        )


@pytest.fixture(scope="module")
def comparisons(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, since query planning dominates their runtime."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["snapshot"]): pool.submit(
                _assert_query_matches_duckdb,
                spark,
                case["name"],
                request.getfixturevalue(case["snapshot"]),
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("snapshot", ["small_snapshot", "awkward_snapshot"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_duckdb(comparisons, name, snapshot):
    comparisons[name, snapshot].result()
