"""Approximate results stay within their stated error bounds of the exact results."""

import math

import pytest

from loanlens.crosscheck import build_duckdb_sql
from loanlens.datasets import LARGE_DATASETS
from loanlens.operators.rules import NOT_NULL, UNIQUE
from loanlens.plans.estimates import queries
from loanlens.plans.estimates.borrowers import find_heavy_hitter_borrowers
from loanlens.plans.quality.queries import sampled_quality_checks
from tests.support import connect_duckdb


@pytest.fixture(params=["medium_snapshot", "awkward_snapshot"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _get_exact_results(data_dir: str, query_name: str) -> list[tuple]:
    with connect_duckdb(data_dir) as conn:
        return conn.sql(build_duckdb_sql(query_name)).fetchall()


def _assert_distinct_counts(estimates, exact_rows):
    exact_counts = {row[:3]: row[3] for row in exact_rows}
    assert len(estimates) == len(exact_counts)
    for row in estimates:
        assert row[3] == pytest.approx(exact_counts[row[:3]], rel=0.05, abs=2)
        assert row[3] <= row[2] and (row[3] == 0) == (row[2] == 0)


def test_approx_distinct_counts_within_tolerance(spark, data_dir):
    estimates = queries.approx_distinct_profile(spark, data_dir).collect()
    _assert_distinct_counts(
        estimates, _get_exact_results(data_dir, "exact_distinct_profile")
    )


def test_approx_borrower_counts_and_subtotals_within_tolerance(spark, data_dir):
    estimates = queries.approx_borrower_counts(spark, data_dir).collect()
    _assert_distinct_counts(
        estimates, _get_exact_results(data_dir, "exact_borrower_counts")
    )


def test_approx_percentiles_within_rank_error(spark, data_dir):
    sorted_values = dict(_get_exact_results(data_dir, "sorted_measures"))
    estimates = queries.approx_quantile_profile(spark, data_dir).collect()
    assert len(estimates) == 35
    for measure, percentile, count, estimate in estimates:
        assert count == len(sorted_values[measure])
        ranks = [
            rank
            for rank, value in enumerate(sorted_values[measure], 1)
            if value == estimate
        ]
        assert (
            min(abs(rank - percentile * count / 100) for rank in ranks)
            <= 0.001 * count + 1
        )


def _assert_heavy_hitters(heavy_hitters, exact_counts):
    total = sum(exact_counts.values())
    reported_ids = {row.customer_id for row in heavy_hitters}
    assert {
        customer_id
        for customer_id, count in exact_counts.items()
        if count * 200 >= total
    } <= reported_ids
    for customer_id, estimate, reported_total in heavy_hitters:
        assert reported_total == total and exact_counts[customer_id] * 250 >= total
        assert abs(estimate - exact_counts[customer_id]) <= total / 1000


def test_heavy_hitter_borrowers_within_tolerance(spark, data_dir):
    heavy_hitters = queries.approx_heavy_borrowers(spark, data_dir).collect()
    _assert_heavy_hitters(
        heavy_hitters, dict(_get_exact_results(data_dir, "loans_per_borrower"))
    )


def test_detects_heavy_hitter_at_threshold_with_long_tail(spark):
    borrower_expr = "CASE WHEN id % 200 = 0 THEN 'just' WHEN id % 260 = 1 THEN 'not' ELSE string(id) END"
    loans_df = spark.range(200_000).selectExpr(f"{borrower_expr} AS customer_id")
    exact_counts = dict(loans_df.groupBy("customer_id").count().collect())
    _assert_heavy_hitters(find_heavy_hitter_borrowers(loans_df).collect(), exact_counts)


def test_sampled_quality_checks_within_margin_of_error(spark, data_dir):
    exact_counts = {
        row[:3]: row[4:7]
        for row in _get_exact_results(data_dir, "run_quality_checks")
        if row[0] in LARGE_DATASETS and row[2] != UNIQUE and row[-1] is None
    }
    estimates = sampled_quality_checks(spark, data_dir).collect()
    assert sorted(row[:3] for row in estimates) == sorted(exact_counts)
    for row in estimates:
        row_count, missing_count, unexpected_count = exact_counts[row[:3]]
        population = row_count if row.rule == NOT_NULL else row_count - missing_count
        sample_size = row.checked_count
        assert abs(sample_size - population / 10) <= 1.5 * math.sqrt(population) + 5
        if sample_size == 0:
            assert row.approx_percent is None
            continue
        rate = unexpected_count / population
        margin = (
            5 * math.sqrt(rate * (1 - rate) / sample_size) + 5 / sample_size
            if unexpected_count
            else 0
        )
        assert abs(row.approx_percent / 100 - rate) <= margin
