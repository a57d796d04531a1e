"""Approximate queries over a snapshot directory."""

from pyspark.sql import DataFrame, SparkSession

from loanlens.datasets import CUSTOMER_MEASURES, LARGE_DATASETS, LOAN_MEASURES
from loanlens.operators.sketches import estimate_distinct, estimate_percentiles
from loanlens.plans.cleaning.tables import LoanBook
from loanlens.plans.estimates.borrowers import (
    estimate_borrower_counts,
    find_heavy_hitter_borrowers,
    build_borrower_sketches,
)
from loanlens.sources.scratch import scratch_folder
from loanlens.sources.snapshot import read_tables
from loanlens.sources.tables import ParquetTables

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each column in the large raw datasets."""
    return estimate_distinct(read_tables(spark, data_dir, LARGE_DATASETS))


def approx_quantile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of amounts, rates, incomes and balances."""
    book = LoanBook.from_snapshot(spark, data_dir)
    loan_percentiles = estimate_percentiles(book.loans, LOAN_MEASURES, PERCENTILES)
    return loan_percentiles.union(
        estimate_percentiles(book.customers, CUSTOMER_MEASURES, PERCENTILES)
    )


def approx_heavy_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter borrower ids whose loan counts skew the segment reports."""
    return find_heavy_hitter_borrowers(LoanBook.from_snapshot(spark, data_dir).loans)


def approx_borrower_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct borrowers by purpose and year, with subtotals from stored sketches."""
    tables = ParquetTables(spark, output_dir or scratch_folder(spark, "sketches"))
    sketches = build_borrower_sketches(LoanBook.from_snapshot(spark, data_dir).loans)
    return estimate_borrower_counts(tables.replace("borrower_summaries", sketches))
