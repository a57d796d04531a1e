"""Profiling queries over a snapshot folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loanlens.datasets import (
    BOOKINGS,
    CUSTOMER_MEASURES,
    LARGE_DATASETS,
    LOAN_MEASURES,
    LOANS,
)
from loanlens.operators import profiling
from loanlens.operators.frames import create_local_df
from loanlens.operators.ordering import count_numeric_values
from loanlens.operators.outliers import trim_outliers
from loanlens.operators.rules import infer_rules, with_numeric_bounds
from loanlens.operators.text_patterns import learn_patterns
from loanlens.operators.unique_keys import find_minimal_keys
from loanlens.plans.cleaning.tables import LoanBook
from loanlens.session import run_concurrently
from loanlens.sources.snapshot import read_tables


def csv_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each null token in each raw column."""
    return profiling.count_missing_markers(read_tables(spark, data_dir))


def column_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw column's catalog type, nullability and uniqueness."""
    return profiling.describe_columns(read_tables(spark, data_dir)).drop(
        "min_value", "max_value"
    )


def profile_any_table(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = ("lineitem", "events", "documents", "embeddings"),
) -> DataFrame:
    """Profile the type, nulls, exact distinct count and range of each column in typed tables."""
    return profiling.profile_tables(read_tables(spark, data_dir, tables))


def frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text column's ten most frequent values to reveal hot keys and misspellings."""
    return profiling.get_most_frequent_values(
        read_tables(spark, data_dir, LARGE_DATASETS), size=10
    )


def infer_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer not-null, unique, range and pattern rules from the raw data."""
    profile_df = profiling.describe_columns(read_tables(spark, data_dir))
    return with_numeric_bounds(infer_rules(profile_df))


def robust_range_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranges for amounts, rates, incomes and balances that are robust to entry errors."""
    book = LoanBook.from_snapshot(spark, data_dir)
    loan_value_counts = count_numeric_values(book.loans, LOAN_MEASURES)
    customer_value_counts = count_numeric_values(book.customers, CUSTOMER_MEASURES)
    return trim_outliers(
        loan_value_counts.union(customer_value_counts),
        [*LOAN_MEASURES, *CUSTOMER_MEASURES],
        deviations=3,
    )


def learn_text_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a pattern rule for each text column and evaluate it on held-out values."""
    return learn_patterns(read_tables(spark, data_dir, LARGE_DATASETS))


def minimal_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all minimal unique keys of the cleaned loans and regional bookings."""
    book = LoanBook.from_snapshot(spark, data_dir)
    tables = {LOANS.name: book.loans, BOOKINGS.name: book.bookings}
    keys_per_table = run_concurrently(spark, find_minimal_keys, tables.values())
    return create_local_df(
        spark,
        [
            (name, ",".join(key), len(key))
            for name, keys in zip(tables, keys_per_table)
            for key in keys
        ],
        "dataset_name string, key_columns string, key_size int",
    )
