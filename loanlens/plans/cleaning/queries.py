"""Cleaning queries over a snapshot directory."""

from pyspark.sql import DataFrame, SparkSession

from loanlens.datasets import BOOKINGS, CUSTOMERS, LOANS, PURPOSES, STATES, YEAR_TOTALS
from loanlens.operators.frames import union_with_source_label
from loanlens.plans.cleaning.diagnostics import (
    summarize_cleaning_losses,
    build_id_crosswalk,
    profile_numeric_formats,
)
from loanlens.plans.cleaning.tables import LoanBook
from loanlens.sources.snapshot import read_table


def _read_raw_customers_and_loans(
    spark: SparkSession, data_dir: str
) -> list[DataFrame]:
    return [read_table(spark, data_dir, dataset.name) for dataset in (CUSTOMERS, LOANS)]


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean customers: decode ids, normalize nulls, rename columns and parse income."""
    return LoanBook.from_snapshot(spark, data_dir).customers


def clean_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean loans: decode ids, normalize nulls, rename columns and parse term and rate."""
    return LoanBook.from_snapshot(spark, data_dir).loans


def clean_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and union the regional extract and the three lookup tables."""
    book = LoanBook.from_snapshot(spark, data_dir)
    datasets = (BOOKINGS, STATES, PURPOSES, YEAR_TOTALS)
    return union_with_source_label(
        {dataset.name: book.load(dataset) for dataset in datasets}, "dataset_name"
    )


def canonical_customer_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the crosswalk from each raw customer id to its bytes, decoded text and cleaned id."""
    return build_id_crosswalk(*_read_raw_customers_and_loans(spark, data_dir))


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each raw income, rate and term string is parsed, and how often it occurs."""
    return profile_numeric_formats(*_read_raw_customers_and_loans(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped and the values nulled or filled during cleaning, by reason."""
    return summarize_cleaning_losses(*_read_raw_customers_and_loans(spark, data_dir))
