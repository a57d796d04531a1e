"""Cleaning transformations for each dataset.

Cleaning decodes customer ids, converts missing values to null, parses numbers and renames columns.
It never trims text, changes its case or deduplicates rows, and unrecognized columns pass through.
It requires no shuffle, so it also works on streaming DataFrames.
"""

from collections.abc import Callable
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from loanlens.datasets import (
    BOOKINGS,
    CUSTOMERS,
    LOANS,
    PURPOSES,
    STATES,
    YEAR_TOTALS,
    Dataset,
)
from loanlens.functions.customer_ids import (
    is_bytes_literal,
    extract_id_from_literal,
    clean_bytes_literal,
)
from loanlens.functions.formats import fill_unknown
from loanlens.functions.values import first_digits, to_number
from loanlens.operators.cleaning import (
    has_non_null_keys,
    normalize_column_names,
    nullify_missing,
)
from loanlens.sources.snapshot import read_table

LOAN_COLUMNS = [
    LOANS.renames.get(name, name)
    for name in LOANS.schema.names
    if name not in LOANS.dropped
]


@cache
def _id_cleaning_exprs() -> tuple[Column, Column]:
    id_literal = col("customer_id")
    return clean_bytes_literal(id_literal), extract_id_from_literal(
        id_literal, col("_stripped")
    )


def decode_customer_ids(rows: DataFrame) -> DataFrame:
    """Decode ``customer_id``, a valid bytes literal or null, keeping only letters and digits."""
    stripped_id, decoded_id = _id_cleaning_exprs()
    stripped_df = rows.withColumn("_stripped", stripped_id)
    return stripped_df.withColumn("customer_id", decoded_id).drop("_stripped")


def _normalize_columns(rows: DataFrame, dataset: Dataset) -> DataFrame:
    return nullify_missing(rows.drop(*dataset.dropped)).withColumnsRenamed(
        dict(dataset.renames)
    )


def _clean_rows_with_customer_ids(
    raw_df: DataFrame, dataset: Dataset, *required_cols: str
) -> DataFrame:
    valid_df = normalize_column_names(raw_df).filter(
        has_non_null_keys(required_cols) & is_bytes_literal(col("customer_id"))
    )
    # Convert missing values to null first, because a valid id may decode to "NA" or "null".
    return decode_customer_ids(_normalize_columns(valid_df, dataset))


def clean_customer_rows(raw_df: DataFrame) -> DataFrame:
    """Return cleaned customers with well-formed ids. Ids with no letters or digits become null."""
    return _clean_rows_with_customer_ids(raw_df, CUSTOMERS).withColumns(
        {
            "employment_length": fill_unknown(col("employment_length")),
            "annual_income": to_number(col("annual_income").cast("string")),
        }
    )


def clean_loan_rows(raw_df: DataFrame) -> DataFrame:
    """Return cleaned loans with a loan id and a well-formed customer id, parsing term and rate."""
    return _clean_rows_with_customer_ids(raw_df, LOANS, "loan_id").withColumns(
        {
            "loan_term": first_digits(col("loan_term").cast("string")),
            "interest_rate": to_number(col("interest_rate").cast("string")),
        }
    )


def clean_dataset(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Clean any of the six datasets. Rows are only dropped from customers and loans."""
    if dataset is CUSTOMERS:
        return clean_customer_rows(raw_df)
    if dataset is LOANS:
        return clean_loan_rows(raw_df)
    return _normalize_columns(normalize_column_names(raw_df), dataset)


def read_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean a snapshot's incremental loan records, keeping their delivery columns."""
    return clean_loan_rows(read_table(spark, data_dir, "loan_arrivals"))


class LoanBook:
    """The six cleaned tables, each loaded lazily through ``load`` on first access."""

    def __init__(self, load: Callable[[Dataset], DataFrame]):
        self.load = load

    @classmethod
    def from_snapshot(cls, spark: SparkSession, data_dir: str) -> "LoanBook":
        """Create a loan book by cleaning a snapshot's raw tables."""
        return cls(
            lambda dataset: clean_dataset(
                read_table(spark, data_dir, dataset.name), dataset
            )
        )

    def with_loans(self, loans: DataFrame) -> "LoanBook":
        """Return a copy of this book that uses the given cleaned loans."""
        return LoanBook(
            lambda dataset: loans if dataset is LOANS else self.load(dataset)
        )

    @cached_property
    def customers(self) -> DataFrame:
        """The customer table, which may contain duplicate customer ids."""
        return self.load(CUSTOMERS)

    @cached_property
    def loans(self) -> DataFrame:
        """The loan table, which may contain duplicate loan ids."""
        return self.load(LOANS)

    @cached_property
    def bookings(self) -> DataFrame:
        """The region that booked each loan, with the amount reported by that region."""
        return self.load(BOOKINGS)

    @cached_property
    def states(self) -> DataFrame:
        """The lookup table mapping states to regions and subregions."""
        return self.load(STATES)

    @cached_property
    def purposes(self) -> DataFrame:
        """The lookup table of loan purposes."""
        return self.load(PURPOSES)

    @cached_property
    def year_totals(self) -> DataFrame:
        """The yearly loan counts reported by the lender."""
        return self.load(YEAR_TOTALS)
