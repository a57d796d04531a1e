"""Report queries over a snapshot folder. Tables are written under ``output_dir``, if given."""

from pyspark.sql import DataFrame, SparkSession

from loanlens.plans.cleaning.tables import LoanBook
from loanlens.plans.reports import marts, portfolio
from loanlens.sources.scratch import scratch_folder
from loanlens.sources.tables import ParquetTables


def _tables(spark: SparkSession, output_dir: str | None) -> ParquetTables:
    return ParquetTables(spark, output_dir or scratch_folder(spark, "reports"))


def _publish_mart(
    mart: marts.Mart, spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    mart_df = mart.build(LoanBook.from_snapshot(spark, data_dir))
    return mart.publish(mart_df, _tables(spark, output_dir))


def approval_rate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish approval rate and mean amount by home ownership, employment length and verification."""
    return _publish_mart(marts.APPROVAL_RATE, spark, data_dir, output_dir)


def regional_loan_trends(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish total amount, mean rate and mean term by region.

    Each loan is counted once per state listed for its region.
    """
    return _publish_mart(marts.REGIONAL_LOAN_TRENDS, spark, data_dir, output_dir)


def loan_purpose_trends(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish loan counts by purpose and year, with the lender-supplied yearly total."""
    return _publish_mart(marts.LOAN_PURPOSE_TRENDS, spark, data_dir, output_dir)


def performance_by_segment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish mean return and high-risk share by home ownership and verification status."""
    return _publish_mart(marts.PERFORMANCE_BY_SEGMENT, spark, data_dir, output_dir)


def regional_trends_by_subregion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regional trends with subregion as the second grouping key."""
    book = LoanBook.from_snapshot(spark, data_dir)
    states = book.states.withColumnRenamed("sub_region", "subregion")
    return marts.compute_regional_trends(book.bookings, states, book.loans)


def regional_totals_counted_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regional totals without double counting from state join fan-out or duplicate loans."""
    book = LoanBook.from_snapshot(spark, data_dir)
    return marts.compute_regional_totals(book.bookings, book.loans).drop(
        "repeated_amount"
    )


def loan_fact_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a wide loan fact table for dashboards, with classes, return and borrower attributes."""
    book = LoanBook.from_snapshot(spark, data_dir)
    facts = portfolio.loan_facts(book.loans, book.customers)
    return _tables(spark, output_dir).replace("loan_facts", facts)


def segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cube volume, approval, risk and return by segment, purpose and year."""
    book = LoanBook.from_snapshot(spark, data_dir)
    return portfolio.cube_by_segment(book.loans, book.customers)


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up loans by the borrower's state, subregion and region."""
    book = LoanBook.from_snapshot(spark, data_dir)
    return portfolio.roll_up_geography(book.loans, book.customers, book.states)


def purpose_share_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each purpose's yearly share, rank and year-over-year growth."""
    return portfolio.compute_purpose_growth(
        LoanBook.from_snapshot(spark, data_dir).loans
    )


def vintage_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate outcomes, defaulted volume and amount-weighted rate by issue year and term."""
    return portfolio.summarize_vintages(LoanBook.from_snapshot(spark, data_dir).loans)


def income_band_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate risk and return by exact borrower income decile."""
    book = LoanBook.from_snapshot(spark, data_dir)
    return portfolio.summarize_income_bands(book.loans, book.customers)


def top_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten borrowers per state by total loan amount."""
    book = LoanBook.from_snapshot(spark, data_dir)
    return portfolio.get_top_borrowers(book.loans, book.customers)
