"""Update and history queries over a snapshot folder."""

from pyspark.sql import DataFrame, SparkSession

from loanlens.plans.cleaning.tables import LoanBook, read_arrivals
from loanlens.plans.updates.history import get_arrival_days, rebuild_days
from loanlens.plans.updates.merge import upsert_records, open_loan_table
from loanlens.plans.updates.segment_ledger import SegmentLedger
from loanlens.plans.updates.statuses import (
    compute_expected_defaults,
    compute_roll_rates,
    build_status_periods,
)
from loanlens.sources.scratch import scratch_folder
from loanlens.sources.snapshot import read_table


def merge_arrivals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming records into the cleaned loan table, so each loan shows its latest state."""
    loans = LoanBook.from_snapshot(spark, data_dir).loans
    table = open_loan_table(output_dir or scratch_folder(spark, "loans"), loans)
    upsert_records(table, read_arrivals(spark, data_dir))
    return table.read().drop("arrival_id")


def incremental_mart_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh segment risk and return metrics from each month's changed loans."""
    ledger = SegmentLedger(spark, output_dir or scratch_folder(spark, "segments"))
    if not ledger.is_started():
        book = LoanBook.from_snapshot(spark, data_dir)
        ledger.start(book.loans, book.customers)
    ledger.apply_by_month(read_arrivals(spark, data_dir))
    return ledger.report()


def backfill_daily_portfolio(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill point-in-time, end-of-day snapshots of portfolio volume, approval and return."""
    days = get_arrival_days(read_table(spark, data_dir, "loan_arrivals"))
    loans = LoanBook.from_snapshot(spark, data_dir).loans
    history_path = output_dir or scratch_folder(spark, "portfolio-history")
    return rebuild_days(history_path, loans, read_arrivals(spark, data_dir), days)


def loan_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse repeated, late and redelivered reports into periods of constant status per loan."""
    return build_status_periods(read_arrivals(spark, data_dir))


def status_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loan status transition rates between consecutive reports."""
    return compute_roll_rates(read_arrivals(spark, data_dir))


def eventual_default_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate eventual default probabilities and amounts from the observed roll rates."""
    roll_rates = compute_roll_rates(read_arrivals(spark, data_dir))
    return compute_expected_defaults(
        roll_rates, LoanBook.from_snapshot(spark, data_dir).loans
    )
