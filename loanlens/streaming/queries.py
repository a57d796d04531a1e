"""Streaming queries over a snapshot folder.

Rerunning a query with the same ``output_dir`` processes only the files added to the snapshot's
table since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from loanlens.datasets import LOANS
from loanlens.operators.checks import bind_rules
from loanlens.plans.cleaning.tables import LoanBook
from loanlens.sources.csv_files import write_csv
from loanlens.sources.scratch import scratch_folder
from loanlens.sources.snapshot import read_table, stream_table
from loanlens.sources.tables import ParquetTables
from loanlens.streaming import ingest, loan_state, quality, reports


def _stream_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "loan_arrivals")


def _folder(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or scratch_folder(spark, "stream")


def ingest_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean loan files as they land, append them exactly once and refresh the four marts."""
    scratch_dir = scratch_folder(spark, "stream")
    landing_dir = f"{scratch_dir}/landing"
    write_csv(read_table(spark, data_dir, "loan_arrivals"), landing_dir, mode="append")
    book = LoanBook.from_snapshot(spark, data_dir)
    marts = ParquetTables(spark, f"{scratch_dir}/tables")
    return ingest.ingest_loan_files(
        spark, landing_dir, f"{scratch_dir}/arrivals", book, marts
    )


def republish_replaced_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep the cleaned customers current as uploads replace earlier ones at the same path."""
    uploads = stream_table(spark, data_dir, "landing_files")
    return ingest.maintain_current_customers(uploads, _folder(spark, output_dir))


def stream_drop_redelivered(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate loan reports, even when deliveries are resent days later."""
    return ingest.append_distinct_reports(
        _stream_arrivals(spark, data_dir), _folder(spark, output_dir)
    )


def stream_latest_loans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the current state of every reported loan with incremental upserts."""
    return loan_state.maintain_latest_loans(
        _stream_arrivals(spark, data_dir), _folder(spark, output_dir)
    )


def stream_risk_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Raise one alert for each low-risk loan in the loan book that is reported as high risk."""
    loans = LoanBook.from_snapshot(spark, data_dir).loans
    target_dir = _folder(spark, output_dir)
    return loan_state.raise_risk_alerts(
        _stream_arrivals(spark, data_dir), loans, target_dir
    )


def stream_approval_rate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the approval report by joining incoming loans to known customers."""
    customers = LoanBook.from_snapshot(spark, data_dir).customers
    target_dir = _folder(spark, output_dir)
    return reports.maintain_approval_rates(
        _stream_arrivals(spark, data_dir), customers, target_dir
    )


def stream_purpose_trends(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain loan counts by purpose and year, counting repeatedly reported loans only once."""
    purposes = LoanBook.from_snapshot(spark, data_dir).purposes
    target_dir = _folder(spark, output_dir)
    return reports.maintain_purpose_counts(
        _stream_arrivals(spark, data_dir), purposes, target_dir
    )


def stream_daily_volume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track daily reported volume by event time, and how much of it arrived late."""
    return reports.maintain_daily_volume(
        _stream_arrivals(spark, data_dir), _folder(spark, output_dir)
    )


def stream_column_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep a running profile of the raw loan columns without rereading earlier records."""
    records = _stream_arrivals(spark, data_dir).select(LOANS.schema.names)
    return quality.maintain_column_profile(records, _folder(spark, output_dir))


def stream_validate_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each incoming delivery against the stored loan rules."""
    arrivals = _stream_arrivals(spark, data_dir)
    checks = bind_rules(
        read_table(spark, data_dir, "stored_rules"), {LOANS.name: arrivals}
    )
    return quality.validate_deliveries(
        arrivals, checks[LOANS.name], _folder(spark, output_dir)
    )
