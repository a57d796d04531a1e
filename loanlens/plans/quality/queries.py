"""Validation queries over a snapshot folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from loanlens.datasets import DATASETS, LARGE_DATASETS, LOAN_MEASURES, LOANS
from loanlens.operators.drift import measure_drift
from loanlens.operators.validation import (
    get_violation_examples,
    summarize_results,
    validate,
    validate_against,
)
from loanlens.plans.cleaning.tables import LoanBook, read_arrivals
from loanlens.plans.quality import monitoring
from loanlens.sources.scratch import scratch_folder
from loanlens.sources.snapshot import read_as_stored, read_table, read_tables
from loanlens.sources.stores import ResultArchive
from loanlens.sources.tables import ParquetTables


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize validation per raw dataset, with counts of evaluated, passed and failed rules."""
    rules = read_table(spark, data_dir, "stored_rules")
    return summarize_results(validate(read_tables(spark, data_dir), rules), DATASETS)


def unexpected_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 20 unexpected values per failed rule for debugging."""
    rules = read_table(spark, data_dir, "stored_rules")
    return get_violation_examples(read_tables(spark, data_dir), rules, size=20)


def sampled_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each row-level rule's violation rate from a 10% random sample."""
    rules = read_table(spark, data_dir, "stored_rules")
    tables = read_tables(spark, data_dir, LARGE_DATASETS)
    return monitoring.estimate_violation_rates(tables, rules, fraction=0.1)


def validation_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive validation results for each day's arrivals and show when each rule began to fail."""
    archive = ResultArchive(spark, output_dir or scratch_folder(spark, "history"))
    arrivals = read_table(spark, data_dir, "loan_arrivals")
    rules = read_table(spark, data_dir, "stored_rules")
    monitoring.archive_daily_runs(LOANS.name, arrivals, rules, archive)
    return monitoring.get_rule_history(archive, LOANS.name)


def quarantine_invalid_loans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine raw loans that violate the stored rules and list each row's failed rules."""
    tables = ParquetTables(spark, output_dir or scratch_folder(spark, "quarantine"))
    rules = read_table(spark, data_dir, "stored_rules")
    loans = read_as_stored(spark, data_dir, LOANS.name)
    quarantined_df = monitoring.quarantine(LOANS.name, loans, rules, tables)
    return quarantined_df.select(
        "loan_id", "customer_id", "broken_count", "broken_rules"
    )


def validate_against_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer rules from the loan book and validate later batches against them."""
    baseline_df = read_table(spark, data_dir, LOANS.name)
    return validate_against(
        baseline_df, read_table(spark, data_dir, "loan_arrivals")
    ).drop("error")


def validate_any_table(
    spark: SparkSession,
    data_dir: str,
    table: str = "orders",
    baseline: str = "o_orderdate < '1998-01-01'",
) -> DataFrame:
    """Infer rules from a typed table's rows that match ``baseline`` and validate the rest."""
    df = read_table(spark, data_dir, table)
    is_baseline = expr(baseline)
    batch_df = df.filter(~is_baseline | is_baseline.isNull())
    results_df = validate_against(df.filter(is_baseline), batch_df, raw=False)
    return results_df.drop("missing_count", "unexpected_percent", "error")


def distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between the loan book and later batches, even where range rules pass."""
    return measure_drift(
        LoanBook.from_snapshot(spark, data_dir).loans,
        read_arrivals(spark, data_dir),
        categories=["loan_status", "purpose", "loan_term"],
        numbers=LOAN_MEASURES,
    )
