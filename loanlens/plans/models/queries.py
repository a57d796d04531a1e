"""Model queries over a snapshot folder."""

import logging

from pyspark.sql import DataFrame, SparkSession

from loanlens.plans.cleaning.tables import LoanBook, read_arrivals
from loanlens.plans.models.anomalies import score_anomalies
from loanlens.plans.models.clusters import cluster_customers
from loanlens.plans.models.default_risk import (
    evaluate_on_test_loans,
    score_default_risk,
)
from loanlens.plans.models.rates import fill_interest_rates
from loanlens.sources.scratch import scratch_folder
from loanlens.sources.tables import ParquetTables

logger = logging.getLogger(__name__)


def default_risk_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each loan's high-risk probability, training on older loans and testing on newer.

    The test set's ROC AUC and log loss are logged and written alongside the scores.
    """
    book = LoanBook.from_snapshot(spark, data_dir)
    tables = ParquetTables(spark, output_dir or scratch_folder(spark, "default-risk"))
    scores_df = tables.replace(
        "default_risk_scores", score_default_risk(book.loans, book.customers)
    )
    metrics_df = evaluate_on_test_loans(scores_df)
    tables.replace("default_risk_metrics", metrics_df)
    logger.info("Default risk model on the test loans: %s", metrics_df.first().asDict())
    return scores_df


def impute_interest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute rates that are null after cleaning, so return calculations can include those loans."""
    book = LoanBook.from_snapshot(spark, data_dir)
    return fill_interest_rates(book.loans, book.customers)


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster borrowers into five segments by income and balances."""
    return cluster_customers(LoanBook.from_snapshot(spark, data_dir).customers)


def loan_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank incoming records for anomalous combinations of individually valid values."""
    book = LoanBook.from_snapshot(spark, data_dir)
    return score_anomalies(book.loans, read_arrivals(spark, data_dir), book.customers)
