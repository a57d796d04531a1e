"""Data quality monitoring: daily run history, row quarantine and sampled violation rates."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, array_size, col, lag

from loanlens.operators.checks import bind_rules
from loanlens.operators.rules import RULE_KEY, UNIQUE
from loanlens.operators.validation import evaluated_count, validate, with_failed_rules
from loanlens.session import run_concurrently
from loanlens.sources.scratch import temporary_tables
from loanlens.sources.stores import ResultArchive
from loanlens.sources.tables import TableStore


def archive_daily_runs(
    dataset: str, arrivals: DataFrame, rules: DataFrame, archive: ResultArchive
) -> None:
    """Archive one validation run per ``arrived_at`` date, timestamped with its latest arrival.

    All dates are validated together in the same scans.
    """
    dated_df = arrivals.withColumn("_day", col("arrived_at").cast("date"))
    runs_df = dated_df.groupBy("_day").agg(F.max("arrived_at").alias("run_at"))
    results_df = validate({dataset: dated_df}, rules, by=["_day"])
    archive.save(results_df.join(runs_df, "_day").drop("_day"))


def get_rule_history(archive: ResultArchive, dataset: str) -> DataFrame:
    """Return a dataset's archived results, flagging each rule's pass-to-fail transitions."""
    previous_success = lag("success", 1, False).over(
        Window.partitionBy(*RULE_KEY).orderBy("run_at")
    )
    results_df = archive.results().filter(col("dataset_name") == dataset)
    return results_df.select(
        "run_at",
        "column_name",
        "rule",
        "document_name",
        "success",
        "element_count",
        "unexpected_count",
        (previous_success & ~col("success")).alias("newly_failed"),
    )


def quarantine(
    dataset: str, df: DataFrame, rules: DataFrame, tables: TableStore
) -> DataFrame:
    """Split raw rows into the tables ``DATASET_accepted`` and ``DATASET_quarantined``.

    Input values are unchanged, and quarantined rows list every valid rule they fail. Returns the
    quarantined table.
    """
    spark = df.sparkSession
    checks = bind_rules(rules, {dataset: df})[dataset]
    failed_count = array_size("broken_rules")
    with temporary_tables(spark) as store:
        flagged_df = store(with_failed_rules(df, checks))
        outputs = {
            f"{dataset}_accepted": flagged_df.filter(failed_count == 0).drop(
                "broken_rules"
            ),
            f"{dataset}_quarantined": flagged_df.filter(failed_count > 0).withColumns(
                {
                    "broken_count": failed_count,
                    "broken_rules": array_join("broken_rules", ","),
                }
            ),
        }
        _, quarantined_df = run_concurrently(
            spark, lambda name: tables.replace(name, outputs[name]), outputs
        )
    return quarantined_df


def estimate_violation_rates(
    tables: Mapping[str, DataFrame], rules: DataFrame, fraction: float, seed: int = 0
) -> DataFrame:
    """Estimate the violation percentage of each valid row-level rule from a random sample.

    Uniqueness rules are excluded because they cannot be evaluated on a sample.
    """
    samples = {name: df.sample(fraction, seed) for name, df in tables.items()}
    results_df = validate(samples, rules.filter(col("rule") != UNIQUE))
    return results_df.filter(col("error").isNull()).select(
        *RULE_KEY,
        evaluated_count().alias("checked_count"),
        col("unexpected_percent").alias("approx_percent"),
    )
