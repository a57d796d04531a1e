"""Streaming reports that are updated incrementally, without reprocessing earlier records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit

from loanlens.functions.general import sum_or_zero
from loanlens.functions.loans import approval_class
from loanlens.operators.cleaning import drop_null_keys
from loanlens.operators.frames import union_by_name
from loanlens.plans.cleaning.tables import clean_loan_rows
from loanlens.plans.reports.marts import APPROVAL_KEYS, PURPOSE_KEYS
from loanlens.plans.reports.totals import (
    LOAN_INPUTS,
    borrower_join_key,
    compute_loan_totals,
    mean,
    share,
    sum_totals,
)
from loanlens.sources.scratch import temporary_tables
from loanlens.sources.versions import VersionedTable, get_or_create_table
from loanlens.streaming.batches import deduplicate_stream, stream_to_table

_APPROVAL_TOTALS = ["pair_count", "approved_count", "amount_sum", "amount_count"]


def maintain_approval_rates(
    arrivals: DataFrame, customers: DataFrame, table_dir: str
) -> DataFrame:
    """Incrementally update the unrounded approval report, counting each record as a separate loan.

    Each micro-batch is aggregated by borrower before the join to customers, which a join within the
    stream would not allow, and its totals are added to the stored totals. Customers are read once
    per ``table_dir`` into its ``lookup`` subdirectory, where each batch looks up its borrowers.
    """
    customer_counts = (
        drop_null_keys(customers, APPROVAL_KEYS)
        .groupBy(borrower_join_key(), *APPROVAL_KEYS)
        .count()
    )

    def aggregate_by_borrower(loans: DataFrame) -> DataFrame:
        return compute_loan_totals(loans, borrower_join_key()).select(
            "borrower", *_APPROVAL_TOTALS
        )

    def build_report(
        borrower_totals: DataFrame, weights: DataFrame, *previous_reports: DataFrame
    ) -> DataFrame:
        totals = union_by_name(
            [*previous_reports, borrower_totals.join(weights, "borrower")]
        )
        customer_row_count = coalesce("count", lit(1))
        aggregated = totals.groupBy(*APPROVAL_KEYS).agg(
            *sum_totals(customer_row_count, _APPROVAL_TOTALS)
        )
        return aggregated.withColumns(
            {"approved_share": share("approved"), "mean_amount": mean("amount")}
        )

    def process_batch(batch: DataFrame) -> None:
        lookup_table = get_or_create_table(
            f"{table_dir}/lookup", customer_counts, key=["borrower"]
        )
        with temporary_tables(batch.sparkSession) as materialize:
            borrower_totals = materialize(aggregate_by_borrower(batch))
            table.replace(
                build_report(
                    borrower_totals, lookup_table.lookup(borrower_totals), table.read()
                )
            )

    records = clean_loan_rows(arrivals).select("customer_id", *LOAN_INPUTS)
    schema = build_report(aggregate_by_borrower(records), customer_counts).schema
    table = VersionedTable(arrivals.sparkSession, table_dir, schema)
    report = stream_to_table(records, table, process_batch)
    return report.select(*APPROVAL_KEYS, "pair_count", "approved_share", "mean_amount")


def maintain_purpose_counts(
    arrivals: DataFrame, purposes: DataFrame, table_dir: str
) -> DataFrame:
    """Incrementally update the exact count of distinct loans ever seen per purpose and year."""
    listed_purposes = purposes.select(
        "purpose", lit(True).alias("is_listed")
    ).distinct()

    def build_report(new_loans: DataFrame, *previous_reports: DataFrame) -> DataFrame:
        counts = union_by_name(
            [*previous_reports, new_loans.withColumn("distinct_loans", lit(1))]
        )
        aggregated = counts.groupBy(*PURPOSE_KEYS).agg(
            *sum_totals(names=["distinct_loans"])
        )
        return aggregated.join(listed_purposes, "purpose", "left").fillna(False)

    loans = drop_null_keys(clean_loan_rows(arrivals), PURPOSE_KEYS).select(
        *PURPOSE_KEYS, "loan_id"
    )
    table = VersionedTable(arrivals.sparkSession, table_dir, build_report(loans).schema)
    return stream_to_table(
        deduplicate_stream(loans),
        table,
        lambda batch: table.replace(build_report(batch, table.read())),
        mode="update",
    )


def maintain_daily_volume(arrivals: DataFrame, table_dir: str) -> DataFrame:
    """Incrementally update the record count and total amount per event date and approval class.

    A record that arrives more than 24 hours after its event time is counted as late and still
    updates the totals for its event date.
    """
    as_of = col("as_of")
    is_late = col("arrived_at") > as_of + expr("INTERVAL 24 HOURS")
    group_keys = {
        "as_of_day": as_of.cast("date"),
        "loan_approval": approval_class(col("loan_status")),
    }
    daily_totals = (
        drop_null_keys(clean_loan_rows(arrivals), ["as_of"])
        .withColumns(group_keys)
        .groupBy(*group_keys)
        .agg(
            count("*").alias("record_count"),
            sum_or_zero("loan_amount").alias("total_amount"),
            count_if(is_late).alias("late_count"),
        )
    )
    table = VersionedTable(
        arrivals.sparkSession, table_dir, daily_totals.schema, key=list(group_keys)
    )
    return stream_to_table(daily_totals, table, table.add, mode="update")
