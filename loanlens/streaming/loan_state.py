"""Tables with one row per loan, upserted as reports arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, struct

from loanlens.functions.loans import is_approved, is_high_risk
from loanlens.plans.cleaning.tables import clean_loan_rows
from loanlens.plans.updates.merge import RECORD_ORDER, get_latest_records
from loanlens.sources.scratch import temporary_tables
from loanlens.sources.versions import VersionedTable, get_or_create_table
from loanlens.streaming.batches import stream_to_table


def maintain_latest_loans(arrivals: DataFrame, output_dir: str) -> DataFrame:
    """Maintain the latest record and the record count for each reported loan."""
    latest = get_latest_records(
        clean_loan_rows(arrivals), count("*").alias("record_count")
    )
    table = VersionedTable(
        arrivals.sparkSession, output_dir, latest.schema, key=["loan_id"]
    )
    return stream_to_table(latest, table, table.add, mode="update")


def raise_risk_alerts(
    arrivals: DataFrame, loans: DataFrame, output_dir: str
) -> DataFrame:
    """Upsert the earliest high-risk report for each loan whose loan book rows are all low risk.

    An alert is corrected when an earlier report arrives late, and is retained if the loan recovers.
    The loan book is read once per ``output_dir``, when its low-risk IDs are saved to the ``lookup``
    subfolder.
    """
    status = col("loan_status")
    report = struct(*RECORD_ORDER, "customer_id", status, "loan_amount")
    earliest_reports = (
        clean_loan_rows(arrivals)
        .filter(col("as_of").isNotNull() & is_high_risk(status))
        .groupBy("loan_id")
        .agg(F.min(report).alias("report"))
        .select("loan_id", "report.*")
        .drop("arrival_id")
    )
    table = VersionedTable(
        arrivals.sparkSession, output_dir, earliest_reports.schema, key=["loan_id"]
    )
    risk_by_loan = loans.groupBy("loan_id").agg(
        bool_and(is_approved(status)).alias("is_low")
    )
    low_risk_ids = risk_by_loan.filter("is_low").select("loan_id")

    def write_batch(batch_df: DataFrame) -> None:
        low_risk_table = get_or_create_table(
            f"{output_dir}/lookup", low_risk_ids, key=["loan_id"]
        )
        with temporary_tables(batch_df.sparkSession) as materialize:
            reports = materialize(batch_df)
            table.add(
                reports.join(low_risk_table.lookup(reports), "loan_id", "left_semi")
            )

    return stream_to_table(earliest_reports, table, write_batch, mode="update")
