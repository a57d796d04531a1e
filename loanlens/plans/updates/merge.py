"""Upsert incoming records into a persisted loan table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from loanlens.operators.ordering import get_latest_per_key
from loanlens.plans.cleaning.tables import LOAN_COLUMNS
from loanlens.sources.scratch import temporary_tables
from loanlens.sources.versions import VersionedTable, get_or_create_table

# A loan's current state is the record that sorts last by these columns. Nulls sort first.
RECORD_ORDER = ["as_of", "arrival_id"]


def as_book_records(loans: DataFrame) -> DataFrame:
    """Add null version columns to the loan book so that its rows sort before any arrival."""
    return loans.select(
        *LOAN_COLUMNS,
        lit(None).cast("timestamp_ntz").alias("as_of"),
        lit(None).cast("bigint").alias("arrival_id"),
    )


def get_latest_records(arrivals: DataFrame, *aggregates: Column) -> DataFrame:
    """Return each loan's latest cleaned record, with optional aggregates over all its records."""
    records = arrivals.select(*LOAN_COLUMNS, *RECORD_ORDER)
    return get_latest_per_key(records, ["loan_id"], RECORD_ORDER, *aggregates)


def open_loan_table(path: str, loans: DataFrame) -> VersionedTable:
    """Open the loan table at ``path``, creating it from the cleaned loans if it does not exist."""
    initial_rows = as_book_records(loans).withColumn("merge_action", lit("unchanged"))
    return get_or_create_table(path, initial_rows, key=["loan_id"])


def upsert_records(table: VersionedTable, arrivals: DataFrame) -> None:
    """Upsert each loan's latest record, replacing all its stored rows only if it is newer.

    Duplicate and stale records are therefore ignored. Only the parts of the table that may contain
    these loans are read, only changed loans are written, and the changes are committed atomically.
    """
    # A loan has either its original book rows, with both columns null, or a single merged row.
    stored_version = struct(*(F.max(name).alias(name) for name in RECORD_ORDER))
    is_new = col("stored").isNull()
    with temporary_tables(arrivals.sparkSession) as materialize_temp:
        latest = materialize_temp(get_latest_records(arrivals))
        versions = (
            table.lookup(latest).groupBy("loan_id").agg(stored_version.alias("stored"))
        )
        table.add(
            latest.join(versions, "loan_id", "left")
            .filter(is_new | (struct(*RECORD_ORDER) > col("stored")))
            .withColumn("merge_action", when(is_new, "inserted").otherwise("updated"))
            .drop("stored")
        )
