"""Maintain segment metrics incrementally, without recomputing them from the full loan book.

A ledger records each loan's contribution. A newer record replaces the loan's entries, and only the
delta is applied to the metrics: the old entries with a negative weight, plus the new entry.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    greatest,
    lit,
    log10,
    struct,
    trunc,
    when,
)
from pyspark.sql.types import StructType

from loanlens.functions.loans import is_high_risk, loan_return
from loanlens.functions.values import is_finite
from loanlens.operators.cleaning import drop_null_keys
from loanlens.operators.frames import union_by_name
from loanlens.plans.reports.marts import SEGMENT_KEYS
from loanlens.plans.reports.totals import borrower_join_key, sum_totals
from loanlens.plans.updates.merge import (
    RECORD_ORDER,
    as_book_records,
    get_latest_records,
)
from loanlens.sources.scratch import temporary_tables
from loanlens.sources.versions import VersionedTable

_METRIC_COLUMNS = ["pair_count", "high_risk_count", "return_sum"]

_ENTRY_SCHEMA = (
    "loan_id bigint, borrower string, is_high_risk boolean, loan_return double,"
    " version struct<as_of: timestamp_ntz, arrival_id: bigint>, weight bigint"
)
_MEMBERSHIP_SCHEMA = (
    "borrower string, home_ownership string, verification_status string, count bigint"
)


def _entries(records: DataFrame) -> DataFrame:
    return records.select(
        "loan_id",
        borrower_join_key(),
        is_high_risk(col("loan_status")).alias("is_high_risk"),
        loan_return(col("loan_amount"), col("interest_rate")).alias("loan_return"),
        struct(*RECORD_ORDER).alias("version"),
        lit(1).cast("bigint").alias("weight"),
    )


def _magnitude_bucket(value: Column) -> Column:
    """Bucket values by six orders of magnitude; null, infinities and NaN get their own buckets.

    Returns are summed per bucket, so retracting an outlier causes no precision loss in the others.
    """
    bucket = floor(log10(greatest(F.abs(value), lit(1.0))) / 6)
    return when(is_finite(value), bucket).otherwise(value).alias("magnitude")


def _aggregate_metrics(
    entries: DataFrame, memberships: DataFrame, *prior_metrics: DataFrame
) -> DataFrame:
    weight = col("weight")
    borrower_totals = entries.groupBy(
        "borrower", _magnitude_bucket(col("loan_return"))
    ).agg(
        F.sum(weight).alias("pair_count"),
        F.sum(weight * col("is_high_risk").cast("int")).alias("high_risk_count"),
        F.sum(weight * col("loan_return")).alias("return_sum"),
    )
    subtotals = union_by_name(
        [borrower_totals.join(memberships, "borrower"), *prior_metrics]
    )
    customer_count = coalesce("count", lit(1))
    metrics = subtotals.groupBy(*SEGMENT_KEYS, "magnitude").agg(
        *sum_totals(customer_count, _METRIC_COLUMNS)
    )
    return metrics.filter("pair_count != 0")


class SegmentLedger:
    """Ledger entries and segment metrics, stored in one folder and updated atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        entry_schema, member_schema = map(
            StructType.fromDDL, (_ENTRY_SCHEMA, _MEMBERSHIP_SCHEMA)
        )
        self._entries = VersionedTable(
            spark, f"{path}/entries", entry_schema, key=["loan_id"]
        )
        self._members = VersionedTable(
            spark, f"{path}/members", member_schema, key=["borrower"]
        )

    def is_started(self) -> bool:
        """Return whether the initial metrics have been committed."""
        return self._entries.versions.latest() is not None

    def start(self, loans: DataFrame, customers: DataFrame) -> None:
        """Initialise the ledger and metrics from the cleaned loan book.

        Call it again when the customers change, and let it finish before any further update.
        """
        members = drop_null_keys(customers, SEGMENT_KEYS).groupBy(
            borrower_join_key(), *SEGMENT_KEYS
        )
        self._members.replace(members.count())
        entries = _entries(as_book_records(loans))
        self._entries.replace(
            entries, lambda stored: _aggregate_metrics(stored, self._members.read())
        )

    def apply(self, arrivals: DataFrame) -> None:
        """Update the metrics from cleaned records, ignoring duplicate and stale ones.

        Only the parts of the ledger that may contain the affected loans and borrowers are read.
        """
        is_outdated = col("version") < col("offered")
        with temporary_tables(self._spark) as materialize_temp:
            incoming = materialize_temp(_entries(get_latest_records(arrivals)))
            incoming_versions = incoming.select(
                "loan_id", col("version").alias("offered")
            )
            existing = self._entries.lookup(incoming).join(incoming_versions, "loan_id")
            retractions = existing.filter(is_outdated).withColumn(
                "weight", -col("weight")
            )
            additions = incoming.join(
                existing.filter(~is_outdated), "loan_id", "left_anti"
            )
            changes = materialize_temp(
                additions.unionByName(retractions.drop("offered"))
            )
            metrics = _aggregate_metrics(
                changes, self._members.lookup(changes), self._entries.summary()
            )
            self._entries.add(changes.filter("weight > 0"), lambda _: metrics)

    def apply_by_month(self, arrivals: DataFrame) -> None:
        """Call ``apply`` for each calendar month of ``arrived_at``, in chronological order."""
        arrived_at = col("arrived_at")
        months = arrivals.select(trunc(arrived_at.cast("date"), "month")).distinct()
        for (month,) in sorted(months.collect()):
            month_start = lit(month.isoformat()).cast("timestamp_ntz")
            next_month = month_start + expr("INTERVAL 1 MONTH")
            self.apply(
                arrivals.filter((arrived_at >= month_start) & (arrived_at < next_month))
            )

    def report(self) -> DataFrame:
        """Return loan-customer pair count, high-risk count and mean return per non-empty segment."""
        magnitude = col("magnitude")
        return_sum = F.sum(
            when(is_finite(magnitude), col("return_sum")).otherwise(magnitude)
        )
        return_count = F.sum(when(magnitude.isNotNull(), col("pair_count")))
        by_segment = self._entries.summary().groupBy(*SEGMENT_KEYS)
        counts = sum_totals(names=["pair_count", "high_risk_count"])
        return by_segment.agg(*counts, (return_sum / return_count).alias("mean_return"))
