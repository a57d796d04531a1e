"""Point-in-time, end-of-day snapshots of loan portfolio metrics."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lead, struct

from loanlens.functions.general import constant
from loanlens.functions.loans import approval_class
from loanlens.operators.frames import union_by_name
from loanlens.operators.ordering import get_latest_per_key
from loanlens.plans.reports.totals import (
    LOAN_INPUTS,
    compute_loan_totals,
    mean,
    sum_totals,
    total_amount,
)
from loanlens.plans.updates.merge import RECORD_ORDER
from loanlens.sources.scratch import temporary_tables
from loanlens.sources.versions import VersionedTable

_GROUP_KEYS = ["purpose", "loan_approval"]
_TOTAL_COLUMNS = ["pair_count", "amount_sum", "return_sum", "return_count"]


def get_arrival_days(arrivals: DataFrame) -> list[date]:
    """Return the distinct arrival dates in ascending order."""
    days = arrivals.select(col("arrived_at").cast("date")).distinct()
    return sorted(day for (day,) in days.collect())


def _build_validity_intervals(arrivals: DataFrame) -> DataFrame:
    """Return each loan's end-of-day versions with their validity interval ``[since, until)``."""
    since = col("arrived_at").cast("date").alias("since")
    records = arrivals.select("loan_id", since, "purpose", *LOAN_INPUTS, *RECORD_ORDER)
    # Deduplicate to one record per loan and day to keep the window partitions small.
    daily_latest = get_latest_per_key(records, ["loan_id", "since"], RECORD_ORDER)
    window = Window.partitionBy("loan_id").orderBy("since")
    version = struct(*RECORD_ORDER)
    effective = daily_latest.withColumn(
        "wins", version == F.max(version).over(window)
    ).filter("wins")
    return effective.withColumn("until", lead("since").over(window))


def _build_daily_snapshots(
    loans: DataFrame, intervals: DataFrame, days: Collection[date]
) -> DataFrame:
    group_cols = ["purpose", approval_class(col("loan_status")).alias("loan_approval")]
    first_updates = intervals.groupBy("loan_id").agg(F.min("since").alias("until"))
    baseline = compute_loan_totals(loans, "loan_id", *group_cols).join(
        first_updates, "loan_id", "left"
    )
    interval_totals = (
        union_by_name(
            [baseline, compute_loan_totals(intervals, "since", "until", *group_cols)]
        )
        .groupBy("since", "until", *_GROUP_KEYS)
        .agg(*sum_totals(names=_TOTAL_COLUMNS))
    )
    valid_days = F.filter(
        constant(sorted({day.isoformat() for day in days}), "array<date>"),
        lambda day: ~((day < col("since")) | (day >= col("until"))).eqNullSafe(True),
    )
    by_day = interval_totals.withColumn("snapshot_day", explode(valid_days)).groupBy(
        "snapshot_day", *_GROUP_KEYS
    )
    return by_day.agg(*sum_totals(names=_TOTAL_COLUMNS)).select(
        "snapshot_day",
        *_GROUP_KEYS,
        col("pair_count").alias("loan_count"),
        total_amount().alias("total_amount"),
        mean("return").alias("mean_return"),
    )


def rebuild_days(
    path: str, loans: DataFrame, arrivals: DataFrame, days: Collection[date]
) -> DataFrame:
    """Overwrite the given days in the history table at ``path`` and return the full table.

    Each snapshot holds the loan count, total amount and mean return by purpose and approval class,
    after merging the loan book with the cleaned records received by the end of that day. Loans are
    aggregated by validity interval rather than exploded per day, so the book is scanned once for
    any number of days. Nothing is subtracted, so a corrected outlier leaves no rounding error.
    """
    with temporary_tables(loans.sparkSession) as materialize_temp:
        snapshots = _build_daily_snapshots(
            loans, materialize_temp(_build_validity_intervals(arrivals)), days
        )
        history = VersionedTable(
            loans.sparkSession, path, snapshots.schema, key=["snapshot_day"]
        )
        history.add(snapshots)
    return history.read()
