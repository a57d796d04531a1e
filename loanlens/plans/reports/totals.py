"""Additive loan totals that can be weighted and re-aggregated to derive all report metrics.

The reports count every pair of loan and customer rows with the same id, without materializing
the pairs: loans are pre-aggregated per borrower, then weighted by the number of customer rows.
This avoids join skew, as even a broker with a third of all loans is reduced to a single row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide

from loanlens.functions.loans import is_approved, is_high_risk, loan_return

LOAN_INPUTS = ("loan_status", "loan_amount", "interest_rate", "loan_term")

_AVERAGED_METRICS = ("amount", "rate", "term", "return")
TOTAL_COLUMNS = (
    "pair_count",
    "approved_count",
    "high_risk_count",
    *(
        f"{metric}_{suffix}"
        for metric in _AVERAGED_METRICS
        for suffix in ("sum", "count")
    ),
)


def borrower_join_key() -> Column:
    """Return the customer id as a join key, mapping nulls to an empty string so that they match.

    Cleaned ids are never empty, so this cannot collide with a real id. Unlike a null-safe
    condition, this key lets a join reuse the partitioning of the upstream aggregation.
    """
    return coalesce("customer_id", lit("")).alias("borrower")


def compute_loan_totals(loans: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute ``TOTAL_COLUMNS`` per group of loans. Spark prunes aggregates unused downstream."""
    status, amount, rate, term = map(col, LOAN_INPUTS)
    averaged_metrics = (amount, rate, term, loan_return(amount, rate))
    agg_exprs = (
        count("*"),
        count_if(is_approved(status)),
        count_if(is_high_risk(status)),
        *(
            agg_func(metric)
            for metric in averaged_metrics
            for agg_func in (F.sum, count)
        ),
    )
    return loans.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in zip(TOTAL_COLUMNS, agg_exprs))
    )


def sum_totals(
    weight: Column | int = 1, names: Sequence[str] = TOTAL_COLUMNS
) -> list[Column]:
    """Return a sum expression for each named column, weighting each row by ``weight``."""
    return [F.sum(col(name) * weight).alias(name) for name in names]


def compute_pair_totals(
    loans: DataFrame,
    customers: DataFrame,
    customer_keys: Sequence[str],
    loan_keys: Sequence[str] = (),
) -> DataFrame:
    """Compute ``TOTAL_COLUMNS`` per group of loan-customer pairs, keeping groups with null keys."""
    weights = customers.groupBy(borrower_join_key(), *customer_keys).count()
    return (
        compute_loan_totals(loans, borrower_join_key(), *loan_keys)
        .join(weights, "borrower")
        .groupBy(*customer_keys, *loan_keys)
        .agg(*sum_totals(col("count")))
    )


def mean(metric: str) -> Column:
    """Return the mean ``amount``, ``rate``, ``term`` or ``return``.

    Nulls are ignored. The result is null if there are no non-null values.
    """
    return try_divide(f"{metric}_sum", f"{metric}_count")


def share(metric: str) -> Column:
    """Return the share of ``approved`` or ``high_risk`` pairs, or null if there are no pairs."""
    return try_divide(f"{metric}_count", "pair_count")


def total_amount() -> Column:
    """Return the sum of non-null amounts, or 0 if there are none."""
    return coalesce("amount_sum", lit(0.0))
