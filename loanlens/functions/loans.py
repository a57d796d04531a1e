"""Business rules for classifying loan statuses and calculating returns."""

from pyspark.sql import Column
from pyspark.sql.functions import when

# Recognised loan statuses, grouped by outcome. Matching is exact.
APPROVED_STATUSES = ("Fully Paid", "Current")
DEFAULTED_STATUSES = ("Default", "Charged Off")
LATE_STATUSES = ("Late (16-30 days)", "Late (31-120 days)")


def is_approved(status: Column) -> Column:
    """Return whether the loan is fully paid or current; false for a null status."""
    return status.isNotNull() & status.isin(*APPROVED_STATUSES)


def is_high_risk(status: Column) -> Column:
    """Return whether the loan is defaulted or late; false for a null status."""
    return status.isNotNull() & status.isin(*DEFAULTED_STATUSES, *LATE_STATUSES)


def approval_class(status: Column) -> Column:
    """Classify a status as ``Approved``, ``Defaulted``, ``Late`` or ``Other`` (including null)."""
    return (
        when(status.isin(*APPROVED_STATUSES), "Approved")
        .when(status.isin(*DEFAULTED_STATUSES), "Defaulted")
        .when(status.isin(*LATE_STATUSES), "Late")
        .otherwise("Other")
    )


def risk_class(status: Column) -> Column:
    """Classify a status as ``Low`` or ``High`` risk, or return null if it is neither."""
    return when(is_approved(status), "Low").when(is_high_risk(status), "High")


def loan_return(amount: Column, rate: Column) -> Column:
    """Return the principal plus one year of interest, regardless of term and status."""
    return amount * (1 + rate)
