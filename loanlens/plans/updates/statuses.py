"""Loan status history, roll rates and expected defaults."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from loanlens.functions.general import sum_or_zero
from loanlens.functions.loans import DEFAULTED_STATUSES
from loanlens.operators.markov import compute_hitting_probability
from loanlens.operators.sequences import Timeline

STATUS_REPORTS = Timeline(
    key="loan_id", time="as_of", state="loan_status", tiebreak="arrival_id"
)

_REPORT_COLUMNS = ["loan_id", "as_of", "loan_status", "arrival_id"]


def build_status_periods(arrivals: DataFrame) -> DataFrame:
    """Build contiguous periods of constant status for each loan, based on event time."""
    return STATUS_REPORTS.periods(arrivals.select(_REPORT_COLUMNS))


def compute_roll_rates(arrivals: DataFrame) -> DataFrame:
    """Compute the count, rate and amount of each status transition between consecutive reports."""
    transitions = STATUS_REPORTS.moves(arrivals.select(*_REPORT_COLUMNS, "loan_amount"))
    totals = transitions.groupBy(
        col("previous_state").alias("from_status"),
        col("loan_status").alias("to_status"),
    ).agg(
        count("*").alias("move_count"), sum_or_zero("loan_amount").alias("moved_amount")
    )
    outgoing_count = F.sum("move_count").over(Window.partitionBy("from_status"))
    roll_rate = (col("move_count") / outgoing_count).alias("roll_rate")
    return totals.select(
        "from_status", "to_status", "move_count", roll_rate, "moved_amount"
    )


def compute_expected_defaults(roll_rates: DataFrame, loans: DataFrame) -> DataFrame:
    """Compute the eventual default probability and expected default amount for each status."""
    probabilities = compute_hitting_probability(
        roll_rates.select("from_status", "to_status", "roll_rate"),
        targets=DEFAULTED_STATUSES,
        final=["Fully Paid"],
    )
    exposure = loans.groupBy("loan_status").agg(
        count("*").alias("loan_count"), F.sum("loan_amount").alias("total_amount")
    )
    amount = coalesce("total_amount", lit(0.0))
    statuses = probabilities.toDF("loan_status", "default_probability").join(
        exposure, "loan_status", "left"
    )
    return statuses.withColumns(
        {
            "loan_count": coalesce("loan_count", lit(0)),
            "total_amount": amount,
            "expected_default_amount": col("default_probability") * amount,
        }
    )
