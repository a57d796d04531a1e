"""The four data marts behind the lender's dashboards. Groups with a null key are excluded."""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from loanlens.functions import formats
from loanlens.functions.general import sum_or_zero
from loanlens.operators.cleaning import drop_null_keys
from loanlens.operators.frames import union_with_source_label
from loanlens.plans.cleaning.tables import LoanBook
from loanlens.plans.reports.totals import (
    compute_loan_totals,
    mean,
    compute_pair_totals,
    share,
    sum_totals,
)
from loanlens.session import run_concurrently
from loanlens.sources.scratch import checkpoint
from loanlens.sources.tables import TableStore

APPROVAL_KEYS = ("home_ownership", "employment_length", "verification_status")
SEGMENT_KEYS = ("home_ownership", "verification_status")
PURPOSE_KEYS = ("purpose", "issue_year")


def compute_demographic_totals(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the aggregates shared by the approval and segment reports."""
    totals = compute_pair_totals(
        loans, drop_null_keys(customers, SEGMENT_KEYS), APPROVAL_KEYS
    )
    return totals.drop("rate_sum", "rate_count", "term_sum", "term_count")


def approval_report(totals: DataFrame) -> DataFrame:
    """Report approval rate and mean amount by home ownership, employment length and verification."""
    return drop_null_keys(totals, APPROVAL_KEYS).select(
        *APPROVAL_KEYS,
        mean("amount").alias("loan_amount"),
        formats.format_percent(share("approved"), decimals=0).alias(
            "loan_approval_rate"
        ),
        formats.format_currency(mean("amount")).alias("average_loan_amount_usd"),
    )


def segment_report(totals: DataFrame) -> DataFrame:
    """Report mean return and default rate (including late loans) by home ownership and verification."""
    metric_cols = ["pair_count", "high_risk_count", "return_sum", "return_count"]
    segments_df = totals.groupBy(*SEGMENT_KEYS).agg(*sum_totals(names=metric_cols))
    return segments_df.select(
        *SEGMENT_KEYS,
        formats.format_amount(mean("return")).alias("average_return_usd"),
        formats.format_percent(share("high_risk")).alias("default_rate_pct"),
    )


def compute_regional_totals(bookings: DataFrame, loans: DataFrame) -> DataFrame:
    """Compute unrounded metrics per region.

    ``total_amount`` counts each booking once, and ``repeated_amount`` counts it once per matching
    loan row. Both sides are pre-aggregated by loan before the join.
    """
    booking_totals_df = (
        drop_null_keys(bookings, ["region"])
        .groupBy("loan_id", "region")
        .agg(count("*").alias("rows"), F.sum("loan_amount").alias("booked"))
    )
    loan_row_count = coalesce("pair_count", lit(1))
    partial_agg_cols = ["rate_sum", "rate_count", "term_sum", "term_count"]
    regions_df = (
        booking_totals_df.join(compute_loan_totals(loans, "loan_id"), "loan_id", "left")
        .groupBy("region")
        .agg(
            F.sum("rows").alias("row_count"),
            sum_or_zero(when(col("pair_count") > 0, col("rows"))).alias(
                "matched_count"
            ),
            sum_or_zero("booked").alias("total_amount"),
            sum_or_zero(col("booked") * loan_row_count).alias("repeated_amount"),
            *sum_totals(col("rows"), partial_agg_cols),
        )
    )
    return regions_df.withColumns(
        {"mean_rate": mean("rate"), "mean_term": mean("term")}
    ).drop(*partial_agg_cols)


def compute_regional_trends(
    bookings: DataFrame, states: DataFrame, loans: DataFrame
) -> DataFrame:
    """Compute total amount, mean rate and mean term by region, in the existing report's format.

    That report counts a booking once for every state listed in its region, so its totals are
    inflated; use ``compute_regional_totals`` for the correct ones. If ``states`` has a
    ``subregion`` column, it becomes a second grouping key.
    """
    if "subregion" in states.columns:
        group_keys = ["region", "subregion"]
        join_type = "inner"
    else:
        group_keys, join_type = ["region"], "left"
    state_counts_df = drop_null_keys(states, group_keys).groupBy(*group_keys).count()
    amount = col("repeated_amount") * coalesce("count", lit(1))
    regions_df = compute_regional_totals(bookings, loans).join(
        state_counts_df, "region", join_type
    )
    return regions_df.select(
        *group_keys,
        formats.format_whole_amount(amount).alias("loan_amount"),
        formats.format_percent(col("mean_rate")).alias("interest_rate"),
        formats.format_two_digits(col("mean_term")).alias("loan_term"),
    )


def compute_purpose_trends(
    loans: DataFrame, purposes: DataFrame, year_totals: DataFrame
) -> DataFrame:
    """Count loans by purpose and year, and join the yearly totals supplied by the lender.

    As in the existing report, duplicate entries in ``purposes`` multiply the loan counts, and
    duplicate years in ``year_totals`` repeat that year's rows.
    """
    loan_counts_df = drop_null_keys(loans, PURPOSE_KEYS).groupBy(*PURPOSE_KEYS).count()
    purpose_counts_df = purposes.groupBy("purpose").agg(count("*").alias("listings"))
    weighted_count = col("count") * coalesce("listings", lit(1))
    return (
        loan_counts_df.join(purpose_counts_df, "purpose", "left")
        .join(year_totals.select("issue_year", "loan_count"), "issue_year", "left")
        .select(
            *PURPOSE_KEYS, weighted_count.alias("loan_count_by_purpose"), "loan_count"
        )
    )


@dataclass(frozen=True, eq=False)
class Mart:
    """Definition of a published data mart.

    Attributes:
        name: Output table name.
        measure: Aggregates the loan book. Marts with the same function can reuse its result.
        order: Sort columns for exports.
        finish: Transforms the aggregates into the final report.
        headings: Mapping from column names to the display headings used in the table and exports.
    """

    name: str
    measure: Callable[[LoanBook], DataFrame]
    order: tuple[str, ...]
    finish: Callable[[DataFrame], DataFrame] = lambda df: df
    headings: Mapping[str, str] = field(default_factory=dict)

    def build(self, book: LoanBook) -> DataFrame:
        """Build the mart's DataFrame without materializing it."""
        return self.finish(self.measure(book))

    def with_headings(self, df: DataFrame) -> DataFrame:
        """Rename columns to their display headings."""
        return df.withColumnsRenamed(dict(self.headings))

    def with_column_names(self, df: DataFrame) -> DataFrame:
        """Rename display headings back to their original column names."""
        return df.withColumnsRenamed(
            {heading: name for name, heading in self.headings.items()}
        )

    def publish(self, df: DataFrame, tables: TableStore) -> DataFrame:
        """Overwrite the mart's table and return the stored rows with the original column names."""
        return self.with_column_names(tables.replace(self.name, self.with_headings(df)))


def _compute_demographics(book: LoanBook) -> DataFrame:
    return compute_demographic_totals(book.loans, book.customers)


APPROVAL_RATE = Mart(
    "approval_rate",
    _compute_demographics,
    order=APPROVAL_KEYS,
    finish=approval_report,
    headings={
        "loan_approval_rate": "Loan Approval Rate",
        "average_loan_amount_usd": "Average Loan Amount (USD)",
    },
)
REGIONAL_LOAN_TRENDS = Mart(
    "regional_loan_trends",
    lambda book: compute_regional_trends(book.bookings, book.states, book.loans),
    order=("region",),
)
LOAN_PURPOSE_TRENDS = Mart(
    "loan_purpose_trends",
    lambda book: compute_purpose_trends(book.loans, book.purposes, book.year_totals),
    order=(*PURPOSE_KEYS, "loan_count"),
)
PERFORMANCE_BY_SEGMENT = Mart(
    "performance_by_segment",
    _compute_demographics,
    order=SEGMENT_KEYS,
    finish=segment_report,
    headings={
        "average_return_usd": "Average Return (USD)",
        "default_rate_pct": "Default Rate (%)",
    },
)
MARTS = (
    APPROVAL_RATE,
    REGIONAL_LOAN_TRENDS,
    LOAN_PURPOSE_TRENDS,
    PERFORMANCE_BY_SEGMENT,
)

_STACKED_COLUMNS = (
    *APPROVAL_KEYS,
    "region",
    *PURPOSE_KEYS,
    *APPROVAL_RATE.headings,
    "loan_amount",
    "interest_rate",
    "loan_term",
    "loan_count_by_purpose",
    "loan_count",
    *PERFORMANCE_BY_SEGMENT.headings,
)


def write_marts(
    book: LoanBook,
    marts: Collection[Mart],
    write: Callable[[Mart, DataFrame], DataFrame],
) -> dict[str, DataFrame]:
    """Build marts concurrently, reusing shared aggregates, and return ``write`` results by name."""
    spark = book.loans.sparkSession

    def write_mart_group(
        measure: Callable[[LoanBook], DataFrame],
    ) -> list[tuple[str, DataFrame]]:
        mart_group = [mart for mart in marts if mart.measure is measure]
        aggregates_df = (
            checkpoint(measure(book)) if len(mart_group) > 1 else measure(book)
        )
        stored_dfs = run_concurrently(
            spark, lambda mart: write(mart, mart.finish(aggregates_df)), mart_group
        )
        return [(mart.name, df) for mart, df in zip(mart_group, stored_dfs)]

    measures = dict.fromkeys(mart.measure for mart in marts)
    return dict(
        chain.from_iterable(run_concurrently(spark, write_mart_group, measures))
    )


def publish_marts(book: LoanBook, tables: TableStore) -> dict[str, DataFrame]:
    """Overwrite all four mart tables and return the stored DataFrames by mart name."""
    return write_marts(book, MARTS, lambda mart, df: mart.publish(df, tables))


def stack_marts(marts: Mapping[str, DataFrame], *leading_cols: str) -> DataFrame:
    """Union the formatted output of all four marts, with a ``mart`` column naming the source."""
    formatted_marts = {
        **marts,
        APPROVAL_RATE.name: marts[APPROVAL_RATE.name].drop("loan_amount"),
    }
    return union_with_source_label(formatted_marts, "mart").select(
        "mart", *leading_cols, *_STACKED_COLUMNS
    )
