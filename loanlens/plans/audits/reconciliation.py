"""Reconcile the cleaned tables with each other and with the marts built from them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    stack,
    struct,
    when,
)

from loanlens.functions.general import sum_or_zero
from loanlens.operators.cleaning import has_non_null_keys, drop_null_keys
from loanlens.operators.frames import union_by_name, union_with_source_label
from loanlens.plans.cleaning.tables import LoanBook
from loanlens.plans.reports import marts
from loanlens.plans.reports.totals import borrower_join_key

# Foreign keys that the reports rely on, as (child table, parent table, join key).
FOREIGN_KEYS = {
    "loan_customer": ("loans", "customers", "customer_id"),
    "loan_purpose": ("loans", "purposes", "purpose"),
    "loan_year": ("loans", "year_totals", "issue_year"),
    "loan_booking": ("loans", "bookings", "loan_id"),
    "booking_loan": ("bookings", "loans", "loan_id"),
    "booking_region": ("bookings", "states", "region"),
    "customer_state": ("customers", "states", "state"),
}


def _explode_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode each row into one row per key, setting the other key columns to null."""
    exploded = df.select(explode(lit(list(keys))).alias("key"), *keys)
    return exploded.withColumns(
        {key: when(col("key") == key, col(key)) for key in keys}
    )


def count_orphans(
    tables: Mapping[str, DataFrame], foreign_keys: Mapping[str, tuple[str, str, str]]
) -> DataFrame:
    """Count child rows, null-key rows, orphan rows and orphan keys for each foreign key.

    Each table is scanned once, and a single group-by covers all foreign keys in both directions.
    """
    keys = {
        name: sorted(
            {key for *table_pair, key in foreign_keys.values() if name in table_pair}
        )
        for name in tables
    }
    key_values = union_with_source_label(
        {name: _explode_keys(tables[name], keys[name]) for name in tables}, "table"
    )
    count_exprs = [
        count_if(col("table") == name).alias(f"in_{name}") for name in tables
    ]
    key_counts = key_values.groupBy(*key_values.drop("table").columns).agg(*count_exprs)
    metrics = []
    for name, (child, parent, key) in foreign_keys.items():
        child_count = when(col("key") == key, col(f"in_{child}"))
        is_null = col(key).isNull()
        is_orphan = ~is_null & (child_count > 0) & (col(f"in_{parent}") == 0)
        metrics.append(
            struct(
                lit(name).alias("link_name"),
                sum_or_zero(child_count).alias("child_rows"),
                sum_or_zero(when(is_null, child_count)).alias("null_rows"),
                sum_or_zero(when(is_orphan, child_count)).alias("orphan_rows"),
                count_if(is_orphan).alias("orphan_keys"),
            )
        )
    return key_counts.agg(array(*metrics).alias("tallies")).select(inline("tallies"))


def count_orphans_by_foreign_key(book: LoanBook) -> DataFrame:
    """Run ``count_orphans`` on the foreign keys that the reports rely on."""
    table_names = sorted(
        {name for *table_pair, _ in FOREIGN_KEYS.values() for name in table_pair}
    )
    return count_orphans(
        {name: getattr(book, name) for name in table_names}, FOREIGN_KEYS
    )


def compare_year_totals(loans: DataFrame, year_totals: DataFrame) -> DataFrame:
    """Return the actual and supplied loan counts for each year, and their difference."""
    actual = loans.groupBy("issue_year").agg(
        count("*").alias("loan_rows"), count_distinct("loan_id").alias("distinct_loans")
    )
    supplied = year_totals.groupBy("issue_year").agg(
        F.sum("loan_count").alias("supplied_count")
    )
    yearly_counts = drop_null_keys(
        actual.join(supplied, "issue_year", "full"), ["issue_year"]
    )
    return yearly_counts.fillna(0, ["loan_rows", "distinct_loans"]).withColumn(
        "difference", col("distinct_loans") - col("supplied_count")
    )


def compare_bookings(loans: DataFrame, bookings: DataFrame) -> DataFrame:
    """Return loan ids that differ between the book and regional extract, with the first finding.

    Rows are unpivoted into amount and region values, which are deduplicated and then aggregated
    per loan. This avoids a many-to-many join on duplicate ids.
    """
    amount_or_region = stack(lit(2), "loan_amount", lit(None), "loan_amount", "region")
    unpivoted = union_by_name(
        [
            loans.select("loan_id", "loan_amount", lit(True).alias("from_book")),
            drop_null_keys(bookings, ["loan_id"]).select(
                "loan_id",
                amount_or_region.alias("loan_amount", "region"),
                lit(False).alias("from_book"),
            ),
        ]
    )
    is_amount = col("region").isNull()
    amount = when(is_amount, col("loan_amount")).alias("amount")
    distinct_values = unpivoted.groupBy("loan_id", amount, "region").agg(
        bool_or("from_book").alias("in_book"),
        bool_or(~col("from_book")).alias("in_extract"),
    )
    in_book = col("in_book")
    in_extract = col("in_extract")
    finding = (
        when(~bool_or(in_extract), "no_region_row")
        .when(~bool_or(in_book), "no_loan")
        .when(bool_or(is_amount & (in_book != in_extract)), "amount_differs")
        .when(count("region") > 1, "several_regions")
    )
    comparison = distinct_values.groupBy("loan_id").agg(
        finding.alias("finding"),
        F.max(when(in_book, col("amount"))).alias("book_amount"),
        F.max(when(in_extract, col("amount"))).alias("region_amount"),
        count("region").alias("region_count"),
    )
    return drop_null_keys(comparison, ["finding"])


def _aggregate_coverage(
    group_counts: DataFrame, weights: dict[marts.Mart, Column]
) -> DataFrame:
    """Sum the groups' ``count`` by weight, the number of times each mart counts their rows."""
    row_count = col("count")
    metrics = [
        struct(
            lit(mart.name).alias("mart"),
            sum_or_zero(row_count).alias("input_rows"),
            sum_or_zero(when(weight == 0, row_count)).alias("dropped_rows"),
            sum_or_zero(when(weight == 1, row_count)).alias("single_rows"),
            sum_or_zero(when(weight > 1, row_count)).alias("multiplied_rows"),
            sum_or_zero(row_count * weight).alias("total_weight"),
        )
        for mart, weight in weights.items()
    ]
    return group_counts.agg(array(*metrics).alias("tallies")).select(inline("tallies"))


def _with_match_counts(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Add ``{key}_matches``, each row's fan-out in a left join with the lookup table."""
    match_counts = lookup.groupBy(key).agg(count("*").alias(f"{key}_matches"))
    return df.join(match_counts, key, "left").fillna(1, [f"{key}_matches"])


def compute_mart_coverage(book: LoanBook) -> DataFrame:
    """Count the input rows that each mart drops, includes once or duplicates."""
    customer_matches = book.customers.groupBy(borrower_join_key()).agg(
        count_if(has_non_null_keys(marts.APPROVAL_KEYS)).alias("approval"),
        count_if(has_non_null_keys(marts.SEGMENT_KEYS)).alias("segment"),
    )
    borrowers = (
        book.loans.groupBy(borrower_join_key())
        .count()
        .join(customer_matches, "borrower", "left")
    )
    borrower_weights = {
        marts.APPROVAL_RATE: col("approval"),
        marts.PERFORMANCE_BY_SEGMENT: col("segment"),
    }

    booking_counts = book.bookings.groupBy("loan_id", "region").count()
    regions = _with_match_counts(booking_counts, book.loans, "loan_id").groupBy(
        "region", "loan_id_matches"
    )
    regions = _with_match_counts(
        regions.agg(F.sum("count").alias("count")), book.states, "region"
    )
    fan_out = col("loan_id_matches") * col("region_matches")
    region_weights = {
        marts.REGIONAL_LOAN_TRENDS: has_non_null_keys(["region"]).cast("int") * fan_out
    }

    purposes = book.loans.groupBy(*marts.PURPOSE_KEYS).count()
    purpose_fan_out = has_non_null_keys(marts.PURPOSE_KEYS).cast("int") * col(
        "purpose_matches"
    )
    purpose_weights = {marts.LOAN_PURPOSE_TRENDS: purpose_fan_out}
    return union_by_name(
        [
            _aggregate_coverage(borrowers.fillna(0), borrower_weights),
            _aggregate_coverage(regions, region_weights),
            _aggregate_coverage(
                _with_match_counts(purposes, book.purposes, "purpose"), purpose_weights
            ),
        ]
    )
