"""Estimate distinct borrower counts and find the heavy hitters in the loan book."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hll_union_agg

from loanlens.operators.cleaning import drop_null_keys
from loanlens.operators.sketches import (
    estimate_sketch_cardinality,
    build_hll_sketch,
    find_heavy_hitters,
    with_merge_group,
)
from loanlens.plans.reports.marts import PURPOSE_KEYS


def build_borrower_sketches(loans: DataFrame) -> DataFrame:
    """Count loans with a customer id and build an HLL sketch of those ids per purpose and year."""
    grouped = with_merge_group(drop_null_keys(loans, PURPOSE_KEYS)).groupBy(
        *PURPOSE_KEYS, "merge_group"
    )
    partial_sketches = grouped.agg(
        count("customer_id").alias("loan_rows"),
        build_hll_sketch(col("customer_id")).alias("borrowers"),
    )
    sketches = partial_sketches.groupBy(*PURPOSE_KEYS).agg(
        F.sum("loan_rows").alias("loan_rows"),
        hll_union_agg("borrowers").alias("borrowers"),
    )
    return sketches.filter("loan_rows > 0")


def estimate_borrower_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct borrowers for each group and subtotal without rescanning the loans."""
    row_count = F.sum("loan_rows")
    borrower_count = estimate_sketch_cardinality(hll_union_agg("borrowers"), row_count)
    return sketches.cube(*PURPOSE_KEYS).agg(
        row_count.alias("loan_rows"), borrower_count.alias("approx_borrowers")
    )


def find_heavy_hitter_borrowers(
    loans: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find customer ids with at least ``min_share`` of the loans, to within ``min_share / 10``."""
    heavy_hitters = find_heavy_hitters(
        loans, col("customer_id"), min_share, tolerance=min_share / 10
    )
    return heavy_hitters.toDF("customer_id", "approx_rows", "total_rows")
