"""Approximate aggregates from fixed-size sketches, built in one pass without shuffling rows."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    posexplode,
    spark_partition_id,
    try_divide,
    xxhash64,
)

from loanlens.operators.cells import VALUE_SLOTS, Cells
from loanlens.operators.frames import create_local_df

# Per-task sketches are first merged in this many groups, so no single task has to merge them all.
MERGE_GROUPS = 512

# 2**15 HyperLogLog registers give a standard error of 0.6%.
_REGISTER_BITS = 15

# A KLL sketch of this size has a rank error well below 0.1%.
_PERCENTILE_SKETCH_SIZE = 16_000


def with_merge_group(df: DataFrame) -> DataFrame:
    """Add ``merge_group``, the grouping key for partial sketches before the final merge."""
    return df.withColumn("merge_group", spark_partition_id() % MERGE_GROUPS)


def build_hll_sketch(value: Column) -> Column:
    """Aggregate integers or non-empty strings into a mergeable HyperLogLog sketch."""
    return hll_sketch_agg(value, _REGISTER_BITS)


def estimate_sketch_cardinality(sketch: Column, row_count: Column) -> Column:
    """Estimate a sketch's distinct count, capped at the number of input rows."""
    return least(hll_sketch_estimate(sketch), row_count)


def estimate_distinct(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each raw column's exact non-missing count and approximate distinct count."""
    cells = Cells(tables)
    grouped = with_merge_group(cells.present()).groupBy("column_id", "merge_group")
    sketches_df = grouped.agg(
        count("*").alias("count"),
        build_hll_sketch(xxhash64(*VALUE_SLOTS)).alias("sketch"),
    )
    estimate = estimate_sketch_cardinality(hll_union_agg("sketch"), F.sum("count"))
    summary_df = sketches_df.groupBy("column_id").agg(
        F.sum("count").alias("value_count"), estimate.alias("approx_distinct")
    )
    return cells.labelled(summary_df, "left").drop("stored_type").fillna(0)


def estimate_percentiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return approximate percentile values, with one row per column and percentile."""
    sketch_size = _PERCENTILE_SKETCH_SIZE
    names = list(columns)
    values_df = with_merge_group(df.unpivot([], names, "column_name", "value").dropna())
    sketches_df = values_df.groupBy("column_name", "merge_group").agg(
        count("*").alias("count"),
        kll_sketch_agg_double("value", sketch_size).alias("sketch"),
    )
    merged_df = sketches_df.groupBy("column_name").agg(
        F.sum("count").alias("value_count"),
        kll_merge_agg_double("sketch", sketch_size).alias("sketch"),
    )
    quantiles = kll_sketch_get_quantile_double(
        "sketch", lit([p / 100 for p in percentiles])
    )
    return (
        create_local_df(df.sparkSession, zip(names), "column_name string")
        .join(merged_df.withColumn("values", quantiles), "column_name", "left")
        .select(
            "*", posexplode(lit(list(percentiles))).alias("position", "percent_point")
        )
        .select(
            "column_name",
            "percent_point",
            coalesce("value_count", lit(0)).alias("value_count"),
            get("values", "position").alias("approx_value"),
        )
    )


def find_heavy_hitters(
    df: DataFrame, value: Column, min_share: float, tolerance: float
) -> DataFrame:
    """Find non-null values whose estimated count is at least ``min_share`` of the non-null total.

    Returns ``item``, its estimated ``count`` and the exact ``total``. Counts are never
    underestimated, and are overestimated by at most ``tolerance`` times the total.
    """
    max_items = math.ceil(1 / (min_share - tolerance))
    # A frequent-items sketch that tracks m values has an error below 3.5 / m of the total.
    capacity = max(math.ceil(3.5 / tolerance), max_items)
    sketch = expr(f"approx_top_k_accumulate(item, {capacity + 1})").alias("sketch")
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {capacity + 1}), {max_items + 1})"
    )
    return (
        with_merge_group(df.select(value.alias("item")))
        .groupBy("merge_group")
        .agg(sketch, count("item").alias("count"))
        # Without a grouping key, a task with no sketches would still attempt the merge and fail.
        .groupBy(lit("all"))
        .agg(top_k.alias("top"), F.sum("count").alias("total"))
        .select(inline("top"), "total")
        .filter(col("item").isNotNull() & (try_divide("count", "total") >= min_share))
    )
