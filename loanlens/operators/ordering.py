"""Ranks, running totals and exact quantiles that never sort a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    least,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from loanlens.sources.scratch import checkpoint

RANGE_PARTITION_COLUMN = "_slice"


def get_top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    size: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``size`` rows of each group, numbered from 1 in ``rank_col``.

    For a size of up to 1,000, Spark applies the group limit in each task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= size)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the latest row per key by ``order_by`` (nulls sort lowest), plus any extra aggregates.

    This is an aggregation, so each task shuffles only one row per key, and it works on streams.
    """
    value_columns = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_columns), struct(*order_by)).alias("_latest")
    aggregated_df = df.groupBy(*keys).agg(latest, *aggregates)
    return aggregated_df.select(
        *keys, "_latest.*", *aggregated_df.columns[len(keys) + 1 :]
    )


def with_range_partition_id(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition rows roughly evenly and add the partition ID as ``RANGE_PARTITION_COLUMN``."""
    # Range boundaries are sampled, so checkpoint to keep partition IDs stable across reads.
    return checkpoint(
        df.repartitionByRange(*order_by).withColumn(
            RANGE_PARTITION_COLUMN, spark_partition_id()
        )
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    weight: Column,
    output_col: str,
) -> DataFrame:
    """Add the running total of ``weight`` within each group, including the current row.

    Rows are split into range partitions of similar size. Each partition is summed independently
    and offset by the totals of the preceding partitions. A weight of 1 gives row numbers.
    """
    partitioned_df = with_range_partition_id(df, [*keys, *order_by])
    offset_window = Window.partitionBy(*keys).orderBy(RANGE_PARTITION_COLUMN)
    offsets = (
        partitioned_df.groupBy(*keys, RANGE_PARTITION_COLUMN)
        .agg(F.sum(weight).alias("_weight"))
        .select(
            struct(*keys, RANGE_PARTITION_COLUMN).alias("_part"),
            (F.sum("_weight").over(offset_window) - col("_weight")).alias("_offset"),
        )
    )
    running_window = (
        Window.partitionBy("_part")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned_df.withColumn("_part", struct(*keys, RANGE_PARTITION_COLUMN))
        .join(offsets, "_part")
        .withColumn(output_col, col("_offset") + F.sum(weight).over(running_window))
        .drop("_part", RANGE_PARTITION_COLUMN, "_offset")
    )


def count_numeric_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name``, ``value`` and ``count`` for each distinct value, including null."""
    unpivoted_df = df.unpivot([], list(columns), "column_name", "value")
    return unpivoted_df.groupBy("column_name", "value").count()


def compute_exact_quantiles(
    value_counts: DataFrame, num_bins: int
) -> dict[str, list[float]]:
    """Compute each column's exact quantile cut points from ``count_numeric_values`` output.

    Cut point k is the ceiling(k * n / num_bins)-th smallest of the n non-null values. Columns
    with no non-null values are omitted.
    """
    non_null_df = value_counts.filter(col("value").isNotNull())
    ranked_df = with_running_total(
        non_null_df, ["column_name"], ["value"], col("count"), "reached"
    )
    totals = non_null_df.groupBy("column_name").agg(F.sum("count").alias("size"))

    def count_cuts_up_to(rank: Column) -> Column:
        return least(
            call_function("div", rank * num_bins, col("size")), lit(num_bins - 1)
        )

    cut_count = count_cuts_up_to(col("reached")) - count_cuts_up_to(
        col("reached") - col("count")
    )
    candidates_df = ranked_df.join(totals, "column_name").select(
        "column_name", "value", cut_count.alias("taken")
    )
    cut_points: dict[str, list[float]] = {}
    for name, value, repeats in sorted(candidates_df.filter("taken > 0").collect()):
        cut_points.setdefault(name, []).extend([value] * repeats)
    return cut_points


def get_bin_index(value: Column, cut_points: Sequence[float]) -> Column:
    """Return the number of cut points strictly below ``value``, or null if it is null."""
    zero_or_null = when(value.isNotNull(), 0)
    return sum(
        ((value > cut_point).cast("int") for cut_point in cut_points), zero_or_null
    )
