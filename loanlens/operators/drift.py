"""Distribution drift metrics for comparing a batch with a baseline."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    log,
    stack,
    try_divide,
    when,
)

from loanlens.functions.names import column
from loanlens.operators.frames import create_local_df, union_with_source_label
from loanlens.operators.ordering import get_bin_index, compute_exact_quantiles
from loanlens.sources.scratch import checkpoint

# Lower bound on bin shares, which keeps the PSI log ratio finite for empty bins.
MIN_SHARE = 0.0001


def _count_values(
    combined_df: DataFrame, categories: Sequence[str], numbers: Sequence[str]
) -> DataFrame:
    def build_stack_args(name: str) -> list[Column]:
        value = column(name)
        if dict(combined_df.dtypes)[name] in ("float", "double"):
            # Adding zero normalises -0.0 to 0.0, so both cast to the same string.
            value = value + 0.0
        label, numeric_value = (
            (lit(None), value) if name in numbers else (value, lit(None))
        )
        return [lit(name), label.cast("string"), numeric_value.cast("double")]

    column_names = [*categories, *numbers]
    unpivoted = stack(
        lit(len(column_names)),
        *(arg for name in column_names for arg in build_stack_args(name))
    )
    return (
        combined_df.select("side", unpivoted.alias("column_name", "label", "value"))
        .groupBy("column_name", "label", "value")
        .agg(
            *(count_if(col("side") == side).alias(side) for side in ("before", "after"))
        )
    )


def measure_drift(
    baseline: DataFrame,
    batch: DataFrame,
    categories: Sequence[str],
    numbers: Sequence[str],
) -> DataFrame:
    """Compute drift metrics for each column.

    Returns the number of non-empty bins, the maximum absolute change in a bin's share and the
    population stability index (PSI). Each input is scanned once. Nulls always get their own bin,
    and the shift and PSI are null if either input is empty.

    Args:
        baseline: Reference data.
        batch: Data to compare with the baseline.
        categories: Categorical columns, with one bin per distinct value.
        numbers: Numeric columns, binned by the baseline's exact deciles.
    """
    combined_df = union_with_source_label({"before": baseline, "after": batch}, "side")
    value_counts = checkpoint(_count_values(combined_df, categories, numbers))
    cut_points = compute_exact_quantiles(
        value_counts.filter("before > 0").withColumnRenamed("before", "count"), 10
    )
    deciles = [
        when(
            col("column_name") == name,
            get_bin_index(col("value"), cut_points.get(name, [])),
        )
        for name in numbers
    ]
    bin_counts = value_counts.groupBy("column_name", "label", *deciles).agg(
        F.sum("before").alias("before"), F.sum("after").alias("after")
    )
    totals = value_counts.groupBy("column_name").agg(
        F.sum("before").alias("before_size"), F.sum("after").alias("after_size")
    )

    baseline_share = try_divide("before", "before_size")
    batch_share = try_divide("after", "after_size")
    p, q = (
        when(share < MIN_SHARE, MIN_SHARE).otherwise(share)
        for share in (baseline_share, batch_share)
    )
    metrics = (
        bin_counts.join(totals, "column_name")
        .groupBy("column_name")
        .agg(
            count("*").alias("bin_count"),
            F.max(F.abs(batch_share - baseline_share)).alias("max_shift"),
            F.sum((q - p) * log(q / p)).alias("stability_index"),
        )
    )
    name_rows = [(name,) for name in (*categories, *numbers)]
    columns_df = create_local_df(baseline.sparkSession, name_rows, "column_name string")
    return columns_df.join(metrics, "column_name", "left").fillna(0, ["bin_count"])
