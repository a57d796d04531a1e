"""Iterative outlier trimming (sigma clipping) to find each column's typical value range."""

import math
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from loanlens.functions.general import constant
from loanlens.functions.values import is_finite
from loanlens.operators.frames import create_local_df
from loanlens.sources.scratch import checkpoint

# Moments are numerically stable once the stddev is at least this fraction of |mean - centre|.
_MIN_RELATIVE_SPREAD = 1e-3


@dataclass(frozen=True)
class _TrimRange:
    """A column's current trim bounds, with the centre and scale used to compute its moments.

    Centring values near the mean and scaling them by the range prevents overflow in the squares
    and catastrophic cancellation in the variance, even with extreme data entry errors.
    """

    low: float
    high: float
    centre: float

    @property
    def unit(self) -> float:
        return self.high / 2 - self.low / 2 or 1.0


def _compute_moments(
    counts_df: DataFrame, trim_ranges: dict[str, _TrimRange]
) -> list[Row]:
    range_lookup = constant(
        {
            name: {**asdict(bounds), "unit": bounds.unit}
            for name, bounds in trim_ranges.items()
        },
        "map<string, struct<low: double, high: double, centre: double, unit: double>>",
    )
    scaled_df = (
        counts_df.withColumn("window", range_lookup[col("column_name")])
        .filter("value BETWEEN window.low AND window.high")
        .selectExpr("*", "value / window.unit - window.centre / window.unit AS scaled")
    )
    moments = [
        "sum(count * scaled) / sum(count)",
        "sum(count * scaled * scaled) / sum(count)",
    ]
    aggregates = [F.min("value"), F.max("value"), F.sum("count"), *map(expr, moments)]
    return scaled_df.groupBy("column_name").agg(*aggregates).collect()


def trim_outliers(
    counts_df: DataFrame, columns: list[str], deviations: float
) -> DataFrame:
    """Trim outliers until convergence and return each column's remaining range, mean and count.

    Each iteration removes the finite values that lie more than ``deviations`` population standard
    deviations from the mean of the remaining values. An iteration processes all columns together
    and scans only the distinct value counts, not the source table.

    Args:
        counts_df: The output of ``count_numeric_values`` for the columns.
        columns: The column names. A column without finite values gets a null range.
        deviations: The threshold. Must be at least 1, so that at least one value remains.
    """
    finite_df = checkpoint(counts_df.filter(is_finite(col("value"))))
    stats_df = finite_df.groupBy("column_name").agg(
        F.min("value"), F.max("value"), F.sum("count")
    )
    trim_ranges, totals = {}, {}
    for name, min_val, max_val, total in stats_df.collect():
        trim_ranges[name] = _TrimRange(
            min_val, max_val, min(max(min_val, 0.0), max_val)
        )
        totals[name] = total

    results = {name: (name, None, None, None, 0, 0) for name in columns}
    while trim_ranges:
        for name, min_val, max_val, count, moment1, moment2 in _compute_moments(
            finite_df, trim_ranges
        ):
            bounds = trim_ranges.pop(name)
            mean = min(max(min_val, bounds.centre + moment1 * bounds.unit), max_val)
            scaled_std = math.sqrt(max(moment2 - moment1 * moment1, 0.0))
            cutoff = deviations * scaled_std * bounds.unit
            recentred = _TrimRange(min_val, max_val, mean)
            is_imprecise = (
                min_val < max_val and scaled_std <= _MIN_RELATIVE_SPREAD * abs(moment1)
            )
            if is_imprecise and recentred != bounds:
                trim_ranges[name] = recentred
            elif min_val < mean - cutoff or max_val > mean + cutoff:
                trim_ranges[name] = _TrimRange(
                    max(min_val, mean - cutoff), min(max_val, mean + cutoff), mean
                )
            else:
                results[name] = (
                    name,
                    min_val,
                    max_val,
                    mean,
                    count,
                    totals[name] - count,
                )
    return create_local_df(
        counts_df.sparkSession,
        results.values(),
        "column_name string, min_value double, max_value double, mean_value double,"
        " kept_count bigint, removed_count bigint",
    )
