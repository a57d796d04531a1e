"""Multivariate anomaly detection for loan records whose values are individually valid.

Each value is quantile-transformed to a normal score against the loan book. This removes the
marginal distributions and the influence of entry errors, leaving the dependence between columns.
A record's score is the sum, over pairs of non-null values, of the negative log ratio of the pair's
likelihood in the book to its likelihood under independence. For numeric pairs, that is the negative
log density of a Gaussian copula. For example, a large loan and a small income are anomalous only
in combination.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, pairwise
from statistics import NormalDist

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    covar_pop,
    desc,
    lit,
    size,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from loanlens.functions.general import constant, get_matching_labels
from loanlens.functions.values import is_finite
from loanlens.operators.checks import bind_rules
from loanlens.operators.frames import union_with_source_label
from loanlens.operators.joins import lookup_join
from loanlens.operators.ordering import with_running_total
from loanlens.operators.profiling import describe_columns
from loanlens.operators.rules import infer_rules
from loanlens.plans.models.features import (
    smoothed_target_encoding,
    clip,
    with_borrower_columns,
)
from loanlens.sources.scratch import materialize

_LOAN_FEATURES = ["loan_amount", "loan_term", "interest_rate"]
_BORROWER_FEATURES = ["annual_income", "total_current_balance"]
FEATURES = [*_LOAN_FEATURES, *_BORROWER_FEATURES]

# Skip borrower-only pairs, which carry no information about the loan record itself.
_FEATURE_PAIRS = [
    pair for pair in combinations(FEATURES, 2) if pair[0] in _LOAN_FEATURES
]

# Resolution of the quantile transform.
_QUANTILE_STEPS = 1000
_MAX_CORRELATION = 0.99


@dataclass(frozen=True)
class _QuantileScaler:
    """A column's distribution in the loan book, stored as evenly spaced quantiles."""

    values: list[float]

    def buckets(self) -> tuple[list[float], list[float]]:
        """Return the splits between distinct values and each bucket's mid-rank normal score."""
        starts = [
            i for i in range(1, _QUANTILE_STEPS) if self.values[i] > self.values[i - 1]
        ]
        midpoints = [
            (start + end) / 2 / _QUANTILE_STEPS
            for start, end in pairwise([0, *starts, _QUANTILE_STEPS])
        ]
        splits = [-math.inf, *(self.values[i] for i in starts), math.inf]
        return splits, [NormalDist().inv_cdf(midpoint) for midpoint in midpoints]


def _fit_scalers(baseline_df: DataFrame) -> dict[str, _QuantileScaler]:
    finite_cols = {name: when(is_finite(col(name)), col(name)) for name in FEATURES}
    probabilities = [step / _QUANTILE_STEPS for step in range(_QUANTILE_STEPS + 1)]
    quantiles = baseline_df.withColumns(finite_cols).approxQuantile(
        FEATURES, probabilities, 0.2 / _QUANTILE_STEPS
    )
    return {
        name: _QuantileScaler(values)
        for name, values in zip(FEATURES, quantiles)
        if values
    }


def _with_normal_scores(
    df: DataFrame, scalers: dict[str, _QuantileScaler]
) -> DataFrame:
    """Add ``z_NAME`` for each feature; null for null values and constant columns."""
    for name in FEATURES:
        splits, scores = scalers[name].buckets() if name in scalers else ([], [])
        if len(scores) < 2:
            df = df.withColumn(f"z_{name}", lit(None).cast("double"))
            continue
        bucketizer = Bucketizer(splits=splits, inputCol=name, outputCol="bucket")
        score = constant(scores, "array<double>")[col("bucket").cast("int")]
        df = bucketizer.transform(df).withColumn(f"z_{name}", score).drop("bucket")
    return df


def _correlation(x: Column, y: Column) -> Column:
    both_non_null = x.isNotNull() & y.isNotNull()
    stddev_product = stddev_pop(when(both_non_null, x)) * stddev_pop(
        when(both_non_null, y)
    )
    correlation = coalesce(try_divide(covar_pop(x, y), stddev_product), lit(0.0))
    return clip(correlation, -_MAX_CORRELATION, _MAX_CORRELATION)


def _pair_anomaly_scores(baseline_df: DataFrame) -> Iterator[tuple[str, Column]]:
    """Yield a label and anomaly score for each numeric pair, given its baseline correlation."""
    z_score_pairs = [
        (col(f"z_{first}"), col(f"z_{second}")) for first, second in _FEATURE_PAIRS
    ]
    correlations = baseline_df.agg(
        *(_correlation(x, y) for x, y in z_score_pairs)
    ).first()
    for pair, (x, y), correlation in zip(_FEATURE_PAIRS, z_score_pairs, correlations):
        residual_variance = 1 - correlation**2
        quadratic_term = (
            correlation
            * (correlation * (x * x + y * y) - 2 * x * y)
            / residual_variance
        )
        yield ",".join(pair), (quadratic_term + math.log(residual_variance)) / 2


def _with_purpose_shifts(df: DataFrame, baseline_df: DataFrame) -> DataFrame:
    """Add ``shift_NAME``: each loan feature's smoothed mean baseline z-score by purpose."""
    shift_exprs = [
        smoothed_target_encoding(col(f"z_{name}")).alias(f"shift_{name}")
        for name in _LOAN_FEATURES
    ]
    shifts_df = (
        baseline_df.filter(col("purpose").isNotNull())
        .groupBy("purpose")
        .agg(*shift_exprs)
    )
    return lookup_join(
        df, materialize(shifts_df, "purpose-shifts"), ["purpose"], "left"
    )


def _purpose_anomaly_scores() -> Iterator[tuple[str, Column]]:
    """Yield a label and anomaly score for each loan feature, given the purpose's mean shift."""
    for name in _LOAN_FEATURES:
        shift = coalesce(f"shift_{name}", lit(0.0))
        yield f"{name},purpose", shift * (shift / 2 - col(f"z_{name}"))


def _failed_rule_labels(baseline_df: DataFrame) -> Column:
    """Infer not-null, range and pattern rules from a baseline and list those that a row fails."""
    tables = {"book": baseline_df}
    checks = bind_rules(
        infer_rules(describe_columns(tables, raw=False)), tables, markers=False
    )
    return get_matching_labels(
        (check.label, check.offends) for check in checks["book"] if check.is_row_level
    )


def _with_ranks(scored_df: DataFrame) -> DataFrame:
    join_keys = ["passes_column_rules", "anomaly_score"]
    distinct_scores_df = (
        scored_df.filter("passes_column_rules").select(join_keys).distinct()
    )
    order_by = [desc("anomaly_score")]
    ranks_df = with_running_total(
        distinct_scores_df, join_keys[:1], order_by, lit(1), "anomaly_rank"
    )
    return lookup_join(
        scored_df, materialize(ranks_df, "anomaly-ranks"), join_keys, "left"
    )


def score_anomalies(
    loans: DataFrame, arrivals: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return each cleaned arrival with its features and an anomaly score against the loan book.

    Adds ``passes_column_rules`` and ``broken_rules`` for the rules inferred from the book,
    ``anomaly_score``, ``oddest_pair`` (the column pair with the highest positive score, if any)
    and ``anomaly_rank``. The rank is a 1-based dense rank by descending score over the records
    that pass the rules, and is null for the others.
    """
    combined_df = union_with_source_label(
        {"book": loans, "arrivals": arrivals}, "source"
    )
    output_cols = ["arrival_id", "loan_id", "customer_id", "purpose", *FEATURES]
    joined_df = with_borrower_columns(
        combined_df, customers, _BORROWER_FEATURES
    ).select("source", *output_cols)
    features_df = materialize(joined_df, "anomaly-features")
    is_baseline = col("source") == "book"
    normalized_df = _with_normal_scores(
        features_df, _fit_scalers(features_df.filter(is_baseline))
    )

    baseline_df = normalized_df.filter(is_baseline)
    pair_scores = [
        struct(pair_score.alias("surprise"), lit(pair).alias("pair"))
        for pair, pair_score in (
            *_pair_anomaly_scores(baseline_df),
            *_purpose_anomaly_scores(),
        )
    ]
    # Infer the borrower column rules from all customers, including those without a loan yet.
    failed_rules = concat(
        _failed_rule_labels(baseline_df.select("purpose", *_LOAN_FEATURES)),
        _failed_rule_labels(customers.select(_BORROWER_FEATURES)),
    )
    total_score = aggregate(
        array_compact("pairs.surprise"), lit(0.0), lambda acc, x: acc + x
    )
    top_pair = array_max("pairs")
    scored_df = (
        _with_purpose_shifts(normalized_df.filter(~is_baseline), baseline_df)
        .withColumns({"pairs": array(*pair_scores), "broken": failed_rules})
        .select(
            *output_cols,
            (size("broken") == 0).alias("passes_column_rules"),
            array_join("broken", ",").alias("broken_rules"),
            total_score.alias("anomaly_score"),
            when(top_pair["surprise"] > 0, top_pair["pair"]).alias("oddest_pair"),
        )
    )
    return _with_ranks(materialize(scored_df, "anomaly-scores"))
