"""Imputation of interest rates that are null after cleaning."""

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit

from loanlens.operators.joins import lookup_join
from loanlens.plans.models.features import (
    clip,
    assemble_training_data,
    linear_score,
    log_of_positive,
    build_numeric_features,
    plausible_rate,
    with_borrower_columns,
    with_target_encoding,
)
from loanlens.sources.scratch import materialize

_BORROWER_COLUMNS = ["annual_income", "home_ownership", "verification_status"]
_CATEGORICAL_COLUMNS = [
    "loan_term",
    "purpose",
    "issue_year",
    "home_ownership",
    "verification_status",
]

# Minimal L2 regularization to keep the normal equations solvable with collinear features.
_RIDGE_PENALTY = 1e-6


def _with_predictions(df: DataFrame, numeric_cols: list[str]) -> DataFrame:
    train_df = df.filter(col("label").isNotNull())
    min_rate, mean_rate, max_rate = train_df.agg(
        F.min("label"), avg("label"), F.max("label")
    ).first()
    if min_rate == max_rate:
        return df.withColumn("predicted_rate", lit(min_rate or 0.0))

    encoded_df, encoded_features = with_target_encoding(
        df, train_df, _CATEGORICAL_COLUMNS, mean_rate
    )
    features = build_numeric_features(train_df, numeric_cols) + encoded_features
    estimator = GeneralizedLinearRegression(regParam=_RIDGE_PENALTY)
    model = estimator.fit(
        assemble_training_data(encoded_df.filter(col("label").isNotNull()), features)
    )
    prediction = linear_score(features, model.coefficients.tolist(), model.intercept)
    regression_df = encoded_df.withColumn(
        "predicted_rate", clip(prediction, min_rate, max_rate)
    )
    term_means_df = train_df.groupBy("loan_term").agg(
        avg("label").alias("predicted_rate")
    )
    baseline_df = lookup_join(
        df, materialize(term_means_df, "term-means"), ["loan_term"], "left"
    )
    mae = avg(F.abs(col("predicted_rate") - col("label")))
    candidates = (regression_df, baseline_df.fillna(mean_rate, ["predicted_rate"]))
    return min(
        candidates, key=lambda predictions_df: predictions_df.agg(mae).first()[0]
    )


def fill_interest_rates(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each loan with a ``predicted_rate`` and a ``filled_rate`` that uses it for null rates.

    A linear model is fitted in one pass to the loans with a plausible rate. It is used unless the
    mean rate per loan term has a lower mean absolute error on those loans. If there are no such
    loans to train on, the prediction is 0.
    """
    numeric_exprs = {
        "amount": log_of_positive("loan_amount"),
        "income": log_of_positive("annual_income"),
    }
    prepared_df = with_borrower_columns(
        loans, customers, _BORROWER_COLUMNS
    ).withColumns(numeric_exprs)
    rate = col("interest_rate")
    columns = [
        "loan_id",
        rate,
        plausible_rate().alias("label"),
        *numeric_exprs,
        *_CATEGORICAL_COLUMNS,
    ]
    features_df = materialize(prepared_df.select(columns), "rate-features")
    return _with_predictions(features_df, list(numeric_exprs)).select(
        "loan_id",
        "loan_term",
        rate,
        rate.isNull().alias("is_imputed"),
        "predicted_rate",
        coalesce(rate, "predicted_rate").alias("filled_rate"),
    )
