"""Logistic regression model of default risk, evaluated on an out-of-time test set."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, count_if, exp, lit, log, when

from loanlens.functions.loans import risk_class
from loanlens.operators.frames import create_local_df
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

_BORROWER_COLUMNS = [
    "annual_income",
    "total_current_balance",
    "home_ownership",
    "verification_status",
]
_CATEGORICAL_COLUMNS = ["purpose", "home_ownership", "verification_status"]
_OUTPUT_COLUMNS = [
    "loan_id",
    "customer_id",
    "issue_year",
    "interest_rate",
    "risk",
    "split_role",
]

# L2 penalty strength as an equivalent row count, so it only matters for small training sets.
_PRIOR_ROWS = 50
_MIN_PROBABILITY = 1e-6


def _numeric_feature_exprs() -> dict[str, Column]:
    return {
        "rate": plausible_rate(),
        "term": log_of_positive("loan_term"),
        "amount": log_of_positive("loan_amount"),
        "income": log_of_positive("annual_income"),
        "balance": log_of_positive("total_current_balance"),
    }


def _get_labelled_split(df: DataFrame, split_role: str) -> DataFrame:
    is_high_risk = (col("risk") == "High").cast("double")
    return df.filter(col("split_role") == split_role).withColumn("label", is_high_risk)


def score_default_risk(
    loans: DataFrame, customers: DataFrame, last_training_year: int = 2022
) -> DataFrame:
    """Return each loan with its ``split_role`` and its ``risk_probability`` of being high risk.

    Labelled loans issued up to ``last_training_year`` form the training set and later ones the
    test set. Features come only from the loan terms and the borrower. If the training set lacks
    either class, every loan gets the training set's Laplace-smoothed high-risk rate.
    """
    labelled_year = when(col("risk").isNotNull(), col("issue_year"))
    split_role = when(labelled_year <= last_training_year, "train").when(
        labelled_year > last_training_year, "test"
    )
    numeric_exprs = _numeric_feature_exprs()
    prepared_df = (
        with_borrower_columns(loans, customers, _BORROWER_COLUMNS)
        .withColumn("risk", risk_class(col("loan_status")))
        .withColumns({"split_role": split_role.otherwise("score"), **numeric_exprs})
    )
    features_df = materialize(
        prepared_df.select(*_OUTPUT_COLUMNS, *numeric_exprs, *_CATEGORICAL_COLUMNS),
        "risk-features",
    )
    train_df = _get_labelled_split(features_df, "train")
    row_count, positive_count = train_df.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if positive_count in (0, row_count):
        return features_df.select(
            *_OUTPUT_COLUMNS,
            lit((positive_count + 1) / (row_count + 2)).alias("risk_probability")
        )

    features_df, encoded_features = with_target_encoding(
        features_df, train_df, _CATEGORICAL_COLUMNS, positive_count / row_count
    )
    features = build_numeric_features(train_df, list(numeric_exprs)) + encoded_features
    estimator = LogisticRegression(regParam=_PRIOR_ROWS / row_count, tol=1e-5)
    model = estimator.fit(
        assemble_training_data(_get_labelled_split(features_df, "train"), features)
    )
    odds_against = exp(
        -linear_score(features, model.coefficients.tolist(), model.intercept)
    )
    probability = clip(1 / (1 + odds_against), _MIN_PROBABILITY, 1 - _MIN_PROBABILITY)
    return features_df.select(*_OUTPUT_COLUMNS, probability.alias("risk_probability"))


def evaluate_on_test_loans(scores_df: DataFrame) -> DataFrame:
    """Return one row with the test set's size, ROC AUC and log loss; undefined metrics are null."""
    test_df = _get_labelled_split(scores_df, "test")
    probability = col("risk_probability")
    is_high_risk = col("label") == 1
    loss = -log(when(is_high_risk, probability).otherwise(1 - probability))
    row_count, positive_count, log_loss = test_df.agg(
        count("*"), count_if(is_high_risk), avg(loss)
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk_probability")
    auc = evaluator.evaluate(test_df) if 0 < positive_count < row_count else None
    return create_local_df(
        scores_df.sparkSession,
        [(row_count, auc, log_loss)],
        "test_rows bigint, area_under_roc double, log_loss double",
    )
