"""Feature engineering for loan and borrower columns with missing or invalid values."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    isnull,
    least,
    lit,
    log,
    when,
)

from loanlens.functions.values import is_finite
from loanlens.operators.joins import MAX_LOOKUP_ROWS, salted_join
from loanlens.operators.ordering import get_latest_per_key
from loanlens.sources.scratch import materialize

# Target encodings are smoothed as if each category had this many extra rows at the global mean.
SMOOTHING_ROWS = 20


def with_borrower_columns(
    loans: DataFrame, customers: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Left join borrower columns without dropping or duplicating loans.

    Customers are deduplicated by id, keeping the row that sorts highest by ``columns``. Null ids
    never match.
    """
    selected_df = customers.select("customer_id", *columns)
    borrowers_df = get_latest_per_key(
        selected_df, ["customer_id"], columns, count("customer_id").alias("ids")
    )
    return salted_join(
        loans, borrowers_df.filter("ids > 0").drop("ids"), ["customer_id"], "left"
    )


def log_of_positive(name: str) -> Column:
    """Return the natural logarithm of a column; null unless the value is finite and positive."""
    return when(is_finite(col(name)), log(name))


def plausible_rate() -> Column:
    """Return the interest rate if it is strictly between 0 and 1, otherwise null."""
    rate = col("interest_rate")
    return when((rate > 0) & (rate < 1), rate)


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a non-null value to the range ``[low, high]``."""
    return least(greatest(value, lit(low)), lit(high))


def build_numeric_features(training: DataFrame, names: Sequence[str]) -> list[Column]:
    """Build two features per column: the median-imputed value and a missing-value indicator.

    Values are clipped to the training set's 1st and 99th percentiles to limit the influence of
    entry errors.
    """
    features = []
    for name, quantiles in zip(
        names, training.approxQuantile(list(names), [0.01, 0.5, 0.99], 0.002)
    ):
        low, median, high = quantiles or (0.0, 0.0, 0.0)
        features.append(clip(coalesce(name, lit(median)), low, high))
        features.append(isnull(name).cast("double"))
    return features


def smoothed_target_encoding(deviation: Column) -> Column:
    """Average a category's non-null deviations from the global mean, with shrinkage towards 0."""
    return F.sum(deviation) / (count(deviation) + SMOOTHING_ROWS)


def with_target_encoding(
    df: DataFrame, training: DataFrame, names: Sequence[str], mean_label: float
) -> tuple[DataFrame, list[Column]]:
    """Target-encode the named columns and return the DataFrame and one feature per column.

    The encoding is the smoothed difference between a category's mean training ``label`` and
    ``mean_label``. Every category is encoded regardless of cardinality; unseen and null categories
    are encoded as 0.
    """
    encodings_df = materialize(
        training.select("label", *(col(name).cast("string") for name in names))
        .unpivot("label", None, "name", "category")
        .filter(col("category").isNotNull())
        .groupBy("name", "category")
        .agg(smoothed_target_encoding(col("label") - mean_label).alias("effect")),
        "category-effects",
    )
    can_broadcast = encodings_df.count() <= MAX_LOOKUP_ROWS
    for name in names:
        lookup_df = (
            encodings_df.filter(col("name") == name)
            .drop("name")
            .toDF("category", f"{name}_effect")
        )
        df = df.withColumn("category", col(name).cast("string"))
        if can_broadcast:
            df = df.join(broadcast(lookup_df), "category", "left")
        else:
            df = salted_join(df, lookup_df, ["category"], "left")
    return df.drop("category"), [coalesce(f"{name}_effect", lit(0.0)) for name in names]


def assemble_training_data(
    training: DataFrame, features: Sequence[Column]
) -> DataFrame:
    """Select the ``label`` and ``features`` vector columns that Spark ML estimators expect."""
    return training.select("label", array_to_vector(array(*features)).alias("features"))


def linear_score(
    features: Sequence[Column], weights: Sequence[float], intercept: float
) -> Column:
    """Apply a linear model as a column expression, which is far cheaper than building vectors."""
    return sum(
        (feature * weight for feature, weight in zip(features, weights)), lit(intercept)
    )
