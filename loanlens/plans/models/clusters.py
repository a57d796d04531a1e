"""Borrower segmentation by clustering on income and balances."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, stddev_pop

from loanlens.datasets import CUSTOMER_MEASURES
from loanlens.operators.cleaning import has_non_null_keys
from loanlens.operators.clustering import fit_centroids, with_nearest_centroid
from loanlens.operators.ordering import get_bin_index
from loanlens.plans.models.features import log_of_positive
from loanlens.sources.scratch import materialize

_FEATURE_COLUMNS = [f"log_{name}" for name in CUSTOMER_MEASURES]


def _standardize_features(df: DataFrame) -> DataFrame:
    stat_exprs = [
        array(avg(feature), stddev_pop(feature)) for feature in _FEATURE_COLUMNS
    ]
    feature_stats = zip(
        _FEATURE_COLUMNS, df.filter("is_clustered").agg(*stat_exprs).first()
    )
    return df.withColumns(
        {
            feature: (col(feature) - mean) / (stddev or 1.0)
            for feature, (mean, stddev) in feature_stats
        }
    )


def cluster_customers(customers: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Assign each customer a ``cluster_no``, null unless income and balances are all positive.

    Features are log-transformed and standardized, so distances reflect ratios rather than dollar
    differences. Clusters are initialized from quantile bins of total balance and keep the bin
    numbering.
    """
    output_cols = ["customer_id", *CUSTOMER_MEASURES]
    log_cols = [
        log_of_positive(name).alias(feature)
        for name, feature in zip(CUSTOMER_MEASURES, _FEATURE_COLUMNS)
    ]
    flagged_df = customers.select(*output_cols, *log_cols).withColumn(
        "is_clustered", has_non_null_keys(_FEATURE_COLUMNS)
    )
    scaled_df = _standardize_features(materialize(flagged_df, "cluster-input"))

    train_df = scaled_df.filter("is_clustered")
    balance_col = "log_total_current_balance"
    bin_edges = train_df.approxQuantile(
        balance_col, [i / num_clusters for i in range(1, num_clusters)], 1e-4
    )
    centroids = fit_centroids(
        train_df,
        _FEATURE_COLUMNS,
        get_bin_index(col(balance_col), bin_edges),
        num_clusters,
    )
    clustered_df = with_nearest_centroid(
        scaled_df, _FEATURE_COLUMNS, centroids, "cluster_no"
    )
    return clustered_df.select(*output_cols, "is_clustered", "cluster_no")
