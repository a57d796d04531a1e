"""K-means clustering initialized from an existing cluster assignment.

Spark's built-in k-means uses random initialization, so its result can vary between runs and be
worse than the assignment it replaces. Initializing from that assignment avoids both problems.
Each iteration is a single aggregation that returns one row per cluster.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    max_by,
    struct,
)

from loanlens.functions.general import constant
from loanlens.functions.names import quote_identifier

Centroids = list[list[float]]

# K-means has converged when an iteration would reassign at most this fraction of the points.
CONVERGENCE_TOLERANCE = 0.005


def with_nearest_centroid(
    points_df: DataFrame,
    feature_cols: Sequence[str],
    centroids: Centroids,
    output_col: str,
) -> DataFrame:
    """Add the nearest centroid's index as ``output_col`` and the squared distance as ``distance``.

    Both are null if any of the point's features is null.
    """
    distance_exprs = [
        " + ".join(
            f"pow({quote_identifier(feature)} - _centres[{i}][{j}], 2)"
            for j, feature in enumerate(feature_cols)
        )
        for i in range(len(centroids))
    ]
    min_distance = array_min("_distances")
    nearest_index = array_position("_distances", min_distance).cast("int") - 1
    return (
        points_df.withColumn("_centres", constant(centroids, "array<array<double>>"))
        .withColumn(
            "_distances", array(*map(expr, distance_exprs)).cast("array<double>")
        )
        .withColumns({output_col: nearest_index, "distance": min_distance})
        .drop("_centres", "_distances")
    )


def fit_centroids(
    points_df: DataFrame, feature_cols: Sequence[str], initial_cluster: Column, k: int
) -> Centroids:
    """Fit centroids whose within-cluster sum of squares is no worse than ``initial_cluster``'s.

    Returns ``k`` centroids, each with a non-empty cluster, unless there are fewer distinct points.
    """
    # Clamp the mean so floating-point error cannot shift the centroid of identical points.
    clamped_means = [
        least(greatest(avg(feature), F.min(feature)), F.max(feature))
        for feature in feature_cols
    ]
    mean = array(*clamped_means).alias("mean")
    centroids = [
        group.mean
        for group in sorted(points_df.groupBy(initial_cluster).agg(mean).collect())
    ]
    prev_centroids: Centroids = []
    while centroids:
        assigned_df = with_nearest_centroid(
            points_df, feature_cols, prev_centroids or centroids, "before"
        )
        clusters = sorted(
            with_nearest_centroid(assigned_df, feature_cols, centroids, "cluster")
            .groupBy("cluster")
            .agg(
                mean,
                array(*map(F.min, feature_cols)).alias("low"),
                array(*map(F.max, feature_cols)).alias("high"),
                F.sum("distance").alias("scatter"),
                count("*").alias("size"),
                count_if(col("cluster") != col("before")).alias("moved"),
            )
            .collect()
        )
        splittable_clusters = [
            cluster for cluster in clusters if cluster.low != cluster.high
        ]
        means = [cluster.mean for cluster in clusters]
        num_reassigned, num_points = (
            sum(cluster[metric] for cluster in clusters) for metric in ("moved", "size")
        )
        if len(clusters) < k and splittable_clusters:
            cluster_to_split = max(
                splittable_clusters, key=lambda cluster: cluster.scatter
            )
            prev_centroids = []
            centroids = [
                *means,
                _find_farthest_point(
                    points_df, feature_cols, centroids, cluster_to_split.cluster
                ),
            ]
        elif prev_centroids and num_reassigned <= CONVERGENCE_TOLERANCE * num_points:
            return prev_centroids
        else:
            prev_centroids, centroids = centroids, means
    return centroids


def _find_farthest_point(
    points_df: DataFrame,
    feature_cols: Sequence[str],
    centroids: Centroids,
    cluster_id: int,
) -> list[float]:
    assigned_df = with_nearest_centroid(points_df, feature_cols, centroids, "cluster")
    members_df = assigned_df.filter(col("cluster") == cluster_id)
    return members_df.agg(
        max_by(array(*feature_cols), struct("distance", *feature_cols))
    ).first()[0]
