"""Deterministic MLlib k-means, refined until no cluster is empty and assignments converge."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagelake.session import cached

POINTS_PER_TASK = 500_000
MAX_ITERATIONS = 300

# Round centroids so that floating-point summation order does not affect the result.
CENTROID_DECIMALS = 11


def cluster(df: DataFrame, k: int, tolerance: float = 0.005) -> DataFrame:
    """Add a ``cluster`` ID and the ``distance`` from the ``point`` array column to that cluster's mean.

    Produces ``k`` clusters, or one per distinct point if there are fewer. After MLlib fits all points, extra
    iterations (usually two) ensure that the fraction of rows closer to another cluster's mean is at most
    ``tolerance``. ``df`` should be materialized. Each iteration collects only one row per cluster.
    """
    n_points, n_distinct = df.agg(F.count("*"), F.count_distinct("point")).first()
    n_clusters = min(k, n_distinct)
    if n_clusters <= 1:
        return df.withColumns({"cluster": F.lit(0), "distance": F.lit(0.0)})
    centroids = means = _reseed_empty_clusters(
        df, _fitted_centres(df, n_points, n_clusters), n_clusters
    )
    for iteration in range(MAX_ITERATIONS):
        next_means, reassigned_fraction = _reassign_points(df, centroids, means)
        if (
            iteration
            and len(centroids) == n_clusters
            and reassigned_fraction <= tolerance
        ):
            assigned_df = _with_nearest_centroid(df, centroids, "cluster")
            return assigned_df.withColumn(
                "distance", F.expr(f"sqrt({_squared_distances_sql(means)}[cluster])")
            )
        centroids = means[sorted(next_means)]
        means = _reseed_empty_clusters(
            df,
            np.array([next_means[label] for label in sorted(next_means)]),
            n_clusters,
        )
    raise RuntimeError(f"k-means did not settle in {MAX_ITERATIONS} passes")


def _fitted_centres(df: DataFrame, n_points: int, k: int) -> np.ndarray:
    """Fit centroids, first partitioning and sorting by value because MLlib's initialization depends on row layout."""
    sorted_df = df.repartition(
        n_points // POINTS_PER_TASK + 1, "point"
    ).sortWithinPartitions("point")
    with cached(
        sorted_df.select(array_to_vector("point").alias("features"))
    ) as features_df:
        return np.round(
            KMeans(k=k, seed=0, maxIter=100).fit(features_df).clusterCenters(),
            CENTROID_DECIMALS,
        )


def _reassign_points(
    df: DataFrame, previous: np.ndarray, centroids: np.ndarray
) -> tuple[dict[int, np.ndarray], float]:
    """Reassign points from ``previous`` to ``centroids``; return the cluster means and the fraction reassigned."""
    mean_sql = ", ".join(f"avg(point[{axis}])" for axis in range(centroids.shape[1]))
    cluster_stats = (
        _with_nearest_centroid(
            _with_nearest_centroid(df, previous, "old"), centroids, "new"
        )
        .groupBy("new")
        .agg(
            F.expr(f"array({mean_sql}) AS mean"),
            F.expr("count(*) AS size"),
            F.expr("count_if(old != new) AS moved"),
        )
        .collect()
    )
    means = {row.new: np.round(row.mean, CENTROID_DECIMALS) for row in cluster_stats}
    return means, sum(row.moved for row in cluster_stats) / sum(
        row.size for row in cluster_stats
    )


def _reseed_empty_clusters(
    df: DataFrame, centroids: np.ndarray, n_clusters: int
) -> np.ndarray:
    """Reseed each empty cluster with the point farthest from its nearest centroid."""
    while len(centroids) < n_clusters:
        farthest = df.selectExpr(
            f"max(struct(array_min({_squared_distances_sql(centroids)}), point)).point"
        ).first()
        centroids = np.vstack([centroids, farthest[0]])
    return centroids


def _with_nearest_centroid(
    df: DataFrame, centroids: np.ndarray, name: str
) -> DataFrame:
    return (
        df.withColumn("_gaps", F.expr(_squared_distances_sql(centroids)))
        .withColumn(name, F.expr("int(array_position(_gaps, array_min(_gaps))) - 1"))
        .drop("_gaps")
    )


def _squared_distances_sql(centroids: np.ndarray) -> str:
    def build_distance_sql(centroid: list[float]) -> str:
        return " + ".join(
            f"pow(point[{axis}] - {value!r}D, 2)" for axis, value in enumerate(centroid)
        )

    return f"array({', '.join(map(build_distance_sql, centroids.tolist()))})"
