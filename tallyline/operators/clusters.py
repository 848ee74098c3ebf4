"""Weighted k-means on a DataFrame of distinct ``point`` arrays, each weighted by its row ``count``."""

from itertools import combinations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    sqrt,
    struct,
)

Centers = list[list[float]]

# Number of initial clusters to fit per requested cluster.
_OVERCLUSTERING_FACTOR = 4


def assign_clusters(points: DataFrame, centers: Centers) -> DataFrame:
    """Add the index of the nearest center as ``cluster``, and the Euclidean ``distance`` to it."""

    def distance_to(center: list[float]) -> Column:
        deltas = [col("point")[axis] - value for axis, value in enumerate(center)]
        return sqrt(sum(delta * delta for delta in deltas))

    distances = array(*map(distance_to, centers)).cast("array<double>")
    return (
        points.withColumn("distances", distances)
        .withColumn("distance", array_min("distances"))
        .withColumn(
            "cluster", (array_position("distances", col("distance")) - 1).cast("int")
        )
        .drop("distances")
    )


def fit_centers(
    points: DataFrame, axes: int, k: int, seed: int, tolerance: float = 0.005
) -> Centers:
    """Fit ``k`` centers, iterating until each is within ``tolerance`` of its cluster's centroid.

    Returns fewer centers only if there are fewer than ``k`` points. ``points`` is read once per iteration.
    """
    k = min(k, points.count())
    if not k:
        return []
    centers = _initialize_centers(points, axes, k, seed)
    farthest = F.max(struct("distance", "point")).alias("farthest")
    while True:
        per_cluster = assign_clusters(points, centers).groupBy("cluster")
        clusters = sorted(
            per_cluster.agg(
                _centroid(axes), count("*").alias("points"), farthest
            ).collect()
        )
        means = [cluster.mean for cluster in clusters]
        if len(means) < k:
            means.append(
                max(
                    cluster.farthest for cluster in clusters if cluster.points > 1
                ).point
            )
        elif np.allclose(means, centers, rtol=0, atol=tolerance):
            return sorted(centers)
        centers = means


def _centroid(axes: int) -> Column:
    weighted_sums = (F.sum(col("point")[axis] * col("count")) for axis in range(axes))
    return array(
        *(weighted_sum / F.sum("count") for weighted_sum in weighted_sums)
    ).alias("mean")


def _initialize_centers(points: DataFrame, axes: int, k: int, seed: int) -> Centers:
    """Overcluster with MLlib, then merge the pairs that add the least variance (Ward linkage).

    With only ``k`` clusters, MLlib often places two centers in one group and none in another.
    """
    vectors = points.withColumn("features", array_to_vector("point"))
    # The default solver fails if there are fewer points than clusters.
    model = KMeans(
        k=_OVERCLUSTERING_FACTOR * k,
        seed=seed,
        weightCol="count",
        maxIter=2,
        solver="row",
    ).fit(vectors)
    cluster_stats = (
        model.transform(vectors)
        .groupBy("prediction")
        .agg(F.sum("count").alias("weight"), _centroid(axes))
    )
    clusters = {
        cluster_id: (weight, np.array(mean))
        for cluster_id, weight, mean in sorted(cluster_stats.collect())
    }

    def compute_merge_cost(pair: tuple[int, int]) -> float:
        (weight, mean), (other_weight, other_mean) = (
            clusters[cluster_id] for cluster_id in pair
        )
        return ((mean - other_mean) ** 2).sum() / (1 / weight + 1 / other_weight)

    while len(clusters) > k:
        pair = min(combinations(clusters, 2), key=compute_merge_cost)
        weights, means = zip(*(clusters.pop(cluster_id) for cluster_id in pair))
        clusters[pair[0]] = sum(weights), np.average(means, axis=0, weights=weights)
    return [mean.tolist() for _, mean in clusters.values()]
