"""Weighted k-means clustering of 2D points, run to convergence."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Point = tuple[float, float]

_SEED = 1
_MAX_ITERATIONS = 200


def weighted_clusters(points: DataFrame, clusters: int, tolerance: float) -> DataFrame:
    """Add ``cluster`` (0-based), ``centre_x`` and ``centre_y`` to materialized rows with ``x``, ``y`` and ``weight``.

    No cluster is empty, each point is assigned to its nearest centre, and each centre is within ``tolerance`` of
    the weighted mean of its points. If there are too few distinct points, each forms its own cluster.
    """
    distinct_points = points.select("x", "y").distinct().take(clusters + 1)
    if len(distinct_points) <= clusters:
        centres = sorted(tuple(point) for point in distinct_points)
    else:
        initial_centres = (
            _fit_centres(points, clusters, tolerance)
            if clusters > 1
            else [tuple(distinct_points[0])]
        )
        centres = refine_centres(points, initial_centres, clusters, tolerance)
    return _assign_clusters(points, centres).drop("squared_distance")


def _fit_centres(points: DataFrame, clusters: int, tolerance: float) -> list[Point]:
    features = points.select(
        array_to_vector(F.array("x", "y")).alias("features"), "weight"
    )
    k_means = KMeans(
        k=clusters,
        weightCol="weight",
        tol=tolerance / 2,
        maxIter=_MAX_ITERATIONS,
        seed=_SEED,
    )
    return sorted(
        (float(x), float(y)) for x, y in k_means.fit(features).clusterCenters()
    )


def refine_centres(
    points: DataFrame, centres: list[Point], clusters: int, tolerance: float
) -> list[Point]:
    """Run Lloyd's algorithm to convergence, reseeding empty clusters from the farthest points.

    ``KMeans`` may stop early or leave clusters empty. Usually it does neither, and one pass confirms convergence.
    """
    weight = F.col("weight")
    while True:
        cluster_stats = (
            _assign_clusters(points, centres)
            .groupBy("cluster")
            .agg(
                F.array(
                    F.sum(weight * F.col("x")) / F.sum(weight),
                    F.sum(weight * F.col("y")) / F.sum(weight),
                ),
                F.max(F.struct("squared_distance", "x", "y")),
            )
            .collect()
        )
        if len(cluster_stats) == clusters and all(
            math.dist(centres[cluster_id], mean) <= tolerance
            for cluster_id, mean, _ in cluster_stats
        ):
            return centres
        farthest = sorted((point for _, _, point in cluster_stats), reverse=True)[
            : clusters - len(cluster_stats)
        ]
        centres = sorted(
            [tuple(mean) for _, mean, _ in cluster_stats]
            + [(point.x, point.y) for point in farthest]
        )


def _assign_clusters(points: DataFrame, centres: list[Point]) -> DataFrame:
    """Assign each point to its nearest centre, breaking ties by lowest cluster index."""
    xs, ys = (
        F.lit([centre[axis] for centre in centres]).cast("array<double>")
        for axis in (0, 1)
    )

    def squared_distance(centre_x: Column, centre_y: Column) -> Column:
        dx = F.col("x") - centre_x
        dy = F.col("y") - centre_y
        return dx * dx + dy * dy

    return (
        points.withColumn("distances", F.zip_with(xs, ys, squared_distance))
        .withColumn("squared_distance", F.array_min("distances"))
        .withColumn(
            "cluster",
            F.array_position("distances", F.col("squared_distance")).cast("int") - 1,
        )
        .withColumns(
            {"centre_x": F.get(xs, "cluster"), "centre_y": F.get(ys, "cluster")}
        )
        .drop("distances")
    )
