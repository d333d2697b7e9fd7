"""k-means clustering from a given initial assignment."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Centroids = Mapping[int, Sequence[float]]

# Distances below this threshold are treated as floating-point noise.
_DISTANCE_EPSILON = 1e-12


def refine_clusters(
    points: DataFrame, feature_cols: Sequence[str], n_clusters: int, tolerance: float
) -> DataFrame:
    """Refine the `cluster` labels with Lloyd's algorithm, and add each point's `distance` to its centroid.

    MLlib's k-means does not accept an initial assignment. Starting from one makes the result reproducible, and
    the squared error never exceeds its initial value. Iteration stops when no point is closer to another centroid
    by more than `tolerance`. Each iteration is one aggregation that collects only the centroids, so materialize
    `points` first.
    """
    centroids = _compute_centroids(points, feature_cols)
    if not centroids:
        return points.withColumn("distance", F.lit(0.0))
    while True:
        assigned = _assign_clusters(points, feature_cols, centroids)
        new_centroids = _compute_centroids(assigned, feature_cols)
        if len(new_centroids) < n_clusters:
            # Reseed an empty cluster with the point farthest from its centroid.
            max_distance, *farthest_point = (
                assigned.orderBy(F.desc("distance"), *feature_cols)
                .select("distance", *feature_cols)
                .first()
            )
            if max_distance > _DISTANCE_EPSILON:
                centroids = {
                    **new_centroids,
                    min(set(range(n_clusters)) - set(new_centroids)): farthest_point,
                }
                continue
        if all(
            math.dist(centroid, centroids[label]) <= tolerance / 2
            for label, centroid in new_centroids.items()
        ):
            when_clauses = " ".join(
                f"WHEN {label} THEN {_distance_sql(feature_cols, centroid)}"
                for label, centroid in new_centroids.items()
            )
            return assigned.withColumn(
                "distance", F.expr(f"CASE cluster {when_clauses} END")
            )
        centroids = new_centroids


def _assign_clusters(
    points: DataFrame, feature_cols: Sequence[str], centroids: Centroids
) -> DataFrame:
    """Assign each point to the `cluster` of its nearest centroid, and add its `distance` to that centroid."""
    distance_exprs = [
        _distance_sql(feature_cols, centroids[label]) if label in centroids else "NULL"
        for label in range(max(centroids) + 1)
    ]
    assignment_cols = {
        "cluster": F.expr("int(array_position(_distances, array_min(_distances)) - 1)"),
        "distance": F.array_min("_distances"),
    }
    return (
        points.withColumn("_distances", F.array(*map(F.expr, distance_exprs)))
        .withColumns(assignment_cols)
        .drop("_distances")
    )


def _compute_centroids(points: DataFrame, feature_cols: Sequence[str]) -> Centroids:
    return {
        label: centroid
        for label, *centroid in points.groupBy("cluster").avg(*feature_cols).collect()
    }


def _distance_sql(feature_cols: Sequence[str], centroid: Sequence[float]) -> str:
    squared_diffs = [
        f"pow({column} - {value!r}D, 2)"
        for column, value in zip(feature_cols, centroid, strict=True)
    ]
    return f"sqrt({' + '.join(squared_diffs)})"
