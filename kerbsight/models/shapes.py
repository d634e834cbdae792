"""Cluster box shapes with k-means on normalised width and height.

Initial centroids come from multiple restarts on a histogram of bounded size, and are then refined by Lloyd iterations
over all boxes. Coordinates are summed as fixed-point integers, so the centroids do not depend on partitioning.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, get, lit

from kerbsight.functions.columns import exprs
from kerbsight.storage import checkpoint

# The histogram has at most 129 x 129 bins, with finer bins at small sizes, where most boxes fall.
_GRID_SIZE = 128
_RESTARTS = 12
_CONVERGENCE_TOLERANCE = 2e-4
_FIXED_POINT_SCALE = 2**60


def _mean_size_exprs() -> list:
    return exprs(
        *(
            f"double(sum(CAST(bigint({dim} * {_FIXED_POINT_SCALE}D) AS DECIMAL(20)))) / count(*) / {_FIXED_POINT_SCALE}D AS {dim}"
            for dim in "wh"
        )
    )


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points[:, :1] - centroids[:, 0]) ** 2 + (
        points[:, 1:] - centroids[:, 1]
    ) ** 2


def _weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means once and return the weighted sum of squared errors and the centroids.

    Uses k-means++ initialisation (Arthur and Vassilvitskii, 2007) followed by Lloyd iterations.
    """
    centroids, sampling_weights = points[:0], weights
    for _ in range(min(k, len(points))):
        centroids = np.vstack(
            [
                centroids,
                points[
                    rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
                ],
            ]
        )
        sampling_weights = weights * _squared_distances(points, centroids).min(axis=1)
    while True:
        distances = _squared_distances(points, centroids)
        member_weights = (
            distances.argmin(axis=1)[:, None] == np.arange(len(centroids))
        ) * weights[:, None]
        cluster_sizes = member_weights.sum(axis=0)[:, None]
        centroids, prev_centroids = (
            np.where(
                cluster_sizes > 0,
                np.einsum("pc,pd->cd", member_weights, points)
                / np.maximum(cluster_sizes, 1),
                centroids,
            ),
            centroids,
        )
        if np.abs(centroids - prev_centroids).max() < _CONVERGENCE_TOLERANCE / 4:
            return float(weights @ distances.min(axis=1)), centroids


def _assign_clusters(
    points: DataFrame, centroids: list[tuple[float, float]]
) -> DataFrame:
    """Add each point's nearest ``cluster_no`` and squared ``error``. Ties go to the lowest cluster number."""
    distance_exprs = ", ".join(
        f"(w - {w!r}D) * (w - {w!r}D) + (h - {h!r}D) * (h - {h!r}D)"
        for w, h in centroids
    )
    return points.withColumn("errors", expr(f"array({distance_exprs})")).selectExpr(
        "w",
        "h",
        "array_min(errors) AS error",
        "int(array_position(errors, array_min(errors))) - 1 AS cluster_no",
    )


def _refine_centroids(
    points: DataFrame, centroids: list[tuple[float, float]], k: int
) -> list[tuple[float, float]]:
    """Run Lloyd iterations until convergence, initialising any missing centroid at the farthest point."""
    while True:
        centroids = sorted(
            centroids, key=lambda centroid: (centroid[0] * centroid[1], centroid[0])
        )
        assigned = _assign_clusters(points, centroids)
        clusters = assigned.groupBy("cluster_no").agg(
            *_mean_size_exprs(), expr("min(w) < max(w) OR min(h) < max(h) AS is_mixed")
        )
        cluster_rows = sorted(clusters.collect())
        means = [(cluster.w, cluster.h) for cluster in cluster_rows]
        splittable_ids = [
            cluster.cluster_no for cluster in cluster_rows if cluster.is_mixed
        ]
        if len(means) < k and splittable_ids:
            _, *farthest_point = (
                assigned.filter(col("cluster_no").isin(splittable_ids))
                .selectExpr("max(struct(error, w, h))")
                .first()[0]
            )
            means.append(tuple(farthest_point))
        elif (
            len(means) == len(centroids)
            and np.abs(np.subtract(means, centroids)).max() < _CONVERGENCE_TOLERANCE
        ):
            return centroids
        centroids = means


def box_shape_clusters(coordinates: DataFrame, k: int = 9, seed: int = 42) -> DataFrame:
    """Group boxes with positive ``w`` and ``h`` into up to ``k`` clusters, numbered by ascending centroid area.

    Returns each cluster's centroid, box count and sum of squared errors.
    """
    points = checkpoint(coordinates.filter("w > 0 AND h > 0").select("w", "h"))
    bin_keys = exprs(
        f"floor({_GRID_SIZE} * sqrt(w)) AS column",
        f"floor({_GRID_SIZE} * sqrt(h)) AS row",
    )
    histogram = np.array(
        sorted(
            points.groupBy(*bin_keys).agg(*_mean_size_exprs(), count("*")).collect()
        ),
        dtype=float,
    )
    centroids = [(0.0, 0.0)]
    if len(histogram):
        rng = np.random.default_rng(seed)
        fits = (
            _weighted_kmeans(histogram[:, 2:4], histogram[:, 4], k, rng)
            for _ in range(_RESTARTS)
        )
        centroids = _refine_centroids(
            points,
            [
                tuple(centroid)
                for centroid in min(fits, key=lambda fit: fit[0])[1].tolist()
            ],
            k,
        )
    widths, heights = (lit(list(values)) for values in zip(*centroids, strict=True))
    return (
        _assign_clusters(points, centroids)
        .groupBy(
            "cluster_no",
            get(widths, "cluster_no").alias("centre_w"),
            get(heights, "cluster_no").alias("centre_h"),
        )
        .agg(*exprs("count(*) AS n_boxes", "sum(error) AS squared_error"))
    )
