"""Weather regime clustering with k-means.

Spark's built-in k-means initialises from a sample that depends on the partitioning. This module
initialises from a coarse histogram of all rows instead, so the clusters are deterministic and
the iterations over the full dataset start close to convergence.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    count,
    expr,
    lit,
    stddev_pop,
    struct,
)

from stationflow.scratch import materialize

# Histogram cells are 0.25 standard deviations wide and extend to +-5: 41 cells per feature.
_CELL, _OUTERMOST_CELL = 0.25, 20
_N_INIT = 5
# Initialisation need not converge, since the centroids are then refined on the full dataset.
_MAX_INIT_ITERATIONS = 100
# Stop iterating once no centroid moves more than this many standard deviations.
_CONVERGENCE_TOLERANCE = 0.02
# Round centroids to this many decimals to mask Spark's non-deterministic summation order.
_DECIMALS = 9


def with_regime(
    df: DataFrame, features: Sequence[str], n_regimes: int = 6
) -> DataFrame:
    """Add ``regime``, each row's cluster by its standardised ``features``, which must be finite."""
    scaled_df = _standardise(materialize(df), features)
    z_cols = [f"z_{name}" for name in features]
    centroids = _refine_centroids(
        scaled_df, z_cols, _init_centroids(scaled_df, z_cols, n_regimes)
    )
    return scaled_df.select(
        *df.columns, _nearest_centroid(z_cols, centroids)["regime"].alias("regime")
    )


def _standardise(df: DataFrame, features: Sequence[str]) -> DataFrame:
    moments = df.select(
        *[array(avg(name), stddev_pop(name)) for name in features]
    ).first()
    z_scores = {}
    for name, (mean, stddev) in zip(features, moments):
        has_variance = stddev is not None and stddev > 1e-12 * abs(mean)
        z_scores[f"z_{name}"] = (
            (F.col(name) - mean) / stddev if has_variance else lit(0.0)
        )
    return df.withColumns(z_scores)


def _nearest_centroid(z_cols: Sequence[str], centroids: np.ndarray) -> Column:
    """Return a struct of the nearest centroid's squared ``distance`` and index (``regime``)."""

    def build_candidate(regime: int, centroid: list[float]) -> str:
        diffs = [f"({col} - {value!r}D)" for col, value in zip(z_cols, centroid)]
        distance = " + ".join(f"{diff} * {diff}" for diff in diffs)
        return f"struct({distance} AS distance, {regime} AS regime)"

    candidates = [
        expr(build_candidate(regime, centroid))
        for regime, centroid in enumerate(centroids.tolist())
    ]
    return array_min(array(*candidates))


def _init_centroids(df: DataFrame, z_cols: Sequence[str], k: int) -> np.ndarray:
    """Return the centroids from the best of several k-means runs on a bounded-size histogram."""
    cell_keys = [
        expr(
            f"greatest(least(floor({col} / {_CELL}), {_OUTERMOST_CELL}), -{_OUTERMOST_CELL})"
        )
        for col in z_cols
    ]
    cells = (
        df.groupBy(*cell_keys).agg(count("*"), *[avg(col) for col in z_cols]).collect()
    )
    if not cells:
        return np.zeros((k, len(z_cols)))
    histogram = np.array(sorted(cells)).round(_DECIMALS)
    weights = histogram[:, len(z_cols)]
    points = histogram[:, len(z_cols) + 1 :]
    rng = np.random.default_rng(0)
    runs = [_weighted_kmeans(points, weights, k, rng) for _ in range(_N_INIT)]
    centroids = min(runs, key=lambda run: run[0])[1]
    return np.array(sorted(centroids.round(_DECIMALS).tolist()))


def _weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means++ and return the sum of squared distances and the centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)

    centroids = np.empty((0, points.shape[1]))
    for _ in range(k):
        sampling_weights = weights * (
            squared_distances(centroids).min(axis=1) + 1e-12 if len(centroids) else 1
        )
        centroids = np.vstack(
            [centroids, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
    for _ in range(_MAX_INIT_ITERATIONS):
        labels = squared_distances(centroids).argmin(axis=1)
        prev_centroids = centroids.copy()
        for regime in np.unique(labels):
            centroids[regime] = np.average(
                points, axis=0, weights=weights * (labels == regime)
            )
        if np.abs(centroids - prev_centroids).max() < _CONVERGENCE_TOLERANCE / 10:
            break
    return float(weights @ squared_distances(centroids).min(axis=1)), centroids


def _refine_centroids(
    df: DataFrame, z_cols: Sequence[str], centroids: np.ndarray
) -> np.ndarray:
    """Run Lloyd's algorithm on the full dataset until the centroids converge.

    The loop terminates because every iteration lowers the sum of squared distances. An empty
    cluster is reinitialised at the row farthest from its nearest centroid.
    """
    while True:
        clusters = (
            df.withColumn("nearest", _nearest_centroid(z_cols, centroids))
            .groupBy("nearest.regime")
            .agg(
                array(*[avg(col) for col in z_cols]).alias("mean"),
                F.max("nearest.distance").alias("worst"),
            )
            .collect()
        )
        new_centroids = centroids.copy()
        for cluster in clusters:
            new_centroids[cluster.regime] = cluster.mean
        empty_ids = sorted(
            set(range(len(centroids))) - {cluster.regime for cluster in clusters}
        )
        if empty_ids and any(
            cluster.worst**0.5 > 10.0 ** (1 - _DECIMALS) for cluster in clusters
        ):
            distance_and_point = struct(
                _nearest_centroid(z_cols, centroids)["distance"], *z_cols
            )
            new_centroids[empty_ids[0]] = df.agg(F.max(distance_and_point)).first()[0][
                1:
            ]
        elif (
            np.linalg.norm(new_centroids - centroids, axis=1).max()
            <= _CONVERGENCE_TOLERANCE
        ):
            return centroids
        centroids = new_centroids.round(_DECIMALS)
