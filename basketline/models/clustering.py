"""Cluster SKUs into pricing styles with k-means on price change frequency and magnitude."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    count,
    floor,
    lit,
    stddev_pop,
    when,
)

from basketline.operators.panel import with_price_changes
from basketline.sources.scratch import checkpoint

_GRID_CELLS = 2**14
_NUM_RESTARTS = 24
_CONVERGENCE_TOLERANCE = 1e-3
_ROUNDING_DIGITS = 9


def compute_price_change_features(panel: DataFrame, min_days: int = 30) -> DataFrame:
    """Compute price change frequency and mean absolute log change for each SKU with at least ``min_days`` days."""
    price_changed = F.col("price") != F.col("previous_price")
    return (
        with_price_changes(panel)
        .groupBy("sku_id")
        .agg(
            count("*").alias("days"),
            avg(price_changed.cast("double")).alias("change_share"),
            coalesce(avg(when(price_changed, F.abs("log_change"))), lit(0.0)).alias(
                "change_size"
            ),
        )
        .filter(F.col("days") >= min_days)
        .drop("days")
    )


def cluster_pricing_styles(
    panel: DataFrame, num_clusters: int = 4, seed: int = 42
) -> DataFrame:
    """Return ``compute_price_change_features`` with a ``cluster_id``, numbered by increasing change frequency."""
    return k_means(
        checkpoint(compute_price_change_features(panel)),
        ["change_share", "change_size"],
        num_clusters,
        seed,
    )


def k_means(df: DataFrame, features: Sequence[str], k: int, seed: int) -> DataFrame:
    """Add ``cluster_id`` by running k-means on a small number of standardised features.

    MLlib's k-means initialises once, from a sample that depends on partitioning. For reproducibility, this uses
    the best of several restarts on a fixed-size histogram to initialise Lloyd's algorithm on the full dataset.
    It runs until the centroids converge, with no iteration limit.
    """
    if df.isEmpty():
        return df.withColumn("cluster_id", lit(0))
    scaled_cols, bin_cols = _standardise(df, features)
    histogram = _collect_centroids(df, array(*bin_cols), scaled_cols)
    rng = np.random.default_rng(seed)
    runs = (
        _fit_weighted_k_means(histogram[:, :-1], histogram[:, -1], k, rng)
        for _ in range(_NUM_RESTARTS)
    )
    _, centroids = min(runs, key=lambda run: run[0])
    centroids = _iterate_until_converged(
        centroids,
        lambda centroids: _collect_centroids(
            df, _nearest_centroid(scaled_cols, centroids), scaled_cols
        )[:, :-1],
    )
    return df.withColumn(
        "cluster_id", _nearest_centroid(scaled_cols, np.unique(centroids, axis=0))
    )


def _iterate_until_converged(
    centroids: np.ndarray, update_centroids: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Run Lloyd iterations until the centroids converge.

    Termination is guaranteed because moving a centroid lowers the cost by at least the squared distance moved.
    """
    while True:
        previous = centroids
        centroids = update_centroids(centroids)
        if (
            previous.shape == centroids.shape
            and np.abs(centroids - previous).max() < _CONVERGENCE_TOLERANCE
        ):
            return centroids


def _standardise(
    df: DataFrame, features: Sequence[str]
) -> tuple[list[Column], list[Column]]:
    """Return each feature scaled to mean 0 and variance 1, and its equal-width bin index."""
    num_bins = int(_GRID_CELLS ** (1 / len(features)))
    summary = df.agg(
        *[array(F.min(f), F.max(f), avg(f), stddev_pop(f)) for f in features]
    ).first()
    scaled_cols, bin_cols = [], []
    for feature, (low, high, mean, stddev) in zip(map(F.col, features), summary):
        has_variance = round(high - low, _ROUNDING_DIGITS) > 0
        scaled_cols.append((feature - mean) / stddev if has_variance else lit(0.0))
        bin_cols.append(
            floor((feature - low) / (high - low) * num_bins) if has_variance else lit(0)
        )
    return scaled_cols, bin_cols


def _collect_centroids(
    df: DataFrame, group_key: Column, feature_cols: Sequence[Column]
) -> np.ndarray:
    """Collect each group's centroid, with its row count in the last column. The number of groups must be bounded."""
    means = (
        df.groupBy(group_key.alias("group"))
        .agg(*map(avg, feature_cols), count("*"))
        .collect()
    )
    return np.array([row[1:] for row in sorted(means)]).round(_ROUNDING_DIGITS)


def _nearest_centroid(feature_cols: Sequence[Column], centroids: np.ndarray) -> Column:
    distances = array(
        *[
            sum((col - coord) ** 2 for col, coord in zip(feature_cols, centroid))
            for centroid in centroids.tolist()
        ]
    )
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _fit_weighted_k_means(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means++ once and return the cost and centroids (fewer than ``k`` if there are too few points)."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def update_centroids(centroids: np.ndarray) -> np.ndarray:
        labels = squared_distances(centroids).argmin(axis=1)
        membership_weights = (labels == np.unique(labels)[:, None]) * weights
        return (
            membership_weights @ points / membership_weights.sum(axis=1, keepdims=True)
        )

    centroids, sampling_weights = points[:0], weights
    while len(centroids) < k and sampling_weights.any():
        centroids = np.vstack(
            [centroids, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centroids).min(axis=1)
    centroids = _iterate_until_converged(centroids, update_centroids)
    return (
        round(
            weights @ squared_distances(centroids).min(axis=1) / weights.sum(),
            _ROUNDING_DIGITS,
        ),
        centroids,
    )
