"""K-means clustering of instruments by mean return and volatility.

Unadjusted splits make a few instruments extreme outliers, so a single random initialization often converges to a poor
local minimum. To avoid this, many initializations are run cheaply on a grid summary of the points, and the best result
is refined on the full dataset.
"""

from __future__ import annotations

import warnings

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.analytics.returns import compute_daily_returns
from barlake.errors import ConvergenceWarning
from barlake.schemas import INSTRUMENT_COLUMNS
from barlake.scratch import materialize

# Grid cells per standard deviation near the mean. Cells widen with distance from the mean, so even a billion
# points occupy fewer than 130,000 cells.
_CELLS_PER_UNIT = 16
_N_STARTS = 32
_TOLERANCE = 1e-3


def cluster_instruments(
    bars: DataFrame,
    n_clusters: int = 4,
    min_returns: int = 60,
    seed: int = 0,
    max_steps: int = 200,
) -> DataFrame:
    """Return each instrument's mean daily log return, volatility and ``cluster``.

    Both features are standardized for clustering. Emits a ``ConvergenceWarning`` if the centers have not converged
    after ``max_steps`` passes over the instruments.
    """
    return_stats = materialize(
        compute_daily_returns(bars)
        .groupBy(*INSTRUMENT_COLUMNS)
        .agg(
            F.avg("log_return").alias("mean_return"),
            F.stddev_samp("log_return").alias("volatility"),
            F.count("*").alias("n_returns"),
        )
        .filter(F.col("n_returns") >= min_returns)
        .drop("n_returns")
    )
    points = _standardize(return_stats)
    cells = points.groupBy(*[F.floor(F.asinh(axis) * _CELLS_PER_UNIT) for axis in "xy"])
    grid_summary = np.array(
        cells.agg(F.avg("x"), F.avg("y"), F.count("*")).collect(), dtype=float
    )
    if not len(grid_summary):
        return return_stats.withColumn("cluster", F.lit(0))
    rng = np.random.default_rng(seed)
    runs = [
        _weighted_k_means(grid_summary[:, 2:4], grid_summary[:, 4], n_clusters, rng)
        for _ in range(_N_STARTS)
    ]
    centers = _refine_centers(
        points, min(runs, key=lambda run: run[0])[1], n_clusters, max_steps
    )
    return points.select(
        *return_stats.columns, _nearest_center(centers)["cluster"].alias("cluster")
    )


def _standardize(return_stats: DataFrame) -> DataFrame:
    """Add the z-scores of mean return and volatility as ``x`` and ``y``. A constant feature becomes 0."""
    features = {"x": "mean_return", "y": "volatility"}
    moments = return_stats.agg(
        *[F.array(F.avg(name), F.stddev_pop(name)) for name in features.values()]
    ).first()
    return return_stats.withColumns(
        {
            axis: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for (axis, name), (mean, stddev) in zip(features.items(), moments)
        }
    )


def _weighted_k_means(
    cells: np.ndarray, weights: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means on the grid summary from one k-means++ initialization and return the cost and centers."""

    def squared_distances(centers: np.ndarray) -> np.ndarray:
        return ((cells[:, None] - centers) ** 2).sum(axis=2)

    centers, sampling_weights = np.empty((0, 2)), weights
    while len(centers) < n_clusters and sampling_weights.any():
        centers = np.vstack(
            [centers, rng.choice(cells, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centers).min(axis=1)
    previous_cost = np.inf
    while (cost := weights @ squared_distances(centers).min(axis=1)) < previous_cost:
        labels, previous_cost = squared_distances(centers).argmin(axis=1), cost
        centers = np.array(
            [
                np.average(cells[labels == k], 0, weights[labels == k])
                for k in np.unique(labels)
            ]
        )
    return cost, centers


def _refine_centers(
    points: DataFrame, centers: np.ndarray, n_clusters: int, max_steps: int
) -> np.ndarray:
    """Run Lloyd's algorithm on all points. A missing cluster is reseeded at the point farthest from its center."""
    point = F.array("x", "y")
    for _ in range(max_steps):
        clusters = (
            points.select("x", "y", _nearest_center(centers).alias("nearest"))
            .groupBy("nearest.cluster")
            .agg(
                F.array(F.avg("x"), F.avg("y")).alias("center"),
                F.max(F.struct("nearest.distance", point.alias("point"))).alias(
                    "farthest"
                ),
                (F.min(point) != F.max(point)).alias("divisible"),
            )
            .collect()
        )
        new_centers = np.array([row.center for row in sorted(clusters)])
        reseed_candidates = [row.farthest for row in clusters if row.divisible]
        if len(new_centers) < n_clusters and reseed_candidates:
            new_centers = np.vstack([new_centers, max(reseed_candidates).point])
        elif (
            new_centers.shape == centers.shape
            and np.abs(new_centers - centers).max() < _TOLERANCE
        ):
            return centers
        centers = new_centers
    warnings.warn(
        f"the clusters have not settled after {max_steps} steps",
        ConvergenceWarning,
        stacklevel=3,
    )
    return centers


def _nearest_center(centers: np.ndarray) -> Column:
    """Return a struct of the squared ``distance`` to the nearest center and its ``cluster`` id."""
    candidates = [
        F.struct(
            ((F.col("x") - x) ** 2 + (F.col("y") - y) ** 2).alias("distance"),
            F.lit(cluster_id).alias("cluster"),
        )
        for cluster_id, (x, y) in enumerate(centers.tolist())
    ]
    return F.array_min(F.array(*candidates))
