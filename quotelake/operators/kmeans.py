"""Deterministic k-means for standardised features.

The optimum k-means finds depends on its initialisation, and MLlib's initialisation depends on how the
data is partitioned. This module tries several initialisations on the densest cells of a coarse grid,
whose size is bounded for any input, then refines the best one on all points in Spark until convergence.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    struct,
    xxhash64,
)

Centres = list[list[float]]

# Grid cells are a fifth of a standard deviation wide, 41 per dimension; outliers are clamped to the edge cells.
_CELLS_PER_STDDEV = 5
_MAX_CELL_INDEX = 20
_MAX_INIT_CELLS = 70_000
_NUM_INIT_RUNS = 20
_MAX_INIT_ITERATIONS = 100
_CONVERGENCE_FRACTION = 0.02
_SQUARED_DISTANCE_EPSILON = 1e-24


def fit_centres(points: DataFrame, k: int) -> Centres:
    """Cluster `points` and return `k` sorted centres, or fewer if there are fewer distinct points."""
    cell_indices = (
        expr(
            f"greatest(-{_MAX_CELL_INDEX}, least({_MAX_CELL_INDEX}, rint({name} * {_CELLS_PER_STDDEV})))"
        )
        for name in points.columns
    )
    cell_stats = points.groupBy(array(*cell_indices).alias("cell")).agg(
        *_mean_and_count(points)
    )
    grid = sorted(cell_stats.orderBy(desc("n"), xxhash64("cell")).take(_MAX_INIT_CELLS))
    if not grid:
        return []
    cell_means = np.array([row["mean"] for row in grid])
    weights = np.array([row["n"] for row in grid], float)
    rng = np.random.default_rng(0)
    _, initial_centres = min(
        _cluster_grid(cell_means, weights, k, rng) for _ in range(_NUM_INIT_RUNS)
    )
    return sorted(_refine_centres(points, initial_centres, k))


def nearest_centre(columns: Sequence[str], centres: Centres) -> Column:
    """Return a struct of the squared `distance` to the nearest centre and that centre's index (`number`)."""
    candidates = []
    for index, centre in enumerate(centres):
        distance_sql = " + ".join(
            f"pow({name} - {value!r}d, 2)" for name, value in zip(columns, centre)
        )
        candidates.append(f"struct({distance_sql} as distance, {index} as number)")
    return expr(f"array_min(array({', '.join(candidates)}))")


def _mean_and_count(points: DataFrame) -> list[Column]:
    return [array(*map(avg, points.columns)).alias("mean"), count("*").alias("n")]


def _cluster_grid(
    cell_means: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, Centres]:
    """Run weighted k-means++ once on the grid and return the cost and centres."""

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((cell_means[:, None, :] - centres) ** 2).sum(axis=2)

    centres, sampling_weights = cell_means[:0], weights
    while len(centres) < k and sampling_weights.any():
        centres = np.vstack(
            [
                centres,
                rng.choice(cell_means, p=sampling_weights / sampling_weights.sum()),
            ]
        )
        sampling_weights = weights * squared_distances(centres).min(axis=1)
    labels = None
    for _ in range(_MAX_INIT_ITERATIONS):
        previous_labels = labels
        labels = squared_distances(centres).argmin(axis=1)
        if np.array_equal(previous_labels, labels):
            break
        for label in np.unique(labels):
            centres[label] = np.average(
                cell_means[labels == label], axis=0, weights=weights[labels == label]
            )
    return weights @ squared_distances(centres).min(axis=1), centres.tolist()


def _refine_centres(points: DataFrame, centres: Centres, k: int) -> Centres:
    """Run Lloyd's algorithm until an update would reassign at most `_CONVERGENCE_FRACTION` of the points.

    Each iteration lowers the cost, so the loop terminates. A missing centre is seeded at the farthest point.
    """
    previous_centres = None
    while True:
        assigned = points.withColumn("own", nearest_centre(points.columns, centres))
        is_reassigned = (
            col("own.number")
            != nearest_centre(points.columns, previous_centres)["number"]
            if previous_centres
            else lit(True)
        )
        cluster_stats = assigned.groupBy("own.number").agg(
            *_mean_and_count(points),
            count_if(is_reassigned).alias("n_moved"),
            F.max(struct("own.distance", array(*points.columns))).alias("worst"),
        )
        clusters = sorted(cluster_stats.collect())
        if sum(row["n_moved"] for row in clusters) <= _CONVERGENCE_FRACTION * sum(
            row["n"] for row in clusters
        ):
            return previous_centres
        previous_centres = centres
        centres = [row["mean"] for row in clusters]
        squared_distance, farthest_point = max(row["worst"] for row in clusters)
        if len(centres) < k and squared_distance > _SQUARED_DISTANCE_EPSILON:
            previous_centres = None
            centres = [*centres, farthest_point]
