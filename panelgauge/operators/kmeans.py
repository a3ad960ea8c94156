"""Euclidean k-means whose result doesn't depend on how the rows are partitioned.

MLlib's k-means samples its initial centroids per partition, so the same seed gives different
segments on a different Spark cluster. It also can't accept initial centroids or run several
initializations in one scan. Here each iteration is a single JVM hash aggregate that compares all
points with the centroids of all runs and returns a few sums per run and cluster.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelgauge.errors import InsufficientPointsError
from panelgauge.functions.geometry import (
    nearest_centroid,
    array_argmin,
    with_centroid_set_distances,
)
from panelgauge.operators.grid import Grid
from panelgauge.operators.quantiles import compute_column_quantiles
from panelgauge.operators.seeding import argmin_with_tolerance, spread_out
from panelgauge.runtime import materialize, run_concurrently

NUM_INITIALIZATIONS = 10
SEED = 42
MAX_ITERATIONS = 300
REPRODUCIBLE_ITERATIONS = 100

# Centroids overshoot their cluster means by this fraction of the means' last shift, since they
# tend to move in the same direction for many iterations.
MOMENTUM = 0.8

# A seeded run has converged when an iteration without momentum reduces the cost by at most
# COST_TOLERANCE (relative). The best run continues until at most CONVERGENCE_FRACTION of the
# points would still be reassigned.
COST_TOLERANCE = 0.0005
CONVERGENCE_FRACTION = 0.005


@dataclass(frozen=True)
class Clustering:
    """An assignment of points to their nearest `centres`, with each cluster's size, mean and cost.

    A cluster's cost is the sum of squared distances to its mean. An empty cluster's mean is its
    centroid. `members` holds a checksum of each cluster's points, and `rivals` holds the results
    of the fit's other initializations.
    """

    centres: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    costs: np.ndarray
    members: np.ndarray
    rivals: tuple[Clustering, ...] = ()

    @property
    def runs(self) -> tuple[Clustering, ...]:
        """The clusterings from all initializations, with this one first."""
        return self, *self.rivals

    @property
    def cost(self) -> float:
        return float(self.costs.sum())

    @property
    def total_cost(self) -> float:
        """The total sum of squares, i.e. the cost with all points in a single cluster."""
        offsets = self.means - np.average(self.means, axis=0, weights=self.sizes)
        return self.cost + float(self.sizes @ (offsets**2).sum(axis=1))

    @property
    def is_stable(self) -> bool:
        """True if the centroids equal their cluster means, so no point can be reassigned."""
        return np.allclose(self.centres, self.means, rtol=1e-12, atol=0)

    def group(self, coordinates: Sequence[str]) -> Column:
        return nearest_centroid(coordinates, self.centres)


def fit_kmeans_with_restarts(
    rows: DataFrame,
    coordinates: Sequence[str],
    cluster_counts: Sequence[int],
    starts: int = NUM_INITIALIZATIONS,
    seed: int = SEED,
) -> dict[int, Clustering]:
    """Fit k non-empty clusters for each requested k up to the number of distinct points.

    One initialization uses evenly spaced percentiles. The others use k-means++ on a `Grid` of all
    points or, if the grid is too coarse, on the points themselves at one scan per centroid. Each
    run is warm-started on the grid, then iterated on all points until it converges. The
    lowest-cost run is selected only after that.
    """
    requested_counts = sorted(set(cluster_counts))
    with ExitStack() as stack:

        def cache_points_with_stats() -> tuple:
            points = stack.enter_context(_cache_distinct_points(rows, coordinates))
            bound_exprs = [
                F.array(*map(agg_fn, points.axes)) for agg_fn in (F.min, F.max)
            ]
            return points, *points.rows.agg(F.count("*"), *bound_exprs).collect()[0]

        init_from_percentiles = partial(
            _percentile_centres, rows, coordinates, requested_counts
        )
        points_with_stats, percentile_inits = run_concurrently(
            rows.sparkSession, [cache_points_with_stats, init_from_percentiles]
        )
        points, num_distinct, *bounds = points_with_stats
        counts = [k for k in requested_counts if k <= num_distinct]
        if not counts:
            return {}

        initial_centres = percentile_inits[: len(counts)]
        grid = Grid.of(points.rows, points.axes, np.array(bounds), initial_centres[-1])
        empty_centres = [np.zeros((0, len(coordinates)))] * (starts - 1)
        random_inits = grid.draw(starts - 1, counts[-1], seed)
        random_inits = random_inits or points.spread_out(
            empty_centres, counts[-1], seed
        )
        initial_centres += [centres[:k] for k in counts for centres in random_inits]
        runs = [
            (
                run
                if run.sizes.all()
                else _warm_start_clustering(points, run, len(run.centres), seed)
            )
            for run in points.settle(
                [grid.foresee(centres) for centres in initial_centres]
            )
        ]

        fitted: list[Clustering] = []
        for k in counts:
            candidates = [
                run for run in runs if len(run.centres) == k and run.sizes.all()
            ]
            best = candidates.pop(
                argmin_with_tolerance([run.cost for run in candidates])
            )
            if fitted and best.cost > fitted[-1].cost:
                best = _warm_start_clustering(points, fitted[-1], k, seed)
            fitted.append(replace(points.polish(best), rivals=tuple(candidates)))
        return dict(zip(counts, fitted))


def fit_kmeans_from_percentiles(
    rows: DataFrame, coordinates: Sequence[str], num_clusters: int
) -> Clustering:
    """Fit k-means deterministically; some clusters may end up empty.

    Centroid i is initialized at each coordinate's exact (i + 0.5) / num_clusters quantile.
    Iteration stops when no point changes cluster, or after `REPRODUCIBLE_ITERATIONS` assignments.
    """
    initial_centres = _percentile_centres(rows, coordinates, [num_clusters])
    if not initial_centres:
        raise InsufficientPointsError("there are no points to split")
    with _cache_distinct_points(rows, coordinates) as points:
        (clustering,) = points.split(initial_centres)
        for _ in range(REPRODUCIBLE_ITERATIONS - 1):
            (updated,) = points.split([clustering.means])
            if np.array_equal(updated.members, clustering.members):
                break
            clustering = updated
        return clustering


def _percentile_centres(
    rows: DataFrame, coordinates: Sequence[str], counts: Sequence[int]
) -> list[np.ndarray]:
    probabilities = [(index + 0.5) / k for k in counts for index in range(k)]
    distributions = compute_column_quantiles(rows, coordinates, probabilities)
    if not all(distributions):
        return []
    centres = np.array([distribution.quantiles for distribution in distributions]).T
    return np.split(centres, np.cumsum(counts)[:-1])


def _warm_start_clustering(
    points: _WeightedPoints, split: Clustering, num_clusters: int, seed: int
) -> Clustering:
    """Fit `num_clusters` clusters starting from the means of `split`, so cost can't increase."""
    return points.settle(
        points.spread_out([split.means[split.sizes > 0]], num_clusters, seed)
    )[0]


@contextmanager
def _cache_distinct_points(
    rows: DataFrame, coordinates: Sequence[str]
) -> Iterator[_WeightedPoints]:
    """Yield the distinct points weighted by row count, checkpointed and then cached."""
    axes = [f"x{index}" for index in range(len(coordinates))]
    weight = F.count("*").cast("double").alias("weight")
    distinct_df = materialize(
        rows.select(*coordinates).toDF(*axes).groupBy(*axes).agg(weight)
    )
    distinct_df.persist()
    try:
        # Spark only skips an aggregate's shuffle if it knows that there is a single partition.
        is_single_partition = distinct_df.rdd.getNumPartitions() == 1
        yield _WeightedPoints(
            distinct_df.coalesce(1) if is_single_partition else distinct_df, axes
        )
    finally:
        distinct_df.unpersist()


@dataclass(frozen=True)
class _WeightedPoints:
    """Distinct points with coordinate columns `axes` and a `weight` column."""

    rows: DataFrame
    axes: list[str]

    def spread_out(
        self, initial_centres: Sequence[np.ndarray], num_clusters: int, seed: int
    ) -> list:
        return (
            spread_out(self.rows, self.axes, initial_centres, num_clusters, seed)
            if initial_centres
            else []
        )

    def settle(self, centre_sets: Sequence[np.ndarray]) -> list[Clustering]:
        """Iterate each centroid set until a step without momentum barely reduces the cost.

        A step that increases the cost or empties a cluster is discarded. After such a step, or one
        with negligible improvement, the run's momentum is reset; if it had none, the run stops.
        """
        clusterings = self.split(centre_sets)
        active_runs = (
            run
            for run, clustering in enumerate(clusterings)
            if not clustering.is_stable
        )
        velocities = {run: np.zeros_like(clusterings[run].means) for run in active_runs}
        for _ in range(MAX_ITERATIONS - 1):
            if not velocities:
                break
            updates = self.split(
                [clusterings[run].means + MOMENTUM * v for run, v in velocities.items()]
            )
            for run, after in zip(list(velocities), updates):
                before = clusterings[run]
                if _is_improvement(before, after):
                    clusterings[run] = after
                if clusterings[run].cost < before.cost * (1 - COST_TOLERANCE):
                    velocities[run] = after.means - before.means
                elif velocities[run].any():
                    velocities[run] = np.zeros_like(before.means)
                else:
                    del velocities[run]
        return clusterings

    def polish(self, split: Clustering) -> Clustering:
        """Iterate without momentum until nearly all points are closest to their cluster's mean."""
        for _ in range(MAX_ITERATIONS):
            if (
                split.is_stable
                or self._misplaced(split) <= CONVERGENCE_FRACTION * split.sizes.sum()
            ):
                break
            (updated,) = self.split([split.means])
            if not _is_improvement(split, updated):
                break
            split = updated
        return split

    def split(self, centre_sets: Sequence[np.ndarray]) -> list[Clustering]:
        """Assign every point to its nearest centroid, once per centroid set."""
        terms = ["1", "array_min(distances)", *self.axes]
        sums = F.expr(f"array({', '.join(f'sum(weight * {term})' for term in terms)})")
        cluster_stats_df = (
            with_centroid_set_distances(self.rows, self.axes, centre_sets)
            .groupBy("set_no", array_argmin(F.col("distances")))
            .agg(sums, F.expr(f"bit_xor(xxhash64({', '.join(self.axes)}))"))
        )
        totals = [np.zeros((len(centres), len(terms))) for centres in centre_sets]
        checksums = [np.zeros(len(centres), np.int64) for centres in centre_sets]
        for run, cluster, values, checksum in cluster_stats_df.collect():
            totals[run][cluster], checksums[run][cluster] = values, checksum
        return list(map(_build_clustering_from_sums, centre_sets, totals, checksums))

    def _misplaced(self, split: Clustering) -> float:
        """Return the weighted count of points closer to another cluster's mean than their own."""
        k = len(split.centres)
        assigned, nearest = (
            array_argmin(F.slice("distances", start, k)) for start in (1, k + 1)
        )
        distances_df = with_centroid_set_distances(
            self.rows, self.axes, [np.vstack([split.centres, split.means])]
        )
        return (
            distances_df.agg(
                F.sum(F.when(assigned != nearest, F.col("weight")))
            ).collect()[0][0]
            or 0.0
        )


def _build_clustering_from_sums(
    centres: np.ndarray, sums: np.ndarray, members: np.ndarray
) -> Clustering:
    """Build a clustering from each cluster's weight, cost around its centroid and per-axis sums."""
    sizes = sums[:, 0]
    non_empty = sums[:, 0] > 0
    means = centres.astype(float)
    means[non_empty] = sums[non_empty, 2:] / sizes[non_empty, None]
    costs = (sums[:, 1] - sizes * ((means - centres) ** 2).sum(axis=1)).clip(min=0)
    return Clustering(centres, sizes.astype(np.int64), means, costs, members)


def _is_improvement(before: Clustering, after: Clustering) -> bool:
    return after.cost <= before.cost and (after.sizes.all() or not before.sizes.all())
