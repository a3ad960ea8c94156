"""Aggregate points into a grid of bounded size to warm-start k-means.

On long-tailed data, Lloyd's algorithm can take dozens of scans to converge. Iterating on the cell
means needs no scans and reaches nearly the same centres, leaving only a few iterations on the full
data. Initial centres can also be sampled from the cells, provided within-cell variance is low.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelgauge.functions.geometry import squared_distances
from panelgauge.functions.text import double_literal
from panelgauge.operators.seeding import NUM_SEEDING_TRIALS, argmin_with_tolerance

MAX_CELLS = 1 << 16
MAX_STEPS = 100


@dataclass(frozen=True)
class Grid:
    """Total weight and weighted coordinate sums (one row per axis) of each non-empty cell.

    `hidden_cost` is the within-cell sum of squared distances from each point to its cell mean.
    """

    weights: np.ndarray
    sums: np.ndarray
    hidden_cost: float

    @classmethod
    def of(
        cls,
        points_df: DataFrame,
        axes: Sequence[str],
        bounds: np.ndarray,
        typical_points: np.ndarray,
    ) -> Grid:
        """Build a grid from the `axes` and `weight` columns, given per-axis min and max `bounds`.

        Cells are roughly cubic around `typical_points` and grow with distance from them, so a few
        outliers don't coarsen the whole grid. The resolution is as fine as `MAX_CELLS` allows.
        """
        scale = (
            np.ptp(typical_points, axis=0).max() or np.ptp(bounds, axis=0).max() or 1.0
        )
        median = np.median(typical_points, axis=0)
        lower, upper = np.arcsinh((bounds - median) / scale)
        resolution = float(MAX_CELLS)
        while np.log2(np.floor((upper - lower) * resolution) + 1).sum() > np.log2(
            MAX_CELLS
        ):
            resolution *= 0.9

        def build_cell_index(axis: str, *constants: float) -> Column:
            formula = "floor(greatest(asinh(({} - {}) / {}) - {}, 0D) * {})"
            return F.expr(formula.format(axis, *map(double_literal, constants)))

        cell_indices = [
            build_cell_index(axis, median[i], scale, lower[i], resolution)
            for i, axis in enumerate(axes)
        ]
        sum_exprs = [F.expr(f"sum(weight * {term})") for term in ("1", *axes)]
        cost_to_median = F.sum(F.col("weight") * squared_distances(axes, [median])[0])
        cell_stats = np.array(
            points_df.groupBy(*cell_indices)
            .agg(cost_to_median, *sum_exprs)
            .toArrow()
            .columns
        )
        costs, weights, *axis_sums = cell_stats[
            len(axes) :, np.lexsort(cell_stats[: len(axes)])
        ]
        cell_mean_costs = (
            weights * _distances(np.array(axis_sums) / weights, median[None])[0]
        )
        return cls(
            weights,
            np.array(axis_sums),
            float((costs - cell_mean_costs).clip(min=0).sum()),
        )

    def draw(self, starts: int, num_clusters: int, seed: int) -> list[np.ndarray]:
        """Sample `starts` sets of initial centres with greedy k-means++ on the cell means.

        Returns an empty list if the grid is too coarse: there are fewer cells than clusters, or
        some set's cost on the cell means is at most the within-cell cost, as can happen in high
        dimensions.
        """
        if len(self.weights) < num_clusters:
            return []
        means, centre_sets = self.sums / self.weights, []
        for start in range(starts):
            rng = np.random.default_rng([seed % 2**64, start])
            selected = []
            min_distances = np.inf
            sampling_weights = self.weights
            while len(selected) < num_clusters and sampling_weights.any():
                candidates = rng.choice(
                    len(sampling_weights),
                    NUM_SEEDING_TRIALS if selected else 1,
                    p=sampling_weights / sampling_weights.sum(),
                )
                candidate_distances = np.minimum(
                    min_distances, _distances(means, means.T[candidates])
                )
                best = argmin_with_tolerance(candidate_distances @ self.weights)
                selected.append(candidates[best])
                min_distances = candidate_distances[best]
                sampling_weights = candidate_distances[best] * self.weights
            if sampling_weights.sum() <= self.hidden_cost:
                return []
            centre_sets.append(means.T[selected])
        return centre_sets

    def foresee(self, centres: np.ndarray) -> np.ndarray:
        """Refine centres by Lloyd iterations on the cell means, stopping if a cluster is empty."""
        means = self.sums / self.weights
        prev_labels = None
        for _ in range(MAX_STEPS):
            labels = _distances(means, centres).argmin(axis=0)
            cluster_weights = np.bincount(labels, self.weights, len(centres))
            if not cluster_weights.all() or np.array_equal(labels, prev_labels):
                break
            centres = np.array(
                [
                    np.bincount(labels, axis_sums) / cluster_weights
                    for axis_sums in self.sums
                ]
            ).T
            prev_labels = labels
        return centres


def _distances(means: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the squared distance from each centre to every cell mean."""
    return sum(
        (mean_coords - centre_coords[:, None]) ** 2
        for mean_coords, centre_coords in zip(means, centres.T)
    )
