"""Greedy k-means++ initialization over all points, with scans shared across restarts.

Points are sampled with probability proportional to their cost: each gets an exponentially
distributed key with its cost as the rate, and the smallest key is selected. Points are hashed into
a few trial buckets, each of which yields a candidate centroid. Buckets and keys come from a hash of
the seed, the restart, the step and the coordinates, so sampling is independent of row order and
partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelgauge.errors import InsufficientPointsError
from panelgauge.functions.geometry import with_centroid_set_distances
from panelgauge.functions.text import quoted

NUM_SEEDING_TRIALS = 4


def spread_out(
    points: DataFrame,
    axes: Sequence[str],
    initial_sets: Sequence[np.ndarray],
    k: int,
    seed: int,
) -> list[np.ndarray]:
    """Extend equally sized, possibly empty centroid sets to `k` centroids each.

    `points` must have the `axes` columns and a `weight` column. Each scan is one aggregation that
    computes the cost of the previous scan's candidates and samples the next candidates for each.
    """
    options = [[centroids] for centroids in initial_sets]
    while True:
        results = iter(_price_and_draw(points, axes, sum(options, []), seed))
        selected = []
        for run_options in options:
            costs, samples = zip(*(next(results) for _ in run_options))
            best_index = argmin_with_tolerance(costs)
            selected.append((run_options[best_index], samples[best_index]))
        if len(selected[0][0]) == k:
            return [centroids for centroids, _ in selected]
        options = [
            [np.vstack([centroids, point]) for point in samples]
            for centroids, samples in selected
        ]
        if not all(options):
            raise InsufficientPointsError(f"fewer than {k} points are measurably apart")


def argmin_with_tolerance(costs: Sequence[float]) -> int:
    """Return the index of the first minimum cost, treating rounding differences as ties."""
    return int(np.argmax(np.asarray(costs) <= min(costs) * (1 + 1e-9)))


def _price_and_draw(
    points: DataFrame, axes: Sequence[str], options: Sequence[np.ndarray], seed: int
) -> list[tuple[float, list]]:
    """Return each centroid set's total cost and the sampled candidates for its next centroid."""
    step = len(options[0])
    names = list(map(quoted, axes))
    # Use a single trial for the first centroid; otherwise every restart would begin near the mean.
    rate, trials = (
        ("weight * array_min(distances)", NUM_SEEDING_TRIALS) if step else ("weight", 1)
    )
    candidate_sql = ", ".join(f"min_by({name}, wait)" for name in names)
    trial_results = (
        with_centroid_set_distances(points, axes, options)
        .selectExpr("*", f"xxhash64({seed}, {step}, set_no, {', '.join(names)}) AS lot")
        .selectExpr(
            "*", f"try_divide(-ln(((lot >>> 12) + 0.5D) / {2**52}), {rate}) AS wait"
        )
        .groupBy("set_no", F.expr(f"pmod(lot, {trials})"))
        .agg(F.expr(f"sum({rate})"), F.expr(f"array({candidate_sql})"))
    )
    costs = [0.0] * len(options)
    candidates = [[] for _ in options]
    for set_index, _, cost, point in sorted(trial_results.collect()):
        costs[set_index] += cost
        candidates[set_index] += [point] if cost else []
    return list(zip(costs, candidates))
