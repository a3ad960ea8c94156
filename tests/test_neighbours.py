"""Tests for nearest-neighbour search against brute-force pairwise distances."""

import numpy as np
import pytest

from panelgauge.operators.neighbours import KDTree, find_nearest_neighbours
from panelgauge.runtime import create_local_dataframe
from tests.support import assert_same_rows


def find_neighbours(spark, points: np.ndarray, **options):
    rows = [(key, *point) for key, point in enumerate(points)]
    df = create_local_dataframe(spark, rows, "key INT, x DOUBLE, y DOUBLE, z DOUBLE")
    neighbours_df = find_nearest_neighbours(df, "key", ["x", "y", "z"], 3, **options)
    return neighbours_df.selectExpr("key", "rank", "neighbour.key AS other", "distance")


def brute_force_neighbours(points: np.ndarray) -> list[tuple]:
    expected = []
    for key, point in enumerate(points):
        distances = np.sqrt(((points - point) ** 2).sum(axis=1))
        neighbours = [
            idx for idx in distances.argsort(kind="stable")[:4].tolist() if idx != key
        ]
        expected += [
            (key, n + 1, idx, float(distances[idx]))
            for n, idx in enumerate(neighbours[:3])
        ]
    return expected


@pytest.mark.parametrize("cell_points", [100, 10_000], ids=["many cells", "one cell"])
def test_matches_brute_force_with_skew_ties_and_duplicate_points(
    spark, cluster_like, cell_points
):
    rng = np.random.default_rng(1)
    point_sets = [
        rng.lognormal(0, 2, (1200, 3)),
        rng.integers(0, 9, (800, 3)),
        np.ones((1000, 3)),
    ]
    points = rng.permutation(np.vstack(point_sets))
    assert_same_rows(
        find_neighbours(spark, points, cell_points=cell_points),
        brute_force_neighbours(points),
    )


@pytest.mark.parametrize("size", [0, 1, 3])
def test_returns_all_other_points_when_fewer_than_k_neighbours_exist(spark, size):
    points = np.arange(3.0 * size).reshape(size, 3)
    assert_same_rows(find_neighbours(spark, points), brute_force_neighbours(points))


def test_kd_tree_radius_search_prunes_most_leaves():
    points = np.random.default_rng(2).normal(size=(50_000, 3))
    tree = KDTree.fit(points, largest=100, smallest=4)
    query_indices, _ = tree.leaves_within(points, np.full(len(points), 0.1**2))
    assert (tree.children == 0).sum() > 500 and len(query_indices) < 4 * len(points)
