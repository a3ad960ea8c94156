"""Segmentation tests: deterministic k-means against brute force, and seeded k-means invariants."""

import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from panelgauge import PanelSpec, score_panel, segment_panel
from panelgauge.economy import FEATURES, SEGMENT_NAMES
from panelgauge.errors import InsufficientPointsError
from panelgauge.functions.geometry import with_centroid_set_distances
from panelgauge.operators import grid, kmeans, seeding
from panelgauge.plans import segments
from panelgauge.runtime import create_local_dataframe
from tests import brute_force
from tests.support import assert_same_rows, defined, get_executed_plan

KEY_COLUMNS = ["country_code", "year"]


def to_arrow(pdf: pd.DataFrame) -> pa.Table:
    return pa.Table.from_pandas(pdf, preserve_index=False)


def coordinates(pdf: pd.DataFrame) -> np.ndarray:
    return pdf[[*FEATURES, "score"]].dropna(axis=1).to_numpy()


@pytest.fixture(scope="module")
def scored(data_dir):
    scores_pdf = (
        defined(data_dir, "composite_score").select([*KEY_COLUMNS, "score"]).to_pandas()
    )
    return defined(data_dir, "clean_panel").to_pandas().merge(scores_pdf)


@pytest.fixture(scope="module")
def labelled(spark, data_dir):
    return segments.ordered_segments(spark, data_dir).toArrow()


@pytest.fixture(scope="module")
def latest(scored, labelled):
    latest_pdf = scored[scored.year == scored.year.max()].merge(labelled.to_pandas())
    return latest_pdf.astype({"segment_id": int})


def assert_valid_clustering(
    points: np.ndarray, segments_pdf: pd.DataFrame, max_cost_ratio: float
) -> None:
    labels = segments_pdf.segment_id.to_numpy()
    centroids = pd.DataFrame(points).groupby(labels).mean().to_numpy()
    assert sorted(set(zip(labels, segments_pdf.segment_name))) == list(
        enumerate(SEGMENT_NAMES)
    )
    assert segments_pdf.groupby("segment_id").score.mean().is_monotonic_increasing
    assert brute_force.cost(
        points, labels
    ) <= max_cost_ratio * brute_force.baseline_cost(points, 5)
    assert (brute_force.assign_clusters(points, centroids) == labels).mean() >= 0.99


@pytest.fixture(scope="module")
def many_points():
    """Return a large long-tailed dataset with outliers, where a third of the points are identical."""
    rng = np.random.default_rng(3)
    skewed_points = np.column_stack(
        [rng.lognormal(8, 1.2, 20_000), rng.normal(50, 900, 20_000)]
    )
    return np.vstack(
        [skewed_points, np.tile([4000.0, 0.0], (10_000, 1)), [[3e6, 0.0], [3.1e6, 1.0]]]
    )


def test_seeded_kmeans_is_near_baseline_cost_and_independent_of_partitioning(
    spark, many_points, request
):
    df = create_local_dataframe(spark, many_points, "x DOUBLE, y DOUBLE")
    clustering = kmeans.fit_kmeans_with_restarts(df, ["x", "y"], [5])[5]
    labels = brute_force.assign_clusters(many_points, clustering.centres)
    assert clustering.sizes.tolist() == np.bincount(labels).tolist()
    assert clustering.cost == pytest.approx(brute_force.cost(many_points, labels))
    assert clustering.cost <= 1.02 * brute_force.baseline_cost(many_points, 5)
    assert (
        brute_force.assign_clusters(many_points, clustering.means) == labels
    ).mean() >= 0.995

    request.getfixturevalue("cluster_like")
    shuffled_df = create_local_dataframe(
        spark, many_points[::-1], "x DOUBLE, y DOUBLE"
    ).repartition(11)
    refitted = kmeans.fit_kmeans_with_restarts(shuffled_df, ["x", "y"], [5])[5]
    assert refitted.sizes.tolist() == clustering.sizes.tolist()
    assert refitted.means == pytest.approx(clustering.means)


def test_restarts_share_full_scans_without_python_udfs(spark, many_points, monkeypatch):
    df = create_local_dataframe(spark, many_points, "x DOUBLE, y DOUBLE")
    plans = []
    iterations = []
    original_collect = type(df).collect
    original_split = kmeans._WeightedPoints.split

    def spy_collect(self):
        plans.append(get_executed_plan(self))
        return original_collect(self)

    def spy_split(self, centroid_sets):
        iterations.append(original_split(self, centroid_sets))
        return list(iterations[-1])

    monkeypatch.setattr(type(df), "collect", spy_collect)
    monkeypatch.setattr(kmeans._WeightedPoints, "split", spy_split)
    kmeans.fit_kmeans_with_restarts(df, ["x", "y"], [5])
    assert (
        len(iterations[0]) == kmeans.NUM_INITIALIZATIONS
        and len(iterations) < len(plans) < 20
    )
    assert {run.sizes.sum() for iteration in iterations for run in iteration} == {
        len(many_points)
    }
    assert not re.search("Python|Arrow|Pandas|Sort|Join", " ".join(plans))


@pytest.mark.parametrize("centres, axes", [(5, 7), (8, 7), (5, 31)])
def test_generated_code_is_shared_across_iterations_and_within_jit_limit(
    spark, centres, axes
):
    columns = [f"x{axis}" for axis in range(axes)]
    df = spark.range(9).selectExpr(
        *[f"double(nullif(id, 1)) AS {name}" for name in columns]
    )

    def explain_codegen(seed: int) -> str:
        centroid_sets = np.random.default_rng(seed).random((seed, centres, axes))
        query = (
            with_centroid_set_distances(df, columns, centroid_sets)
            .select("distances")
            ._jdf.queryExecution()
        )
        return spark._jvm.PythonSQLUtils.explainString(query, "codegen")

    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", explain_codegen(1)))) < 8000
    )
    assert (
        explain_codegen(1).split("Generated code:")[1]
        == explain_codegen(3).split("Generated code:")[1]
    )


def test_grid_covers_all_points_within_max_cells(spark, many_points, monkeypatch):
    monkeypatch.setattr(grid, "MAX_CELLS", 500)
    df = create_local_dataframe(spark, many_points, "x DOUBLE, y DOUBLE").selectExpr(
        "*", "1D AS weight"
    )
    bounds, quartiles = np.quantile(many_points, [[0, 1], [0.25, 0.75]], axis=0)
    cells = grid.Grid.of(df, ["x", "y"], bounds, quartiles)
    assert 20 < len(cells.weights) <= 500 and cells.weights.sum() == len(many_points)
    assert cells.sums.sum(axis=1) == pytest.approx(many_points.sum(axis=0))


def test_grid_tracks_within_cell_cost(spark):
    points = np.array(
        [[base + offset] for base in (0, 1e6, 3e6) for offset in (0.0, 0.5)]
    )
    df = create_local_dataframe(spark, points, "x DOUBLE").selectExpr(
        "*", "2D AS weight"
    )
    cells = grid.Grid.of(df, ["x"], points[[0, -1]], points[[0, -1]])
    assert cells.weights.tolist() == [4, 4, 4]
    assert cells.hidden_cost == pytest.approx(12 * 0.25**2, rel=0.01)
    assert [len(cells.draw(9, k, seed=-1)) for k in (2, 3, 4)] == [9, 0, 0]


def test_initialization_scans_points_only_when_grid_is_too_coarse(
    spark, many_points, monkeypatch
):
    df = create_local_dataframe(spark, many_points, "x DOUBLE, y DOUBLE")
    scans, original_scan = [], seeding._price_and_draw

    def spy_scan(*args):
        scans.append(args)
        return original_scan(*args)

    monkeypatch.setattr(seeding, "_price_and_draw", spy_scan)
    from_cells = kmeans.fit_kmeans_with_restarts(df, ["x", "y"], [5])[5]
    assert not scans
    monkeypatch.setattr(grid, "MAX_CELLS", 6)
    from_points = kmeans.fit_kmeans_with_restarts(df, ["x", "y"], [5])[5]
    assert len(scans) >= 6 and from_cells.cost <= 1.005 * from_points.cost


def test_empty_input_produces_no_clustering(spark):
    df = create_local_dataframe(spark, [], "x DOUBLE")
    assert kmeans.fit_kmeans_with_restarts(df, ["x"], [2]) == {}
    with pytest.raises(InsufficientPointsError):
        kmeans.fit_kmeans_from_percentiles(df, ["x"], 2)


def test_percentile_kmeans_stops_at_iteration_limit(spark, many_points, monkeypatch):
    monkeypatch.setattr(kmeans, "REPRODUCIBLE_ITERATIONS", 7)
    df = create_local_dataframe(spark, many_points, "x DOUBLE, y DOUBLE")
    clustering = kmeans.fit_kmeans_from_percentiles(df, ["x", "y"], 5)
    labels = brute_force.percentile_kmeans(many_points, 5, limit=7)
    assert clustering.sizes.tolist() == np.bincount(labels).tolist()


def test_recovers_from_poor_initialization_using_smaller_k_solution(spark, monkeypatch):
    values = [0.0, 0.1, 0.2, 100.0, 200.0]
    initial_centroids = [
        np.array([[0.1], [100.0], [200.0]]),
        np.array([[0.0], [0.1], [0.2], [150.0]]),
    ]
    monkeypatch.setattr(kmeans, "_percentile_centres", lambda *_: initial_centroids)
    df = create_local_dataframe(spark, zip(values), "x DOUBLE")
    clusterings = kmeans.fit_kmeans_with_restarts(df, ["x"], [3, 4], starts=1)
    assert clusterings[4].cost < clusterings[3].cost and clusterings[4].sizes.all()


def test_best_restart_is_not_selected_by_first_iteration_cost(spark, monkeypatch):
    points = np.array([[0.0], [1.0], [10.0], [11.0], [24.0], [25.0]])
    local_optimum = np.array([[0.5], [17.5]])
    slow_converging = np.array([[24.0], [25.0]])
    initial_costs = [
        brute_force.cost(points, brute_force.assign_clusters(points, c))
        for c in (local_optimum, slow_converging)
    ]
    assert initial_costs[0] < initial_costs[1]

    monkeypatch.setattr(kmeans, "_percentile_centres", lambda *_: [local_optimum])
    monkeypatch.setattr(grid.Grid, "draw", lambda *_: [slow_converging])
    clustering = kmeans.fit_kmeans_with_restarts(
        create_local_dataframe(spark, points, "x DOUBLE"), ["x"], [2], starts=2
    )[2]
    assert clustering.sizes.tolist() == [4, 2] and clustering.cost < initial_costs[0]


def test_each_initialization_samples_from_all_points(spark):
    dense_df = spark.range(20_000).selectExpr("id / 20000 AS x", "1D AS weight")
    points_df = dense_df.union(spark.sql("SELECT 1e6D, 1D"))
    centroid_sets = seeding.spread_out(
        points_df, ["x"], [np.zeros((0, 1))] * 9, 2, seed=1
    )
    assert [centroids[1, 0] for centroids in centroid_sets] == [1e6] * 9
    assert len({centroids[0, 0] for centroids in centroid_sets}) == 9


def test_too_few_distinct_points_raises_unless_empty_clusters_are_allowed(spark):
    rows = [(entity, 1, float(entity % 2)) for entity in range(40)] + [(99, 0, 0.5)]
    panel_df = create_local_dataframe(spark, rows, "entity INT, period INT, x DOUBLE")
    scored = score_panel(panel_df, PanelSpec("entity", "period", ("x",)))
    with pytest.raises(InsufficientPointsError):
        segment_panel(scored, SEGMENT_NAMES)

    actual_df = segment_panel(scored, SEGMENT_NAMES, reproducible=True).all_periods()
    expected = [(entity, entity % 2) for entity in range(40)] + [(99, None)]
    assert_same_rows(actual_df.select("entity", "segment_id"), expected)
