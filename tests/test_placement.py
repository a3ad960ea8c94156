"""Tests for segment assignment with saved models and consensus across clustering runs."""

import re
from dataclasses import replace

import numpy as np
import pytest

from panelgauge import PanelSpec, score_panel, segment_panel
from panelgauge.errors import StaleModelError
from panelgauge.jobs import models
from panelgauge.plans import segments
from panelgauge.runtime import create_local_dataframe
from tests import brute_force
from tests.support import assert_same_rows, get_executed_plan, collect_tuples

SPEC = PanelSpec("store", "year", ("sales", "margin"))
NAMES = ("weak", "fair", "good", "strong")
OUTPUT_COLUMNS = ["store", "year", "score", "segment_id", "segment_name"]


@pytest.fixture(scope="module")
def stores(spark):
    """Uniform random features with several plausible clusterings. Every tenth store lacks the last year."""
    rng = np.random.default_rng(5)
    rows = [
        (
            store,
            year,
            rng.uniform(0, 100),
            None if store % 17 == 0 else rng.uniform(0, 100),
        )
        for store in range(150)
        for year in range(3 if store % 10 else 2)
    ]
    return create_local_dataframe(
        spark, rows, "store INT, year INT, sales DOUBLE, margin DOUBLE"
    )


@pytest.fixture(scope="module", params=[False, True], ids=["unscaled", "scaled"])
def fitted(stores, request):
    return segment_panel(score_panel(stores, SPEC), NAMES, scaled=request.param)


def test_saved_model_reproduces_segments_on_training_data(stores, fitted, warehouse):
    models.save_segments(warehouse, fitted.model)
    assigned_df = models.load_segments(warehouse.current()).apply(stores, SPEC)
    expected_df = (
        fitted.all_periods().where("segment_id IS NOT NULL").select(*OUTPUT_COLUMNS)
    )
    assert_same_rows(assigned_df.where("segment_period = 2"), expected_df)
    prior_year_assignments = collect_tuples(
        assigned_df.where("segment_period = 1"), "store", "segment_name"
    )
    assert {store for store, name in prior_year_assignments if name} == set(
        range(0, 150, 10)
    )


def test_assignment_uses_one_shuffle_and_is_independent_per_entity(
    stores, fitted, cluster_like
):
    assigned_df = fitted.model.apply(stores, SPEC)
    assert len(re.findall(r"\bExchange ", get_executed_plan(assigned_df))) == 1
    single_store_df = fitted.model.apply(stores.where("store = 20"), SPEC)
    assert_same_rows(single_store_df, assigned_df.where("store = 20"))
    assert fitted.model.apply(stores.limit(0), SPEC).isEmpty()


def test_segment_model_is_stale_after_score_model_is_replaced(fitted, warehouse):
    models.save_segments(warehouse, fitted.model)
    sales, margin = fitted.model.scoring.features
    refitted_model = replace(
        fitted.model.scoring, features=(replace(sales, high=200.0), margin)
    )
    models.save_model(warehouse, refitted_model)
    with pytest.raises(StaleModelError):
        models.load_segments(warehouse.current())


def test_consensus_matches_brute_force_votes_across_runs(fitted, cluster_like):
    latest_pdf = fitted.latest().toArrow().to_pandas()
    points = latest_pdf[list(fitted.coordinates)].to_numpy()
    votes = []
    for run in fitted.clustering.runs:
        cluster_ids = brute_force.assign_clusters(points, run.centres)
        votes.append(
            latest_pdf.score.groupby(cluster_ids)
            .mean()
            .rank()
            .to_numpy(int)[cluster_ids]
            - 1
        )
    expected = [
        (
            store,
            segment_id,
            len(store_votes),
            store_votes.count(segment_id),
            min(store_votes),
            max(store_votes),
        )
        for store, segment_id, store_votes in zip(
            latest_pdf.store, latest_pdf.segment_id, np.transpose(votes).tolist()
        )
    ]
    consensus_df = fitted.consensus()
    assert_same_rows(consensus_df.drop("score", "segment_name"), expected)
    assert (
        len(votes) == 10
        and len({agreement_count for *_, agreement_count, _, _ in expected}) > 1
    )
    assert "Exchange" not in get_executed_plan(consensus_df)
