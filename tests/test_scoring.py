"""Imputation, weighting and scoring tests: hand-computed cases, invariants, brute-force checks."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from panelgauge import PanelSpec, ScoreModel, score_panel
from panelgauge.errors import NoScorableDataError, SchemaMismatchError
from panelgauge.operators import impute, robustness, weights
from panelgauge.operators.scoring import scale_panel
from panelgauge.plans import customers, scores
from panelgauge.runtime import create_local_dataframe
from panelgauge.sources.sales import CUSTOMER_PANEL_SPEC
from tests import brute_force
from tests.support import assert_same_rows, defined, run_sql, collect_tuples

XY_SPEC = PanelSpec("entity", "period", ("x", "y"))
CROSS_POINTS = [(0.0, 0.5), (1.0, 0.5), (0.0, 0.5), (1.0, 0.5), (0.5, 0.0), (0.5, 1.0)]


def make_panel(spark, rows):
    return create_local_dataframe(
        spark, rows, "entity STRING, period INT, x DOUBLE, y DOUBLE"
    )


def make_single_period_panel(spark, points):
    return make_panel(
        spark, [(str(entity), 1, *point) for entity, point in enumerate(points)]
    )


def test_imputation_drops_all_null_rows_and_includes_imputed_values_in_global_median(
    spark,
):
    a_rows = [
        ("A", 1, 1.0, 10.0),
        ("A", 2, None, 20.0),
        ("A", 3, 4.0, None),
        ("A", 4, None, None),
    ]
    other_rows = [("B", 1, None, 30.0), ("B", 2, None, 50.0), ("C", 1, 10.0, 60.0)]
    assert_same_rows(
        impute.impute_missing_values(make_panel(spark, a_rows + other_rows), XY_SPEC),
        [
            ("A", 1, 1.0, 10.0),
            ("A", 2, 2.5, 20.0),
            ("A", 3, 4.0, 15.0),
            ("B", 1, 3.25, 30.0),
            ("B", 2, 3.25, 50.0),
            ("C", 1, 10.0, 60.0),
        ],
    )


def test_weights_are_proportional_to_variance(spark):
    scored = score_panel(make_single_period_panel(spark, CROSS_POINTS), XY_SPEC)
    assert [feature.weight for feature in scored.model.features] == pytest.approx(
        [2 / 3, 1 / 3]
    )
    actual = [
        score for _, score in sorted(collect_tuples(scored.rows, "entity", "score"))
    ]
    assert actual == [16.67, 83.33, 16.67, 83.33, 33.33, 66.67]


@pytest.mark.parametrize("other, expected", [(7.0, [1.0, 0.0]), (None, [1.0])])
def test_constant_or_all_null_feature_does_not_affect_score(spark, other, expected):
    scored = score_panel(
        make_single_period_panel(spark, [(2.0, other), (3.0, other), (4.0, other)]),
        XY_SPEC,
    )
    assert [feature.weight for feature in scored.model.features] == expected
    actual_df = scored.rows.select("y", "score")
    assert_same_rows(actual_df, [(other, 0.0), (other, 50.0), (other, 100.0)])


@pytest.mark.parametrize(
    "points", [[], [(None, None)], [(1.0, 2.0)], [(1.0, None), (1.0, 2.0)]]
)
def test_scoring_zero_variance_panel_raises(spark, points):
    with pytest.raises(NoScorableDataError):
        score_panel(make_single_period_panel(spark, points), XY_SPEC)


def test_scaling_zero_variance_panel_succeeds(spark):
    assert collect_tuples(
        scale_panel(make_single_period_panel(spark, [(5.0, None)]), XY_SPEC)
    ) == [("0", 1, 0.0, None)]


def test_earlier_feature_determines_component_sign_on_tie():
    components = weights.compute_principal_components(
        np.array([[2.0, -1.0], [-1.0, 2.0]])
    )
    assert components.eigenvalues == pytest.approx([3, 1])
    assert np.sign(components.loadings).tolist() == [[1, -1], [1, 1]]


def test_wide_panel_scores_match_brute_force(spark):
    rng = np.random.default_rng(8)
    values = rng.normal(size=(300, 30)) @ rng.normal(size=(30, 30))
    values[rng.random(values.shape) < 0.4] = np.nan
    features = [f"measure {index}" for index in range(30)]
    panel_pdf = pd.DataFrame(values, columns=features)
    panel_pdf["entity"], panel_pdf["period"] = divmod(panel_pdf.index, 3)

    panel_df = spark.createDataFrame(pa.Table.from_pandas(panel_pdf))
    scored = score_panel(panel_df, PanelSpec("entity", "period", tuple(features)))
    expected = brute_force.compute_scores(panel_pdf, "entity", features)
    assert_same_rows(scored.rows, pa.Table.from_pandas(expected, preserve_index=False))


def test_saved_model_scores_new_rows_without_clipping(spark):
    fitted = score_panel(make_single_period_panel(spark, CROSS_POINTS), XY_SPEC).model
    model = ScoreModel.from_frame(fitted.to_frame(spark).orderBy(F.desc("feature")))
    assert model == fitted

    new_df = make_panel(
        spark, [("A", 1, 3.0, None), ("B", 1, None, 1.0), ("B", 2, 0.0, None)]
    )
    actual_df = model.apply(new_df, XY_SPEC).select(
        "entity", "period", "score", model.out_of_range()
    )
    expected = [("A", 1, 216.67, True), ("B", 1, 33.33, False), ("B", 2, 33.33, False)]
    assert_same_rows(actual_df, expected)
    with pytest.raises(SchemaMismatchError, match="y"):
        model.apply(new_df.drop("y"), XY_SPEC)


def test_single_period_drift_and_empty_cohort_scores_are_empty(spark):
    panel_df = make_single_period_panel(spark, CROSS_POINTS)
    assert robustness.compute_refit_drift(panel_df, XY_SPEC).isEmpty()
    assert robustness.score_cohort(
        panel_df.withColumn("listed", F.lit(False)), XY_SPEC, "listed"
    ).isEmpty()


def test_sensitivity_compares_no_entities_when_only_populated_feature_is_dropped(spark):
    actual_df = robustness.compute_feature_sensitivity(
        make_single_period_panel(spark, [(1.0, None), (2.0, None)]), XY_SPEC
    )
    assert_same_rows(
        actual_df, [("x", 0, None, None, None, None), ("y", 2, 0.0, 0.0, 0.0, 0)]
    )


def test_zero_variance_groups_have_no_weights(spark):
    rows = [("flat", 1, 0.1, 0.7)] * 9 + [("lone", 1, 1.0, 2.0)]
    rows += [("half", 1, float(x), 0.7) for x in range(27)]
    actual_df = weights.fit_weights_by_group(
        make_panel(spark, rows), XY_SPEC.features, ["entity"]
    )
    assert sorted(collect_tuples(actual_df)) == [
        ("half", 27, "x", 1.0),
        ("half", 27, "y", 0.0),
    ]


def test_customer_ranking_matches_brute_force(spark, data_dir):
    panel_pdf = defined(data_dir, "customer_year_panel").to_pandas()
    scored_pdf = brute_force.compute_scores(
        panel_pdf, "entity_id", list(CUSTOMER_PANEL_SPEC.features)
    )
    latest_pdf = scored_pdf.loc[
        scored_pdf.year == scored_pdf.year.max(), ["entity_id", "year", "score"]
    ]
    latest_pdf["global_rank"] = latest_pdf.score.rank(
        method="min", ascending=False
    ).astype(int)
    attributes = run_sql(
        data_dir,
        """SELECT c_custkey entity_id, c_name entity_name, r_name region, c_mktsegment tier
           FROM customer
           LEFT JOIN nation ON c_nationkey = n_nationkey
           LEFT JOIN region ON n_regionkey = r_regionkey""",
    )
    expected = pa.Table.from_pandas(
        latest_pdf.merge(attributes.to_pandas(), how="left")
    )
    assert_same_rows(customers.customer_panel_ranking(spark, data_dir), expected)
