"""Small test cases with hand-calculated expected results. All data is synthetic."""

from datetime import UTC, date, datetime

import numpy as np
import pandas as pd
import pytest

from panelgauge import PanelSpec, score_panel
from panelgauge.jobs import backfill, dashboard_data
from panelgauge.operators import explain, merge, profile, quantiles
from panelgauge.reporting import measures
from panelgauge.runtime import create_local_dataframe
from panelgauge.sources import dimension, tables
from tests import awkward
from tests.support import assert_declared_columns, assert_same_rows, collect_tuples

ONE = PanelSpec("entity", "period", ("x",))
XY_SPEC = ONE.with_features(["x", "y"])


def make_panel(spark, rows, spec=ONE):
    features_ddl = "".join(f", {name} DOUBLE" for name in spec.features)
    return create_local_dataframe(
        spark, rows, f"entity STRING, period INT{features_ddl}"
    )


def test_score_decomposes_into_feature_contributions(spark):
    # After median imputation (10), y is perfectly correlated with x, so each has a weight of 0.5.
    rows = [("a", 1, 0.0, 0.0), ("b", 1, 2.0, None), ("c", 1, 4.0, 20.0)]
    assert_same_rows(
        explain.compute_feature_contributions(
            make_panel(spark, rows, XY_SPEC), XY_SPEC
        ).drop("period"),
        [
            ("a", 0.0, 0.0, 0.0, 0.0),
            ("b", 25.0, 25.0, 50.0, 25.0),
            ("c", 50.0, 50.0, 100.0, 0.0),
        ],
    )


def test_score_gain_decomposes_into_feature_gains(spark):
    rows = [
        ("a", 1, 0.0, 0.0),
        ("a", 2, 4.0, 8.0),
        ("b", 1, 2.0, 4.0),
        ("b", 2, 1.0, 2.0),
    ]
    expected_gains = [(1, "a", 0.0, 50.0, 50.0), (2, "b", 25.0, 12.5, -12.5)]
    assert_same_rows(
        explain.explain_top_movers(
            score_panel(make_panel(spark, rows, XY_SPEC), XY_SPEC)
        ),
        [
            (rank, entity, feature, *points)
            for rank, entity, *points in expected_gains
            for feature in "xy"
        ],
    )


def test_outliers_exclude_values_on_iqr_bounds(spark):
    # Q1 is 2 and Q3 is 4, so the outlier bounds are -4 and 10.
    rows = [
        (entity, 1, x) for entity, x in zip("abcdef", [-4.0, 2.0, 3.0, 4.0, 10.5, None])
    ]
    assert collect_tuples(profile.find_outliers(make_panel(spark, rows), ONE)) == [
        ("e", 1, "x", 10.5, -4.0, 10.0)
    ]


def test_compare_panels_reconciles_individual_values(spark):
    stored_rows = [("a", 1, 1.0), ("b", 1, 2.0), ("c", 1, 3.0), ("d", 1, None)]
    incoming_rows = [
        ("a", 1, 1.0),
        ("b", 1, -0.5),
        ("d", 1, 4.0),
        ("e", 1, 5.0),
        ("a", 2, 6.0),
    ]
    assert_same_rows(
        merge.compare_panels(
            make_panel(spark, stored_rows), make_panel(spark, incoming_rows), ONE
        ),
        [("x", 1, 1, 1, 1, 2, 2.5), ("x", 2, 0, 0, 0, 1, None)],
    )


def test_reports_unknown_codes_and_stale_attributes(spark):
    dim_country = [("AAA", "Alpha", "North", None), ("BBB", "Beta", "South", "Low")]
    dim_country = create_local_dataframe(spark, dim_country, tables.DIM_COUNTRY.ddl)
    codes_df = create_local_dataframe(
        spark, zip(["AAA", " aaa", " aaa", "ZZZ"]), "country_code STRING"
    )
    assert_same_rows(
        dimension.find_unknown_codes(codes_df, dim_country),
        [(" aaa", 2, "AAA"), ("ZZZ", 1, None)],
    )

    incoming_rows = [("AAA", "Alpha", "West", "High"), ("CCC", "New", None, None)]
    assert_same_rows(
        dimension.find_stale_attributes(
            dim_country,
            create_local_dataframe(spark, incoming_rows, tables.DIM_COUNTRY.ddl),
        ),
        [("AAA", "region", "North", "West"), ("AAA", "income_level", None, "High")],
    )


def test_profile_supports_large_number_of_periods(spark):
    panel_df = spark.range(30_003).selectExpr(
        "id AS entity", "int(id / 3) AS period", "id * 1D AS x"
    )
    actual = collect_tuples(
        profile.profile_features(panel_df, ONE), "period", "p25", "p50", "p75"
    )
    expected = {(n, 3 * n + 0.5, 3 * n + 1.0, 3 * n + 1.5) for n in range(10_001)}
    assert set(actual) == expected | {(None, 7500.5, 15001.0, 22501.5)}


def test_quantile_table_is_exact_for_densely_clustered_values(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "PARTS_PER_SPLIT", 8)
    values = np.append(1000 + np.random.default_rng(1).random(300), [0.0, -5.0] * 20)
    values_df = create_local_dataframe(
        spark, [(1, value) for value in values], "series INT, value DOUBLE"
    )
    ((_, actual),) = collect_tuples(
        quantiles.build_quantile_table(values_df, [0, 0.1, 0.5, 1])
    )
    assert actual == pytest.approx(np.quantile(values, [0, 0.1, 0.5, 1]), rel=1e-14)


def test_backtest_imputes_held_out_value_from_same_entity(spark):
    rows = [("a", 1, 1.0), ("a", 2, 3.0), ("a", 3, 11.0), ("b", 1, 5.0), ("b", 4, None)]
    expected = [
        (1, 1, 1, 6.0, 6.0, 6.0, 6.0),
        (2, 1, 0, 3.0, 3.0, 3.0, 3.0),
        (3, 1, 0, -9.0, 9.0, 9.0, 9.0),
        (None, 3, 1, 0.0, 6.0, 6.0, 9.0),
    ]
    assert_same_rows(
        profile.backtest_imputation(make_panel(spark, rows), ONE).drop("feature"),
        expected,
    )


def test_cards_by_attribute_use_latest_year_per_group(spark):
    scores_df = create_local_dataframe(
        spark,
        [
            ("A", "Alpha", "North", "High", 2020, 10.0),
            ("A", "Alpha", "North", "High", 2021, 14.0),
            ("B", "Beta", "North", None, 2021, 20.0),
            ("C", "Gamma", None, None, 2020, 50.0),
        ],
        "country_code STRING, country_name STRING, region STRING, income_level STRING, year INT,"
        " score DOUBLE",
    )
    selection_rows = [
        (selection_id, years, *[None] * 4)
        for selection_id, years in enumerate([None, [2021], [1999]])
    ]
    selections_df = create_local_dataframe(
        spark, selection_rows, tables.DASHBOARD_SELECTIONS.ddl
    )
    assert_same_rows(
        measures.compute_cards_by_attribute(
            scores_df, selections_df, dashboard_data.BREAKDOWN_COLUMNS
        ),
        [
            (0, "region", "North", 3, 2, 14.67, 2021, 7.0, 20.0, "Beta"),
            (0, "region", None, 1, 1, 50.0, 2020, None, 50.0, "Gamma"),
            (0, "income_level", "High", 2, 1, 12.0, 2021, 4.0, 14.0, "Alpha"),
            (0, "income_level", None, 2, 2, 35.0, 2021, -30.0, 20.0, "Beta"),
            (1, "region", "North", 2, 2, 17.0, 2021, 7.0, 20.0, "Beta"),
            (1, "income_level", "High", 1, 1, 14.0, 2021, 4.0, 14.0, "Alpha"),
            (1, "income_level", None, 1, 1, 20.0, 2021, -30.0, 20.0, "Beta"),
        ],
    )


def test_backfill_scores_data_as_of_each_month_end(spark, tmp_path, warehouse):
    # June has one value, so there is no variance. August has no valid records; September has a revision.
    observations = [
        (6, "A", 0.0),
        (7, "B", 5.0),
        (7, "C", 10.0),
        (8, "C", None),
        (9, "C", 20.0),
    ]
    fetched_at = datetime(2023, 6, 30, 23, tzinfo=UTC)
    rows = [
        (
            record_id,
            awkward.INDICATORS[0],
            code,
            None,
            2020,
            value,
            fetched_at.replace(month=month),
        )
        for record_id, (month, code, value) in enumerate(observations)
    ]
    source_dir = awkward.write_tables(tmp_path)
    awkward.write_table(tmp_path, tables.OBSERVATIONS, rows + rows[:2])
    expected_b_by_month = {7: (50.0, None), 8: (50.0, 0.0), 9: (25.0, -25.0)}
    expected = []
    for month, (b_score, b_change) in expected_b_by_month.items():
        no_change = None if b_change is None else 0.0
        monthly_scores = [
            ("A", 0.0, no_change),
            ("B", b_score, b_change),
            ("C", 100.0, no_change),
        ]
        expected += [
            (date(2023, month, 1), code, 2020, score, 1, change)
            for code, score, change in monthly_scores
        ]

    actual_df = backfill.score_backfill(spark, source_dir, warehouse.root)
    assert_declared_columns("score_backfill", actual_df)
    assert_same_rows(actual_df, expected)
    rerun_df = backfill.score_backfill(
        spark, source_dir, warehouse.root, [date(2023, 8, 1)]
    )
    assert_same_rows(rerun_df, expected)
    assert all(
        "=2023-08-01/" in path
        for path in set(actual_df.inputFiles()) ^ set(rerun_df.inputFiles())
    )
