"""Tests for slicers and measures against hand-calculated results."""

from functools import reduce

import pytest
from pyspark.sql import DataFrame

from panelgauge.reporting import measures, reports
from panelgauge.reporting.slicers import Slicers, slice_rows, slice_totals
from panelgauge.runtime import create_local_dataframe
from tests.support import assert_same_rows, collect_tuples

SCHEMA = (
    "country_code STRING, country_name STRING, region STRING, income_level STRING, year INT,"
    " score DOUBLE, segment_name STRING"
)
ROWS = [
    ("A", "Ålpha", "North", "High", 1, 90.0, "top"),
    ("B", "Beta", "North", None, 1, 10.0, "low"),
    ("A", "Ålpha", "North", "High", 2, 50.0, "top"),
    ("B", "Beta", "North", None, 2, 60.0, "low"),
    ("C", " ", None, "High", 2, 60.0, "low"),
    ("D", None, "South", "Low", 4, 10.02, "low"),
    ("E", "Epsilon", "South", "Low", 4, 9.99, "low"),
]


@pytest.fixture
def scores(spark):
    return create_local_dataframe(spark, ROWS, SCHEMA)


@pytest.mark.parametrize(
    "slicers, expected",
    [
        (Slicers(), "AABBCDE"),
        (Slicers(slice_years=[2, 2, 3]), "ABC"),
        (Slicers(regions=["North", None], income_levels=["High"]), "AA"),
        (Slicers(regions=["north"]), ""),
        (Slicers(country_names=[" ", "Beta"], slice_years=[2], name_search="ET"), "B"),
        (Slicers(name_search="åL"), "AA"),
        (Slicers(name_search="al"), ""),
        (Slicers(name_search="%"), ""),
    ],
)
def test_filter_and_saved_selection_return_same_rows(spark, scores, slicers, expected):
    for filtered_df in (
        slicers.apply(scores),
        slice_rows(scores, slicers.as_selection(spark)),
    ):
        assert_same_rows(filtered_df.select("country_code"), list(zip(expected)))


@pytest.mark.parametrize("broadcast_limit", [1000, 0], ids=["broadcast", "salted"])
def test_totals_count_each_row_once_with_or_without_name_filters(
    spark, scores, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(
        "panelgauge.reporting.slicers.MAX_BROADCAST_ENTRIES", broadcast_limit
    )
    slicer_configs = [
        Slicers(),
        Slicers(slice_years=[2], income_levels=["High"]),
        Slicers(regions=["North"], name_search="BET"),
        Slicers(country_names=["Epsilon"]),
        Slicers(regions=["East"]),
    ]
    selections_df = reduce(
        DataFrame.union,
        [slicers.as_selection(spark, n) for n, slicers in enumerate(slicer_configs)],
    )
    assert_same_rows(
        slice_totals(scores, selections_df, ["region"]),
        [
            (0, "North", 4, 21000),
            (0, None, 1, 6000),
            (0, "South", 2, 2001),
            (1, "North", 1, 5000),
            (1, None, 1, 6000),
            (2, "North", 2, 7000),
            (3, "South", 1, 999),
        ],
    )


@pytest.mark.parametrize(
    "years, change, top",
    [
        ([1], (1, 50.0, None, None), (1, 90.0, 1, "Ålpha")),
        ([2], (2, 170 / 3, 50.0, 6.67), (2, 60.0, 2, "Beta")),
        ([1, 2, 3], (2, 170 / 3, 50.0, 6.67), (2, 60.0, 2, "Beta")),
        ([], (4, 10.005, None, None), (4, 10.02, 1, None)),
        ([3], (None,) * 4, (None, None, 0, None)),
    ],
)
def test_cards_use_latest_selected_year(spark, scores, years, change, top):
    selection = Slicers(slice_years=years).as_selection(spark, 7)
    assert_same_rows(measures.period_change(scores, selection), [(7, *change)])
    assert_same_rows(measures.top_entity(scores, selection), [(7, *top)])


def test_grouped_cards_include_null_group(spark, scores):
    unfiltered_selection = Slicers().as_selection(spark)
    group_columns = ["region"]
    assert_same_rows(
        measures.cards(scores, unfiltered_selection, group_columns).drop(
            "selection_id"
        ),
        [("North", 4, 2, 52.5), (None, 1, 1, 60.0), ("South", 2, 2, 10.01)],
    )
    assert_same_rows(
        measures.period_change(scores, unfiltered_selection, group_columns).select(
            *group_columns, "current_year", "score_change"
        ),
        [("North", 2, 5.0), (None, 2, None), ("South", 4, None)],
    )
    assert_same_rows(
        measures.top_entity(scores, unfiltered_selection, group_columns).drop(
            "selection_id"
        ),
        [
            ("North", 2, 60.0, 1, "Beta"),
            (None, 2, 60.0, 1, None),
            ("South", 4, 10.02, 1, None),
        ],
    )


def test_cards_round_half_up_and_reports_round_half_even(spark, scores):
    selection = Slicers(regions=["South"]).as_selection(spark)
    assert collect_tuples(measures.cards(scores, selection)) == [(1, 2, 2, 10.01)]
    assert collect_tuples(reports.compute_period_trend(scores), "year", "avg_score")[
        -1
    ] == (4, 10.0)


def test_ties_share_rank_and_are_included_at_percentile_cutoff(spark):
    score_by_country = {"A": 40.0, "B": 20.0, "C": 20.0, "D": 10.0}
    rows = [
        (code, None, None, None, 1, score, "any")
        for code, score in score_by_country.items()
    ]
    latest_df = create_local_dataframe(spark, rows, SCHEMA)
    assert collect_tuples(reports.rank_countries(latest_df), "global_rank") == [
        (1,),
        (2,),
        (2,),
        (4,),
    ]
    assert collect_tuples(
        reports.filter_bottom_percentile(latest_df), "score", "cutoff"
    ) == [(10.0, 17.5)]
    assert collect_tuples(
        reports.filter_bottom_percentile(latest_df, 0.5), "score"
    ) == [(10.0,), (20.0,), (20.0,)]
