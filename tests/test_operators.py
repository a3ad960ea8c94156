"""Tests for generic operators against Python references on small, edge-case and skewed inputs."""

import random
from itertools import groupby

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelgauge import PanelSpec, YearRange
from panelgauge.errors import DuplicateKeyError
from panelgauge.operators import (
    changes,
    keys,
    merge,
    movers,
    periods,
    profile,
    quantiles,
    ranking,
)
from panelgauge.runtime import create_local_dataframe
from tests.support import assert_same_rows, collect_tuples

PROBABILITIES = [0.0, 0.1, 0.25, 0.5, 0.999, 1.0]
LABELLED_SPEC = PanelSpec("entity", "period", ("x",), label="name")


def compute_quantiles(spark, values):
    df = create_local_dataframe(spark, [(value,) for value in values], "x DOUBLE")
    return quantiles.compute_column_quantiles(df, ["x"], PROBABILITIES)[0]


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(st.lists(st.floats(-1e300, 1e300), min_size=1, max_size=40))
def test_quantiles_match_numpy_for_arbitrary_doubles(spark, values):
    actual = compute_quantiles(spark, [*values, None])
    assert (actual.count, actual.low, actual.high) == (
        len(values),
        min(values),
        max(values),
    )
    tolerance = 1e-12 * max(map(abs, values))
    assert actual.quantiles == pytest.approx(
        np.quantile(values, PROBABILITIES), abs=tolerance
    )


def test_inaccurate_brackets_do_not_affect_quantiles(spark):
    values = np.random.default_rng(4).normal(size=3001).round(2)
    bracket_args = [(-0.1, 0.1, 30), (-0.1, 0.1, 10**9), (0.0, 0.0, 1)]
    bracket_args += [(5.0, 9.0, 1), (-1e308, 1e308, 9999)]
    brackets = [quantiles.Bracket(*args) for args in bracket_args]
    df = create_local_dataframe(spark, zip(values), "x DOUBLE")
    actual = quantiles.compute_column_quantiles(
        df, ["x"] * (len(brackets) + 1), PROBABILITIES, brackets
    )
    assert actual[-1].quantiles == pytest.approx(np.quantile(values, PROBABILITIES))
    assert set(actual) == {actual[-1]}


def test_quantiles_are_exact_after_multiple_splits(spark, monkeypatch):
    split_calls = []
    original_split = quantiles._split
    monkeypatch.setattr(
        quantiles,
        "_split",
        lambda *args: split_calls.append(args) or original_split(*args),
    )
    adjacent_doubles = 1e9 + np.arange(10_000) * np.spacing(1e9)
    values = [*adjacent_doubles, *[adjacent_doubles[10]] * 5_000, 1e9 + 1e3]
    actual = compute_quantiles(spark, values)
    assert list(actual.quantiles) == np.quantile(values, PROBABILITIES).tolist()
    assert 2 <= len(split_calls) <= 5


def test_empty_or_all_null_column_has_no_quantiles(spark):
    assert compute_quantiles(spark, [None]) is None
    assert compute_quantiles(spark, []) is None


def test_deduplication_keeps_entire_row_including_nulls(spark):
    df = create_local_dataframe(
        spark,
        [("a", 1, 5.0), ("a", 2, None), ("A", 3, 1.0), (None, 4, 2.0)],
        "k STRING, n INT, x DOUBLE",
    )
    unique_rows = [("A", 3, 1.0), (None, 4, 2.0)]
    assert_same_rows(
        keys.keep_last_per_key(df, ["k"], ["n"]), [("a", 2, None), *unique_rows]
    )
    assert_same_rows(
        keys.keep_first_per_key(df, ["k"], ["n"]), [("a", 1, 5.0), *unique_rows]
    )
    keys.require_unique(df, ["k", "n"], "rows")
    with pytest.raises(DuplicateKeyError, match="'k': 'a'"):
        keys.require_unique(df, ["k"], "rows")


@pytest.mark.parametrize("count", [0, 3, 5000])
def test_rows_are_numbered_without_gaps_across_partitions(spark, cluster_like, count):
    df = spark.range(count).select(F.xxhash64("id").alias("key"))
    numbered_rows = sorted(
        collect_tuples(keys.add_row_numbers(df, ["key"], start=41)),
        key=lambda row: row[1],
    )
    assert [row_number for row_number, _ in numbered_rows] == list(
        range(41, 41 + count)
    )


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_ranks_match_pandas_with_many_ties_and_null_groups(
    spark, cluster_like, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(ranking, "MAX_BROADCAST_STEPS", broadcast_limit)
    rng = random.Random(1)
    rows = [
        (n, rng.choice("AB"), rng.choice([1, 2, None]), rng.choice([50, n % 97]) / 4)
        for n in range(900)
    ]
    df = create_local_dataframe(spark, rows, "n INT, a STRING, b INT, score DOUBLE")
    ranked_df = df
    for rank_col, partition_cols in {
        "overall": [],
        "in_a": ["a"],
        "in_ab": ["a", "b"],
    }.items():
        ranked_df = ranking.with_rank(ranked_df, rank_col, "score", partition_cols)

    pdf = pd.DataFrame(rows, columns=df.columns).assign(everything=0)
    expected = [
        pdf.groupby(group_cols, dropna=False)
        .score.rank(method="min", ascending=False)
        .astype(int)
        for group_cols in (["everything"], ["a"], ["a", "b"])
    ]
    assert_same_rows(ranked_df.drop("a", "b", "score"), list(zip(pdf.n, *expected)))


@pytest.mark.parametrize("seed", range(4))
def test_detects_value_changes_across_partition_boundaries(spark, cluster_like, seed):
    rng = random.Random(seed)
    value_choices = [[1.0], [1.0, 2.0], [1.0] * 30 + [2.0], [1.0, 2.0, 3.0]][seed]
    row_count = [200, 11, 400, 400][seed]
    rows = [
        (rng.choice("abmmmmmmyz"), i, rng.choice(value_choices))
        for i in range(row_count)
    ]

    expected = []
    for _, series in groupby(sorted(rows), key=lambda row: row[0]):
        series = list(series)
        value_changes = [
            (*curr, prev[2])
            for prev, curr in zip(series, series[1:])
            if prev[2] != curr[2]
        ]
        expected += [
            (*change, change_no)
            for change_no, change in enumerate(value_changes, start=1)
        ]

    df = create_local_dataframe(spark, rows, "key STRING, at INT, value DOUBLE")
    assert_same_rows(changes.detect_value_changes(df, ["key"], ["at"]), expected)


def test_lag_one_period_returns_null_after_gap(spark):
    rows = [("a", 1, 5), ("a", 2, 6), ("a", 4, 7), ("b", 3, 8)]
    df = create_local_dataframe(spark, rows, "e STRING, p INT, x INT")
    lagged_df = df.select("x", periods.lag_one_period("x", ["e"], "p"))
    assert_same_rows(lagged_df, [(5, None), (6, 5), (7, None), (8, None)])


def test_top_movers_require_name_and_both_endpoints(spark):
    scores = dict(
        A=(10, 40), B=(80, 85), C=(50, 45), D=(0, None), E=(None, 99), F=(0, 99)
    )
    rows = [
        (entity, None if entity == "F" else f"{entity}{period}", period, float(score))
        for entity, endpoint_scores in scores.items()
        for period, score in zip((1, 5), endpoint_scores)
        if score is not None
    ]
    df = create_local_dataframe(
        spark, rows, "entity STRING, name STRING, period INT, score DOUBLE"
    )
    columns = ("place", "name", "improvement")
    assert collect_tuples(
        movers.get_top_movers(df, LABELLED_SPEC, count=2), *columns
    ) == [(1, "A1", 30), (2, "B1", 5)]
    top_end_scores_df = movers.get_top_movers(
        df, LABELLED_SPEC, by="score_end", count=2
    )
    assert collect_tuples(top_end_scores_df, *columns) == [(1, "B1", 5), (2, "C1", -5)]
    assert movers.get_top_movers(df.limit(0), LABELLED_SPEC).isEmpty()


@pytest.mark.parametrize(
    "values, bins",
    [
        ([0.0, 1.0, 4.0, 4.0], 4),
        ([3.0, 3.0], 30),
        (list(np.arange(1310, 7611) / 100), 30),
        ([1.0, 2.0], 1),
    ],
)
def test_histogram_matches_numpy_at_bin_edges(spark, values, bins):
    df = create_local_dataframe(
        spark, [(value,) for value in [*values, None]], "x DOUBLE"
    )
    counts, edges = np.histogram(values, bins)
    actual = sorted(collect_tuples(profile.compute_histogram(df, "x", bins)))
    assert actual == list(zip(range(bins), edges, edges[1:], counts))


def test_correlations_use_pairwise_complete_rows(spark):
    rows = [
        (x, y, 0.7, None) for x, y in [(1.0, 2.0), (2.0, 4.0), (3.0, None), (4.0, 8.0)]
    ]
    df = create_local_dataframe(
        spark, rows * 7, "x DOUBLE, y DOUBLE, z DOUBLE, w DOUBLE"
    )
    actual = {
        (a, b): stats
        for a, b, *stats in collect_tuples(profile.compute_correlations(df, df.columns))
    }
    assert len(actual) == 10
    assert actual["x", "x"] == [28, 1.0]
    assert actual["y", "x"] == [21, pytest.approx(1.0)] and actual["y", "x"][1] <= 1
    assert actual["z", "x"] == actual["z", "z"] == [28, None]
    assert actual["w", "x"] == [0, None]


def test_merge_panels_reports_upsert_status_per_row(spark):
    schema = "entity STRING, name STRING, period INT, x DOUBLE"
    existing_rows = [
        ("a", "A", 1, 1.0),
        ("b", None, 1, 2.0),
        ("c", "C", 1, 3.0),
        ("d", None, 1, None),
    ]
    incoming_rows = [
        ("a", "other", 1, None),
        ("b", "B", 1, 2.0),
        ("c", None, 1, 0.0),
        ("e", None, 1, None),
    ]
    input_dfs = [
        create_local_dataframe(spark, rows, schema)
        for rows in (existing_rows, incoming_rows)
    ]
    merged_df = merge.merge_panels(*input_dfs, LABELLED_SPEC)
    assert_same_rows(
        merged_df,
        [
            ("a", "A", 1, 1.0, "unchanged"),
            ("b", "B", 1, 2.0, "updated"),
            ("c", "C", 1, 0.0, "updated"),
            ("d", None, 1, None, "unchanged"),
            ("e", None, 1, None, "inserted"),
        ],
    )


def test_specs_reject_invalid_arguments():
    with pytest.raises(ValueError):
        PanelSpec("entity", "period", ())
    with pytest.raises(ValueError):
        PanelSpec("entity", "period", ("period",))
    with pytest.raises(ValueError):
        YearRange(2022, 2013)
