import math
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelgauge.functions import geometry, numbers, text
from panelgauge.runtime import create_local_dataframe
from tests import brute_force
from tests.support import assert_same_rows, collect_tuples


def evaluate(spark, column_fn, values, data_type="DOUBLE"):
    df = create_local_dataframe(spark, [(value,) for value in values], f"x {data_type}")
    return [result for (result,) in collect_tuples(df.select(column_fn(F.col("x"))))]


def test_non_finite_values_become_null(spark):
    values = [0.0, -1e308, math.nan, math.inf, -math.inf, None]
    assert evaluate(spark, numbers.finite, values) == [
        0.0,
        -1e308,
        None,
        None,
        None,
        None,
    ]


def test_round_half_even_matches_numpy(spark):
    values = np.arange(-20_000, 20_001) / 1000
    assert (
        evaluate(spark, numbers.round_half_even, values) == np.round(values, 2).tolist()
    )


def test_rounding_does_not_return_negative_zero(spark):
    assert repr(evaluate(spark, numbers.round_half_even, [-0.001])) == "[0.0]"


def test_round_half_away_from_zero(spark):
    values = [0.5, 2.5, -2.5, 0.49999999999999994, -1.4, None]
    assert evaluate(spark, numbers.round_half_away, values) == [1, 3, -3, 0, -1, None]


@pytest.mark.parametrize("ties_to_even", [True, False])
def test_rounded_quotient_is_exact(spark, ties_to_even):
    pairs = [
        (total, divisor) for total in range(-15, 16) for divisor in (1, 2, 3, 4, 10)
    ]
    pairs += [(5 * 10**17 + offset, 2 * 10**17) for offset in (-1, 0, 1)]

    def compute_expected(total, divisor):
        exact = Fraction(abs(total), divisor)
        rounded = round(exact) if ties_to_even else math.floor(exact + Fraction(1, 2))
        return math.copysign(rounded, total) / 100

    quotient = numbers.rounded_quotient(
        F.col("a"), F.col("b"), ties_to_even=ties_to_even
    )
    actual = collect_tuples(
        create_local_dataframe(spark, pairs, "a BIGINT, b BIGINT").select(quotient)
    )
    assert actual == [(compute_expected(*pair),) for pair in pairs]


def test_means_of_empty_input_are_null(spark):
    means_df = create_local_dataframe(spark, [], "x DOUBLE").agg(
        numbers.exact_mean(F.col("x")),
        numbers.rounded_mean(F.col("x"), ties_to_even=True),
    )
    assert collect_tuples(means_df) == [(None, None)]


def test_numbers_are_parsed_strictly(spark):
    valid = {"0": 0.0, " -1.5 ": -1.5, "+.5E1": 5.0, "7.": 7.0, "1e-999": 0.0}
    invalid = [
        "",
        ".",
        "..",
        "NaN",
        "Infinity",
        "1e999",
        "1,204.5",
        "1d",
        "0x1p3",
        "1\n",
        "\t1",
        "١",
    ]
    actual = evaluate(spark, text.parse_number, [*valid, *invalid], "STRING")
    assert actual == [*valid.values(), *[None] * len(invalid)]


def test_parse_year_requires_four_ascii_digits(spark):
    dates = [
        "2017",
        " 2017 ",
        "2017.0",
        "2019Q3",
        "+201",
        "20170",
        "２０１７",
        "2017\n",
        None,
    ]
    assert evaluate(spark, text.parse_year, dates, "STRING") == [
        2017,
        2017,
        *[None] * 7,
    ]


def test_parse_count_requires_whole_numbers_and_clamps_overflow(spark):
    counts = {
        "5": 5,
        "5.0": 5,
        "2.0E7": 20_000_000,
        "99999999999": 99_999_999_999,
        "1e999": 2**62,
    }
    counts |= dict.fromkeys(["5.5", "-1", "five"])
    assert evaluate(spark, text.parse_count, list(counts), "STRING") == list(
        counts.values()
    )


def test_percent_labels_round_like_python(spark):
    values = [12.25, 12.35, 0.04, 0.15, 100.0]
    assert evaluate(spark, text.percent_label, values) == [
        f"{value:.1f}%" for value in values
    ]


def test_map_lookup_returns_null_for_unknown_keys(spark):
    assert evaluate(
        spark, lambda key: text.map_lookup(key, {1: "one"}), [1, 2, None], "INT"
    ) == [
        "one",
        None,
        None,
    ]


def test_distance_implementations_agree_including_ties(spark):
    points = np.array(
        [(x / 10, y / 10) for x in range(-10, 11) for y in range(-10, 11)]
    )
    centroids = np.array([[0.3, -0.1], [-0.1, 0.3], [0.3, -0.1], [-1e-7, -0.7]])
    df = create_local_dataframe(spark, points, "x DOUBLE, y DOUBLE")
    nearest = geometry.nearest_centroid(["x", "y"], centroids)
    actual = [cluster_id for (cluster_id,) in collect_tuples(df.select(nearest))]
    assert (
        actual == brute_force.assign_clusters(points, centroids).tolist()
        and 2 not in actual
    )

    centroid_sets = [centroids[:1], np.tile(centroids, (5, 1))]
    distances_df = geometry.with_centroid_set_distances(
        df, ["x", "y"], centroid_sets
    ).filter("set_no = 1")
    distances_match = F.col("distances") == geometry.squared_distances(
        ["x", "y"], centroid_sets[1]
    )
    assert collect_tuples(distances_df.select(distances_match.alias("same"))) == [
        (True,)
    ] * len(points)


@pytest.mark.parametrize(
    "wrong", [[(1, 1.00001)], [(1, None)], [(2, 1.0)], [(1, 1.0)] * 2]
)
def test_assert_same_rows_detects_mismatches(spark, wrong):
    with pytest.raises((AssertionError, pytest.fail.Exception)):
        assert_same_rows(
            create_local_dataframe(spark, [(1, 1.0)], "k INT, x DOUBLE"), wrong
        )
