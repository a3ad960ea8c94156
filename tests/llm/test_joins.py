"""Tests for the join key filter. Join results must not depend on bitmap saturation."""

import pytest
from pyspark.sql import functions as F

from panelgauge.llm import joins
from panelgauge.llm.columns import running
from tests.support import assert_same_rows, collect_tuples


@pytest.mark.parametrize(
    "bitmap_rows, lets_all_through", [(joins.BITMAP_ROWS, False), (1, True)]
)
def test_saturated_bitmap_does_not_change_join_results(
    spark, monkeypatch, bitmap_rows, lets_all_through
):
    monkeypatch.setattr(joins, "BITMAP_ROWS", bitmap_rows)
    df = spark.range(100)
    lookup_df = spark.range(0, 90_000, 3).selectExpr("id", "-id AS minus")
    assert joins.KeyFilter(lookup_df, "id").maybe(df).count() == (
        100 if lets_all_through else 34
    )
    expected = [(n, None if n % 3 else -n) for n in range(100)]
    assert_same_rows(joins.attach(df, F.col("id"), lookup_df, "minus"), expected)


def test_running_sums_for_varying_array_lengths(spark):
    actual = spark.range(1, 40).select(
        running(F.sequence(F.lit(1), F.col("id").cast("int")))
    )
    assert collect_tuples(actual) == [
        ([k * (k + 1) // 2 for k in range(1, n + 1)],) for n in range(1, 40)
    ]
