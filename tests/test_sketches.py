"""Tests that approximate queries match exact results within their documented error bounds."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F

from panelgauge import PanelSpec
from panelgauge.jobs.models import approx_median_fill
from panelgauge.operators import sketches
from panelgauge.plans import deliveries
from tests.support import defined, run_sql, collect_tuples


def assert_rank_within(
    estimate: float, values, probability: float, rank_error: float
) -> None:
    sorted_values = np.sort(values)
    last_index = len(values) - 1
    low = math.floor((probability - rank_error) * last_index)
    high = math.ceil((probability + rank_error) * last_index)
    assert sorted_values[low] <= estimate <= sorted_values[high]


def assert_percentile_ranks_close(actual_pdf: pd.DataFrame, period_col: str) -> None:
    for _, group in actual_pdf.sort_values("value").groupby(["feature", period_col]):
        pct_below = (group.value.rank(method="min") - 1) * 100 / len(group)
        pct_at_or_below = group.value.rank(method="max") * 100 / len(group)
        assert group.standing.between(pct_below - 1, pct_at_or_below + 1).all()
        assert group.standing.is_monotonic_increasing
        assert (group.groupby("value").standing.nunique() == 1).all()


def test_percentile_ranks_stay_accurate_beyond_sketch_capacity(
    spark, monkeypatch, cluster_like
):
    monkeypatch.setattr(sketches, "MAX_BROADCAST_LADDERS", 0)
    value = F.when(F.rand(1) < 0.33, 1.0).otherwise(F.exp(F.randn(2)))
    panel_df = spark.range(150_000).select(
        "id", F.lit(1).alias("period"), value.alias("x")
    )
    actual_df = sketches.estimate_percentile_ranks(
        panel_df, PanelSpec("id", "period", ("x",))
    )
    assert_percentile_ranks_close(actual_df.toArrow().to_pandas(), "period")


def test_feed_quantiles_are_within_rank_error(spark, data_dir):
    observations_pdf = defined(data_dir, "latest_observations").to_pandas()
    groups = dict(list(observations_pdf.groupby(["indicator_code", "year"]).value))
    groups |= {
        (code, None): values
        for code, values in observations_pdf.groupby("indicator_code").value
    }
    actual = collect_tuples(deliveries.approx_feed_quantiles(spark, data_dir))
    assert len(set(row[:3] for row in actual)) == len(actual) == 5 * len(groups)
    for code, year, percentile, count, estimate in actual:
        assert count == len(groups[code, year])
        assert_rank_within(estimate, groups[code, year], percentile / 100, 0.002)


def test_approx_distinct_country_counts_are_within_five_percent(spark, data_dir):
    exact = run_sql(
        data_dir,
        """SELECT indicator_code, year, count(*) AS n, count(DISTINCT country_code) AS countries
           FROM observations
           WHERE country_code <> '' AND year BETWEEN 2013 AND 2022 AND isfinite(value)
           GROUP BY CUBE (indicator_code, year)""",
    )
    estimates = collect_tuples(deliveries.approx_countries_tracked(spark, data_dir))
    actual = {row[:2]: row[2:] for row in estimates}
    assert len(actual) == exact.num_rows
    for code, year, row_count, country_count in collect_tuples(exact):
        assert actual[code, year][0] == row_count
        assert abs(actual[code, year][1] - country_count) <= max(
            2, 0.05 * country_count
        )
