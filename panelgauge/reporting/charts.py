"""Datasets for the six charts. Each is small and can be rendered with any plotting tool."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelgauge.economy import FEATURES, SEGMENT_COLOURS
from panelgauge.functions.numbers import exact_mean
from panelgauge.functions.text import map_lookup, percent_label
from panelgauge.operators.profile import compute_correlations, compute_histogram
from panelgauge.reporting import reports

SCORE_BINS = 30
SCORE_LABEL = "Score"


def segment_colour_expr() -> Column:
    return map_lookup(F.col("segment_name"), SEGMENT_COLOURS).alias("colour")


def build_score_histogram(
    latest_scores: DataFrame, bins: int = SCORE_BINS
) -> DataFrame:
    """Build a histogram of the latest scores, with their exact median on every row."""
    # The median's aggregation buffer holds one counter per distinct score, so at most 10,001.
    median = latest_scores.agg(F.median("score")).scalar()
    return (
        compute_histogram(latest_scores, "score", bins)
        .withColumn("median_score", median)
        .orderBy("bin")
    )


def build_segment_mean_bars(latest_scores: DataFrame) -> DataFrame:
    """Return the mean score per segment in descending order, for the bar chart."""
    return (
        latest_scores.groupBy("segment_name")
        .agg(exact_mean(F.col("score")).alias("mean_score"))
        .orderBy(F.desc("mean_score"), "segment_name")
    )


def build_improver_bars(movers: DataFrame) -> DataFrame:
    """Sort the top movers by ascending improvement, so the largest bar is drawn at the top."""
    return reports.get_top_improvers(movers).orderBy(F.desc("place"))


def build_global_trend_line(scores: DataFrame) -> DataFrame:
    """Return the unrounded mean score per year for the trend line."""
    return reports.compute_period_trend(scores).select("year", "mean_score")


def build_correlation_heatmap(
    scores: DataFrame, labels: Mapping[str, str]
) -> DataFrame:
    """Correlate the imputed features and the score over all years, returning the lower triangle."""
    labels = {**labels, "score": SCORE_LABEL}
    return compute_correlations(scores, [*FEATURES, "score"]).select(
        "row_feature",
        "column_feature",
        map_lookup(F.col("row_feature"), labels).alias("row_label"),
        map_lookup(F.col("column_feature"), labels).alias("column_label"),
        "pairs",
        "r",
    )


def build_segment_pie(latest_scores: DataFrame) -> DataFrame:
    """Return one pie chart slice per segment, largest first, with labels and colours."""
    segments = latest_scores.groupBy("segment_name", "segment_id").agg(
        F.count("*").alias("countries"), exact_mean(F.col("score")).alias("mean_score")
    )
    total = F.sum("countries").over(Window.partitionBy())
    percent = F.col("countries") * 100 / total
    return segments.select(
        "segment_name",
        "segment_id",
        segment_colour_expr(),
        "countries",
        total.alias("total_countries"),
        percent.alias("pct"),
        percent_label(percent).alias("pct_label"),
        "mean_score",
    ).orderBy(F.desc("countries"), "segment_id")
