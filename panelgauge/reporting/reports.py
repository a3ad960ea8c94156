"""Analytical reports. `scores` is the full score table; `latest_scores` is its latest year."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelgauge.economy import COUNTRIES
from panelgauge.functions.numbers import (
    exact_mean,
    finite,
    round_half_even,
    rounded_mean,
)
from panelgauge.operators.movers import DEFAULT_MOVER_COUNT
from panelgauge.operators.periods import lag_one_period
from panelgauge.operators.ranking import get_top_n_rows, with_rank

DEFAULT_LEADER_COUNT = 30
COUNTRY_COLUMNS = ["country_code", "country_name"]
SCORE_CHANGE_COLUMNS = ["score_start", "score_end", "improvement"]

# Maps each feature to its column name in the completeness report.
MISSING_COUNT_COLUMNS = {
    "gdp_per_capita_usd": "missing_gdp_pc",
    "gdp_growth_pct": "missing_gdp_growth",
    "life_expectancy": "missing_life_exp",
    "school_enrollment_pct": "missing_school",
    "control_of_corruption": "missing_corruption",
    "trade_pct_gdp": "missing_trade",
}


def rank_countries(latest_scores: DataFrame) -> DataFrame:
    """Rank all countries by descending score. Ties share a rank."""
    df = latest_scores.select(
        *COUNTRY_COLUMNS, "region", "income_level", "score", "segment_name"
    )
    return with_rank(df, "global_rank", "score").orderBy("global_rank", "country_code")


def summarise_regions(latest_scores: DataFrame) -> DataFrame:
    """Compute score statistics per region, highest mean first. Null regions form one group."""
    return _summarise_scores(latest_scores, ["region"])


def summarise_segments(latest_scores: DataFrame) -> DataFrame:
    """Compute the country count and score statistics per segment, highest mean first."""
    return _summarise_scores(latest_scores, ["segment_name", "segment_id"]).select(
        "segment_name",
        "segment_id",
        "num_countries",
        "avg_score",
        "min_score",
        "max_score",
    )


def _summarise_scores(latest_scores: DataFrame, by: Sequence[str]) -> DataFrame:
    # Each country has one row per year, so the row count equals the distinct country count.
    return (
        latest_scores.groupBy(*by)
        .agg(
            rounded_mean(F.col("score"), ties_to_even=True).alias("avg_score"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
            F.count("*").alias("num_countries"),
        )
        .orderBy(F.desc("avg_score"), *by)
    )


def compute_period_trend(scores: DataFrame) -> DataFrame:
    """Compute the unweighted mean score (exact and rounded) and country count per year."""
    return (
        scores.groupBy("year")
        .agg(
            exact_mean(F.col("score")).alias("mean_score"),
            rounded_mean(F.col("score"), ties_to_even=True).alias("avg_score"),
            F.count("*").alias("countries_tracked"),
        )
        .orderBy("year")
    )


def get_top_improvers(movers: DataFrame, top_n: int = DEFAULT_MOVER_COUNT) -> DataFrame:
    """Return the top `top_n` stored movers by descending improvement."""
    return get_top_n_rows(
        movers.select(*COUNTRY_COLUMNS, *SCORE_CHANGE_COLUMNS),
        "improvement",
        "country_code",
        top_n,
    )


def filter_bottom_percentile(
    latest_scores: DataFrame, quantile: float = 0.25
) -> DataFrame:
    """Return countries at or below an exact score percentile, lowest first, including ties."""
    # The percentile's aggregation buffer holds one counter per distinct score, so at most 10,001.
    cutoff = latest_scores.agg(F.percentile("score", quantile)).scalar()
    return (
        latest_scores.select(
            *COUNTRY_COLUMNS, "region", "score", "segment_name", cutoff.alias("cutoff")
        )
        .filter(F.col("score") <= F.col("cutoff"))
        .orderBy("score", "country_code")
    )


def get_feature_leaders(
    latest_scores: DataFrame,
    feature: str = "gdp_per_capita_usd",
    top_n: int = DEFAULT_LEADER_COUNT,
) -> DataFrame:
    """Return the top countries by `feature`, rounded to a whole number, with their scores."""
    rounded_feature = round_half_even(F.col(feature), 0).alias(feature)
    df = latest_scores.filter(F.isnotnull(feature)).select(
        *COUNTRY_COLUMNS, rounded_feature, "score", "segment_name"
    )
    return get_top_n_rows(df, feature, "country_code", top_n)


def compute_completeness(facts: DataFrame) -> DataFrame:
    """Count rows and missing values per year in the raw fact table, including reloads."""
    missing_counts = [
        F.count_if(finite(F.col(feature)).isNull()).alias(output_col)
        for feature, output_col in MISSING_COUNT_COLUMNS.items()
    ]
    return (
        facts.groupBy("year")
        .agg(F.count("*").alias("total_rows"), *missing_counts)
        .orderBy("year")
    )


def compute_rank_history(scores: DataFrame) -> DataFrame:
    """Compute each country's global and regional rank per year, with year-over-year changes."""
    df = scores.select(*COUNTRIES.key, "region", "score")
    ranked = with_rank(df, "global_rank", "score", ["year"])
    ranked = with_rank(ranked, "region_rank", "score", ["year", "region"])
    previous_score = lag_one_period("score", ["country_code"], "year")
    previous_rank = lag_one_period("global_rank", ["country_code"], "year")
    return ranked.withColumns(
        {
            "score_change": round_half_even(F.col("score") - previous_score),
            "places_gained": previous_rank - F.col("global_rank"),
        }
    )


def get_regional_improvers(
    changes: DataFrame, top_n: int = DEFAULT_MOVER_COUNT
) -> DataFrame:
    """Return each region's top improvers from `compute_endpoint_changes`, keeping ties at the cutoff."""
    df = changes.select(*COUNTRY_COLUMNS, "region", *SCORE_CHANGE_COLUMNS)
    return (
        with_rank(df, "region_rank", "improvement", ["region"])
        .filter(F.col("region_rank") <= top_n)
        .withColumn("region_rank", F.col("region_rank").cast("int"))
    )
