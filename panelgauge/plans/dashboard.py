"""Dashboard measures for every saved selection, computed from a single fit on the full table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelgauge.operators.substrings import NameIndex
from panelgauge.plans.facts import join_country_dimension
from panelgauge.plans.scores import score_countries_with_attributes, score_countries
from panelgauge.plans.segments import build_country_segmentation
from panelgauge.reporting import measures
from panelgauge.sources.tables import DASHBOARD_SELECTIONS, DIM_COUNTRY, read_input


def _load_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_countries_with_attributes(spark, data_dir).rows


def _load_segmented_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_country_dimension(
        build_country_segmentation(spark, data_dir).all_periods(), data_dir
    )


def _read_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, DASHBOARD_SELECTIONS)


def slice_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scored rows matching each selection, also used for per-country trend lines."""
    return measures.country_lines(
        _load_scores(spark, data_dir), _read_selections(spark, data_dir)
    )


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average-score and countries-tracked KPI cards."""
    return measures.cards(
        _load_scores(spark, data_dir), _read_selections(spark, data_dir)
    )


def kpi_period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year change in mean score."""
    return measures.period_change(
        _load_scores(spark, data_dir), _read_selections(spark, data_dir)
    )


def kpi_top_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-scoring country in the latest selected year, for the top-country card."""
    return measures.top_entity(
        _load_scores(spark, data_dir), _read_selections(spark, data_dir)
    )


def entity_mean_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean score per country name for the map."""
    return measures.entity_means(
        _load_scores(spark, data_dir), _read_selections(spark, data_dir)
    )


def score_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scored rows in five-point bins."""
    return measures.score_bands(
        _load_scores(spark, data_dir), _read_selections(spark, data_dir)
    )


def sliced_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean score per year for the trend line."""
    return measures.trend(
        _load_scores(spark, data_dir), _read_selections(spark, data_dir)
    )


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and mean score per segment for the donut and bar charts."""
    return measures.segment_counts(
        _load_segmented_scores(spark, data_dir), _read_selections(spark, data_dir)
    )


def tier_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each income level by segment."""
    scores = _load_segmented_scores(spark, data_dir)
    return measures.tier_by_segment(scores, _read_selections(spark, data_dir))


def feature_vs_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter plot data for GDP per capita against score, coloured by segment."""
    return measures.scatter(
        _load_segmented_scores(spark, data_dir), _read_selections(spark, data_dir)
    )


def before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top improvers' start and end scores and the largest gain, for the movers page."""
    return measures.build_before_after_bars(score_countries(spark, data_dir).movers())


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cube of measures over year, region and income level, including all subtotals."""
    return measures.cube(
        join_country_dimension(
            score_countries(spark, data_dir, names=False).rows, data_dir
        )
    )


def ambiguous_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names in the dimension that match multiple countries even when searched in full."""
    dimension = read_input(spark, data_dir, DIM_COUNTRY)
    country_count = F.col("count")
    is_exact_match = F.col("name") == F.col("search")
    return (
        NameIndex.build(dimension, "name")
        .search(dimension, "name")
        .join(dimension.groupBy("name").count(), "name")
        .groupBy("search")
        .agg(
            F.sum(F.when(is_exact_match, country_count)).alias("countries_named"),
            F.count("*").alias("names_found"),
            F.sum(country_count).alias("countries_found"),
        )
        .filter(F.col("countries_found") > 1)
        .withColumnRenamed("search", "name")
    )
