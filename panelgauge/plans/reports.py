"""Report and chart queries, each of which refits the model on the stored facts.

The `report_pack` and `build_chart_datasets` jobs produce the same results from the published
scores, which avoids refitting when several results are needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelgauge.operators.peers import compare_with_peers
from panelgauge.plans.facts import join_country_dimension
from panelgauge.plans.scores import score_countries_with_attributes, score_countries
from panelgauge.plans.segments import build_country_segmentation
from panelgauge.reporting import charts, reports
from panelgauge.runtime import materialize
from panelgauge.sources.catalog import Catalog

MOVER_COLUMNS = ["place", *reports.COUNTRY_COLUMNS, *reports.SCORE_CHANGE_COLUMNS]


def latest_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all countries by score in the latest year."""
    return reports.rank_countries(
        join_country_dimension(
            build_country_segmentation(spark, data_dir).latest(), data_dir
        )
    )


def region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the country count and mean, min and max score per region in the latest year."""
    latest = score_countries(spark, data_dir, names=False).latest
    return reports.summarise_regions(join_country_dimension(latest, data_dir))


def period_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean score and country count per year."""
    return reports.compute_period_trend(
        score_countries(spark, data_dir, names=False).rows
    )


def most_improved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten countries with the largest score increase from the first to the last year."""
    return score_countries(spark, data_dir).movers().select(*MOVER_COLUMNS)


def top_finishers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten countries with the highest final score, along with their score change."""
    return (
        score_countries(spark, data_dir).movers(by="score_end").select(*MOVER_COLUMNS)
    )


def bottom_quartile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return countries scoring at or below the 25th percentile in the latest year."""
    return reports.filter_bottom_percentile(
        join_country_dimension(
            build_country_segmentation(spark, data_dir).latest(), data_dir
        )
    )


def feature_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 countries by GDP per capita in the latest year."""
    return reports.get_feature_leaders(
        build_country_segmentation(spark, data_dir).latest()
    )


def rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's global and regional rank per year, with rank changes."""
    return reports.compute_rank_history(
        score_countries_with_attributes(spark, data_dir, names=False).rows
    )


def regional_improvers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most improved countries per region, including ties."""
    changes = score_countries(spark, data_dir).changes()
    return reports.get_regional_improvers(
        materialize(join_country_dimension(changes, data_dir))
    )


def peer_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country's improvement with that of its five nearest neighbours at baseline."""
    peers = compare_with_peers(score_countries(spark, data_dir, names=False))
    return peers.withColumnRenamed("peer", "peer_code")


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 30-bin histogram of the latest year's scores, with their median."""
    return charts.build_score_histogram(
        score_countries(spark, data_dir, names=False).latest
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the six imputed features and the score over all years."""
    scores = score_countries(spark, data_dir, names=False).rows
    return charts.build_correlation_heatmap(
        scores, Catalog.read(spark, data_dir).labels
    )
