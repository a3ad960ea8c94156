"""Queries that cluster countries into five segments and evaluate the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelgauge.economy import COUNTRIES, FEATURES, SEGMENT_NAMES
from panelgauge.operators.segments import (
    SEGMENT_COLUMNS,
    Segmentation,
    segment_panel,
    sweep_segment_counts,
)
from panelgauge.plans.scores import score_countries
from panelgauge.reporting import charts, reports

CANDIDATE_SEGMENT_COUNTS = range(2, 9)


def build_country_segmentation(
    spark: SparkSession, data_dir: str, *, names: bool = True, **options: bool
) -> Segmentation:
    """Score and segment the stored facts, forwarding `options` to `segment_panel`."""
    return segment_panel(
        score_countries(spark, data_dir, names=names), SEGMENT_NAMES, **options
    )


def ordered_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every scored row with its country's segment in the latest year."""
    segmented = build_country_segmentation(spark, data_dir, names=False).all_periods()
    has_segment = F.isnotnull("segment_id").alias("has_segment")
    return segmented.select(*COUNTRIES.key, "score", has_segment, *SEGMENT_COLUMNS)


def scaled_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster on scaled features so that GDP per capita does not dominate the distance."""
    segmented = build_country_segmentation(
        spark, data_dir, names=False, scaled=True
    ).latest()
    return segmented.select(*COUNTRIES.key, "score", *SEGMENT_COLUMNS)


def reproducible_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster deterministically so that the segments can be reproduced in an audit."""
    distances = build_country_segmentation(
        spark, data_dir, names=False, reproducible=True
    ).distances()
    return distances.select("country_code", "score", *SEGMENT_COLUMNS, "distance")


def segment_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's centroid, size and within-cluster cost."""
    centroids = build_country_segmentation(spark, data_dir, names=False).centres()
    missing_cols = {
        name: F.lit(None).cast("double")
        for name in FEATURES
        if name not in centroids.columns
    }
    return centroids.withColumns(missing_cols).select(
        *SEGMENT_COLUMNS,
        F.col("size").alias("countries"),
        *FEATURES,
        F.col("score").alias("mean_score"),
        "cost",
        F.col("total_size").alias("total_countries"),
        "total_cost",
    )


def segment_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the clustering cost for k = 2 to 8, to check whether k = 5 suits the data."""
    return sweep_segment_counts(
        score_countries(spark, data_dir, names=False), CANDIDATE_SEGMENT_COUNTS
    )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count year-over-year country transitions between the latest year's reproducible segments."""
    transitions = build_country_segmentation(
        spark, data_dir, names=False, reproducible=True
    ).migration()
    return transitions.withColumnRenamed("moves", "countries")


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's size and mean, min and max score in the latest year."""
    return reports.summarise_segments(
        build_country_segmentation(spark, data_dir, names=False).latest()
    )


def segment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's mean score, count, share, label and colour for the latest year."""
    return charts.build_segment_pie(
        build_country_segmentation(spark, data_dir, names=False).latest()
    )


def segment_silhouettes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's silhouette score; values near zero mark a borderline assignment."""
    silhouettes = build_country_segmentation(spark, data_dir, names=False).silhouettes()
    return silhouettes.select("country_code", "score", *SEGMENT_COLUMNS, "silhouette")


def segment_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of the ten restarts agree on each country's segment; low means unstable."""
    return build_country_segmentation(spark, data_dir, names=False).consensus()
