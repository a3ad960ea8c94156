"""Queries for each stage of the scoring pipeline and its robustness checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelgauge.economy import COUNTRIES, FEATURES
from panelgauge.functions.numbers import sum_columns
from panelgauge.functions.text import map_lookup
from panelgauge.operators import explain, impute, robustness, weights
from panelgauge.operators.scoring import ScoredPanel, scale_panel, score_panel
from panelgauge.operators.statistics import compute_panel_statistics
from panelgauge.plans.facts import load_country_panel, join_country_dimension
from panelgauge.runtime import create_local_dataframe
from panelgauge.sources.catalog import Catalog
from panelgauge.sources.feed import build_feed_panel
from panelgauge.sources.tables import OBSERVATIONS, read_input
from panelgauge.spec import PanelSpec


def score_countries(
    spark: SparkSession, data_dir: str, *, names: bool = True
) -> ScoredPanel:
    """Fit the model and score the stored facts using all six features."""
    return score_panel(load_country_panel(spark, data_dir, names=names), COUNTRIES)


def score_countries_with_attributes(
    spark: SparkSession, data_dir: str, *, names: bool = True
) -> ScoredPanel:
    """Like `score_countries`, with a dimension join that shares the imputation shuffle."""
    return score_panel(
        join_country_dimension(
            load_country_panel(spark, data_dir, names=names), data_dir
        ),
        COUNTRIES,
    )


def clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop empty rows and impute missing values with the country or global median."""
    return impute.impute_missing_values(load_country_panel(spark, data_dir), COUNTRIES)


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale each imputed feature to [0, 1], fitted across all years."""
    return scale_panel(load_country_panel(spark, data_dir, names=False), COUNTRIES)


def pca_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loadings and explained variance for all PCA components of the scaled features."""
    prefilled = impute.prefill(
        load_country_panel(spark, data_dir, names=False), COUNTRIES
    )
    statistics = compute_panel_statistics(prefilled, COUNTRIES)
    pca = weights.compute_principal_components(statistics.covariance)
    rows = [
        (
            index + 1,
            scale.name,
            loading,
            pca.eigenvalues[index],
            pca.variance_ratios[index],
        )
        for index, component in enumerate(pca.loadings)
        for scale, loading in zip(statistics.scales, component, strict=True)
    ]
    schema = "component INT, feature STRING, loading DOUBLE, eigenvalue DOUBLE, variance_ratio DOUBLE"
    return create_local_dataframe(spark, rows, schema)


def pca_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's weight in the score and its min-max scaling range."""
    model = score_countries(spark, data_dir, names=False).model
    return model.to_frame(spark).select(
        "feature", "raw_weight", "weight", "min_value", "max_value"
    )


def composite_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a score from 0 to 100 for each country-year with at least one reported value."""
    scores = score_countries(spark, data_dir).rows
    return scores.select("country_code", "country_name", "year", "score")


def known_entities_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit scores only on countries in the dimension, so that aggregates cannot bias them."""
    panel = join_country_dimension(
        load_country_panel(spark, data_dir, names=False), data_dir
    )
    flagged_panel = panel.select(*COUNTRIES.key, *FEATURES, "in_dimension")
    return robustness.score_cohort(flagged_panel, COUNTRIES, "in_dimension")


def catalog_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the feed on all catalog indicators that have data, including non-core ones."""
    # Use positional column names, since configured names could collide with columns like `year`.
    indicators = Catalog.read(spark, data_dir).indicators
    codes = {
        f"feature_{index}": entry.indicator_code
        for index, entry in enumerate(indicators)
    }
    spec = PanelSpec(COUNTRIES.entity, COUNTRIES.period, tuple(codes))
    panel = build_feed_panel(read_input(spark, data_dir, OBSERVATIONS), codes, spec)
    non_null_count = sum_columns(
        F.isnotnull(name).cast("int") for name in spec.features
    )
    scored = score_panel(panel.withColumn("features_present", non_null_count), spec)
    features_used = F.lit(len(scored.model.features)).alias("features_used")
    return scored.rows.select(*spec.key, "score", features_used, "features_present")


def feature_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the latest scores and ranks change when each feature is left out in turn."""
    sensitivity = robustness.compute_feature_sensitivity(
        load_country_panel(spark, data_dir, names=False), COUNTRIES
    )
    return sensitivity.withColumnRenamed("entities", "countries")


def refit_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how refitting with the latest year changes the scores of earlier years."""
    return robustness.compute_refit_drift(
        load_country_panel(spark, data_dir, names=False), COUNTRIES
    )


def regional_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-region and global weights to show where the global model fits poorly."""
    scored = score_countries_with_attributes(spark, data_dir, names=False)
    global_weights = {feature.name: feature.weight for feature in scored.model.features}
    weights_by_region = weights.fit_weights_by_group(
        scored.rows, scored.model.names, ["region"]
    )
    global_weight = map_lookup(F.col("feature"), global_weights).alias("global_weight")
    return weights_by_region.select(
        "region", "feature", "row_count", "weight", global_weight
    )


def score_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's contribution to each score, and the points due to imputed values."""
    return explain.compute_feature_contributions(
        load_country_panel(spark, data_dir, names=False), COUNTRIES
    )


def improvement_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the score gains of the ten most improved countries by feature."""
    return explain.explain_top_movers(score_countries(spark, data_dir))
