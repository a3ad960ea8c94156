"""Queries over the raw fact table: profiling, duplicate keys and missing data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelgauge.economy import COUNTRIES, FEATURES, YEARS
from panelgauge.functions.numbers import finite
from panelgauge.operators import impute, keys, merge, periods, profile, sketches
from panelgauge.plans.deliveries import parse_entities, wide_panel
from panelgauge.reporting import reports
from panelgauge.sources.dimension import (
    find_stale_attributes,
    find_unknown_codes,
    with_attributes,
)
from panelgauge.sources.facts import get_current_rows, normalize_missing_values
from panelgauge.sources.feed import OBSERVATION_KEY
from panelgauge.sources.responses import LISTING_ORDER
from panelgauge.sources.tables import (
    DIM_COUNTRY,
    FACT_ECONOMIC,
    OBSERVATIONS,
    read_input,
)


def load_country_panel(
    spark: SparkSession, data_dir: str, *, names: bool = True
) -> DataFrame:
    """Load the current facts as a panel. Pass `names=False` to avoid shuffling country names."""
    facts = read_input(spark, data_dir, FACT_ECONOMIC)
    return get_current_rows(facts if names else facts.drop("country_name")).drop("id")


def join_country_dimension(df: DataFrame, data_dir: str) -> DataFrame:
    """Enrich country rows with attributes from the stored country dimension."""
    return with_attributes(df, read_input(df.sparkSession, data_dir, DIM_COUNTRY))


def current_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw facts by country and year, and normalize missing values to null."""
    return get_current_rows(read_input(spark, data_dir, FACT_ECONOMIC))


def enrich_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add region and income level to the current facts, flagging rows with no dimension match."""
    return join_country_dimension(load_country_panel(spark, data_dir), data_dir)


def key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the stored facts and the feed, and flag conflicting values."""
    facts = normalize_missing_values(read_input(spark, data_dir, FACT_ECONOMIC))
    feed = read_input(spark, data_dir, OBSERVATIONS).dropna(subset=OBSERVATION_KEY)
    feed = feed.withColumn("value", finite(F.col("value")))
    feed_duplicates = keys.find_duplicate_keys(
        feed, OBSERVATION_KEY, ["value"], "record_id"
    )
    fact_duplicates = keys.find_duplicate_keys(facts, COUNTRIES.key, FEATURES, "id")
    return feed_duplicates.select(
        F.lit(OBSERVATIONS.name).alias("source_table"), "*"
    ).unionByName(
        fact_duplicates.withColumn("source_table", F.lit(FACT_ECONOMIC.name)),
        allowMissingColumns=True,
    )


def completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and missing values per year in the raw facts as stored."""
    return reports.compute_completeness(read_input(spark, data_dir, FACT_ECONOMIC))


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find country-years expected from the dimensions that are missing or empty in the facts."""
    expected_countries = read_input(spark, data_dir, DIM_COUNTRY).select(
        F.col("code").alias("country_code"), "region"
    )
    panel = load_country_panel(spark, data_dir, names=False)
    gaps = periods.find_coverage_gaps(panel, COUNTRIES, expected_countries, YEARS)
    return gaps.select(
        *COUNTRIES.key,
        "region",
        "gap",
        F.col("periods_with_data").alias("years_with_data"),
    )


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, range, mean and exact quartiles of each raw feature, per year and overall."""
    return profile.profile_features(
        load_country_panel(spark, data_dir, names=False), COUNTRIES
    )


def approx_feature_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each country's percentile rank per raw feature and year."""
    return sketches.estimate_percentile_ranks(
        load_country_panel(spark, data_dir, names=False), COUNTRIES
    )


def imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reported and imputed values for each feature, per region and year."""
    panel = join_country_dimension(
        load_country_panel(spark, data_dir, names=False), data_dir
    )
    panel = panel.select(*COUNTRIES.key, *FEATURES, "region")
    audit = impute.audit_imputation(panel, COUNTRIES, ["region", "year"])
    return audit.withColumnRenamed("history_filled", "country_filled")


def imputation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure country-median imputation error against reported values, per feature and year."""
    return profile.backtest_imputation(
        load_country_panel(spark, data_dir, names=False), COUNTRIES
    )


def feature_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw feature outliers, which compress the scaled values of all other countries."""
    return profile.find_outliers(
        load_country_panel(spark, data_dir, names=False), COUNTRIES
    )


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the feed against the stored facts per feature and year to preview an upsert."""
    stored_panel = load_country_panel(spark, data_dir, names=False)
    return merge.compare_panels(
        stored_panel, wide_panel(spark, data_dir, names=False), COUNTRIES
    )


def unlisted_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find country codes in the facts with no dimension match, and flag misspellings."""
    facts = read_input(spark, data_dir, FACT_ECONOMIC)
    dimension = read_input(spark, data_dir, DIM_COUNTRY)
    return find_unknown_codes(facts, dimension)


def dimension_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored attributes that differ from the latest source record. Loads never update them."""
    latest = keys.keep_last_per_key(
        parse_entities(spark, data_dir), DIM_COUNTRY.key, LISTING_ORDER
    )
    return find_stale_attributes(read_input(spark, data_dir, DIM_COUNTRY), latest)
