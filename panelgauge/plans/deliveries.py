"""Queries over ingested source data: landed API response pages and the flat feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelgauge.economy import COUNTRIES
from panelgauge.operators import sketches
from panelgauge.runtime import materialize, ensure_min_parallelism
from panelgauge.sources import feed, responses
from panelgauge.sources.catalog import Catalog
from panelgauge.sources.feed import OBSERVATION_KEY
from panelgauge.sources.tables import (
    COUNTRY_PAGES,
    INDICATOR_CATALOG,
    INDICATOR_PAGES,
    OBSERVATIONS,
    Table,
    read_input,
)

OBSERVATION_COLUMNS = [
    "record_no",
    "indicator_code",
    "country_code",
    "country_name",
    "year",
    "value",
]
SUMMARY_PERCENTILES = (1, 25, 50, 75, 99)


def read_classified_pages(
    spark: SparkSession, data_dir: str, table: Table
) -> DataFrame:
    """Read and classify landed pages on all cores, since parsing costs far more than reading."""
    return responses.classify_pages(
        ensure_min_parallelism(read_input(spark, data_dir, table), "page_id")
    )


def parse_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all country records from valid country pages, excluding aggregates."""
    pages = read_classified_pages(spark, data_dir, COUNTRY_PAGES)
    return responses.accepted(
        responses.parse_country_records(pages, keep_text=False)
    ).select("page_id", "record_no", "code", "name", "region", "income_level")


def parse_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid indicator pages and return accepted observations as typed, long-format rows."""
    pages = read_classified_pages(spark, data_dir, INDICATOR_PAGES)
    records = responses.parse_observation_records(pages, keep_text=False)
    return responses.accepted(records).select("page_id", *OBSERVATION_COLUMNS)


def missing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pages missing from each download, so that only those are refetched."""
    pages = materialize(
        read_classified_pages(spark, data_dir, INDICATOR_PAGES).drop("body", "listing")
    )
    return responses.find_missing_pages(pages).drop("indicator_code", "last_page_id")


def latest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed to the latest valid observation per indicator, country and year."""
    return feed.get_latest_observations(
        read_input(spark, data_dir, OBSERVATIONS)
    ).select(
        *OBSERVATION_KEY, "record_id", "country_name", "value", "fetched_at", "versions"
    )


def wide_panel(spark: SparkSession, data_dir: str, *, names: bool = True) -> DataFrame:
    """Pivot the feed to one row per country and year, with one column per core feature."""
    codes = Catalog.read(spark, data_dir).codes
    spec = COUNTRIES if names else COUNTRIES.without_label()
    return feed.build_feed_panel(read_input(spark, data_dir, OBSERVATIONS), codes, spec)


def available_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which catalog indicators have data and can be used for scoring."""
    coverage = feed.compute_indicator_coverage(
        read_input(spark, data_dir, OBSERVATIONS),
        read_input(spark, data_dir, INDICATOR_CATALOG),
    )
    return coverage.drop("indicator_code", "display_label", "is_core")


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every revision to a previously delivered feed value."""
    return feed.find_revisions(read_input(spark, data_dir, OBSERVATIONS)).select(
        "record_id",
        *OBSERVATION_KEY,
        "fetched_at",
        "previous_value",
        "value",
        "revision_no",
    )


def approx_feed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each indicator's quartiles and tails to spot outliers that would distort scaling."""
    observations = feed.get_latest_observations(
        read_input(spark, data_dir, OBSERVATIONS).drop("country_name")
    )
    return sketches.estimate_quantiles_with_subtotal(
        observations, "indicator_code", "year", SUMMARY_PERCENTILES
    )


def approx_countries_tracked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the feed's distinct country count per indicator and year, with subtotals."""
    valid_rows = feed.filter_valid_rows(read_input(spark, data_dir, OBSERVATIONS))
    counts = sketches.build_distinct_count_cube(
        valid_rows, ["indicator_code", "year"], "country_code"
    )
    return counts.withColumnRenamed("estimate", "countries_estimate")
