"""The long-format feed: one row per received value, including duplicates, revisions and late data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelgauge.economy import COUNTRIES, YEARS
from panelgauge.functions.numbers import finite
from panelgauge.functions.text import has_text
from panelgauge.operators.changes import detect_value_changes
from panelgauge.operators.pivot import cells_to_panel, pivot_latest_cells
from panelgauge.spec import PanelSpec, YearRange

OBSERVATION_KEY = ["indicator_code", "country_code", "year"]

# An observation's most recently fetched record takes precedence, regardless of arrival order.
PRECEDENCE = ["fetched_at", "record_id"]

MICROS_PER_DAY = 86_400_000_000


def fetch_day_expr() -> Column:
    """Return the UTC date of `fetched_at`, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros("fetched_at") / MICROS_PER_DAY).cast("int")
    )


def rejection_reason_expr(years: YearRange = YEARS) -> Column:
    """Return a feed row's rejection reason (`missing_value` or `bad_key`), or null if valid."""
    return F.when(~_has_finite_value(), "missing_value").when(
        ~_has_valid_key(years), "bad_key"
    )


def filter_valid_rows(feed: DataFrame, years: YearRange = YEARS) -> DataFrame:
    """Keep rows with a country code, a year in range and a finite value."""
    return feed.filter(_has_valid_key(years) & _has_finite_value())


def _has_valid_key(years: YearRange) -> Column:
    return (
        has_text(F.col("country_code"))
        & F.isnotnull("year")
        & years.covers(F.col("year"))
    )


def _has_finite_value() -> Column:
    return finite(F.col("value")).isNotNull()


def get_latest_observations(feed: DataFrame, years: YearRange = YEARS) -> DataFrame:
    """Return the latest valid record for each observation, with its number of `versions`.

    Resent records are exact duplicates, so each distinct row counts as one version.
    """
    payload_cols = [
        name for name in feed.columns if name not in [*OBSERVATION_KEY, *PRECEDENCE]
    ]
    return (
        filter_valid_rows(feed, years)
        .distinct()
        .groupBy(*OBSERVATION_KEY)
        .agg(
            F.max(F.struct(*PRECEDENCE, *payload_cols)).alias("winner"),
            F.count("*").alias("versions"),
        )
        .select(*OBSERVATION_KEY, "winner.*", "versions")
    )


def build_feed_cells(
    feed: DataFrame,
    codes: Mapping[str, str],
    spec: PanelSpec = COUNTRIES,
    years: YearRange = YEARS,
) -> DataFrame:
    """Pivot the latest valid record per feature, country and year into mergeable cells."""
    return pivot_latest_cells(
        filter_valid_rows(feed, years), spec, "indicator_code", codes, PRECEDENCE
    )


def build_feed_panel(
    feed: DataFrame,
    codes: Mapping[str, str],
    spec: PanelSpec = COUNTRIES,
    years: YearRange = YEARS,
) -> DataFrame:
    """Pivot the feed into a wide panel. `codes` maps each feature in `spec` to its indicator code."""
    return cells_to_panel(build_feed_cells(feed, codes, spec, years), spec)


def find_revisions(feed: DataFrame, years: YearRange = YEARS) -> DataFrame:
    """Return records that changed an observation's value, with `previous_value` and `revision_no`."""
    valid_records = filter_valid_rows(feed, years).select(
        *OBSERVATION_KEY, *PRECEDENCE, "value"
    )
    changes = detect_value_changes(valid_records, OBSERVATION_KEY, PRECEDENCE)
    return changes.withColumnRenamed("change_no", "revision_no")


def compute_indicator_coverage(
    feed: DataFrame, catalog: DataFrame, years: YearRange = YEARS
) -> DataFrame:
    """Add coverage statistics from the valid feed rows to each indicator in the catalogue."""
    country_coverage = (
        filter_valid_rows(feed, years)
        .groupBy("indicator_code", "country_code")
        .agg(
            F.count_distinct("year").alias("figures"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )
    coverage = country_coverage.groupBy("indicator_code").agg(
        F.sum("figures").alias("value_count"),
        F.count("*").alias("countries"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
    )
    return (
        catalog.join(coverage, "indicator_code", "left")
        .fillna({"value_count": 0, "countries": 0})
        .withColumn("available", F.col("value_count") > 0)
    )
