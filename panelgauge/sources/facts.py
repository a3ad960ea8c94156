"""The raw fact table, which stores every reload of a country and year under a new id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelgauge.economy import COUNTRIES, FEATURES
from panelgauge.functions.numbers import finite
from panelgauge.operators.keys import keep_last_per_key


def normalize_missing_values(facts: DataFrame) -> DataFrame:
    """Replace NaN and infinite feature values with null."""
    return facts.withColumns({name: finite(F.col(name)) for name in FEATURES})


def get_current_rows(facts: DataFrame) -> DataFrame:
    """Return the entire last-loaded row per country and year, with missing values as nulls."""
    return normalize_missing_values(keep_last_per_key(facts, COUNTRIES.key, ["id"]))


def get_superseded_rows(facts: DataFrame) -> DataFrame:
    """Return rows replaced by a later load. Joining on id avoids skew from frequent reloads."""
    latest_ids = facts.groupBy(*COUNTRIES.key).agg(F.max("id").alias("id"))
    return facts.join(latest_ids.select("id"), "id", "left_anti")
