"""Enrichment joins and data quality checks for the country dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ATTRIBUTES = ["name", "region", "income_level"]


def with_attributes(df: DataFrame, dimension: DataFrame) -> DataFrame:
    """Add `region`, `income_level` and `in_dimension`, keeping rows with an unknown code."""
    attributes = dimension.select("code", "region", "income_level")
    return (
        df.join(attributes, F.col("country_code") == F.col("code"), "left")
        .withColumn("in_dimension", F.isnotnull("code"))
        .drop("code")
    )


def find_unknown_codes(df: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return each country code missing from the dimension, with its row count.

    `likely_code` is the lowest dimension code that matches after trimming and ignoring case.
    """
    normalized_codes = dimension.groupBy(F.upper(F.trim("code")).alias("_plain")).agg(
        F.min("code").alias("likely_code")
    )
    return (
        df.groupBy("country_code")
        .agg(F.count("*").alias("row_count"))
        .join(dimension, F.col("country_code") == F.col("code"), "left_anti")
        .join(
            normalized_codes, F.upper(F.trim("country_code")) == F.col("_plain"), "left"
        )
        .drop("_plain")
    )


def find_stale_attributes(
    stored_dimension: DataFrame, source_dimension: DataFrame
) -> DataFrame:
    """Return one row per code and attribute that differs between two versions of the dimension."""
    value_pairs = [
        F.struct(
            F.lit(name).alias("attribute"),
            F.col(f"stored.{name}").alias("stored_value"),
            F.col(f"listed.{name}").alias("listed_value"),
        )
        for name in ATTRIBUTES
    ]
    return (
        stored_dimension.alias("stored")
        .join(source_dimension.alias("listed"), "code")
        .select("code", F.inline(F.array(*value_pairs)))
        .filter(~F.col("stored_value").eqNullSafe(F.col("listed_value")))
    )
