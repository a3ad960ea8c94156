"""Impute missing values with per-entity medians, falling back to global medians."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from panelgauge.operators.quantiles import (
    Bracket,
    compute_column_quantiles,
    sketch_median,
)
from panelgauge.runtime import estimate_bucket_count, store_bucketed
from panelgauge.spec import PanelSpec

REPORTED = "reported"

Periods = tuple[int | None, int | None]


@dataclass(frozen=True)
class PrefilledPanel:
    """A materialized panel imputed from entity history, with metrics observed during the write.

    `periods` holds the first and last period. `named_periods` holds the same for rows with a display
    name, if the panel has a label column. `brackets` bounds the median of each feature that has at
    least one non-null value.
    """

    rows: DataFrame
    periods: Periods
    named_periods: Periods
    brackets: Mapping[str, Bracket]


def has_any_feature_value(features: Sequence[str]) -> Column:
    """Return a predicate that is true when at least one feature is non-null."""
    return F.coalesce(*features).isNotNull()


def flag_reported_values(panel_df: DataFrame, spec: PanelSpec) -> DataFrame:
    """Add a `reported` array flagging which features were non-null before imputation."""
    return panel_df.withColumn(
        REPORTED, F.array(*[F.isnotnull(name) for name in spec.features])
    )


def fill_from_history(panel_df: DataFrame, spec: PanelSpec) -> DataFrame:
    """Fill nulls with the entity's median over all periods, including later ones.

    A panel has one row per entity and period, so each window partition is bounded by the number of
    periods, however many times the entity appeared in the source data.
    """
    entity_window = Window.partitionBy(spec.entity)
    return panel_df.withColumns(
        {
            name: F.coalesce(name, F.median(name).over(entity_window))
            for name in spec.features
        }
    )


def prefill(panel_df: DataFrame, spec: PanelSpec) -> PrefilledPanel:
    """Drop rows with all-null features, impute from history, and materialize for model fitting.

    Order matters: imputing all-null rows first would bias the global medians. The output is
    bucketed by entity, so later per-entity operations avoid another shuffle.
    """
    num_buckets = estimate_bucket_count(panel_df)
    observation = Observation()
    partitioned_df = panel_df.filter(has_any_feature_value(spec.features)).repartition(
        num_buckets, spec.entity
    )
    period = F.col(spec.period)
    named_period = (
        F.when(F.isnotnull(spec.label), period)
        if spec.label in panel_df.columns
        else period
    )
    filled_df = fill_from_history(partitioned_df, spec).observe(
        observation,
        F.array(F.min(period), F.max(period)).alias("periods"),
        F.array(F.min(named_period), F.max(named_period)).alias("named_periods"),
        F.array(*map(sketch_median, spec.features)).alias("sketches"),
    )
    bucketed_df = store_bucketed(
        filled_df, "prefilled", spec.entity, num_buckets, [spec.period]
    )
    # Spark may optimize away the observation on empty input, so the metrics can be missing.
    metrics = observation.get
    sketches = zip(spec.features, metrics.get("sketches", ()))
    return PrefilledPanel(
        bucketed_df,
        *(
            tuple(metrics.get(name, (None, None)))
            for name in ("periods", "named_periods")
        ),
        {name: Bracket.of(sketch) for name, sketch in sketches if sketch.ends},
    )


def compute_global_medians(
    prefilled: PrefilledPanel, features: Sequence[str]
) -> dict[str, float]:
    """Compute the exact median of each feature that has at least one non-null value."""
    populated_features = [name for name in features if name in prefilled.brackets]
    if not populated_features:
        return {}
    results = compute_column_quantiles(
        prefilled.rows,
        populated_features,
        [0.5],
        [prefilled.brackets[n] for n in populated_features],
    )
    return {
        name: result.quantiles[0]
        for name, result in zip(populated_features, results, strict=True)
    }


def fill_constants(panel_df: DataFrame, fill_values: Mapping[str, float]) -> DataFrame:
    """Fill remaining nulls with a constant per feature."""
    return panel_df.withColumns(
        {name: F.coalesce(name, F.lit(fill_values[name])) for name in fill_values}
    )


def impute_missing_values(panel_df: DataFrame, spec: PanelSpec) -> DataFrame:
    """Drop rows with all-null features and impute the rest. An all-null feature stays null."""
    prefilled = prefill(panel_df, spec)
    return fill_constants(
        prefilled.rows, compute_global_medians(prefilled, spec.features)
    )


def audit_imputation(
    panel_df: DataFrame, spec: PanelSpec, group_cols: Sequence[str]
) -> DataFrame:
    """Count reported, imputed (by method) and still-missing values per group and feature."""
    prefilled = prefill(flag_reported_values(panel_df, spec), spec)
    medians = compute_global_medians(prefilled, spec.features)
    feature_indices = range(len(spec.features))
    counts_df = prefilled.rows.groupBy(*group_cols).agg(
        F.count("*").alias("rows"),
        F.array(*[F.count_if(F.col(REPORTED)[i]) for i in feature_indices]).alias(
            REPORTED
        ),
        F.array(*[F.count(name) for name in spec.features]).alias("known"),
    )

    def build_audit_row(index: int, name: str) -> Column:
        reported_count = F.col(REPORTED)[index]
        non_null_count = F.col("known")[index]
        null_count = F.col("rows") - non_null_count
        zero = F.lit(0).cast("long")
        return F.struct(
            F.lit(name).alias("feature"),
            reported_count.alias("reported"),
            (non_null_count - reported_count).alias("history_filled"),
            (null_count if name in medians else zero).alias("overall_filled"),
            (zero if name in medians else null_count).alias("still_missing"),
            F.lit(medians.get(name)).cast("double").alias("overall_median"),
        )

    return counts_df.select(
        *group_cols,
        F.inline(F.array(*map(build_audit_row, feature_indices, spec.features))),
    )
