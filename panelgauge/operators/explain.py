"""Score attribution. A score is a weighted sum, so it splits exactly into feature contributions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelgauge.functions.numbers import sum_columns
from panelgauge.operators.impute import REPORTED, flag_reported_values
from panelgauge.operators.scoring import ScoredPanel, score_panel
from panelgauge.spec import PanelSpec


def compute_feature_contributions(panel_df: DataFrame, spec: PanelSpec) -> DataFrame:
    """Score a panel and replace each feature value with its unrounded contribution in points.

    `filled_points` is the part of the score that comes from imputed values.
    """
    scored = score_panel(flag_reported_values(panel_df, spec), spec)
    contributions = {
        feature.name: feature.points() for feature in scored.model.features
    }
    imputed_points = sum_columns(
        F.when(F.col(REPORTED)[spec.features.index(name)], 0.0).otherwise(F.col(name))
        for name in contributions
    )
    return scored.rows.withColumns(contributions).select(
        *spec.key, *spec.features, "score", imputed_points.alias("filled_points")
    )


def explain_top_movers(scored: ScoredPanel) -> DataFrame:
    """Return one row per top mover and feature, with its points in the first and last periods."""
    spec = scored.spec
    features = scored.model.features
    period = F.col(spec.period)
    points_by_feature = F.create_map(
        *[expr for f in features for expr in (F.lit(f.name), f.points())]
    )
    endpoint_aggs = [
        F.max(F.when(period == F.col(f"period_{endpoint}"), F.col("points"))).alias(
            f"points_{endpoint}"
        )
        for endpoint in ("start", "end")
    ]
    # Safe to broadcast: the movers are a fixed-size top-N list.
    movers_df = scored.movers()
    movers_df = movers_df.select("place", spec.entity, "period_start", "period_end")
    return (
        scored.rows.join(F.broadcast(movers_df), spec.entity)
        .select("*", F.explode(points_by_feature).alias("feature", "points"))
        .groupBy("place", spec.entity, "feature")
        .agg(*endpoint_aggs)
        .withColumn("points_gained", F.col("points_end") - F.col("points_start"))
    )
