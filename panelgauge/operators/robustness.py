"""Sensitivity of the scores to the features, entities and periods used to fit the model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelgauge.functions.numbers import exact_mean, round_half_even
from panelgauge.operators.impute import has_any_feature_value, prefill
from panelgauge.operators.periods import get_period_bounds
from panelgauge.operators.ranking import with_rank
from panelgauge.operators.scoring import ScoreModel
from panelgauge.operators.statistics import (
    PanelStatistics,
    Subset,
    compute_subset_statistics,
)
from panelgauge.runtime import create_local_dataframe, materialize
from panelgauge.spec import PanelSpec


def score_cohort(panel: DataFrame, spec: PanelSpec, member_col: str) -> DataFrame:
    """Score the entities flagged by the boolean `member_col` with a model fitted only on them.

    `score_all` is the same row's score under the full-panel model. Membership is per entity, so
    both fits share the same entity medians and the panel is shuffled only once.
    """
    prefilled = prefill(panel, spec)
    subsets = [Subset.whole(spec), Subset(spec.features, F.col(member_col))]
    full_stats, cohort_stats = compute_subset_statistics(prefilled, spec, subsets)
    return (
        prefilled.rows.filter(member_col)
        .select(
            *spec.key,
            _score_expr(cohort_stats).alias("score"),
            _score_expr(full_stats).alias("score_all"),
        )
        .withColumn("shift", round_half_even(F.col("score") - F.col("score_all")))
    )


def compute_refit_drift(panel: DataFrame, spec: PanelSpec) -> DataFrame:
    """Compare historical scores before and after refitting with the latest period.

    Each feature gets a copy that is null in the latest period. Both versions are imputed in one
    shuffle and fitted in the same scans, so both scores are on the same row without a join.
    """
    rows = materialize(
        panel.select(*spec.key, *spec.features).filter(
            has_any_feature_value(spec.features)
        )
    )
    is_historical = F.col(spec.period) < get_period_bounds(rows, spec.period)[1]
    masked_cols = {
        f"earlier_{name}": F.when(is_historical, F.col(name)) for name in spec.features
    }
    extended_spec = spec.with_features([*spec.features, *masked_cols])
    prefilled = prefill(rows.withColumns(masked_cols), extended_spec)
    subsets = [Subset(list(masked_cols), is_historical), Subset.whole(spec)]
    before, after = compute_subset_statistics(prefilled, extended_spec, subsets)
    return (
        prefilled.rows.filter(is_historical)
        .select(
            *spec.key,
            _score_expr(before).alias("score_before"),
            _score_expr(after).alias("score_after"),
        )
        .withColumn(
            "drift", round_half_even(F.col("score_after") - F.col("score_before"))
        )
    )


def compute_feature_sensitivity(panel: DataFrame, spec: PanelSpec) -> DataFrame:
    """Refit without each feature in turn and report the changes in the latest scores and ranks.

    Excluding a feature drops the rows where it was the only non-null feature. Those rows don't
    affect an entity's medians for other features, so all fits share one imputed panel and the same
    scans. A refit in which every feature is constant produces no scores.
    """
    reported = F.array_compact(
        F.array(*[F.when(F.isnotnull(f), f) for f in spec.features])
    )
    only_feature = F.when(F.size(reported) == 1, reported[0]).alias("_only_figure")
    prefilled = prefill(panel.select(*spec.key, *spec.features, only_feature), spec)
    subsets = [_build_leave_one_out_subset(spec, name) for name in spec.features]
    baseline, *refits = compute_subset_statistics(
        prefilled, spec, [Subset.whole(spec), *subsets]
    )
    refit_scores = [
        (
            F.when(subset.condition, _score_expr(refit))
            if refit.varies
            else F.lit(None).cast("double")
        )
        for subset, refit in zip(subsets, refits, strict=True)
    ]
    score_pairs = materialize(
        prefilled.rows.filter(F.col(spec.period) == baseline.last_period)
        .select(
            _score_expr(baseline).alias("score"), F.array(*refit_scores).alias("refits")
        )
        .select("score", F.posexplode("refits").alias("place", "refit"))
        .filter(F.isnotnull("refit"))
    )
    ranked = with_rank(score_pairs, "rank", "score", ["place"])
    ranked = with_rank(ranked, "refit_rank", "refit", ["place"])

    score_shift = round_half_even(F.abs(F.col("score") - F.col("refit")))
    rank_shift = F.abs(F.col("rank") - F.col("refit_rank"))
    shift_stats = ranked.groupBy("place").agg(
        F.count("*").alias("entities"),
        exact_mean(score_shift).alias("mean_abs_shift"),
        F.max(score_shift).alias("max_abs_shift"),
        F.avg(rank_shift).alias("mean_rank_shift"),
        F.max(rank_shift).alias("max_rank_shift"),
    )
    spark = panel.sparkSession
    features = create_local_dataframe(
        spark, enumerate(spec.features), "place INT, left_out STRING"
    )
    return (
        features.join(shift_stats, "place", "left")
        .fillna({"entities": 0})
        .drop("place")
    )


def _build_leave_one_out_subset(spec: PanelSpec, excluded_feature: str) -> Subset:
    remaining_features = [name for name in spec.features if name != excluded_feature]
    return Subset(
        remaining_features, ~F.col("_only_figure").eqNullSafe(excluded_feature)
    )


def _score_expr(statistics: PanelStatistics) -> Column:
    """Return the fitted score expression, or null for an empty subset with no rows to score."""
    return (
        ScoreModel.fit(statistics).score()
        if statistics.rows
        else F.lit(None).cast("double")
    )
