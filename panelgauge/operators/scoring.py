"""Composite score model, fitted in a few scans of the panel and applied as a projection."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelgauge.errors import NoScorableDataError, SchemaMismatchError
from panelgauge.functions.numbers import sum_columns, round_half_even
from panelgauge.operators.impute import (
    Periods,
    fill_constants,
    fill_from_history,
    prefill,
)
from panelgauge.operators.movers import (
    DEFAULT_MOVER_COUNT,
    compute_endpoint_changes,
    get_top_movers,
)
from panelgauge.operators.statistics import (
    FeatureScale,
    PanelStatistics,
    compute_panel_statistics,
)
from panelgauge.operators.weights import compute_principal_components
from panelgauge.runtime import collect_bounded, create_local_dataframe
from panelgauge.spec import PanelSpec

MAX_FEATURES = 1000

MODEL_SCHEMA = (
    "feature_order INT, feature STRING, median DOUBLE, min_value DOUBLE, max_value DOUBLE,"
    " raw_weight DOUBLE, weight DOUBLE"
)


@dataclass(frozen=True)
class WeightedFeature(FeatureScale):
    """A feature's scaling parameters and its weight in the score."""

    raw_weight: float
    weight: float

    def points(self) -> Column:
        """Return the feature's contribution to a row's score, before rounding."""
        return self.scaled() * (self.weight * 100)


@dataclass(frozen=True)
class ScoreModel:
    """The fitted medians, ranges and weights used to score panel rows."""

    features: tuple[WeightedFeature, ...]

    @classmethod
    def fit(cls, statistics: PanelStatistics) -> ScoreModel:
        if not statistics.rows:
            raise NoScorableDataError("the panel has no figures")
        components = compute_principal_components(statistics.covariance)
        weighted = zip(
            statistics.scales, components.raw_weights, components.weights, strict=True
        )
        return cls(
            tuple(
                WeightedFeature(
                    s.name, s.median, s.low, s.high, float(raw_weight), float(weight)
                )
                for s, raw_weight, weight in weighted
            )
        )

    @classmethod
    def from_frame(cls, model_df: DataFrame) -> ScoreModel:
        """Load a model from a DataFrame produced by `to_frame`."""
        columns = StructType.fromDDL(MODEL_SCHEMA).names
        rows = collect_bounded(
            model_df.select(*columns), MAX_FEATURES, "the saved model"
        )
        if not rows:
            raise NoScorableDataError("the saved model has no features")
        return cls(tuple(WeightedFeature(*fields) for _, *fields in sorted(rows)))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [
            (order, f.name, f.median, f.low, f.high, f.raw_weight, f.weight)
            for order, f in enumerate(self.features, start=1)
        ]
        return create_local_dataframe(spark, rows, MODEL_SCHEMA)

    @property
    def names(self) -> list[str]:
        return [feature.name for feature in self.features]

    def score(self) -> Column:
        """Return a row's score to two decimals; 0 to 100 for values within the fitted ranges."""
        return round_half_even(
            sum_columns(f.scaled() * f.weight for f in self.features) * 100
        )

    def out_of_range(self) -> Column:
        """Flag rows with any feature outside the range that the model was fitted on."""
        return ~F.array_min(
            F.array(*[f.filled().between(f.low, f.high) for f in self.features])
        )

    def transform(self, prefilled: DataFrame) -> DataFrame:
        """Impute the remaining nulls with the fitted medians and add `score`."""
        scored = prefilled.withColumn("score", self.score())
        return fill_constants(
            scored, {feature.name: feature.median for feature in self.features}
        )

    def apply(self, panel: DataFrame, spec: PanelSpec) -> DataFrame:
        """Score a new panel without refitting. Each entity is scored independently."""
        dtypes = dict(panel.dtypes)
        if invalid_cols := [
            name for name in self.names if dtypes.get(name) != "double"
        ]:
            raise SchemaMismatchError(
                f"the panel has no double column for {invalid_cols}"
            )
        return self.transform(fill_from_history(panel, spec.with_features(self.names)))


@dataclass(frozen=True)
class ScoredPanel:
    """A panel with imputed features and a `score` column, and the model fitted on it.

    `periods` holds the first and last period; `named_periods` does the same for rows with a name.
    """

    rows: DataFrame
    spec: PanelSpec
    model: ScoreModel
    periods: Periods
    named_periods: Periods

    @property
    def latest(self) -> DataFrame:
        """The rows in the panel's latest period, rather than the latest row per entity."""
        return self.rows.filter(F.col(self.spec.period) == self.periods[1])

    def changes(self) -> DataFrame:
        """Run `compute_endpoint_changes`, reading only two periods and matching them per bucket."""
        return compute_endpoint_changes(self.rows, self.spec, self.named_periods)

    def movers(
        self, by: str = "improvement", count: int = DEFAULT_MOVER_COUNT
    ) -> DataFrame:
        return get_top_movers(self.rows, self.spec, by, count, self.named_periods)


def score_panel(panel: DataFrame, spec: PanelSpec) -> ScoredPanel:
    """Fit one model on all periods and score every row with at least one feature value.

    Columns not listed in `spec` pass through unchanged.
    """
    prefilled = prefill(panel, spec)
    model = ScoreModel.fit(compute_panel_statistics(prefilled, spec))
    scores = model.transform(prefilled.rows)
    return ScoredPanel(scores, spec, model, prefilled.periods, prefilled.named_periods)


def scale_panel(panel: DataFrame, spec: PanelSpec) -> DataFrame:
    """Impute missing values and min-max scale each feature to [0, 1], fitting on all periods."""
    prefilled = prefill(panel, spec)
    scales = compute_panel_statistics(prefilled, spec).scales
    return prefilled.rows.withColumns({scale.name: scale.scaled() for scale in scales})
