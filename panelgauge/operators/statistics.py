"""Statistics for fitting a score model: medians, ranges and the covariance of scaled features."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from panelgauge.functions.text import double_literal, quoted
from panelgauge.operators.impute import PrefilledPanel
from panelgauge.operators.quantiles import Bracket, compute_series_quantiles
from panelgauge.spec import PanelSpec


@dataclass(frozen=True)
class FeatureScale:
    """Imputation and min-max scaling parameters for one feature."""

    name: str
    median: float
    low: float
    high: float

    @property
    def varies(self) -> bool:
        return self.low < self.high

    def filled(self) -> Column:
        return F.coalesce(self.name, F.lit(self.median))

    def scaled(self) -> Column:
        """Min-max scale using the fitted range, without clipping; a constant feature maps to 0."""
        return (
            (self.filled() - self.low) / (self.high - self.low)
            if self.varies
            else F.lit(0.0)
        )


@dataclass(frozen=True)
class PanelStatistics:
    """Summary statistics of an imputed panel. All-null features have no scale or covariance."""

    rows: int
    last_period: int | None
    scales: tuple[FeatureScale, ...]
    covariance: np.ndarray

    @property
    def varies(self) -> bool:
        return any(scale.varies for scale in self.scales)


@dataclass(frozen=True)
class Subset:
    """A subset of a panel, defined by a list of features and a row filter."""

    features: Sequence[str]
    condition: Column

    @classmethod
    def whole(cls, spec: PanelSpec) -> Subset:
        return cls(spec.features, F.lit(True))


def compute_panel_statistics(
    prefilled: PrefilledPanel, spec: PanelSpec
) -> PanelStatistics:
    """Compute statistics on the output of `prefill`, treating remaining nulls as global medians."""
    return compute_subset_statistics(prefilled, spec, [Subset.whole(spec)])[0]


def compute_subset_statistics(
    prefilled: PrefilledPanel, spec: PanelSpec, subsets: Sequence[Subset]
) -> list[PanelStatistics]:
    """Compute statistics for several subsets of the features in `spec`, using shared scans."""
    conditions = F.posexplode(F.array(*[subset.condition for subset in subsets]))
    subset_df = prefilled.rows.select(
        spec.period, *spec.features, conditions.alias("_subset", "_belongs")
    ).filter("_belongs")
    scales = _fit_scales(subset_df, spec, subsets, prefilled.brackets)
    sums = _compute_cross_product_sums(subset_df, spec, scales)
    return [
        _build_statistics_from_sums(spec, *fitted)
        for fitted in zip(scales, sums, strict=True)
    ]


def _fit_scales(
    subset_df: DataFrame,
    spec: PanelSpec,
    subsets: Sequence[Subset],
    brackets: Mapping[str, Bracket],
) -> list[dict[str, FeatureScale]]:
    series_lookup = {
        index * len(spec.features) + spec.features.index(name): (index, name)
        for index, subset in enumerate(subsets)
        for name in subset.features
    }
    values = (
        subset_df.select(
            "_subset", F.posexplode(F.array(*spec.features)).alias("place", "value")
        )
        .withColumn("series", F.col("_subset") * len(spec.features) + F.col("place"))
        .filter(F.col("series").isin(*series_lookup))
    )
    # Reuse the full-panel brackets, since a subset's median is often close to the global median.
    series_brackets = {
        series: brackets[name]
        for series, (_, name) in series_lookup.items()
        if name in brackets
    }
    distributions = compute_series_quantiles(values, [0.5], series_brackets)
    scales: list[dict[str, FeatureScale]] = [{} for _ in subsets]
    for series, (index, name) in series_lookup.items():
        if stats := distributions.get(series):
            scales[index][name] = FeatureScale(
                name, stats.quantiles[0], stats.low, stats.high
            )
    return scales


def _compute_cross_product_sums(
    subset_df: DataFrame, spec: PanelSpec, scales: Sequence[Mapping[str, FeatureScale]]
) -> list[dict[str, Row]]:
    """Compute each scaled feature's sum and cross-product sums with all features, per subset.

    Values are centred on the median, so imputed values are zero. The median is always within one
    standard deviation of the mean, so these plain sums are as accurate as an online covariance.
    Grouping by feature keeps the generated code small enough to compile for wide panels.
    """

    def build_subset_lookup_sql(values: Iterable[float]) -> str:
        return f"array({', '.join(map(double_literal, values))})[_subset]"

    def build_centred_sql(name: str) -> str:
        feature_scales = [subset_scales.get(name) for subset_scales in scales]
        median = build_subset_lookup_sql(
            scale.median if scale else 0.0 for scale in feature_scales
        )
        span = build_subset_lookup_sql(
            s.high - s.low if s and s.varies else 1.0 for s in feature_scales
        )
        return f"coalesce(({quoted(name)} - {median}) / {span}, 0D)"

    centred_cols = [f"z{index}" for index in range(len(spec.features))]
    products = ", ".join(f"sum(z * {column})" for column in centred_cols)
    totals = (
        subset_df.selectExpr(
            "_subset", quoted(spec.period), *map(build_centred_sql, spec.features)
        )
        .toDF("subset", "period", *centred_cols)
        .selectExpr("*", f"posexplode(array({', '.join(centred_cols)})) AS (place, z)")
        .groupBy("subset", "place")
        .agg(
            F.count("*").alias("rows"),
            F.max("period").alias("last_period"),
            F.sum("z").alias("total"),
            F.expr(f"array({products})").alias("products"),
        )
    )
    feature_sums: list[dict[str, Row]] = [{} for _ in scales]
    for row in totals.collect():
        feature_sums[row.subset][spec.features[row.place]] = row
    return feature_sums


def _build_statistics_from_sums(
    spec: PanelSpec, scales: Mapping[str, FeatureScale], sums: Mapping[str, Row]
) -> PanelStatistics:
    if not scales:
        return PanelStatistics(0, None, (), np.zeros((0, 0)))
    rows = [sums[name] for name in scales]
    indices = [spec.features.index(name) for name in scales]
    row_count = rows[0].rows
    last_period = rows[0].last_period
    totals = np.array([row.total for row in rows])
    products = np.array([row.products for row in rows])[:, indices]
    covariance = (products - np.outer(totals, totals) / row_count) / max(
        row_count - 1, 1
    )
    return PanelStatistics(row_count, last_period, tuple(scales.values()), covariance)
