"""The indicator catalogue, which maps service codes to feature columns and chart labels."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from panelgauge.operators.scoring import MAX_FEATURES
from panelgauge.runtime import collect_bounded
from panelgauge.sources.tables import INDICATOR_CATALOG, read_input


@dataclass(frozen=True)
class Indicator:
    indicator_code: str
    feature: str
    feature_order: int
    display_label: str
    is_core: bool


@dataclass(frozen=True)
class Catalog:
    """The configured indicators in feature order. Each becomes a column, so their count is capped."""

    indicators: tuple[Indicator, ...]

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Catalog:
        catalog_df = read_input(spark, data_dir, INDICATOR_CATALOG)
        rows = collect_bounded(catalog_df, MAX_FEATURES, INDICATOR_CATALOG.name)
        indicators = [Indicator(**row.asDict()) for row in rows]
        return cls(
            tuple(sorted(indicators, key=lambda indicator: indicator.feature_order))
        )

    @property
    def codes(self) -> dict[str, str]:
        return {
            indicator.feature: indicator.indicator_code for indicator in self.indicators
        }

    @property
    def labels(self) -> dict[str, str]:
        return {
            indicator.feature: indicator.display_label for indicator in self.indicators
        }
