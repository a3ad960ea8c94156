"""Panel column roles, which keep operators generic over entity, period and feature columns."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column


@dataclass(frozen=True)
class PanelSpec:
    """Column names for a table with one row per entity and integer period.

    Features are doubles, with null for missing values; higher is better for all of them.
    `label` is the optional column holding the entity's display name.
    """

    entity: str
    period: str
    features: tuple[str, ...]
    label: str | None = None

    def __post_init__(self) -> None:
        if not self.features:
            raise ValueError("a panel needs at least one feature")
        if len(set(self.columns)) < len(self.columns):
            raise ValueError(f"a column has two roles in {self.columns}")

    @property
    def key(self) -> list[str]:
        return [self.entity, self.period]

    @property
    def columns(self) -> list[str]:
        label_cols = [self.label] if self.label else []
        return [self.entity, *label_cols, self.period, *self.features]

    def with_features(self, features: Iterable[str]) -> PanelSpec:
        return replace(self, features=tuple(features))

    def without_label(self) -> PanelSpec:
        return replace(self, label=None)


@dataclass(frozen=True)
class YearRange:
    """An inclusive range of years from `first` to `last`."""

    first: int
    last: int

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(f"{self.first} is after {self.last}")

    def covers(self, year: Column) -> Column:
        return year.between(self.first, self.last)
