"""Pivot long-format records to a wide panel in one shuffle.

The intermediate form has one row per entity and period and one *cell* per feature: the latest
record as a struct that starts with its precedence columns. Cells are merged with `max`, which is
order-independent and idempotent, so duplicates are reduced before the shuffle and a stream can
merge batches incrementally.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelgauge.spec import PanelSpec


def pivot_latest_cells(
    long_df: DataFrame,
    spec: PanelSpec,
    indicator_col: str,
    codes: Mapping[str, str],
    precedence_cols: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Keep the latest `value` by `precedence_cols` for each entity, period and feature.

    `codes` maps each feature to its value in `indicator_col`; other indicators are ignored.
    `by` lists additional grouping columns.
    """
    label_cols = [spec.label] if spec.label else []
    code = F.col(indicator_col)
    cell = F.struct(*precedence_cols, "value", *label_cols)
    return (
        long_df.filter(code.isin(*[codes[name] for name in spec.features]))
        .groupBy(*by, *spec.key)
        .agg(
            *[
                F.max(F.when(code == codes[name], cell)).alias(name)
                for name in spec.features
            ]
        )
    )


def combine_cells(cells: DataFrame, spec: PanelSpec) -> DataFrame:
    """Reduce a union of `pivot_latest_cells` results to one row per key."""
    return cells.groupBy(*spec.key).agg(
        *[F.max(name).alias(name) for name in spec.features]
    )


def overlay_cells(
    cells: DataFrame, previous_cells: DataFrame, spec: PanelSpec
) -> DataFrame:
    """Merge each row of `cells` with its match in `previous_cells`, keeping the latest cells.

    The `own` struct preserves the incoming cells. Both inputs have one row per key. If they come
    directly from their aggregations, the join reuses that partitioning and adds no shuffle.
    """
    features_struct = F.struct(*spec.features)
    previous_df = previous_cells.select(
        *spec.key, features_struct.alias("_earlier")
    ).hint("merge")
    joined_df = cells.select(*spec.key, features_struct.alias("own")).join(
        previous_df, spec.key, "left"
    )
    new, old = F.col("own"), F.col("_earlier")
    latest_cols = [
        F.greatest(new[name], old[name]).alias(name) for name in spec.features
    ]
    return joined_df.select(*spec.key, *latest_cols, "own")


def cells_to_panel(
    cells: DataFrame, spec: PanelSpec, keep: Sequence[str] = ()
) -> DataFrame:
    """Extract the value from each cell, and take the first non-null label in feature order.

    The columns in `keep` pass through.
    """
    columns = {name: F.col(name)["value"] for name in spec.features}
    if spec.label:
        columns[spec.label] = F.coalesce(
            *[F.col(name)[spec.label] for name in spec.features]
        )
    return cells.withColumns(columns).select(*spec.columns, *keep)
