"""Operators on the time dimension of a panel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelgauge.operators.impute import has_any_feature_value
from panelgauge.spec import PanelSpec, YearRange


def get_period_bounds(df: DataFrame, period_col: str) -> tuple[int | None, int | None]:
    """Return the table's first and last period as literals, which allow partition pruning."""
    first, last = df.agg(F.min(period_col), F.max(period_col)).first()
    return first, last


def get_distinct_periods(df: DataFrame, period_col: str) -> list:
    """Collect the distinct years, months or days. The calendar bounds their cardinality."""
    return [value for (value,) in df.select(period_col).distinct().collect()]


def filter_latest_period(df: DataFrame, period_col: str) -> DataFrame:
    """Return the rows in the table's latest period, not the latest row per entity."""
    return df.filter(F.col(period_col) == get_period_bounds(df, period_col)[1])


def lag_one_period(
    value_col: str, partition_cols: Sequence[str], period_col: str
) -> Column:
    """Return the value from the immediately preceding period, or null if that period is missing.

    Assumes one row per period within each window partition.
    """
    window = Window.partitionBy(*partition_cols).orderBy(period_col)
    return F.when(
        F.lag(period_col).over(window) + 1 == F.col(period_col),
        F.lag(value_col).over(window),
    )


def find_coverage_gaps(
    panel: DataFrame, spec: PanelSpec, entities: DataFrame, expected: YearRange
) -> DataFrame:
    """Return one row per entity in `entities` and expected period that has no feature values.

    `gap` distinguishes a missing row from an empty one. The panel is aggregated to one row per
    entity before the join, and only the gaps are exploded.
    """
    period = F.col(spec.period)
    coverage_df = (
        panel.filter(expected.covers(period))
        .groupBy(spec.entity)
        .agg(
            F.collect_list(period).alias("_stored"),
            F.collect_list(F.when(has_any_feature_value(spec.features), period)).alias(
                "_filled"
            ),
        )
    )
    periods_with_data = F.coalesce("_filled", F.array())
    missing_periods = F.array_except(
        F.sequence(F.lit(expected.first), F.lit(expected.last)), periods_with_data
    )
    gap_type = F.when(F.array_contains("_stored", period), "empty_row").otherwise(
        "no_row"
    )
    return (
        entities.join(coverage_df, spec.entity, "left")
        .withColumn(spec.period, F.explode(missing_periods))
        .withColumns({"gap": gap_type, "periods_with_data": F.size(periods_with_data)})
        .drop("_stored", "_filled")
    )
