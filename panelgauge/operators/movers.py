"""Score changes per entity between the first and the last period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelgauge.functions.numbers import round_half_even
from panelgauge.operators.impute import Periods
from panelgauge.operators.periods import get_period_bounds
from panelgauge.operators.ranking import get_top_n_rows
from panelgauge.spec import PanelSpec

DEFAULT_MOVER_COUNT = 10


def compute_endpoint_changes(
    scores: DataFrame, spec: PanelSpec, periods: Periods | None = None
) -> DataFrame:
    """Return the score change of each entity scored in both the table's first and last period.

    If the panel has a label column, rows with a null label are dropped first, and each entity uses
    its label from the first period. Pass `periods` to skip the scan for the period bounds.
    """
    label_cols = [spec.label] if spec.label else []
    labelled_df = scores.dropna(subset=label_cols)
    first, last = periods or get_period_bounds(labelled_df, spec.period)
    period, score = F.col(spec.period), F.col("score")
    start_df = labelled_df.filter(period == first).select(
        spec.entity,
        *label_cols,
        period.alias("period_start"),
        score.alias("score_start"),
    )
    end_df = labelled_df.filter(period == last).select(
        spec.entity, period.alias("period_end"), score.alias("score_end")
    )
    improvement = round_half_even(F.col("score_end") - F.col("score_start"))
    return start_df.join(end_df, spec.entity).withColumn("improvement", improvement)


def get_top_movers(
    scores: DataFrame,
    spec: PanelSpec,
    by: str = "improvement",
    count: int = DEFAULT_MOVER_COUNT,
    periods: Periods | None = None,
) -> DataFrame:
    """Return the top `count` entities by `improvement` (even if negative) or by `score_end`."""
    return get_top_n_rows(
        compute_endpoint_changes(scores, spec, periods), by, spec.entity, count
    )
