"""Ranking and top-N operators that avoid sorting a whole group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelgauge.runtime import broadcast_if_small

# A rank lookup row holds a few numbers and group keys, so this caps the broadcast at about 100 MB.
MAX_BROADCAST_STEPS = 1_000_000


def with_rank(
    rows: DataFrame, name: str, value: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's rank by descending `value`; ties share a rank and leave a gap.

    Ranks are computed per `group_by` group, with null treated as a regular key. `value` must have
    low cardinality: a two-decimal score has at most 10,001 distinct values. The window runs over
    the per-value counts rather than the rows, and the ranks are then joined back.
    """
    keys = [*group_by, value]
    window = Window.partitionBy(*group_by).orderBy(F.desc(value))
    rank = F.sum("_rows").over(window) - F.col("_rows") + 1
    rank_lookup = (
        rows.groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
        .select(*[F.col(key).alias(f"_{key}") for key in keys], rank.alias(name))
    )
    join_condition = [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys]
    ranked = rows.join(
        broadcast_if_small(rank_lookup, MAX_BROADCAST_STEPS), join_condition
    )
    return ranked.select(*rows.columns, name)


def get_top_n_rows(
    rows: DataFrame, value: str, tie_breaker: str, count: int
) -> DataFrame:
    """Return the top `count` rows by `value`, then ascending `tie_breaker`, numbered by `place`."""
    order = [F.desc(value), F.asc(tie_breaker)]
    row_number = F.row_number().over(Window.orderBy(*order)).alias("place")
    return rows.orderBy(*order).limit(count).select(row_number, *rows.columns)
