"""Approximate statistics with a known error, for when multiple scans are too expensive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelgauge.operators.impute import fill_constants, prefill
from panelgauge.operators.profile import unpivot_features
from panelgauge.runtime import broadcast_if_small, create_local_dataframe, materialize
from panelgauge.spec import PanelSpec

# A quantile's relative rank error is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2500

# 2**15 registers give a standard error of about 0.6 %.
HLL_LG_CONFIG_K = 15

# Percentile ranks are multiples of 100 / 2**8, which is well within one percentage point.
PERCENTILE_RANK_BITS = 8

# An array of cut points takes 2 KB, so this caps the broadcast at about 20 MB.
MAX_BROADCAST_LADDERS = 10_000


def impute_missing_values_approx(
    panel: DataFrame, spec: PanelSpec
) -> tuple[DataFrame, DataFrame]:
    """Impute like `impute_missing_values`, but with approximate global medians.

    Returns the imputed panel and a summary with each feature's counts and fill value.
    """
    prefilled = prefill(panel, spec).rows
    row_count, non_null_counts, medians = prefilled.agg(
        F.count("*"),
        F.array(*map(F.count, spec.features)),
        F.array(
            *[F.percentile_approx(name, 0.5, RANK_ACCURACY) for name in spec.features]
        ),
    ).first()
    summary = [
        (name, count, row_count - count if count else 0, median)
        for name, count, median in zip(
            spec.features, non_null_counts, medians, strict=True
        )
    ]
    imputed = fill_constants(
        prefilled, {name: median for name, count, _, median in summary if count}
    )
    schema = (
        "feature STRING, known_cells BIGINT, filled_cells BIGINT, fill_value DOUBLE"
    )
    return imputed, create_local_dataframe(panel.sparkSession, summary, schema)


def estimate_percentile_ranks(panel: DataFrame, spec: PanelSpec) -> DataFrame:
    """Estimate each value's percentile rank within its feature and period.

    Evenly spaced quantiles serve as cut points for each feature and period, and each value is
    binned by binary search. The values themselves are never sorted.
    """
    values = unpivot_features(
        materialize(panel.select(*spec.key, *spec.features)), spec
    )
    values = values.filter(F.isnotnull("value"))
    keys = ["feature", spec.period]
    num_bins = 2**PERCENTILE_RANK_BITS
    probabilities = F.expr(
        f"array({', '.join(f'{i / num_bins}D' for i in range(1, num_bins))})"
    )
    cut_points = F.percentile_approx("value", probabilities, RANK_ACCURACY).alias(
        "_ladder"
    )
    cut_points_df = broadcast_if_small(
        values.groupBy(*keys).agg(cut_points), MAX_BROADCAST_LADDERS
    )

    binned = values.join(cut_points_df, keys).withColumn("_step", F.lit(0))
    for bit in reversed(range(PERCENTILE_RANK_BITS)):
        midpoint = F.col("_step") + 2**bit
        at_or_above = F.element_at("_ladder", midpoint) <= F.col("value")
        binned = binned.withColumn(
            "_step", F.when(at_or_above, midpoint).otherwise(F.col("_step"))
        )
    return binned.select(
        *values.columns, (F.col("_step") * 100 / num_bins).alias("standing")
    )


def estimate_quantiles_with_subtotal(
    rows: DataFrame, group: str, subgroup: str, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of `value` per `group` and `subgroup`, which is null for subtotals."""
    probabilities = [percentile / 100 for percentile in percentiles]
    aggregated = rows.groupingSets([[group, subgroup], [group]], group, subgroup).agg(
        F.count("value").alias("value_count"),
        F.percentile_approx("value", probabilities, RANK_ACCURACY).alias("estimates"),
    )
    estimates = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "estimates"))
    return aggregated.select("*", estimates.alias("pct", "estimate")).select(
        group, subgroup, "pct", "value_count", "estimate"
    )


def build_distinct_count_cube(
    rows: DataFrame, by: Sequence[str], item_col: str
) -> DataFrame:
    """Return exact row counts and a distinct count `estimate` for every subset of `by`.

    HyperLogLog sketches are built once at the finest grain and merged for the subtotals.
    """
    sketches = rows.groupBy(*by).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(item_col, HLL_LG_CONFIG_K).alias("sketch"),
    )
    return sketches.cube(*by).agg(
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("estimate"),
    )
