"""Descriptive statistics: histograms, correlations and exact feature profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelgauge.functions.text import double_literal
from panelgauge.operators.quantiles import (
    compute_column_quantiles,
    build_quantile_table,
)
from panelgauge.runtime import create_local_dataframe, materialize
from panelgauge.spec import PanelSpec

QUARTILES = (0.25, 0.5, 0.75)


def compute_histogram(df: DataFrame, value_col: str, num_bins: int) -> DataFrame:
    """Count values in equal-width bins from their minimum to their maximum, including empty bins.

    Each bin includes its lower edge, and the last also includes its upper edge. If all values are
    equal, the range is widened by 0.5 on either side. Empty or all-null input produces no bins.
    """
    values_df = df.select(F.col(value_col).alias("value")).dropna()
    low, high = values_df.agg(F.min("value"), F.max("value")).first()
    edges: list[float] = []
    if low is not None:
        if low == high:
            low, high = low - 0.5, high + 0.5
        edges = [i * ((high - low) / num_bins) + low for i in range(num_bins)] + [high]

    # Compare against the edges directly: dividing by the bin width introduces rounding error that
    # can put values lying exactly on an edge in the wrong bin.
    bin_exprs = [
        f"if(value < {double_literal(edge)}, {i}, NULL)"
        for i, edge in enumerate(edges[1:-1])
    ]
    bin_index = F.expr(f"coalesce({', '.join([*bin_exprs, str(num_bins - 1)])})")
    counts_df = values_df.groupBy(bin_index.alias("bin")).agg(
        F.count("*").alias("row_count")
    )
    bins_df = create_local_dataframe(
        df.sparkSession,
        zip(range(num_bins), edges, edges[1:]),
        "bin INT, lower_edge DOUBLE, upper_edge DOUBLE",
    )
    return bins_df.join(counts_df, "bin", "left").fillna({"row_count": 0})


def compute_correlations(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Compute the lower triangle of the Pearson correlation matrix on pairwise-complete rows.

    `r` is null where either variable is constant on those rows.
    """
    index_pairs = [
        (row, column) for row in range(len(variables)) for column in range(row + 1)
    ]
    index_structs = ", ".join(
        f"named_struct('i', {row}, 'j', {column})" for row, column in index_pairs
    )
    pairs_df = (
        df.select(F.array(*variables).alias("values"))
        .select("values", F.expr(f"inline(array({index_structs}))"))
        .select(
            "i", "j", F.get("values", "i").alias("x"), F.get("values", "j").alias("y")
        )
        .dropna()
    )
    both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    raw_r = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    r = F.when(F.col("i") == F.col("j"), 1.0).when(F.abs(raw_r) > 1, F.signum(raw_r))
    correlations_df = pairs_df.groupBy("i", "j").agg(
        F.count("*").alias("pairs"), F.when(both_vary, r.otherwise(raw_r)).alias("r")
    )
    feature_pairs_df = create_local_dataframe(
        df.sparkSession,
        [(i, j, variables[i], variables[j]) for i, j in index_pairs],
        "i INT, j INT, row_feature STRING, column_feature STRING",
    )
    return (
        feature_pairs_df.join(correlations_df, ["i", "j"], "left")
        .fillna({"pairs": 0})
        .drop("i", "j")
    )


def unpivot_features(panel: DataFrame, spec: PanelSpec) -> DataFrame:
    """Unpivot to long format: one row per entity, period and `feature`, with its `value`."""
    return panel.unpivot(spec.key, list(spec.features), "feature", "value")


def profile_features(panel: DataFrame, spec: PanelSpec) -> DataFrame:
    """Compute counts, min, max, mean and exact quartiles per feature and period.

    A null period marks the rollup over all periods.
    """
    materialized_df = materialize(panel.select(spec.period, *spec.features))
    values_df = _unpivot_by_period_and_overall(materialized_df, spec)
    stats_df = values_df.groupBy("series").agg(
        F.count("value").alias("present"),
        F.count_if(F.isnull("value")).alias("missing"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
    )
    quartiles = [
        F.col("quantiles")[i].alias(name)
        for i, name in enumerate(["p25", "p50", "p75"])
    ]
    return stats_df.join(
        build_quantile_table(values_df, QUARTILES), "series", "left"
    ).select(
        *_series_key_columns(spec),
        "present",
        "missing",
        "min_value",
        *quartiles,
        "max_value",
        "mean_value",
    )


def backtest_imputation(panel: DataFrame, spec: PanelSpec) -> DataFrame:
    """Summarize the leave-one-out errors of per-entity median imputation.

    Returns one row per feature and period that has any values; a null period marks the rollup over
    all periods. If an entity has only one value for a feature, it is counted as `untested`.
    """

    def leave_one_out_error(name: str) -> Column:
        sorted_values = F.col("_histories")[spec.features.index(name)]
        held_out_index = F.array_position(sorted_values, F.col(name)) - 1
        num_remaining = F.size(sorted_values) - 1

        def get_remaining(index: Column) -> Column:
            return F.get(sorted_values, index + (index >= held_out_index).cast("int"))

        estimate = (
            get_remaining(F.shiftright(num_remaining - 1, 1)) / 2
            + get_remaining(F.shiftright(num_remaining, 1)) / 2
        )
        error = F.when(num_remaining > 0, estimate - F.col(name))
        return F.when(F.isnotnull(name), F.struct(error.alias("error"))).alias(name)

    entity_window = Window.partitionBy(spec.entity)
    histories = [
        F.sort_array(F.collect_list(name).over(entity_window)) for name in spec.features
    ]
    histories_df = panel.withColumn("_histories", F.array(*histories))
    materialized_df = materialize(
        histories_df.select(spec.period, *map(leave_one_out_error, spec.features))
    )
    errors_df = (
        _unpivot_by_period_and_overall(materialized_df, spec)
        .dropna()
        .select("series", "value.error")
    )
    errors_df = errors_df.withColumn("value", F.abs("error"))
    stats_df = errors_df.groupBy("series").agg(
        F.count("error").alias("tested"),
        F.count_if(F.isnull("error")).alias("untested"),
        F.avg("error").alias("bias"),
        F.avg("value").alias("mean_abs_error"),
        F.max("value").alias("max_abs_error"),
    )
    median = F.col("quantiles")[0].alias("median_abs_error")
    return stats_df.join(
        build_quantile_table(errors_df, [0.5]), "series", "left"
    ).select(
        *_series_key_columns(spec),
        "tested",
        "untested",
        "bias",
        "mean_abs_error",
        median,
        "max_abs_error",
    )


def _unpivot_by_period_and_overall(panel: DataFrame, spec: PanelSpec) -> DataFrame:
    """Emit each `value` twice: in its feature's per-period `series` and in the all-periods one."""
    return (
        panel.select(spec.period, F.posexplode(F.array(*spec.features)))
        .toDF("period", "place", "value")
        .withColumn("period", F.explode(F.array("period", F.lit(None))))
        .select(F.struct("place", "period").alias("series"), "value")
    )


def _series_key_columns(spec: PanelSpec) -> list[Column]:
    feature = F.lit(list(spec.features))[F.col("series.place")]
    return [feature.alias("feature"), F.col("series.period").alias(spec.period)]


def find_outliers(
    panel: DataFrame, spec: PanelSpec, iqr_multiplier: float = 3.0
) -> DataFrame:
    """Return the values more than `iqr_multiplier` IQRs outside their feature's quartiles."""
    materialized_df = materialize(panel.select(*spec.key, *spec.features))
    fences = []
    for name, distribution in zip(
        spec.features,
        compute_column_quantiles(materialized_df, spec.features, [0.25, 0.75]),
    ):
        if distribution:
            q1, q3 = distribution.quantiles
            fences.append(
                (name, q1 - iqr_multiplier * (q3 - q1), q3 + iqr_multiplier * (q3 - q1))
            )
    schema = "feature STRING, lower_fence DOUBLE, upper_fence DOUBLE"
    return (
        unpivot_features(materialized_df, spec)
        .join(
            F.broadcast(create_local_dataframe(panel.sparkSession, fences, schema)),
            "feature",
        )
        .filter(~F.col("value").between(F.col("lower_fence"), F.col("upper_fence")))
        .select(*spec.key, "feature", "value", "lower_fence", "upper_fence")
    )
