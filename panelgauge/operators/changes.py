"""Detect value changes in ordered series whose sizes may be heavily skewed."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelgauge.runtime import materialize


def detect_value_changes(
    df: DataFrame,
    series_cols: Sequence[str],
    order_cols: Sequence[str],
    compare_key: Callable[[Column], Column] = lambda value: value,
) -> DataFrame:
    """Return rows whose `value` differs from the previous one in the series, by `compare_key`.

    Adds `previous_value` and `change_no`, the 1-based change number within each series. The columns
    used must not be null. Rows in a series that tie on `order_cols` must be exact duplicates, and
    are counted once.

    A window partitioned by series would put the largest series in a single task. To avoid this
    skew, the table is range-partitioned into sorted chunks of equal size, windows run within each
    chunk, and state is carried across chunk boundaries using one summary row per chunk.
    """
    chunk_window = Window.partitionBy("_chunk").orderBy(*series_cols, *order_cols)
    series_window = Window.partitionBy("_chunk", *series_cols).orderBy(*order_cols)
    running_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prev_series = F.lag(F.struct(*series_cols)).over(chunk_window)
    window_exprs = {
        "previous_value": F.when(
            prev_series == F.struct(*series_cols), F.lag("value").over(chunk_window)
        ),
        "_opens": F.lag("value").over(chunk_window).isNull(),
        "_closes": F.lead("value").over(chunk_window).isNull(),
    }
    is_changed = compare_key(F.col("value")) != compare_key(F.col("previous_value"))
    # Materialize because chunk ids are only valid for one sampling of the range bounds.
    flagged_df = materialize(
        _range_partition_into_chunks(df, [*series_cols, *order_cols])
        .withColumns(window_exprs)
        .filter(is_changed | F.col("_opens") | F.col("_closes"))
        .withColumn("change_no", F.count_if(is_changed).over(running_window))
    )
    # Safe to broadcast: at most one row per chunk.
    boundary_state_df = F.broadcast(
        _get_chunk_boundary_state(flagged_df, series_cols, compare_key)
    )
    prev_chunk_value = F.when(F.col("_opens"), F.col("_value_before"))
    return (
        flagged_df.join(boundary_state_df, ["_chunk", *series_cols], "left")
        .withColumn("previous_value", F.coalesce("previous_value", prev_chunk_value))
        .withColumn(
            "change_no", F.col("change_no") + F.coalesce("_changes_before", F.lit(0))
        )
        .filter(is_changed)
        .select(*df.columns, "previous_value", "change_no")
    )


def _range_partition_into_chunks(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Range-partition the rows into one chunk per partition, identified by `_chunk`.

    The input partition id breaks ties, so even a long run of duplicates is split across chunks.
    """
    num_chunks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(num_chunks, *order_cols, "_origin")
        .select(*df.columns, F.spark_partition_id().alias("_chunk"))
        .repartitionById(num_chunks, "_chunk")
    )


def _get_chunk_boundary_state(
    flagged_df: DataFrame,
    series_cols: Sequence[str],
    compare_key: Callable[[Column], Column],
) -> DataFrame:
    """Return a series' previous value and cumulative change count at each boundary it crosses.

    Only a chunk's first series can start in an earlier chunk, and only its last can continue into
    the next one.
    """
    row_state = F.struct(F.struct(*series_cols).alias("key"), "value", "change_no")
    chunks_df = (
        flagged_df.filter(F.col("_opens") | F.col("_closes"))
        .groupBy("_chunk")
        .agg(
            F.max_by(row_state, "_opens").alias("head"),
            F.max_by(row_state, "_closes").alias("tail"),
        )
    )
    boundaries_df = chunks_df.withColumn(
        "before", F.lag("tail").over(Window.orderBy("_chunk"))
    ).filter(F.col("before.key") == F.col("head.key"))
    changed_at_boundary = compare_key(F.col("before.value")) != compare_key(
        F.col("head.value")
    )
    change_count = F.col("before.change_no") + changed_at_boundary.cast("int")
    series_window = Window.partitionBy("head.key").orderBy("_chunk")
    return boundaries_df.select(
        "_chunk",
        "head.key.*",
        F.col("before.value").alias("_value_before"),
        F.sum(change_count).over(series_window).alias("_changes_before"),
    )
