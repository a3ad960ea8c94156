"""Exact distinct entity counts that can be rolled up over any set of cells.

Entities get dense integer ids, and each cell stores its ids as bitmaps in blocks of 32,768 bits.
The distinct count for a set of cells is the cardinality of the union of their bitmaps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def build_entity_bitmaps(
    df: DataFrame,
    entity_col: str,
    cell_cols: Sequence[str],
    measure_cols: Sequence[str],
) -> DataFrame:
    """Build the `members` bitmap and sum `measure_cols` for each cell and `block`.

    Assumes a bounded number of rows per entity, as in a panel. Ids are assigned within each
    partition, so a panel bucketed by entity isn't shuffled. Assigning them in cell order keeps the
    bitmaps dense and the ids deterministic across task retries.
    """
    entries = F.sort_array(F.collect_list(F.struct(*cell_cols, *measure_cols))).alias(
        "_entries"
    )
    entity_id = F.when(
        F.isnotnull(entity_col), F.monotonically_increasing_id() + 1
    ).alias("_number")
    bit_position = F.bitmap_bit_position("_number")
    used_bytes = (F.shiftright(F.max(bit_position), 3) + 1).cast("int")
    members = F.substr(
        F.bitmap_construct_agg(bit_position), F.lit(1), used_bytes
    ).alias("members")
    return (
        df.groupBy(entity_col)
        .agg(entries)
        .sortWithinPartitions(
            *[F.col("_entries")[0][name] for name in cell_cols], entity_col
        )
        .select(entity_id, "_entries")
        .select("_number", F.inline("_entries"))
        .groupBy(F.bitmap_bucket_number("_number").alias("block"), *cell_cols)
        .agg(members, *_sum_exprs(measure_cols))
    )


def merge_entity_bitmaps(
    bitmaps_df: DataFrame, group_cols: Sequence[str], measure_cols: Sequence[str]
) -> DataFrame:
    """Sum `measure_cols` and count distinct `entities` for each group.

    All input rows must come from the same `build_entity_bitmaps` result.
    """
    entities_per_block = F.bitmap_count(F.bitmap_or_agg("members")).alias("entities")
    blocks_df = bitmaps_df.groupBy(*group_cols, "block").agg(
        *_sum_exprs(measure_cols), entities_per_block
    )
    return blocks_df.groupBy(*group_cols).agg(*_sum_exprs([*measure_cols, "entities"]))


def _sum_exprs(measure_cols: Sequence[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in measure_cols]
