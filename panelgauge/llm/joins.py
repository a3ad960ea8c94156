"""Joins that pre-filter a large table so that only the rows likely to match are shuffled.

The join keys of the smaller side are hashed into a fixed-size bitmap (a single-hash Bloom filter),
and only the bitmap is broadcast. With tens of millions of keys it saturates and its false positive
rate rises, until the exact join that follows degrades to a plain shuffle join. The filter only
affects performance, never results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelgauge.llm.columns import evaluate_once, unique_column_name

# At most 2**16 rows of 16 longs each: 67 million bits in 8 MiB.
BITMAP_ROWS = 1 << 16
BITMAP_LANES = 16


class KeyFilter:
    """A Bloom filter over join keys: false positives are possible, false negatives are not.

    The key columns must have the same types on both sides.
    """

    def __init__(self, keys_df: DataFrame, *key: Column | str):
        row_index, lane_index, bit_mask = _bitmap_address(key)
        lanes = [
            F.bit_or(F.when(lane_index == i, bit_mask).otherwise(0))
            for i in range(BITMAP_LANES)
        ]
        self._key = key
        self._bitmap = keys_df.groupBy(row_index).agg(F.array(*lanes))

    def maybe(self, rows: DataFrame, *key: Column | str) -> DataFrame:
        """Return all matching rows plus any false positives. `key` defaults to the filter's key."""
        return self._probe(rows, key or self._key, "left_semi")

    def surely_not(self, rows: DataFrame, *key: Column | str) -> DataFrame:
        """Return the rows that definitely do not match, the exact complement of `maybe`."""
        return self._probe(rows, key or self._key, "left_anti")

    def _probe(self, rows: DataFrame, key: tuple, how: str) -> DataFrame:
        row_index, lane_index, bit_mask = _bitmap_address(key)
        row_col = unique_column_name(rows, "_bitmap_row")
        lanes_col = unique_column_name(rows, "_bitmap_lanes")
        is_set = (row_index == F.col(row_col)) & (
            F.col(lanes_col)[lane_index].bitwiseAND(bit_mask) != 0
        )
        return rows.join(
            F.broadcast(self._bitmap.toDF(row_col, lanes_col)), is_set, how
        )


def join_sparse(rows: DataFrame, lookup_df: DataFrame, *key: str) -> DataFrame:
    """Pre-filter and inner join, for when few of `rows` match. `lookup_df` is read twice."""
    return KeyFilter(lookup_df, *key).maybe(rows).join(lookup_df, list(key))


def join_group_totals(rows: DataFrame, totals_df: DataFrame, key: str) -> DataFrame:
    """Join rows to their per-group aggregates on a key that may be heavily skewed.

    Adaptive query execution only splits a skewed partition if both sides come straight from a
    shuffle, so the aggregate's key is regenerated to hide its partitioning from the planner.
    """
    return rows.join(totals_df.withColumn(key, evaluate_once(F.col(key))), key)


def attach(rows: DataFrame, key: Column, lookup_df: DataFrame, name: str) -> DataFrame:
    """Left join a two-column (key, value) `lookup_df`, adding the value as column `name`."""
    key_filter = KeyFilter(lookup_df, lookup_df.columns[0])
    key_col = unique_column_name(rows, "_key")
    joined_df = key_filter.maybe(rows, key).join(
        lookup_df.toDF(key_col, name), key == F.col(key_col), "left"
    )
    return joined_df.drop(key_col).union(
        key_filter.surely_not(rows, key).withColumn(name, F.lit(None))
    )


def exclude_keys(rows: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Anti join `rows` on `key` against the single-column `keys_df`, which is read twice."""
    key_filter = KeyFilter(keys_df, *keys_df.columns)
    key_col = unique_column_name(rows, "_listed")
    unmatched_df = key_filter.maybe(rows, key).join(
        keys_df.toDF(key_col), key == F.col(key_col), "left_anti"
    )
    return key_filter.surely_not(rows, key).union(unmatched_df)


def _bitmap_address(key: tuple) -> tuple[Column, Column, Column]:
    key_hash = F.xxhash64(*key)
    lane_index = F.pmod(F.shiftright(key_hash, 32), BITMAP_LANES).cast("int")
    bit = F.pmod(F.shiftright(key_hash, 48), 64).cast("int")
    return (
        F.pmod(key_hash, BITMAP_ROWS),
        lane_index,
        F.call_function("shiftleft", F.lit(1).cast("long"), bit),
    )
