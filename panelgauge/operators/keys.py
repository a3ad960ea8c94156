"""Deduplication, key validation and surrogate ids, without shuffling a key's rows to one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property, reduce
from itertools import accumulate
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelgauge.errors import DuplicateKeyError
from panelgauge.runtime import create_local_dataframe, materialize

MAX_BROADCAST_KEYS = 1_000_000

# Key columns up to this approximate cardinality are filtered with IN lists, others by range.
MAX_LISTED_VALUES = 200

# Parquet checks pages against each value of an IN list up to this size; longer lists use min/max.
MAX_IN_LIST_SIZE = 10


class KeySet:
    """The distinct keys of a batch, used to prune a large table before any shuffle.

    Each key column yields a predicate that is pushed down to the scan to skip partitions, row
    groups and pages. If the key set is small enough to broadcast, the remaining rows are matched
    without a shuffle. Key comparisons are null-safe.
    """

    def __init__(self, batch_df: DataFrame, key: Sequence[str]) -> None:
        self._key = list(key)
        self._rows = materialize(batch_df.select(*key).distinct())
        agg_fns = F.min, F.max, F.count, F.approx_count_distinct
        stats_exprs = [F.struct(*[agg_fn(name) for agg_fn in agg_fns]) for name in key]
        self.count, *self._extents = self._rows.agg(
            F.count("*"), *stats_exprs
        ).collect()[0]
        self._is_small = self.count <= MAX_BROADCAST_KEYS

    def narrow(self, df: DataFrame) -> DataFrame:
        """Filter to matching rows without a shuffle. Large key sets may give false positives."""
        candidates_df = df.filter(self._filter)
        return (
            self._join(candidates_df, "left_semi") if self._is_small else candidates_df
        )

    def remainder(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows that `narrow` excludes, also without a shuffle."""
        if self._is_small:
            return self.others(df)
        return df.filter(~self._filter.eqNullSafe(True))

    def matching(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows whose key is in the set (semi join)."""
        return self._join(df.filter(self._filter), "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows whose key is not in the set (anti join)."""
        return self._join(df, "left_anti")

    @cached_property
    def _filter(self) -> Column:
        column_stats = dict(zip(self._key, self._extents))
        low_cardinality_cols = [
            name
            for name, (*_, cardinality) in column_stats.items()
            if cardinality <= MAX_LISTED_VALUES
        ]
        values = (
            self._rows.agg(*map(F.collect_set, low_cardinality_cols)).collect()[0]
            if low_cardinality_cols
            else ()
        )
        values_by_col = dict(zip(low_cardinality_cols, values))

        def build_predicate(name: str) -> Column:
            column, (low, high, non_null_count, _) = F.col(name), column_stats[name]
            predicate = (
                _build_isin_filter(column, values_by_col[name])
                if name in values_by_col
                else column.between(low, high)
            )
            return (
                predicate
                if non_null_count == self.count
                else predicate | column.isNull()
            )

        return reduce(and_, map(build_predicate, self._key))

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        keys_df = self._rows.toDF(*[f"_key_{i}" for i in range(len(self._key))])
        column_pairs = zip(self._key, keys_df.columns)
        join_condition = reduce(
            and_, [F.col(left).eqNullSafe(F.col(right)) for left, right in column_pairs]
        )
        return df.join(
            F.broadcast(keys_df) if self._is_small else keys_df, join_condition, how
        )


def _build_isin_filter(column: Column, values: list) -> Column:
    in_lists = [
        values[i : i + MAX_IN_LIST_SIZE]
        for i in range(0, len(values), MAX_IN_LIST_SIZE)
    ]
    return reduce(or_, map(column.isin, in_lists), F.lit(False))


def keep_last_per_key(
    rows: DataFrame, key: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate on `key`, keeping the last row by `order_cols`.

    Uses an aggregate instead of a window, so each task shuffles only one candidate per key, however
    many duplicates the key has.
    """
    return _deduplicate_by_key(rows, key, order_cols, F.max_by)


def keep_first_per_key(
    rows: DataFrame, key: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate on `key`, keeping the first row by `order_cols`."""
    return _deduplicate_by_key(rows, key, order_cols, F.min_by)


def _deduplicate_by_key(
    rows: DataFrame,
    key: Sequence[str],
    order_cols: Sequence[str],
    agg_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    payload = F.struct(*[name for name in rows.columns if name not in key])
    sort_key = F.struct(*order_cols) if len(order_cols) > 1 else F.col(order_cols[0])
    deduplicated_df = rows.groupBy(*key).agg(agg_fn(payload, sort_key).alias("_winner"))
    return deduplicated_df.select(*key, "_winner.*").select(*rows.columns)


def find_duplicate_keys(
    rows: DataFrame, key: Sequence[str], value_cols: Sequence[str], row_id_col: str
) -> DataFrame:
    """Return keys with multiple rows. More than one variant of `value_cols` means a conflict."""
    variants_df = rows.groupBy(*key, *value_cols).agg(
        F.count("*").alias("row_count"),
        F.min(row_id_col).alias("first_id"),
        F.max(row_id_col).alias("last_id"),
    )
    return (
        variants_df.groupBy(*key)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count("*").alias("variants"),
            F.min("first_id").alias("first_id"),
            F.max("last_id").alias("last_id"),
        )
        .filter(F.col("row_count") > 1)
    )


def require_unique(rows: DataFrame, key: Sequence[str], dataset_name: str) -> None:
    """Raise `DuplicateKeyError`, with an example key, if any key occurs more than once."""
    duplicates_df = (
        rows.groupBy(*key).agg(F.count("*").alias("_rows")).filter(F.col("_rows") > 1)
    )
    count, example = duplicates_df.agg(F.count("*"), F.min(F.struct(*key))).first()
    if count:
        raise DuplicateKeyError(
            f"{dataset_name} repeats {count} of its keys, such as {example.asDict()}"
        )


def add_row_numbers(
    rows: DataFrame, order_cols: Sequence[str], name: str = "id", start: int = 1
) -> DataFrame:
    """Prepend consecutive row numbers, ordered by `order_cols`, which must form a unique key.

    Rows are numbered within sorted range partitions, then offset by the row counts of the preceding
    partitions. The partitions are materialized first, so bounds and ids are stable across task
    retries.
    """
    partitioned_df = materialize(
        rows.repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    # One row per partition, which bounds both the collect and the broadcast.
    partition_stats = sorted(
        partitioned_df.groupBy("_range").agg(F.count("*"), F.min("_place")).collect()
    )
    start_ids = accumulate((size for _, size, _ in partition_stats), initial=start)
    offsets_df = create_local_dataframe(
        rows.sparkSession,
        [
            (partition_id, start_id - min_id)
            for (partition_id, _, min_id), start_id in zip(partition_stats, start_ids)
        ],
        "_range INT, _shift BIGINT",
    )
    row_number = (F.col("_place") + F.col("_shift")).alias(name)
    return partitioned_df.join(F.broadcast(offsets_df), "_range").select(
        row_number, *rows.columns
    )
