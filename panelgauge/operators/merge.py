"""Merge new rows and revised values into stored data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelgauge.operators.keys import KeySet
from panelgauge.spec import PanelSpec


def filter_new_rows(
    batch: DataFrame, stored: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows of `batch` whose key is not in `stored`, which may have many duplicate keys.

    Stored rows with keys outside the batch are filtered out before the shuffle. `batch` is read
    twice.
    """
    stored_keys_df = KeySet(batch, key_cols).narrow(stored.select(*key_cols))
    return batch.join(stored_keys_df.distinct(), list(key_cols), "left_anti")


def merge_panels(stored: DataFrame, batch: DataFrame, spec: PanelSpec) -> DataFrame:
    """Upsert `batch` into `stored`; both must have one row per entity and period.

    A non-null feature value in the batch overwrites the stored one. A stored label is kept unless
    it is null. Other stored columns pass through, and are null in inserted rows. `outcome` is
    `inserted`, `updated` or `unchanged`.
    """
    value_cols = [name for name in spec.columns if name not in spec.key]
    passthrough_cols = [name for name in stored.columns if name not in spec.columns]
    old, new = F.col("_old"), F.col("_new")
    joined_df = stored.select(
        *passthrough_cols, *spec.key, F.struct(*value_cols).alias("_old")
    ).join(
        batch.select(*spec.key, F.struct(*value_cols).alias("_new")), spec.key, "full"
    )
    merged_cols = {name: F.coalesce(new[name], old[name]) for name in spec.features}
    if spec.label:
        merged_cols[spec.label] = F.coalesce(old[spec.label], new[spec.label])
    outcome = (
        F.when(old.isNull(), "inserted")
        .when(old.eqNullSafe(F.struct(*value_cols)), "unchanged")
        .otherwise("updated")
    )
    return joined_df.withColumns(merged_cols).select(
        *passthrough_cols, *spec.columns, outcome.alias("outcome")
    )


def filter_changed_rows(merged_df: DataFrame) -> DataFrame:
    """Return the rows that `merge_panels` inserted or updated."""
    return merged_df.filter(F.col("outcome") != "unchanged")


def compare_panels(stored: DataFrame, batch: DataFrame, spec: PanelSpec) -> DataFrame:
    """Reconcile two panels per feature and period.

    Counts the values that match, differ or exist in only one panel, and reports the largest
    absolute difference.
    """

    def pack_features(panel: DataFrame, alias: str) -> DataFrame:
        return panel.select(*spec.key, F.array(*spec.features).alias(alias))

    joined_df = pack_features(stored, "_old").join(
        pack_features(batch, "_new"), spec.key, "full"
    )
    old = F.get("_old", "_place")
    new = F.get("_new", "_place")
    return (
        joined_df.select(
            "*", F.posexplode(F.lit(list(spec.features))).alias("_place", "feature")
        )
        .groupBy("feature", spec.period)
        .agg(
            F.count_if(old == new).alias("equal"),
            F.count_if(old != new).alias("different"),
            F.count_if(old.isNotNull() & new.isNull()).alias("stored_only"),
            F.count_if(old.isNull() & new.isNotNull()).alias("delivered_only"),
            F.max(F.abs(new - old)).alias("largest_difference"),
        )
    )
