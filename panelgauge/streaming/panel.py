"""Streaming jobs that pivot the long-format feed into an up-to-date panel and refresh scores."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from panelgauge.economy import COUNTRIES, FEATURES
from panelgauge.errors import NoScorableDataError
from panelgauge.jobs.maintenance import merge_facts
from panelgauge.jobs.results import write_results
from panelgauge.operators.keys import KeySet
from panelgauge.operators.pivot import cells_to_panel, combine_cells, overlay_cells
from panelgauge.runtime import materialize
from panelgauge.sources import tables
from panelgauge.sources.feed import (
    rejection_reason_expr,
    build_feed_cells,
    filter_valid_rows,
)
from panelgauge.sources.warehouse import Transaction, Snapshot, Warehouse
from panelgauge.streaming.batches import append_and_compact, publish_batches

_CELL_TYPE = "STRUCT<fetched_at: TIMESTAMP, record_id: BIGINT, value: DOUBLE, country_name: STRING>"


@dataclass(frozen=True)
class FeedPanel:
    """A merge-on-read panel of the feed that stores the fetch timestamp of each value.

    The timestamp stops late-arriving rows from overwriting newer values. Each batch only appends
    its own cells, so write cost scales with the batch rather than the table. Countries are hashed
    into a fixed number of `buckets` and each file is sorted by country, so reading a few countries
    skips most Parquet row groups and pages.
    """

    name: str
    buckets: int = 16

    @property
    def table(self) -> tables.Table:
        cells_ddl = ", ".join(f"{feature} {_CELL_TYPE}" for feature in FEATURES)
        ddl = f"country_code STRING, year INT, {cells_ddl}, bucket INT"
        return tables.Table(
            self.name, ddl, partition_by=("bucket",), compression="zstd"
        )

    def merge(self, txn: Transaction, cells_df: DataFrame) -> None:
        def compact(df: DataFrame) -> DataFrame:
            return self._bucketed(combine_cells(df, COUNTRIES))

        append_and_compact(txn, self.table, self._bucketed(cells_df), compact)

    def read(self, release: Snapshot) -> DataFrame:
        cells_df = combine_cells(release.read_or_empty(self.table), COUNTRIES)
        return cells_to_panel(cells_df, COUNTRIES)

    def cells_of(
        self, txn: Transaction, batch_df: DataFrame, *, exact: bool = True
    ) -> DataFrame:
        """Return the merged cells, across all years, for the countries in `batch_df`.

        With `exact=False`, a very large key set may also return other countries to avoid a shuffle.
        """
        country_keys = KeySet(batch_df, ["country_code"])
        affected_buckets = (
            self._bucketed(batch_df).select("bucket").distinct().collect()
        )
        existing_df = txn.read_partitions(
            self.table, [bucket for (bucket,) in affected_buckets]
        )
        filtered_df = (
            country_keys.matching(existing_df)
            if exact
            else country_keys.narrow(existing_df)
        )
        return combine_cells(filtered_df, COUNTRIES)

    def _bucketed(self, df: DataFrame) -> DataFrame:
        bucket = F.pmod(F.hash("country_code"), F.lit(self.buckets))
        return df.withColumn("bucket", bucket).sortWithinPartitions(
            "bucket", "country_code"
        )


LIVE_PANEL = FeedPanel("live_panel", buckets=1)
RESCORE_PANEL = FeedPanel("rescore_feed")


def upsert_panel(
    feed: DataFrame, warehouse: Warehouse, codes: Mapping[str, str]
) -> DataStreamWriter:
    """Build a writer that upserts the feed into `LIVE_PANEL` and quarantines invalid rows."""

    def upsert_batch(txn: Transaction, batch_df: DataFrame) -> None:
        LIVE_PANEL.merge(txn, build_feed_cells(batch_df, codes))
        invalid_df = batch_df.withColumn("reason", rejection_reason_expr()).dropna(
            subset="reason"
        )
        append_and_compact(txn, tables.QUARANTINED_OBSERVATIONS, invalid_df)

    return publish_batches(feed, warehouse, "upsert_panel", upsert_batch)


def rescore_on_arrival(
    feed: DataFrame, warehouse: Warehouse, codes: Mapping[str, str]
) -> DataStreamWriter:
    """Merge incoming observations into the fact table, refit, and publish facts, scores and movers.

    Any observation can affect every score, so a batch that changes the facts triggers a full refit.
    Use a long trigger interval, and `build_live_cards_writer` for updates in between. Segmentation
    is skipped because the first few observations of a new year are too sparse to fit segments.
    While there is no scorable data, facts are still merged, and scores and movers are empty.
    """

    def rescore_batch(txn: Transaction, batch_df: DataFrame) -> None:
        # Merge the batch with the existing cells before writing it, so it is shuffled only once.
        countries_df = materialize(
            filter_valid_rows(batch_df).select("country_code").distinct()
        )
        existing_df = RESCORE_PANEL.cells_of(txn, countries_df, exact=False)
        cells_df = overlay_cells(
            build_feed_cells(batch_df, codes), existing_df, COUNTRIES
        )
        updates_df = materialize(cells_to_panel(cells_df, COUNTRIES, keep=["own"]))
        RESCORE_PANEL.merge(txn, updates_df.select(*COUNTRIES.key, "own.*"))
        changed_df = merge_facts(txn, updates_df.drop("own"))
        if txn.has(tables.FACT_SCORES) and changed_df.isEmpty():
            return
        facts_df = txn.read(tables.FACT_ECONOMIC)
        dimension_df = txn.read_or_empty(tables.DIM_COUNTRY)
        try:
            write_results(txn, facts_df, dimension_df, segmented=False)
        except NoScorableDataError:
            txn.create([tables.FACT_SCORES, tables.MOVERS])
            txn.drop([tables.FACT_SCORES, tables.MOVERS])

    return publish_batches(feed, warehouse, "rescore_on_arrival", rescore_batch)
