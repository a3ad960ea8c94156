"""Live scorecards per region and year, computed from incoming observations and the saved model."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from panelgauge.economy import COUNTRIES
from panelgauge.jobs.models import load_model
from panelgauge.operators.pivot import cells_to_panel, combine_cells
from panelgauge.runtime import materialize
from panelgauge.sources.dimension import with_attributes
from panelgauge.sources.feed import build_feed_cells
from panelgauge.sources.tables import DIM_COUNTRY, SCORE_MODEL, Table
from panelgauge.sources.warehouse import Transaction, Warehouse
from panelgauge.streaming.batches import publish_batches
from panelgauge.streaming.panel import FeedPanel

CARDS_PANEL = FeedPanel("live_cards_feed")
SCORE_COUNTS = Table(
    "live_score_tally", "region STRING, year INT, score DOUBLE, countries BIGINT"
)
LIVE_CARDS = Table(
    "live_cards",
    "region STRING, year INT, countries_tracked BIGINT, mean_score DOUBLE, top_score DOUBLE",
)
BASIS_MARKER = "live_cards:basis"


def build_live_cards_writer(
    feed: DataFrame, warehouse: Warehouse, codes: Mapping[str, str]
) -> DataStreamWriter:
    """Build a writer that updates `LIVE_CARDS` using the stored model and country dimension."""
    return publish_batches(
        feed, warehouse, "live_cards", partial(update_cards, codes=codes)
    )


def update_cards(
    draft: Transaction, batch: DataFrame, codes: Mapping[str, str]
) -> None:
    """Rescore only the countries in the batch, retracting their old scores and adding new ones.

    Scorecards are derived from per-score counts, because a running maximum cannot retract a
    revised score. If the model or the dimension has changed since the last batch, the counts are
    fully recomputed.
    """
    model = load_model(draft)
    dimension_df = draft.read(DIM_COUNTRY)

    def build_count_deltas(panel_df: DataFrame, sign: int) -> DataFrame:
        scores_df = with_attributes(model.apply(panel_df, COUNTRIES), dimension_df)
        return scores_df.select(
            "region", "year", "score", F.lit(sign).cast("long").alias("countries")
        )

    cells_df = materialize(build_feed_cells(batch, codes))
    inputs_version = " ".join(
        draft.folders[SCORE_MODEL.name] + draft.folders[DIM_COUNTRY.name]
    )
    if draft.marks.get(BASIS_MARKER) == inputs_version:
        existing_df = materialize(CARDS_PANEL.cells_of(draft, cells_df))
        before_df = cells_to_panel(existing_df, COUNTRIES)
        after_df = cells_to_panel(
            combine_cells(existing_df.unionByName(cells_df), COUNTRIES), COUNTRIES
        )
        partial_counts_df = (
            draft.read(SCORE_COUNTS)
            .union(build_count_deltas(before_df, -1))
            .union(build_count_deltas(after_df, +1))
        )
        CARDS_PANEL.merge(draft, cells_df)
    else:
        CARDS_PANEL.merge(draft, cells_df)
        partial_counts_df = build_count_deltas(CARDS_PANEL.read(draft), +1)
        draft.marks[BASIS_MARKER] = inputs_version

    counts_df = partial_counts_df.groupBy("region", "year", "score").agg(
        F.sum("countries").alias("countries")
    )
    draft.replace({SCORE_COUNTS: counts_df.filter(F.col("countries") > 0)})
    draft.replace({LIVE_CARDS: _aggregate_cards(draft.read(SCORE_COUNTS))})


def _aggregate_cards(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy("region", "year").agg(
        F.sum("countries").alias("countries_tracked"),
        (F.sum(F.col("score") * F.col("countries")) / F.sum("countries")).alias(
            "mean_score"
        ),
        F.max("score").alias("top_score"),
    )
