"""Build dashboard datasets for all saved selections from the stored tables, without refitting."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelgauge.jobs.results import publish_scores
from panelgauge.operators.periods import get_period_bounds
from panelgauge.reporting import measures
from panelgauge.reporting.slicers import Selections
from panelgauge.sources.outputs import Outputs
from panelgauge.sources.tables import (
    DASHBOARD_SELECTIONS,
    FACT_SCORES,
    MOVERS,
    Table,
    read_input,
)
from panelgauge.sources.warehouse import Snapshot, Warehouse

BREAKDOWN_COLUMNS = ("region", "income_level")

# Each sliced dataset's measure and control-total column, which consumers sum to check completeness.
SLICED_DATASETS = {
    "kpi_cards": (measures.cards, "avg_score"),
    "kpi_period_change": (measures.period_change, "avg_previous"),
    "kpi_top_entity": (measures.top_entity, "top_score"),
    "entity_mean_score": (measures.entity_means, "mean_score"),
    "sliced_trend": (measures.trend, "mean_score"),
    "score_bands": (measures.score_bands, "row_count"),
    "segment_counts": (measures.segment_counts, "row_count"),
    "tier_by_segment": (measures.tier_by_segment, "unsegmented"),
    "feature_vs_score": (measures.scatter, "gdp_per_capita_usd"),
    "slice_panel": (measures.country_lines, "score"),
}
MOVERS_DATASET = "before_after"


def build_card_breakdowns(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Fit once and store the scores; return every selection's cards by region and income level."""
    snapshot = publish_scores(Warehouse(spark, root), data_dir, segmented=False)
    selections = read_input(spark, data_dir, DASHBOARD_SELECTIONS)
    return measures.compute_cards_by_attribute(
        snapshot.read(FACT_SCORES), selections, BREAKDOWN_COLUMNS
    )


def slicer_options(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Fit once and store the scores; return the three slicers' options for every selection."""
    snapshot = publish_scores(Warehouse(spark, root), data_dir, segmented=False)
    selections = read_input(spark, data_dir, DASHBOARD_SELECTIONS)
    return measures.get_slicer_options(snapshot.read(FACT_SCORES), selections)


def build_dashboard_pages(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Refresh the stored tables, write all page datasets, and return their manifest."""
    snapshot = publish_scores(Warehouse(spark, root), data_dir)
    selections = read_input(spark, data_dir, DASHBOARD_SELECTIONS)
    return write_pages(snapshot, selections, snapshot.warehouse.outputs)


def write_pages(
    snapshot: Snapshot, selections: DataFrame, outputs: Outputs
) -> DataFrame:
    """Overwrite the eleven datasets; return each one's row count and control total per selection.

    The manifest is computed from the written files. Movers aren't sliced, so they have one entry.
    """
    scores = snapshot.read(FACT_SCORES)
    saved_selections = Selections.of(selections, scores)
    datasets = {
        name: measure(scores, saved_selections)
        for name, (measure, _) in SLICED_DATASETS.items()
    }
    datasets[MOVERS_DATASET] = measures.build_before_after_bars(
        _get_ranked_movers(snapshot)
    )
    target_tables = {
        name: Table.like(f"page_{name}", df) for name, df in datasets.items()
    }
    outputs.replace({target_tables[name]: df for name, df in datasets.items()})

    def read_control_values(name: str, control_col: str, *key_cols: str) -> DataFrame:
        amount = F.col(control_col).cast("double").alias("amount")
        return outputs.read(target_tables[name]).select(
            F.lit(name).alias("dataset"), *key_cols, amount
        )

    join_keys = ["dataset", "selection_id"]
    totals = F.count("*").alias("row_count"), F.sum("amount").alias("control_total")
    sliced_dfs = [
        read_control_values(name, control_col, join_keys[1])
        for name, (_, control_col) in SLICED_DATASETS.items()
    ]
    mover_totals = read_control_values(MOVERS_DATASET, "score").agg(
        F.lit(MOVERS_DATASET).alias("dataset"), *totals
    )
    return (
        selections.select(
            F.explode(F.lit(list(SLICED_DATASETS))).alias("dataset"), "selection_id"
        )
        .join(
            reduce(DataFrame.union, sliced_dfs).groupBy(*join_keys).agg(*totals),
            join_keys,
            "left",
        )
        .unionByName(mover_totals, allowMissingColumns=True)
        .fillna({"row_count": 0, "control_total": 0.0})
    )


def _get_ranked_movers(snapshot: Snapshot) -> DataFrame:
    """Return the stored movers with their ranks and the start and end years of the comparison."""
    year_bounds = get_period_bounds(
        snapshot.read(FACT_SCORES).dropna(subset="country_name"), "year"
    )
    start_year, end_year = (F.lit(year).cast("int") for year in year_bounds)
    return snapshot.read(MOVERS).withColumns(
        {
            "place": F.col("id").cast("int"),
            "period_start": start_year,
            "period_end": end_year,
        }
    )
