"""Build the eight analytical reports from the stored tables and write them together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelgauge.jobs.results import publish_scores
from panelgauge.operators.periods import filter_latest_period
from panelgauge.reporting import reports
from panelgauge.sources.tables import (
    FACT_ECONOMIC,
    FACT_SCORES,
    MOVERS,
    Table,
    read_input,
)
from panelgauge.sources.warehouse import Snapshot, Warehouse

# The column summed for each report's control total, which lets consumers verify completeness.
CONTROL_COLUMNS = {
    "latest_ranking": "global_rank",
    "region_summary": "num_countries",
    "period_trend": "countries_tracked",
    "segment_summary": "num_countries",
    "most_improved": "improvement",
    "bottom_quartile": "score",
    "feature_leaders": "gdp_per_capita_usd",
    "completeness": "total_rows",
}


def report_pack(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Score the facts in `data_dir`, write the eight reports, and return their manifest."""
    snapshot = publish_scores(Warehouse(spark, root), data_dir)
    return publish_reports(snapshot, read_input(spark, data_dir, FACT_ECONOMIC))


def publish_reports(snapshot: Snapshot, raw_facts: DataFrame) -> DataFrame:
    """Overwrite the reports; return row counts and control totals computed from the written files.

    Reading a report's files in filename order preserves its sort order.
    """
    scores = snapshot.read(FACT_SCORES)
    movers = snapshot.read(MOVERS)
    latest_scores = filter_latest_period(scores, "year")
    report_dfs = {
        "latest_ranking": reports.rank_countries(latest_scores),
        "region_summary": reports.summarise_regions(latest_scores),
        "period_trend": reports.compute_period_trend(scores),
        "segment_summary": reports.summarise_segments(latest_scores),
        "most_improved": reports.get_top_improvers(movers),
        "bottom_quartile": reports.filter_bottom_percentile(latest_scores),
        "feature_leaders": reports.get_feature_leaders(latest_scores),
        "completeness": reports.compute_completeness(raw_facts),
    }
    targets = {
        name: Table.like(f"report_{name}", df) for name, df in report_dfs.items()
    }
    outputs = snapshot.warehouse.outputs
    outputs.replace({targets[name]: df for name, df in report_dfs.items()})

    def build_manifest_row(name: str) -> DataFrame:
        total = F.coalesce(
            F.sum(F.col(CONTROL_COLUMNS[name]).cast("double")), F.lit(0.0)
        )
        return outputs.read(targets[name]).agg(
            F.lit(name).alias("report"),
            F.count("*").alias("row_count"),
            total.alias("control_total"),
        )

    return reduce(DataFrame.union, map(build_manifest_row, report_dfs))
