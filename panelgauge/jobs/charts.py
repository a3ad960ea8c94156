"""Third pipeline job: build the six chart datasets from the stored scores and movers."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelgauge.jobs import exports
from panelgauge.jobs.results import write_results
from panelgauge.operators.periods import filter_latest_period
from panelgauge.plans.facts import current_facts
from panelgauge.reporting import charts
from panelgauge.sources.catalog import Catalog
from panelgauge.sources.outputs import Outputs
from panelgauge.sources.tables import DIM_COUNTRY, FACT_SCORES, MOVERS, Table
from panelgauge.sources.warehouse import Snapshot, Warehouse

DISTRIBUTION = Table(
    "chart_distribution",
    "bin INT, lower_edge DOUBLE, upper_edge DOUBLE, row_count BIGINT, median_score DOUBLE",
)
SEGMENT_MEANS = Table("chart_segment_means", "segment_name STRING, mean_score DOUBLE")
IMPROVERS = Table(
    "chart_improvers", "country_code STRING, country_name STRING, improvement DOUBLE"
)
TREND = Table("chart_trend", "year INT, mean_score DOUBLE")
CORRELATION = Table(
    "chart_correlation",
    "row_feature STRING, column_feature STRING, row_label STRING, column_label STRING,"
    " pairs BIGINT, r DOUBLE",
)
SEGMENT_SHARES = Table(
    "chart_segment_shares",
    "segment_name STRING, colour STRING, countries BIGINT, pct DOUBLE, pct_label STRING",
)
CHARTS = (DISTRIBUTION, SEGMENT_MEANS, IMPROVERS, TREND, CORRELATION, SEGMENT_SHARES)


def build_chart_datasets(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Score the facts in `data_dir`, then write and return all chart data from that single fit."""
    with exports.publishing(Warehouse(spark, root)) as txn:
        write_results(
            txn, current_facts(spark, data_dir), txn.read_or_empty(DIM_COUNTRY)
        )
    write_charts(txn, txn.warehouse.outputs, Catalog.read(spark, data_dir).labels)
    return read_chart_items(txn.warehouse.outputs)


def write_charts(
    snapshot: Snapshot, outputs: Outputs, labels: Mapping[str, str]
) -> None:
    """Overwrite the six chart datasets. `labels` maps features to their heatmap display names."""
    scores = snapshot.read(FACT_SCORES)
    latest_scores = filter_latest_period(scores, "year")
    outputs.replace(
        {
            CORRELATION: charts.build_correlation_heatmap(scores, labels),
            DISTRIBUTION: charts.build_score_histogram(latest_scores),
            SEGMENT_MEANS: charts.build_segment_mean_bars(latest_scores),
            IMPROVERS: charts.build_improver_bars(snapshot.read(MOVERS)),
            TREND: charts.build_global_trend_line(scores),
            SEGMENT_SHARES: charts.build_segment_pie(latest_scores),
        }
    )


def read_chart_items(outputs: Outputs) -> DataFrame:
    """Union the stored chart datasets in long format, with one row per chart and item."""

    def read_items(table: Table, item_expr: str, **amount_cols: str) -> DataFrame:
        return outputs.read(table).select(
            F.lit(table.name.removeprefix("chart_")).alias("chart"),
            F.expr(item_expr).cast("string").alias("item"),
            *[F.col(source).alias(name) for name, source in amount_cols.items()],
        )

    chart_dfs = [
        read_items(DISTRIBUTION, "bin", amount="row_count"),
        read_items(DISTRIBUTION, "'median'", amount="median_score").distinct(),
        read_items(IMPROVERS, "country_code", amount="improvement"),
        read_items(TREND, "year", amount="mean_score"),
        read_items(CORRELATION, "row_feature || '/' || column_feature", amount="r"),
        read_items(SEGMENT_MEANS, "segment_name", segment_amount="mean_score"),
        read_items(SEGMENT_SHARES, "segment_name", segment_amount="pct"),
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), chart_dfs
    )
