"""Backfill point-in-time scores as a refresh would have published them at each month end."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelgauge.economy import COUNTRIES
from panelgauge.errors import NoScorableDataError
from panelgauge.functions.numbers import sum_columns, round_half_even
from panelgauge.operators.periods import get_distinct_periods, lag_one_period
from panelgauge.operators.pivot import cells_to_panel, combine_cells, pivot_latest_cells
from panelgauge.operators.scoring import MODEL_SCHEMA, score_panel
from panelgauge.runtime import create_local_dataframe, store
from panelgauge.sources import feed
from panelgauge.sources.catalog import Catalog
from panelgauge.sources.tables import OBSERVATIONS, Table, read_input
from panelgauge.sources.warehouse import Transaction, Snapshot, Warehouse

MONTH_COLUMN = "as_of_month"
MONTHLY_SCORES = Table(
    "monthly_scores",
    f"{MONTH_COLUMN} DATE, country_code STRING, year INT, score DOUBLE, features_present INT",
    partition_by=(MONTH_COLUMN,),
)
MONTHLY_MODELS = Table(
    "monthly_models",
    f"{MONTH_COLUMN} DATE, {MODEL_SCHEMA}",
    partition_by=(MONTH_COLUMN,),
)
SPEC = COUNTRIES.without_label()


def score_backfill(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    months: Collection[date] | None = None,
) -> DataFrame:
    """Fit and store scores for each UTC month of the feed, or only `months`; return restatements.

    Each month uses all rows fetched before the next month began. It is published separately and
    overwrites only its own partition. The feed is deduplicated once to the latest values per month,
    and each month is merged incrementally into the values accumulated from earlier months.
    """
    warehouse = Warehouse(spark, root)
    codes = Catalog.read(spark, data_dir).codes
    observations = read_input(spark, data_dir, OBSERVATIONS)
    observations = observations.withColumn(
        MONTH_COLUMN, F.trunc(feed.fetch_day_expr(), "month")
    )
    cells = pivot_latest_cells(
        feed.filter_valid_rows(observations),
        SPEC,
        "indicator_code",
        codes,
        feed.PRECEDENCE,
        by=[MONTH_COLUMN],
    )
    cells = store(cells, "monthly-cells", partition_by=[MONTH_COLUMN])
    merged_cells = cells.limit(0).drop(MONTH_COLUMN)
    for month in sorted(get_distinct_periods(observations, MONTH_COLUMN)):
        if months is None or month in months:
            new_cells = cells.filter(F.col(MONTH_COLUMN) <= month)
            cells = cells.filter(F.col(MONTH_COLUMN) > month)
            merged_cells = store(
                combine_cells(
                    merged_cells.unionByName(new_cells.drop(MONTH_COLUMN)), SPEC
                ),
                "known-cells",
            )
            with warehouse.publishing() as txn:
                _write_month(txn, month, cells_to_panel(merged_cells, SPEC))
    return compute_restatements(warehouse.current())


def compute_restatements(snapshot: Snapshot) -> DataFrame:
    """Return the stored monthly scores with the change from the previous scored month."""
    months = sorted(
        get_distinct_periods(snapshot.read_or_empty(MONTHLY_MODELS), MONTH_COLUMN)
    )
    month_index = F.array_position(
        F.lit(months).cast("array<date>"), F.col(MONTH_COLUMN)
    )
    previous_score = lag_one_period("score", SPEC.key, "edition")
    return (
        snapshot.read_or_empty(MONTHLY_SCORES)
        .withColumn("edition", month_index)
        .withColumn("restatement", round_half_even(F.col("score") - previous_score))
        .drop("edition")
    )


def _write_month(txn: Transaction, month: date, panel: DataFrame) -> None:
    spark = panel.sparkSession
    target_tables = (MONTHLY_SCORES, MONTHLY_MODELS)
    non_null_count = sum_columns(
        F.isnotnull(name).cast("int") for name in SPEC.features
    )
    try:
        scored = score_panel(panel.withColumn("features_present", non_null_count), SPEC)
        results = scored.rows, scored.model.to_frame(spark)
    except NoScorableDataError:
        results = [
            create_local_dataframe(spark, [], table.ddl) for table in target_tables
        ]
    for table, df in zip(target_tables, results):
        txn.replace_partitions(
            table, [month], df.withColumn(MONTH_COLUMN, F.lit(month))
        )
