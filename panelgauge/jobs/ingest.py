"""Ingest job: load raw JSON responses into the star schema, with scores, segments and movers."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelgauge.economy import COUNTRIES, YEARS
from panelgauge.jobs import exports
from panelgauge.jobs.progress import ProgressCallback, log_progress
from panelgauge.jobs.results import write_results
from panelgauge.operators.keys import add_row_numbers, require_unique
from panelgauge.operators.pivot import cells_to_panel, pivot_latest_cells
from panelgauge.plans.deliveries import read_classified_pages
from panelgauge.runtime import run_concurrently, store
from panelgauge.sources import responses, tables
from panelgauge.sources.catalog import Catalog
from panelgauge.sources.dimension import with_attributes
from panelgauge.sources.warehouse import Transaction, Warehouse
from panelgauge.spec import YearRange

# Duplicate observations resolve to the latest fetch, with ties broken by latest arrival.
RECORD_PRECEDENCE = ["fetched_at", "page_id", "record_no"]


def load_star_schema(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild both dimensions and the raw facts from the raw responses; return the facts."""
    with exports.publishing(Warehouse(spark, root)) as txn:
        write_star_schema(txn, data_dir)
    facts = with_attributes(
        txn.read(tables.FACT_ECONOMIC), txn.read(tables.DIM_COUNTRY)
    )
    return facts.drop("region", "income_level")


def ingest_and_score(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild all five tables and two CSV exports from the raw responses; return the scores."""
    with exports.publishing(Warehouse(spark, root)) as txn:
        write_ingest(txn, data_dir)
    return txn.read(tables.FACT_SCORES).drop("id")


def write_ingest(
    txn: Transaction, data_dir: str, progress: ProgressCallback = log_progress
) -> None:
    """Drop and reload the five tables, scoring on the features that have data."""
    txn.drop(tables.STAR_SCHEMA)
    write_star_schema(txn, data_dir)
    progress("load")
    facts = txn.read(tables.FACT_ECONOMIC)
    write_results(txn, facts, txn.read(tables.DIM_COUNTRY), progress=progress)
    exports.register_exports(txn, [tables.PANEL_CSV, tables.SCORES_CSV])


def write_star_schema(
    txn: Transaction, data_dir: str, years: YearRange = YEARS
) -> None:
    """Overwrite the dimension, raw fact and quarantine tables, parsing each page once."""
    spark = txn.warehouse.spark
    parsed_dfs = [
        responses.parse_country_records(
            read_classified_pages(spark, data_dir, tables.COUNTRY_PAGES)
        ),
        responses.parse_observation_records(
            read_classified_pages(spark, data_dir, tables.INDICATOR_PAGES), years
        ),
    ]
    countries, observations = run_concurrently(
        spark, [partial(_partition_by_outcome, df) for df in parsed_dfs]
    )

    codes = Catalog.read(spark, data_dir).codes
    cells = pivot_latest_cells(
        observations.accepted, COUNTRIES, "indicator_code", codes, RECORD_PRECEDENCE
    )
    facts = add_row_numbers(cells_to_panel(cells, COUNTRIES), COUNTRIES.key)
    require_unique(facts, COUNTRIES.key, tables.FACT_ECONOMIC.name)

    rejected_countries = countries.rejected.withColumnRenamed("code", "country_code")
    rejected = observations.rejected.unionByName(
        rejected_countries, allowMissingColumns=True
    )
    txn.create([tables.DIM_COUNTRY, tables.DIM_YEAR, tables.FACT_ECONOMIC])
    txn.replace(
        {
            tables.FACT_ECONOMIC: facts,
            tables.DIM_COUNTRY: responses.deduplicate_countries(countries.accepted),
            tables.DIM_YEAR: build_year_dimension(spark, years),
            tables.QUARANTINED_PAGES: responses.get_rejected_pages(rejected),
            tables.QUARANTINED_RECORDS: responses.get_rejected_records(rejected),
        }
    )


class _ParsedRecords(NamedTuple):
    accepted: DataFrame
    rejected: DataFrame


def _partition_by_outcome(triaged: DataFrame) -> _ParsedRecords:
    """Store parsed records partitioned by outcome, so load and quarantine each scan one partition."""
    outcome = F.when(F.isnull("reason"), "accepted").otherwise("rejected")
    stored = store(
        triaged.withColumn("outcome", outcome), "records", partition_by=["outcome"]
    )
    accepted, rejected = (
        stored.filter(F.col("outcome") == name) for name in _ParsedRecords._fields
    )
    return _ParsedRecords(responses.accepted(accepted), rejected)


def build_year_dimension(spark: SparkSession, years: YearRange) -> DataFrame:
    years_df = spark.range(years.first, years.last + 1, numPartitions=1)
    return years_df.select(F.col("id").cast("int").alias("year"))
