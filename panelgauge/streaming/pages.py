"""Streaming ingestion of raw API response pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from panelgauge.economy import YEARS
from panelgauge.operators.keys import KeySet
from panelgauge.runtime import materialize
from panelgauge.sources import responses
from panelgauge.sources.responses import LISTING_ORDER
from panelgauge.sources.tables import DIM_COUNTRY, Table
from panelgauge.sources.warehouse import Transaction, Warehouse
from panelgauge.spec import YearRange
from panelgauge.streaming.batches import append_and_compact, publish_batches

PARSED_FIGURES = Table(
    "parsed_figures",
    "page_id BIGINT, record_no INT, indicator_code STRING, country_code STRING,"
    " country_name STRING, year INT, value DOUBLE, fetched_at TIMESTAMP, reason STRING,"
    " raw STRING, outcome STRING",
    partition_by=("outcome",),
)

# Lineage: the source record of each country inserted by the stream.
STREAMED_LISTINGS = Table(
    "streamed_listings", "code STRING, page_id BIGINT, record_no INT"
)


def parse_pages(
    pages: DataFrame, root: str, years: YearRange = YEARS
) -> DataStreamWriter:
    """Append observations from incoming indicator pages to a long-format table under `root`.

    Valid and quarantined records are two partitions of one file sink, so each page is parsed once
    and Spark commits both together, exactly once.
    """
    parsed_df = responses.parse_observation_records(
        responses.classify_pages(pages), years
    )
    outcome = F.when(F.isnull("reason"), "accepted").otherwise("quarantined")
    return (
        PARSED_FIGURES.conform(parsed_df.withColumn("outcome", outcome))
        .writeStream.format("parquet")
        .partitionBy(*PARSED_FIGURES.partition_by)
        .option("path", f"{root}/{PARSED_FIGURES.name}")
        .option("checkpointLocation", f"{root}/_streams/parse_pages")
    )


def read_parsed_observations(spark: SparkSession, root: str) -> DataFrame:
    """Read the valid observations written by `parse_pages` so far."""
    return _read_parsed_by_outcome(spark, root, "accepted").drop("reason", "raw")


def read_parse_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Read the rows quarantined by `parse_pages`, with their `reason` and `raw` text.

    `record_no` is null when the whole page was rejected.
    """
    return _read_parsed_by_outcome(spark, root, "quarantined")


def _read_parsed_by_outcome(spark: SparkSession, root: str, outcome: str) -> DataFrame:
    df = spark.read.schema(PARSED_FIGURES.ddl).parquet(f"{root}/{PARSED_FIGURES.name}")
    return df.filter(F.col("outcome") == outcome).drop("outcome")


def load_dimension(pages: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Build a writer that upserts incoming country list pages into the country dimension.

    Rows from other sources are never updated. Countries inserted by the stream resolve to their
    earliest listing, even if it arrives out of order.
    """
    return publish_batches(pages, warehouse, "load_dimension", merge_listings)


def merge_listings(draft: Transaction, pages: DataFrame) -> None:
    """Append new countries, rewriting only when an earlier listing supersedes a streamed one."""
    parsed_df = responses.parse_country_records(
        responses.classify_pages(pages), keep_text=False
    )
    dimension_df = draft.read_or_empty(DIM_COUNTRY)
    listings_df = draft.read_or_empty(STREAMED_LISTINGS)
    incoming_df = materialize(
        responses.deduplicate_countries(responses.accepted(parsed_df))
    )
    incoming_keys = KeySet(incoming_df, ["code"])
    existing_df = incoming_keys.narrow(dimension_df).select(
        "code", F.lit(True).alias("stored")
    )
    lineage_df = incoming_keys.narrow(listings_df).select(
        "code", F.struct(*LISTING_ORDER).alias("origin")
    )
    upserts_df = materialize(
        incoming_df.join(existing_df, "code", "left")
        .join(lineage_df, "code", "left")
        .filter(F.isnull("stored") | (F.struct(*LISTING_ORDER) < F.col("origin")))
    )
    upsert_count, update_count = upserts_df.agg(F.count("*"), F.count("stored")).first()

    draft.create([DIM_COUNTRY])
    if update_count:
        upsert_keys = KeySet(upserts_df, ["code"])
        draft.replace(
            {
                table: upsert_keys.others(df).unionByName(table.conform(upserts_df))
                for table, df in {
                    DIM_COUNTRY: dimension_df,
                    STREAMED_LISTINGS: listings_df,
                }.items()
            }
        )
    elif upsert_count:
        for table in (DIM_COUNTRY.unchecked(), STREAMED_LISTINGS):
            append_and_compact(draft, table, upserts_df)
