"""Validate the raw responses and quarantine invalid pages and records for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelgauge.plans.deliveries import read_classified_pages
from panelgauge.runtime import materialize
from panelgauge.sources import responses
from panelgauge.sources.tables import (
    COUNTRY_PAGES,
    INDICATOR_PAGES,
    QUARANTINED_PAGES,
    QUARANTINED_RECORDS,
    Table,
)
from panelgauge.sources.warehouse import Warehouse


def response_audit(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Audit every raw page, quarantining failed and malformed ones with their response bodies."""

    def audit_feed(feed: str, table: Table) -> DataFrame:
        return read_classified_pages(spark, data_dir, table).select(
            F.lit(feed).alias("feed"),
            "page_id",
            "http_status",
            "verdict",
            responses.record_count_expr().alias("records"),
            F.when(~responses.is_usable(), F.col("body")).alias("body"),
        )

    all_pages = audit_feed("countries", COUNTRY_PAGES).union(
        audit_feed("indicators", INDICATOR_PAGES)
    )
    audit = materialize(all_pages)
    rejected_pages = audit.filter(~responses.is_usable()).withColumnRenamed(
        "verdict", "reason"
    )
    with Warehouse(spark, root).publishing() as txn:
        txn.replace({QUARANTINED_PAGES: rejected_pages})
    return audit.select("feed", "page_id", "verdict", "records")


def rejected_records(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Quarantine invalid records from valid indicator pages, with their rejection reasons."""
    parsed_records = responses.parse_observation_records(
        read_classified_pages(spark, data_dir, INDICATOR_PAGES)
    )
    with Warehouse(spark, root).publishing() as txn:
        txn.replace(
            {QUARANTINED_RECORDS: responses.get_rejected_records(parsed_records)}
        )
    return txn.read(QUARANTINED_RECORDS).drop("feed")
