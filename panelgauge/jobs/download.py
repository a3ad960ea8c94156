"""Download from the remote service and land the raw responses for validation during ingestion."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelgauge.operators.keys import add_row_numbers
from panelgauge.plans.deliveries import read_classified_pages
from panelgauge.runtime import create_local_dataframe, materialize
from panelgauge.sources import files, responses
from panelgauge.sources.catalog import Catalog
from panelgauge.sources.service import (
    PagedService,
    fetch_pages,
    fetch_requests,
    read_figures,
)
from panelgauge.sources.tables import (
    COUNTRY_PAGES,
    INDICATOR_PAGES,
    Table,
    input_path,
    read_input,
)
from panelgauge.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FAILED_CALLS = Table(
    "failed_calls",
    "request_id BIGINT, indicator_code STRING, page_no INT, http_status INT, reason STRING",
)


def download(
    spark: SparkSession, catalog: Catalog, service: PagedService, landing_dir: str
) -> DataFrame:
    """Fetch the country list and every catalogued indicator, and append them to the landed pages.

    Returns this download's page and record counts per request and validation status (`verdict`).
    """
    indicator_codes = [None, *catalog.codes.values()]
    first_id = _next_available_id(spark, landing_dir, INDICATOR_PAGES, "request_id")
    requests = create_local_dataframe(
        spark,
        enumerate(indicator_codes, start=first_id),
        "request_id BIGINT, indicator_code STRING",
    )
    responses_df = fetch_requests(requests, service, judge=True)
    is_country_list = F.isnull("indicator_code")
    _land_responses(responses_df.filter(is_country_list), landing_dir, COUNTRY_PAGES)
    _land_responses(responses_df.filter(~is_country_list), landing_dir, INDICATOR_PAGES)

    feed = F.when(is_country_list, "countries").otherwise("indicators").alias("feed")
    return responses_df.groupBy(feed, "indicator_code", "verdict").agg(
        F.count("*").alias("pages"), F.sum("records").alias("records")
    )


@dataclass(frozen=True)
class ResumeResult:
    """Result of a resumed download: its landed `calls` and the pages still missing (`lacking`)."""

    calls: DataFrame
    lacking: DataFrame


def resume_download(
    spark: SparkSession,
    service: PagedService,
    landing_dir: str,
    planned_requests: DataFrame | None = None,
) -> ResumeResult:
    """Fetch only the indicator pages missing from the landed requests and `planned_requests`.

    Page 1 of each request is fetched first, and any response may reveal more pages. Each missing
    page is requested once. Both successful and failed responses are appended, so a later run can
    resume from that point.
    """
    first_id = _next_available_id(spark, landing_dir, INDICATOR_PAGES, "page_id")
    if planned_requests is not None:
        planned_requests = planned_requests.dropna(subset="indicator_code")

    def load_classified_pages(min_page_id: int | None) -> DataFrame:
        pages = read_classified_pages(spark, landing_dir, INDICATOR_PAGES)
        pages = (
            pages
            if min_page_id is None
            else pages.filter(F.col("page_id") >= min_page_id)
        )
        size_cols = {
            "records": responses.record_count_expr(),
            "body_bytes": F.octet_length("body"),
        }
        return materialize(pages.withColumns(size_cols).drop("body", "listing"))

    classified_pages = load_classified_pages(None)
    not_attempted_this_run = F.isnull("last_page_id") | (
        F.col("last_page_id") < first_id
    )
    while True:
        missing_pages = materialize(
            responses.find_missing_pages(classified_pages, planned_requests)
        )
        pending_pages = missing_pages.filter(not_attempted_this_run)
        if (min_page_no := pending_pages.agg(F.min("page_no")).first()[0]) is None:
            break
        responses_df = fetch_pages(
            (
                pending_pages.filter(F.col("page_no") == 1)
                if min_page_no == 1
                else pending_pages
            ),
            service,
        )
        classified_pages = classified_pages.union(
            load_classified_pages(
                _land_responses(responses_df, landing_dir, INDICATOR_PAGES)
            )
        )

    incomplete_requests = missing_pages.select(
        "request_id", F.lit(False).alias("request_complete")
    ).distinct()
    if incomplete_count := incomplete_requests.count():
        log.warning("%d requests are still incomplete", incomplete_count)
    join_keys = ["request_id", "page_no"]
    calls = (
        classified_pages.filter(F.col("page_id") >= first_id)
        .withColumn("body_bytes", F.col("body_bytes").cast("long"))
        .select(
            *join_keys,
            "indicator_code",
            "http_status",
            "verdict",
            "records",
            "body_bytes",
        )
        .join(
            classified_pages.groupBy(*join_keys).agg(F.count("*").alias("attempts")),
            join_keys,
        )
        .join(incomplete_requests, "request_id", "left")
        .fillna({"request_complete": True})
    )
    return ResumeResult(calls, missing_pages.drop("last_page_id"))


def fetch_observations(
    requests: DataFrame, service: PagedService, warehouse: Warehouse
) -> DataFrame:
    """Return observations from all complete requests without landing them; publish failed calls."""
    result = read_figures(requests, service)
    with warehouse.publishing() as txn:
        txn.replace({FAILED_CALLS: result.failed_calls})
    if failed_count := txn.read(FAILED_CALLS).count():
        log.warning(
            "%d calls failed; they are listed in %s",
            failed_count,
            *txn.paths(FAILED_CALLS),
        )
    return result.figures


def _land_responses(responses_df: DataFrame, landing_dir: str, table: Table) -> int:
    """Append responses to the landing table with new page ids, and return the first new id."""
    first_id = _next_available_id(
        responses_df.sparkSession, landing_dir, table, "page_id"
    )
    pages = add_row_numbers(
        responses_df, ["request_id", "page_no"], "page_id", first_id
    )
    table.conform(pages).write.parquet(input_path(landing_dir, table), mode="append")
    return first_id


def _next_available_id(
    spark: SparkSession, landing_dir: str, table: Table, id_col: str
) -> int:
    if not files.find_last_glob_match(spark, input_path(landing_dir, table)):
        return 1
    return (
        read_input(spark, landing_dir, table).agg(F.max(id_col)).first()[0] or 0
    ) + 1
