"""SCD Type 2 history of the country dimension, tracking name, region and income level changes.

The warehouse stores every source listing alongside the versions. A late-arriving page can fall
within a version's validity interval, and splitting it requires the listings before and after.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelgauge.errors import PanelError
from panelgauge.operators.keys import KeySet, keep_first_per_key
from panelgauge.operators.merge import filter_new_rows
from panelgauge.operators.versions import build_scd2_history, validate_scd2_history
from panelgauge.runtime import materialize, ensure_min_parallelism
from panelgauge.sources import responses
from panelgauge.sources.dimension import ATTRIBUTES
from panelgauge.sources.responses import LISTING_ORDER
from panelgauge.sources.tables import COUNTRY_PAGES, Table, read_input
from panelgauge.sources.warehouse import Warehouse

_ATTRIBUTES = "name STRING, region STRING, income_level STRING"
LISTINGS = Table(
    "country_listings",
    f"code STRING, {_ATTRIBUTES}, fetched_at TIMESTAMP, page_id BIGINT, record_no INT",
)
HISTORY = Table(
    "dim_country_history",
    f"code STRING, version_no INT, {_ATTRIBUTES}, valid_from TIMESTAMP, last_seen TIMESTAMP,"
    " valid_to TIMESTAMP",
)


def dimension_history(
    spark: SparkSession, data_dir: str, root: str | None = None, batches: int = 3
) -> DataFrame:
    """Load the raw country pages in batches by ascending page id, and return the stored history.

    The first batch is then replayed to verify that the load is idempotent.
    """
    warehouse = Warehouse(spark, root)
    pages = read_input(spark, data_dir, COUNTRY_PAGES)
    min_id, max_id = (
        bound or 0 for bound in pages.agg(F.min("page_id"), F.max("page_id")).first()
    )
    bounds = [min_id + (max_id + 1 - min_id) * i // batches for i in range(batches + 1)]
    batch_dfs = [
        pages.filter(F.col("page_id").between(low, high - 1))
        for low, high in pairwise(bounds)
    ]
    for batch_df in batch_dfs:
        merge_country_pages(batch_df, warehouse.root)
    if merge_country_pages(batch_dfs[0], warehouse.root):
        raise PanelError("loading a batch of country pages again changed the history")
    return warehouse.current().read_or_empty(HISTORY)


def merge_country_pages(pages: DataFrame, root: str) -> int:
    """Merge a batch of country pages into the history at `root`; return the affected code count.

    Versions are recomputed only for codes with a new listing, and no other stored row is shuffled.
    They are validated and then published together with their listings. Nothing is published if the
    batch has no new listings.
    """
    warehouse = Warehouse(pages.sparkSession, root)
    classified_pages = responses.classify_pages(
        ensure_min_parallelism(pages, "page_id")
    )
    incoming = responses.accepted(
        responses.parse_country_records(classified_pages, keep_text=False)
    )
    existing = warehouse.current().read_or_empty(LISTINGS)
    new_listings = materialize(
        filter_new_rows(
            materialize(LISTINGS.conform(incoming)), existing, LISTING_ORDER
        )
    )
    affected_keys = KeySet(new_listings, ["code"])
    if not affected_keys.count:
        return 0
    with warehouse.publishing() as txn:
        txn.create([HISTORY])
        txn.append({LISTINGS: new_listings.sortWithinPartitions("code")})
        listings = affected_keys.matching(txn.read(LISTINGS))
        deduplicated = materialize(
            keep_first_per_key(listings, ["code", "fetched_at"], LISTING_ORDER)
        )
        versions = materialize(
            build_scd2_history(deduplicated, "code", "fetched_at", ATTRIBUTES)
        )
        validate_scd2_history(versions, "code")
        txn.replace(
            {HISTORY: affected_keys.others(txn.read(HISTORY)).unionByName(versions)}
        )
    return affected_keys.count
