"""Daily counts of received, valid and missing observations, updated incrementally from the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from panelgauge.operators.periods import get_distinct_periods
from panelgauge.runtime import materialize
from panelgauge.sources.feed import rejection_reason_expr, fetch_day_expr
from panelgauge.sources.tables import Table
from panelgauge.sources.warehouse import Transaction, Warehouse
from panelgauge.streaming.batches import append_and_compact_partitions, publish_batches

COUNTED_RECORDS = Table(
    "counted_records", "fetch_day DATE, record_id BIGINT", partition_by=("fetch_day",)
)
DAILY_COUNTS = Table(
    "feed_daily_counts",
    "fetch_day DATE, indicator_code STRING, records BIGINT, valid_records BIGINT,"
    " missing_values BIGINT, bad_keys BIGINT",
)


def monitor_feed(feed: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain `DAILY_COUNTS`, counting each record once on its UTC fetch day, even if late."""
    return publish_batches(feed, warehouse, "monitor_feed", count_batch)


def count_batch(draft: Transaction, batch: DataFrame) -> None:
    """Deduplicate the batch against earlier batches and add the new records to the daily counts.

    Spark's streaming deduplication would keep every ID in executor state indefinitely and shuffle
    all duplicates of a record to one task. Instead, IDs are stored in a table partitioned by day.
    Duplicates share a fetch day, so a batch only reads and compacts the partitions for its days.
    """
    records_df = batch.select(
        fetch_day_expr().alias("fetch_day"),
        "record_id",
        "indicator_code",
        rejection_reason_expr().alias("defect"),
    )
    fetch_days = get_distinct_periods(records_df, "fetch_day")
    seen_ids_df = draft.read_partitions(COUNTED_RECORDS, fetch_days)
    new_df = materialize(
        records_df.dropDuplicates(["record_id"]).join(
            seen_ids_df, "record_id", "left_anti"
        )
    )
    append_and_compact_partitions(draft, COUNTED_RECORDS, fetch_days, new_df)

    rejection_reason = F.col("defect")
    group_cols = ["fetch_day", "indicator_code"]
    batch_counts_df = new_df.groupBy(*group_cols).agg(
        F.count("*").alias("records"),
        F.count_if(rejection_reason.isNull()).alias("valid_records"),
        F.count_if(rejection_reason == "missing_value").alias("missing_values"),
        F.count_if(rejection_reason == "bad_key").alias("bad_keys"),
    )
    sum_exprs = [
        F.sum(name).alias(name)
        for name in batch_counts_df.columns
        if name not in group_cols
    ]
    combined_df = draft.read_or_empty(DAILY_COUNTS).unionByName(batch_counts_df)
    draft.replace({DAILY_COUNTS: combined_df.groupBy(*group_cols).agg(*sum_exprs)})
