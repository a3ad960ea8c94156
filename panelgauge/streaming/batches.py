"""Helpers for reading file streams and committing each micro-batch to a warehouse exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from panelgauge.sources.tables import Table
from panelgauge.sources.warehouse import Transaction, Warehouse

# Number of similarly sized folders that are compacted into one.
FOLDERS_BEFORE_COMPACTION = 16

BatchHandler = Callable[[Transaction, DataFrame], None]


def read_parquet_stream(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from `folder` using the table's declared schema."""
    reader = spark.readStream.schema(table.ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def publish_batches(
    stream: DataFrame, warehouse: Warehouse, name: str, update: BatchHandler
) -> DataStreamWriter:
    """Build a writer that commits one release per batch. The caller sets a trigger and starts it.

    The batch ID is committed with the data, so a batch that Spark replays after a failure is
    detected and skipped. The checkpoint is stored inside the warehouse because the two must stay
    in sync.
    """
    marker_key = f"stream:{name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if warehouse.current().marks.get(marker_key, -1) < batch_id:
            with warehouse.publishing() as txn:
                update(txn, batch_df)
                txn.marks[marker_key] = batch_id
        else:
            warehouse.rebind()

    checkpoint_path = warehouse.path("_streams", name)
    return stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_path
    )


def append_and_compact(
    txn: Transaction,
    table: Table,
    rows: DataFrame,
    compact: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Append rows to a table and periodically merge its latest folders using `compact`.

    Compaction is tiered: every `FOLDERS_BEFORE_COMPACTION` folders in one tier are merged into a
    single folder in the next, so each row is rewritten a logarithmic number of times.
    """
    marker_key = f"batches:{table.name}"
    count = txn.marks[marker_key] = txn.marks.get(marker_key, 0) + 1
    num_to_merge = 0
    while count % FOLDERS_BEFORE_COMPACTION == 0:
        count = count // FOLDERS_BEFORE_COMPACTION
        num_to_merge = num_to_merge + FOLDERS_BEFORE_COMPACTION - 1
    if num_to_merge:
        rows = compact(txn.take_newest(table, num_to_merge).union(table.conform(rows)))
    txn.append({table: rows})


def append_and_compact_partitions(
    txn: Transaction, table: Table, values: list, rows: DataFrame
) -> None:
    """Append rows to the given partitions and compact any that have become fragmented."""
    fragmented = [
        v
        for v in values
        if len(txn.pieces(table, [v])) + 1 >= FOLDERS_BEFORE_COMPACTION
    ]
    combined_df = txn.read_partitions(table, fragmented).union(table.conform(rows))
    txn.replace_partitions(
        table, fragmented, combined_df.hint("rebalance", *table.partition_by)
    )
