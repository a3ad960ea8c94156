"""Table definitions and readers for a text corpus."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from panelgauge.runtime import resolve_hadoop_path
from panelgauge.sources.tables import Table, read_input

DOCUMENTS = Table(
    "documents",
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
)
BENCHMARK = Table("benchmark", "item_id BIGINT, text STRING")
CONVERSATIONS = Table(
    "conversations", "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
)

ROW_GROUP_BYTES = 128 << 20
MIN_PARTITION_BYTES = 256 << 10


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_corpus(read_input(spark, data_dir, DOCUMENTS))


def repartition_small_corpus(docs: DataFrame) -> DataFrame:
    """Repartition a corpus that fits in one Parquet row group and would run as a single task.

    Larger corpora are returned unchanged, without a shuffle.
    """
    spark = docs.sparkSession
    files = docs.inputFiles()
    if len(files) != 1:
        return docs
    filesystem, path = resolve_hadoop_path(spark, unquote(files[0]))
    size_bytes = filesystem.getFileStatus(path).getLen()
    num_partitions = min(
        size_bytes // MIN_PARTITION_BYTES, spark.sparkContext.defaultParallelism
    )
    return (
        docs.repartition(num_partitions)
        if num_partitions > 1 and size_bytes <= ROW_GROUP_BYTES
        else docs
    )
