"""Spark session setup and helpers for storing intermediate data."""

from __future__ import annotations

import atexit
import math
import os
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from typing import TypeVar

import pyarrow as pa
from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelgauge.errors import PanelError, TooManyRowsError

T = TypeVar("T")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Target input size per bucket, and the smaller size allowed when cores would otherwise be idle.
BUCKET_BYTES = 256 << 20
SMALL_BUCKET_BYTES = 1 << 20

# Performance settings only; they never affect results.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Loopback TCP adds latency to every Python task and collect, which adds up over many short jobs.
# Clusters keep their own setting, as a container's directory may exceed the socket path length limit.
LOCAL_DEFAULTS = {
    "spark.python.unix.domain.socket.enabled": str(os.name == "posix").lower()
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("panelgauge")
    if master:
        builder = builder.master(master).config(
            map=LOCAL_DEFAULTS if _is_local_master(master) else {}
        )
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return True if the session runs in local mode."""
    return _is_local_master(spark.sparkContext.master)


def _is_local_master(master: str) -> bool:
    return master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, which all executors must be able to access.

    Only a local session, which runs on a single machine, may fall back to a temporary directory.
    That directory is deleted when the process exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise PanelError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = _get_temp_folder()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def _get_temp_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="panelgauge-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory so that the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_iteration(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` and reset the plan statistics, for use in iterative joins.

    A checkpoint inherits its plan's size estimate, which for a join is the product of both sides'
    estimates. In a loop, its digit count grows exponentially until it exhausts the heap. Rebuilding
    the DataFrame from the checkpointed RDD discards the estimate.
    """
    spark = rows.sparkSession
    checkpointed_jdf = materialize(rows)._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(
            checkpointed_jdf.javaRDD(), checkpointed_jdf.schema()
        ),
        spark,
    )


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Mark a directory already written at a `make_scratch_path` location for deletion on exit."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)


def store(rows: DataFrame, prefix: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize `rows` as Parquet so that later scans can prune columns and partitions.

    The output directory is deleted when the application exits.
    """
    spark = rows.sparkSession
    path = make_scratch_path(spark, prefix)
    rows.write.parquet(path, partitionBy=list(partition_by))
    remove_at_exit(spark, path)
    stored = spark.read.schema(rows.schema).parquet(path)
    return stored.select(*rows.columns) if partition_by else stored


def store_bucketed(
    rows: DataFrame,
    prefix: str,
    key: str,
    num_buckets: int,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Store `rows` bucketed by `key`, so later joins, aggregations and windows on it avoid a shuffle.

    Input repartitioned into `num_buckets` by `key` produces one file per bucket and partition.
    Bucketing metadata lives in the catalog, so the table is registered until the application exits.
    """
    spark = rows.sparkSession
    path = make_scratch_path(spark, prefix)
    table_name = f"{prefix}_{uuid.uuid4().hex}"
    writer = rows.write.bucketBy(num_buckets, key).sortBy(key)
    writer.saveAsTable(table_name, "parquet", partitionBy=list(partition_by), path=path)
    remove_at_exit(spark, path)
    atexit.register(_drop_table, spark, table_name)
    return spark.table(table_name).select(*rows.columns)


def _drop_table(spark: SparkSession, name: str) -> None:
    # The catalog may be unavailable if the session has already been stopped.
    with suppress(Py4JError, PySparkException, ConnectionError):
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def estimate_bucket_count(rows: DataFrame) -> int:
    """Estimate a bucket count from the input size of `rows`, capped at the shuffle partition count."""
    spark = rows.sparkSession
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size())
    )
    parallelism = min(
        input_bytes / SMALL_BUCKET_BYTES, spark.sparkContext.defaultParallelism
    )
    limit_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    target_buckets = math.ceil(max(input_bytes / BUCKET_BYTES, parallelism, 1))
    return min(target_buckets, *(int(spark.conf.get(key)) for key in limit_keys))


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def broadcast_if_small(lookup: DataFrame, max_rows: int) -> DataFrame:
    """Materialize a join's smaller side and add a broadcast hint if it has at most `max_rows` rows.

    Adaptive query execution (AQE) would choose the same plan, but only after shuffling the larger
    side. Above the limit, a shuffle join is used and AQE handles skewed keys.
    """
    materialized = materialize(lookup)
    return (
        materialized.hint("broadcast")
        if materialized.count() <= max_rows
        else materialized
    )


def ensure_min_parallelism(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition `rows` across all cores if it has too few partitions for downstream work.

    Input with enough partitions, such as any large scan, is returned without a shuffle.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism, *partition_cols)
        if rows.rdd.getNumPartitions() * 2 <= parallelism
        else rows
    )


def collect_bounded(rows: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect `rows`, raising `TooManyRowsError` instead of truncating if they exceed `max_rows`."""
    collected = rows.limit(max_rows + 1).collect()
    if len(collected) > max_rows:
        raise TooManyRowsError(f"{description} has more than {max_rows} rows")
    return collected


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so that the optimizer knows its size."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so that small jobs don't queue behind others."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
