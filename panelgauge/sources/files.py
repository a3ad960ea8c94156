"""Read and write Parquet, CSV and small text files on the cluster's file system."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import date
from functools import reduce
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelgauge.functions.text import quoted
from panelgauge.runtime import create_local_dataframe, resolve_hadoop_path
from panelgauge.sources.tables import Table

# RFC 4180 in UTF-8: quotes are doubled, fields may span lines, and whitespace is not trimmed.
# Nulls and empty strings are both written as an empty field, which reads back as null.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
FORMAT_OPTIONS = {"parquet": {}, "csv": CSV_OPTIONS}
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Only the DataSource V2 Parquet reader supports aggregate pushdown to footer statistics.
FOOTER_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def write_folder(
    rows: DataFrame, table: Table, path: str, mode: str = "errorifexists"
) -> None:
    """Write rows with the table's format and partitioning. By default, fail if the path exists."""
    options = FORMAT_OPTIONS[table.file_format]
    if table.compression:
        options = options | {"compression": table.compression}
    rows.write.save(path, table.file_format, mode, list(table.partition_by), **options)


def read_folders(spark: SparkSession, table: Table, paths: Sequence[str]) -> DataFrame:
    """Read folders, or individual partitions of them, with the table's declared schema."""
    if not paths:
        return create_local_dataframe(spark, [], table.ddl)

    def load(scan_paths: Sequence[str], **options: str) -> DataFrame:
        options |= FORMAT_OPTIONS[table.file_format]
        return spark.read.load(
            list(scan_paths), table.file_format, table.ddl, **options
        )

    if not table.partition_by:
        return load(paths)
    paths_by_folder = groupby(paths, lambda path: _split_partition_path(table, path)[0])
    scans = [
        load(list(scan_paths), basePath=folder)
        for folder, scan_paths in paths_by_folder
    ]
    return reduce(DataFrame.unionByName, scans).select(*table.schema.names)


def read_max_from_footers(
    spark: SparkSession, paths: Sequence[str], column: str
) -> DataFrame:
    """Return the maximum of a non-null BIGINT column from Spark-written Parquet footers.

    No rows are scanned. The query runs in a separate session to leave the caller's configuration
    unchanged. Non-Spark settings, such as file system credentials, are copied to that session.
    """
    session = spark.newSession()
    inherited_conf = {
        k: v for k, v in spark.conf.getAll.items() if not k.startswith("spark.")
    }
    for name, value in (inherited_conf | FOOTER_SETTINGS).items():
        session.conf.set(name, value)
    reader = session.read.schema(f"{quoted(column)} BIGINT").option(
        "recursiveFileLookup", True
    )
    return reader.parquet(*paths).agg(F.max(column))


def build_folders_query(spark: SparkSession, table: Table, paths: Sequence[str]) -> str:
    """Build the SQL equivalent of `read_folders` for a Parquet table, for use in a view."""
    column_types = {field.name: field.dataType.simpleString() for field in table.schema}

    def build_select(literals: dict[str, str]) -> str:
        return "SELECT " + ", ".join(
            f"CAST({literals.get(name, quoted(name))} AS {dtype}) AS {quoted(name)}"
            for name, dtype in column_types.items()
        )

    def build_scan(path: str) -> str:
        partition_value = _split_partition_path(table, path)[1]
        literal = "NULL" if partition_value == NULL_PARTITION else repr(partition_value)
        literals = {table.partition_by[0]: literal} if partition_value else {}
        return f"{build_select(literals)} FROM parquet.{quoted(path)}"

    # An empty partitioned write produces no data files from which SQL could infer the schema.
    scans = [
        build_scan(path)
        for path in paths
        if find_last_glob_match(spark, f"{path}/[!_.]*")
    ]
    return (
        " UNION ALL ".join(scans)
        or f"{build_select(dict.fromkeys(column_types, 'NULL'))} WHERE false"
    )


def format_partition_name(table: Table, value: int | date | None) -> str:
    """Return the Hive-style folder name that Spark uses for a partition value."""
    return f"{table.partition_by[0]}={NULL_PARTITION if value is None else value}"


def _split_partition_path(table: Table, path: str) -> tuple[str, str]:
    """Return the base path and partition value, or `(path, "")` for a non-partition path."""
    base_path, _, name = path.rpartition("/")
    column, _, value = name.partition("=")
    return (base_path, value) if column in table.partition_by else (path, "")


def qualify_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def find_last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last path in sort order that matches a glob pattern, or None."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    fs, pattern = resolve_hadoop_path(spark, f"{folder}/*")
    return [entry.getPath().getName() for entry in fs.globStatus(pattern) or ()]


def extent(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the number of files under a path and their total size in bytes."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create a text file atomically. Return False if the path already exists."""
    fs, target_path = resolve_hadoop_path(spark, path)
    temp_path = target_path.suffix(f".{uuid.uuid4().hex}.pending")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    return not fs.exists(target_path) and fs.rename(temp_path, target_path)
