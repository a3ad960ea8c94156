"""A directory of tables with atomic multi-table commits.

Spark's overwrite mode deletes a table before writing the new one, so a job that fails in between
loses the data, and two tables cannot be updated atomically. Here every write goes to a new folder,
and a small versioned *release* manifest, written last, lists the active folders:

    <root>/<table>/<folder>/part-*
    <root>/_releases/0000000007.json

Data files are never modified or deleted, so readers of older releases get snapshot isolation.
A warehouse supports one writer at a time. Exports for external consumers go in `<root>/outputs`.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from panelgauge.errors import MissingTableError, PublishConflictError
from panelgauge.functions.text import quoted
from panelgauge.operators.keys import KeySet, require_unique
from panelgauge.runtime import run_concurrently, make_scratch_path
from panelgauge.sources import files
from panelgauge.sources.outputs import Outputs
from panelgauge.sources.tables import Table


@dataclass
class Snapshot:
    """A point-in-time view of the tables, with job progress markers in `marks`.

    Each entry in `folders` is a whole folder or one of its partitions. `exposed` holds the schema
    and partition columns of each table registered as a SQL view.
    """

    warehouse: Warehouse
    number: int
    folders: dict[str, list[str]]
    marks: dict[str, int | str]
    exposed: dict[str, list]

    def has(self, table: Table) -> bool:
        return table.name in self.folders

    def paths(self, table: Table) -> list[str]:
        if not self.has(table):
            raise MissingTableError(f"{self.warehouse.root} has no table {table.name}")
        return [
            self.warehouse.path(table.name, folder)
            for folder in self.folders[table.name]
        ]

    def read(self, table: Table) -> DataFrame:
        return files.read_folders(self.warehouse.spark, table, self.paths(table))

    def read_or_empty(self, table: Table) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist."""
        paths = self.paths(table) if self.has(table) else []
        return files.read_folders(self.warehouse.spark, table, paths)


class Transaction(Snapshot):
    """An uncommitted release. Writes run eagerly but are hidden from other readers until commit."""

    def __init__(self, base: Snapshot) -> None:
        super().__init__(
            warehouse=base.warehouse,
            number=base.number + 1,
            folders=dict(base.folders),
            marks=dict(base.marks),
            exposed=dict(base.exposed),
        )
        self.touched: dict[str, Table] = {}

    def create(self, tables: Iterable[Table]) -> None:
        """Create the tables if they do not exist, and register each as a SQL view on commit."""
        for table in tables:
            self.folders.setdefault(table.name, [])
            self.touched[table.name] = table
            self.exposed[table.name] = [table.ddl, list(table.partition_by)]

    def drop(self, tables: Iterable[Table]) -> None:
        """Truncate the tables. Earlier releases are unaffected."""
        for table in tables:
            self.folders[table.name] = []
            self.touched[table.name] = table

    def replace(self, dfs_by_table: Mapping[Table, DataFrame]) -> None:
        """Overwrite each table with a DataFrame, which may be derived from its current rows."""
        self.drop(dfs_by_table)
        self.append(dfs_by_table)

    def take_newest(self, table: Table, num_folders: int) -> DataFrame:
        """Remove the latest `num_folders` from the manifest and return their rows for rewriting."""
        entries = self.folders.get(table.name, [])
        latest_folders = list(
            dict.fromkeys(entry.split("/")[0] for entry in reversed(entries))
        )[:num_folders]
        removed_entries = [
            entry for entry in entries if entry.split("/")[0] in latest_folders
        ]
        self.folders[table.name] = entries[: len(entries) - len(removed_entries)]
        return self._read_entries(table, removed_entries)

    def replace_partitions(
        self, table: Table, partition_values: Collection, df: DataFrame
    ) -> None:
        """Drop the given partitions and append `df`, leaving all other files in place."""
        replaced = set(self.pieces(table, partition_values))
        self.folders[table.name] = [
            f for f in self.folders[table.name] if f not in replaced
        ]
        self.append({table: df})

    def read_partitions(self, table: Table, partition_values: Collection) -> DataFrame:
        """Read the given partitions without listing the files of any others."""
        return self._read_entries(table, self.pieces(table, partition_values))

    def pieces(self, table: Table, partition_values: Collection) -> list[str]:
        """Split the table's manifest entries by partition, in place, and return the matches."""

        def list_partitions(folder: str) -> list[str]:
            names = files.list_child_names(
                self.warehouse.spark, self.warehouse.path(table.name, folder)
            )
            return [f"{folder}/{name}" for name in names if "=" in name]

        self.folders[table.name] = [
            partition
            for entry in self.folders.get(table.name, [])
            for partition in ([entry] if "/" in entry else list_partitions(entry))
        ]
        partition_names = {
            files.format_partition_name(table, value) for value in partition_values
        }
        return [
            entry
            for entry in self.folders[table.name]
            if entry.split("/")[1] in partition_names
        ]

    def append(self, dfs_by_table: Mapping[Table, DataFrame]) -> None:
        """Append a DataFrame to each table after validating its schema and key uniqueness.

        The key check re-evaluates the input, so materialize expensive DataFrames for keyed tables.
        """
        conformed_dfs = {table: table.conform(df) for table, df in dfs_by_table.items()}
        write_tasks = [
            partial(self._add, table, df) for table, df in conformed_dfs.items()
        ]
        run_concurrently(self.warehouse.spark, write_tasks)

    def _read_entries(self, table: Table, entries: list[str]) -> DataFrame:
        paths = [self.warehouse.path(table.name, entry) for entry in entries]
        return files.read_folders(self.warehouse.spark, table, paths)

    def _add(self, table: Table, df: DataFrame) -> None:
        if table.key:
            key_check_df = df
            if self.folders.get(table.name):
                key_check_df = df.union(KeySet(df, table.key).narrow(self.read(table)))
            require_unique(key_check_df, table.key, table.name)
        folder = f"{self.number:010d}-{uuid.uuid4().hex[:8]}"
        files.write_folder(df, table, self.warehouse.path(table.name, folder))
        self.folders[table.name] = [*self.folders.get(table.name, []), folder]
        self.touched[table.name] = table


class Warehouse:
    """Tables stored under `root`, which defaults to a new path in the cluster's shared storage."""

    def __init__(
        self, spark: SparkSession, root: str | None = None, database: str | None = None
    ) -> None:
        self.spark = spark
        self.root = files.qualify_path(
            spark, root or make_scratch_path(spark, "warehouse")
        )
        self.database = (
            database or f"panel_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}"
        )

    @property
    def outputs(self) -> Outputs:
        return Outputs(self.spark, self.path("outputs"))

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def current(self) -> Snapshot:
        """Return the latest snapshot. Read related tables from one snapshot for consistency."""
        manifest_path = files.find_last_glob_match(
            self.spark, self.path("_releases", "*.json")
        )
        if manifest_path is None:
            return Snapshot(self, 0, {}, {}, {})
        return Snapshot(self, **json.loads(files.read_text(self.spark, manifest_path)))

    def read(self, table: Table) -> DataFrame:
        return self.current().read(table)

    @contextmanager
    def publishing(self) -> Iterator[Transaction]:
        """Yield a transaction and commit its writes as one release, only if the block succeeds."""
        txn = Transaction(self.current())
        yield txn
        manifest = {
            name: getattr(txn, name)
            for name in ("number", "folders", "marks", "exposed")
        }
        manifest_path = self.path("_releases", f"{txn.number:010d}.json")
        if not files.create_text(
            self.spark, manifest_path, json.dumps(manifest, indent=2)
        ):
            raise PublishConflictError(f"another job published {manifest_path} first")
        self._bind(
            txn, [table for name, table in txn.touched.items() if name in txn.exposed]
        )

    def superseded(self) -> dict[str, list[str]]:
        """List each table's unused folders from old releases and failed commits, for cleanup."""
        snapshot, unused_folders = self.current(), {}
        for name, entries in snapshot.folders.items():
            active_folders = {entry.split("/")[0] for entry in entries}
            for folder in files.list_child_names(self.spark, self.path(name)):
                if (
                    folder not in active_folders
                    and folder < f"{snapshot.number + 1:010d}"
                ):
                    unused_folders.setdefault(name, []).append(folder)
        return unused_folders

    def sql_name(self, table: Table) -> str:
        return f"{quoted(self.database)}.{quoted(table.name)}"

    def attach(self, tables: Iterable[Table]) -> None:
        """Register views in this session's catalog for tables created in another catalog."""
        self._bind(self.current(), list(tables))

    def rebind(self) -> None:
        """Point all SQL views at the latest release, in case its writer failed before doing so."""
        snapshot = self.current()
        exposed = snapshot.exposed.items()
        self._bind(
            snapshot,
            [
                Table(name, ddl, (), tuple(partition_by))
                for name, (ddl, partition_by) in exposed
            ],
        )

    def _bind(self, snapshot: Snapshot, tables: list[Table]) -> None:
        """Point each table's SQL view at its current folders, using one statement per table."""
        if tables:
            location = self.path("_database").replace("'", "\\'")
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {quoted(self.database)} LOCATION '{location}'"
            )

        def register_view(table: Table) -> None:
            query = files.build_folders_query(self.spark, table, snapshot.paths(table))
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.sql_name(table)} AS {query}")

        run_concurrently(
            self.spark, [partial(register_view, table) for table in tables]
        )
