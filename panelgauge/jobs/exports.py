"""CSV exports that stay eventually consistent with the published tables, even if a job fails.

A job only *registers* an export, in the snapshot that contains its source table. The export is
written after that snapshot is published, and then gets a marker listing the table's folders. An
export therefore never exposes unpublished results, and any later job can detect pending exports.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelgauge.jobs.progress import ProgressCallback, log_progress
from panelgauge.runtime import create_local_dataframe
from panelgauge.sources import tables
from panelgauge.sources.outputs import Outputs
from panelgauge.sources.tables import Table
from panelgauge.sources.warehouse import Transaction, Snapshot, Warehouse

EXPORT_SOURCES = {
    tables.PANEL_CSV: tables.FACT_ECONOMIC,
    tables.SCORES_CSV: tables.FACT_SCORES,
    tables.MOVERS_CSV: tables.MOVERS,
}
COMPARISON_SCHEMA = (
    "export STRING, table_rows BIGINT, exported_rows BIGINT, differing_rows BIGINT"
)


def register_exports(txn: Transaction, exports: Iterable[Table]) -> None:
    """Register exports to be kept in sync with their source tables from this snapshot onward."""
    txn.marks.update(
        {f"export:{export.name}": EXPORT_SOURCES[export].name for export in exports}
    )


@contextmanager
def publishing(
    warehouse: Warehouse, progress: ProgressCallback = log_progress
) -> Iterator[Transaction]:
    """Wrap `Warehouse.publishing` and write any pending exports after the commit."""
    with warehouse.publishing() as txn:
        yield txn
    progress("published")
    repair(txn)
    progress("exports")


def states(release: Snapshot) -> dict[Table, str]:
    """Return the state of each registered export: `current`, `stale` or `incomplete`.

    A stale export is complete but comes from an earlier snapshot. An incomplete one is missing, was
    partially written, or has had files added or removed since. Only metadata is read.
    """

    def get_state(export: Table) -> str:
        origin = release.warehouse.outputs.origin(export)
        if origin is None:
            return "incomplete"
        return (
            "current"
            if origin["folders"] == _origin(release, export)["folders"]
            else "stale"
        )

    return {
        export: get_state(export)
        for export in EXPORT_SOURCES
        if f"export:{export.name}" in release.marks
    }


def repair(release: Snapshot) -> list[Table]:
    """Rewrite only the registered exports that are stale or incomplete, and return them."""
    pending = [
        export for export, state in states(release).items() if state != "current"
    ]
    write_exports(release, release.warehouse.outputs, pending)
    return pending


def write_exports(
    release: Snapshot, outputs: Outputs, exports: Iterable[Table]
) -> None:
    """Export tables from a published snapshot and record the lineage of each export."""
    export_dfs = {export: release.read(EXPORT_SOURCES[export]) for export in exports}
    outputs.replace(
        export_dfs, {export: _origin(release, export) for export in export_dfs}
    )


def reconcile_exports(release: Snapshot) -> DataFrame:
    """Compare each complete export with its source table, counting rows found on only one side."""

    def compare_with_source(export: Table) -> DataFrame:
        dfs = release.read(EXPORT_SOURCES[export]), release.warehouse.outputs.read(
            export
        )
        # CSV doesn't distinguish nulls from empty strings.
        columns = [
            F.nullif(name, F.lit("")).alias(name) if dtype == "string" else name
            for name, dtype in dfs[1].dtypes
        ]
        source_df, export_df = (
            df.select(*columns, F.lit(sign).alias("sign"))
            for df, sign in zip(dfs, (1, -1))
        )
        row_counts = (
            source_df.union(export_df)
            .groupBy(*dfs[1].columns)
            .agg(
                *[
                    F.count_if(F.col("sign") == s).alias(n)
                    for s, n in ((1, "own"), (-1, "read"))
                ]
            )
        )
        count_cols = F.col("own"), F.col("read"), F.abs(F.col("own") - F.col("read"))
        return row_counts.agg(
            F.lit(export.name), *[F.coalesce(F.sum(c), F.lit(0)) for c in count_cols]
        )

    complete_exports = [
        export for export, state in states(release).items() if state != "incomplete"
    ]
    empty_df = create_local_dataframe(release.warehouse.spark, [], COMPARISON_SCHEMA)
    return reduce(DataFrame.union, map(compare_with_source, complete_exports), empty_df)


def _origin(release: Snapshot, export: Table) -> dict:
    source = EXPORT_SOURCES[export].name
    return {
        "release": release.number,
        "table": source,
        "folders": release.folders[source],
    }
