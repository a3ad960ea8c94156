"""Store exports, chart data and reports at paths that are stable across runs."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from panelgauge.errors import PanelError
from panelgauge.runtime import run_concurrently
from panelgauge.sources import files
from panelgauge.sources.tables import Table

# Name prefixes of the files that Spark's writers create in an output folder.
WRITER_PREFIXES = ("part-", "_", ".")
COMPLETION_MARKER = "_COMPLETE.json"


@dataclass(frozen=True)
class Outputs:
    """Output datasets for spreadsheets and dashboards, stored in one folder each under `root`.

    Datasets are replaced with Spark's overwrite mode, which is not atomic: a failure can leave one
    incomplete until the job is rerun. If an origin is provided, a completion marker is written
    last, so that readers and downstream jobs can check the dataset's completeness and provenance.
    """

    spark: SparkSession
    root: str

    def path(self, table: Table) -> str:
        return f"{self.root}/{table.name}"

    def names(self) -> list[str]:
        return sorted(files.list_child_names(self.spark, self.root))

    def read(self, table: Table) -> DataFrame:
        return files.read_folders(self.spark, table, [self.path(table)])

    def origin(self, table: Table) -> dict | None:
        """Return a dataset's provenance, or None without a marker matching its file count and size."""
        marker_path = f"{self.path(table)}/{COMPLETION_MARKER}"
        if not files.find_last_glob_match(self.spark, marker_path):
            return None
        text = files.read_text(self.spark, marker_path)
        marker = json.loads(text)
        actual_stats = files.extent(self.spark, self.path(table))
        return (
            marker["origin"]
            if actual_stats == (marker["files"] + 1, marker["bytes"] + len(text))
            else None
        )

    def replace(
        self,
        datasets: Mapping[Table, DataFrame],
        origins: Mapping[Table, dict] | None = None,
    ) -> None:
        """Overwrite each dataset. Fail before writing if any folder contains non-Spark files."""
        for path in map(self.path, datasets):
            names = files.list_child_names(self.spark, path)
            if unexpected_files := [
                name for name in names if not name.startswith(WRITER_PREFIXES)
            ]:
                raise PanelError(
                    f"{path} can't be replaced, since it also holds {unexpected_files[0]}"
                )
        writes = [
            partial(self._write, table, table.conform(df), (origins or {}).get(table))
            for table, df in datasets.items()
        ]
        run_concurrently(self.spark, writes)

    def _write(self, table: Table, df: DataFrame, origin: dict | None) -> None:
        files.write_folder(df, table, self.path(table), "overwrite")
        if origin is not None:
            file_count, total_bytes = files.extent(self.spark, self.path(table))
            marker = json.dumps(
                {"origin": origin, "files": file_count, "bytes": total_bytes}, indent=2
            )
            files.create_text(
                self.spark, f"{self.path(table)}/{COMPLETION_MARKER}", marker
            )
