"""Run the ingest, rescore and chart stages in order as a single resumable pipeline."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from panelgauge.economy import COUNTRIES
from panelgauge.errors import PanelError
from panelgauge.jobs import exports
from panelgauge.jobs.charts import write_charts
from panelgauge.jobs.ingest import write_ingest
from panelgauge.jobs.progress import ProgressCallback, log_progress
from panelgauge.jobs.rescore import write_rescore
from panelgauge.sources.catalog import Catalog
from panelgauge.sources.tables import DIM_COUNTRY, FACT_ECONOMIC, FACT_SCORES, MOVERS
from panelgauge.sources.warehouse import Transaction, Warehouse


class RunStopped(PanelError):
    """Raised when a run completes the step named by `stop_after`."""


def run_stages(
    warehouse: Warehouse, data_dir: str, run_id: str, stop_after: str | None = None
) -> list[str]:
    """Run the stages that `run_id` hasn't completed yet, and return their names.

    Each stage reads only what the previous stage published. Its tables and completion marker are
    committed atomically, so an interrupted stage leaves no partial state and is simply rerun.
    Exports left pending by an interruption are written first. `stop_after` names a step, such as
    `rescore/scores` or `rescore/published`, after which to raise `RunStopped`.
    """

    def make_progress_callback(stage: str) -> ProgressCallback:
        def progress(step: str) -> None:
            log_progress(f"{stage}/{step}")
            if f"{stage}/{step}" == stop_after:
                raise RunStopped(f"stopped after {stop_after}")

        return progress

    def run_ingest(txn: Transaction) -> None:
        write_ingest(txn, data_dir, make_progress_callback("ingest"))

    def run_rescore(txn: Transaction) -> None:
        facts = txn.read(FACT_ECONOMIC)
        dimension = txn.read(DIM_COUNTRY)
        write_rescore(txn, facts, dimension, progress=make_progress_callback("rescore"))

    def run_charts(txn: Transaction) -> None:
        write_charts(
            txn, warehouse.outputs, Catalog.read(warehouse.spark, data_dir).labels
        )

    warehouse.rebind()
    exports.repair(warehouse.current())
    executed_stages = []
    for name, stage in {
        "ingest": run_ingest,
        "rescore": run_rescore,
        "charts": run_charts,
    }.items():
        if warehouse.current().marks.get(f"stage:{name}") != run_id:
            with exports.publishing(warehouse, make_progress_callback(name)) as txn:
                stage(txn)
                txn.marks[f"stage:{name}"] = run_id
            executed_stages.append(name)
    return executed_stages


def full_run_with_restart(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_id: str = "recovery-drill",
) -> DataFrame:
    """Exercise recovery by interrupting a run between the score and mover writes, then resuming.

    Returns the final scores, left-joined with each mover's `improvement`.
    """
    warehouse = Warehouse(spark, root)
    with suppress(RunStopped):
        run_stages(warehouse, data_dir, run_id, stop_after="rescore/scores")
    run_stages(Warehouse(spark, warehouse.root), data_dir, run_id)

    snapshot = warehouse.current()
    movers = snapshot.read(MOVERS).select("country_code", "improvement")
    return (
        snapshot.read(FACT_SCORES)
        .join(movers, "country_code", "left")
        .select(*COUNTRIES.key, "region", "score", "segment_name", "improvement")
    )
