"""Rescore job: refit the model on selected features and overwrite the results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from panelgauge.economy import FEATURES, RESCORE_FEATURES
from panelgauge.errors import SchemaMismatchError
from panelgauge.jobs import exports
from panelgauge.jobs.progress import ProgressCallback, log_progress
from panelgauge.jobs.results import write_results
from panelgauge.sources import tables
from panelgauge.sources.facts import get_current_rows, get_superseded_rows
from panelgauge.sources.warehouse import Transaction, Warehouse


def rescore_stored_facts(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    features: Sequence[str] = RESCORE_FEATURES,
) -> DataFrame:
    """Rescore the facts in `data_dir` without modifying them; return the new score table."""
    facts = tables.read_input(spark, data_dir, tables.FACT_ECONOMIC)
    dimension = tables.read_input(spark, data_dir, tables.DIM_COUNTRY)
    with exports.publishing(Warehouse(spark, root)) as txn:
        write_rescore(txn, facts, dimension, features)
    return txn.read(tables.FACT_SCORES).drop("id")


def write_rescore(
    txn: Transaction,
    facts: DataFrame,
    dimension: DataFrame,
    features: Sequence[str] = RESCORE_FEATURES,
    progress: ProgressCallback = log_progress,
) -> None:
    """Overwrite scores and movers, register their exports, and store superseded facts separately.

    Unselected features pass through without imputation and don't affect the results.
    """
    if unknown := [name for name in features if name not in FEATURES]:
        raise SchemaMismatchError(f"the facts have no feature {unknown}")
    write_results(txn, get_current_rows(facts), dimension, features, progress)
    txn.replace({tables.SUPERSEDED_FACTS: get_superseded_rows(facts)})
    exports.register_exports(txn, [tables.SCORES_CSV, tables.MOVERS_CSV])
