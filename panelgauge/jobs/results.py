"""Shared step for all scoring jobs: fit the model, then write it with the scores and movers."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelgauge.economy import COUNTRIES, FEATURES, SEGMENT_NAMES
from panelgauge.jobs import exports
from panelgauge.jobs.progress import ProgressCallback, log_progress
from panelgauge.operators.keys import require_unique
from panelgauge.operators.scoring import score_panel
from panelgauge.operators.segments import segment_panel
from panelgauge.plans.facts import current_facts
from panelgauge.sources.dimension import with_attributes
from panelgauge.sources.tables import (
    DIM_COUNTRY,
    FACT_SCORES,
    MOVERS,
    SCORE_MODEL,
    read_input,
)
from panelgauge.sources.warehouse import Transaction, Snapshot, Warehouse

log = logging.getLogger(__name__)


def write_results(
    txn: Transaction,
    facts: DataFrame,
    dimension: DataFrame,
    features: Sequence[str] = FEATURES,
    progress: ProgressCallback = log_progress,
    *,
    segmented: bool = True,
) -> None:
    """Fit once on `features` and overwrite the scores, the movers and the model.

    `facts` must have one row per country and year, and each score row inherits its fact's `id`. All
    years are rewritten because a new observation changes the medians, ranges and weights for every
    year. If `segmented` is false, the segment columns are null.
    """
    scored = score_panel(
        with_attributes(facts, dimension), COUNTRIES.with_features(features)
    )
    for feature in scored.model.features:
        log.info("weight of %s: %.4f", feature.name, feature.weight)
    # Check key uniqueness before joining the segments, so the join only runs for the write.
    require_unique(scored.rows, FACT_SCORES.key, FACT_SCORES.name)
    if segmented:
        scores = segment_panel(scored, SEGMENT_NAMES).all_periods()
    else:
        null_segments = {
            "segment_id": F.lit(None).cast("int"),
            "segment_name": F.lit(None).cast("string"),
        }
        scores = scored.rows.withColumns(null_segments)

    txn.create([FACT_SCORES, MOVERS])
    model_df = scored.model.to_frame(facts.sparkSession)
    txn.replace({FACT_SCORES.unchecked(): scores, SCORE_MODEL: model_df})
    progress("scores")
    movers = scored.movers()
    txn.replace(
        {MOVERS.unchecked(): movers.withColumn("id", F.col("place").cast("long"))}
    )
    progress("movers")


def publish_scores(
    warehouse: Warehouse,
    data_dir: str,
    features: Sequence[str] = FEATURES,
    segmented: bool = True,
) -> Snapshot:
    """Score the facts in `data_dir`; publish scores, movers and the dimension as one snapshot."""
    spark = warehouse.spark
    with exports.publishing(warehouse) as txn:
        txn.create([DIM_COUNTRY])
        txn.replace({DIM_COUNTRY: read_input(spark, data_dir, DIM_COUNTRY)})
        facts = current_facts(spark, data_dir)
        write_results(txn, facts, txn.read(DIM_COUNTRY), features, segmented=segmented)
    return txn
