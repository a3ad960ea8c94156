"""Model persistence and batch scoring, plus imputation for panels too large for exact medians."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelgauge.economy import COUNTRIES
from panelgauge.operators.placement import SegmentModel
from panelgauge.operators.scoring import ScoreModel
from panelgauge.operators.segments import SEGMENT_COLUMNS
from panelgauge.operators.sketches import impute_missing_values_approx
from panelgauge.plans.deliveries import wide_panel
from panelgauge.plans.facts import load_country_panel
from panelgauge.plans.scores import score_countries
from panelgauge.plans.segments import build_country_segmentation
from panelgauge.sources.tables import FILLED_PANEL, SCORE_MODEL, SEGMENT_MODEL
from panelgauge.sources.warehouse import Snapshot, Warehouse


def save_model(warehouse: Warehouse, model: ScoreModel) -> None:
    with warehouse.publishing() as txn:
        txn.replace({SCORE_MODEL: model.to_frame(warehouse.spark)})


def load_model(snapshot: Snapshot) -> ScoreModel:
    return ScoreModel.from_frame(snapshot.read(SCORE_MODEL))


def save_segments(warehouse: Warehouse, model: SegmentModel) -> None:
    """Publish the segment centroids together with the score model they depend on."""
    models = {SCORE_MODEL: model.scoring, SEGMENT_MODEL: model}
    with warehouse.publishing() as txn:
        txn.replace({table: m.to_frame(warehouse.spark) for table, m in models.items()})


def load_segments(snapshot: Snapshot) -> SegmentModel:
    return SegmentModel.from_frame(snapshot.read(SEGMENT_MODEL), load_model(snapshot))


def apply_saved_model(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Fit a model on the stored facts, save and reload it, then score the feed without refitting.

    Values outside the fitted ranges aren't clipped, so a score can fall outside 0 to 100; such rows
    are flagged `out_of_range`.
    """
    warehouse = Warehouse(spark, root)
    save_model(warehouse, score_countries(spark, data_dir, names=False).model)
    model = load_model(warehouse.current())
    scores = model.apply(wide_panel(spark, data_dir, names=False), COUNTRIES)
    return scores.select(
        *COUNTRIES.key, "score", model.out_of_range().alias("out_of_range")
    )


def apply_saved_segments(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Fit a segment model on the stored facts, save and reload it, then apply it to the feed.

    Each country is assigned a segment from its latest year in the feed, returned as `segment_year`.
    """
    warehouse = Warehouse(spark, root)
    save_segments(
        warehouse, build_country_segmentation(spark, data_dir, names=False).model
    )
    model = load_segments(warehouse.current())
    assignments = model.apply(wide_panel(spark, data_dir, names=False), COUNTRIES)
    segment_year = F.col("segment_period").alias("segment_year")
    return assignments.select(*COUNTRIES.key, "score", segment_year, *SEGMENT_COLUMNS)


def approx_median_fill(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the panel imputed with approximate global medians; return the imputation summary."""
    imputed, summary = impute_missing_values_approx(
        load_country_panel(spark, data_dir), COUNTRIES
    )
    with Warehouse(spark, root).publishing() as txn:
        txn.replace({FILLED_PANEL: imputed})
    return summary
