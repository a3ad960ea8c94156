"""Assign new data to segments using saved centroids, without refitting.

A refit can move the centroids and reassign entities whose data never changed. A saved model keeps
segment definitions fixed between refits, so a change of segment always reflects a change in data.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import astuple, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelgauge.errors import StaleModelError, InsufficientPointsError
from panelgauge.functions.geometry import nearest_centroid
from panelgauge.functions.text import map_lookup
from panelgauge.operators.scoring import ScoreModel
from panelgauge.runtime import collect_bounded, create_local_dataframe
from panelgauge.spec import PanelSpec

MAX_SEGMENTS = 1000

SEGMENT_MODEL_SCHEMA = "segment_id INT, segment_name STRING, centre ARRAY<DOUBLE>, scaled BOOLEAN, scoring STRING"


def get_segment_coordinates(score_model: ScoreModel, scaled: bool) -> dict[str, Column]:
    """Return the clustering coordinates by name: the imputed features followed by the score."""
    names = [*score_model.names, "score"]
    if not scaled:
        return {name: F.col(name) for name in names}
    values = [
        *(feature.scaled() for feature in score_model.features),
        F.col("score") / 100,
    ]
    return {f"scaled_{name}": value for name, value in zip(names, values)}


@dataclass(frozen=True)
class SegmentModel:
    """Segment names and centroids indexed by id, and the score model they were fitted with."""

    scoring: ScoreModel
    names: tuple[str, ...]
    centres: np.ndarray
    scaled: bool

    @classmethod
    def from_frame(cls, saved_df: DataFrame, score_model: ScoreModel) -> SegmentModel:
        """Load a model from `to_frame` output. It must have been fitted with `score_model`."""
        segments_df = saved_df.select(
            "segment_id", "segment_name", "centre", "scaled", "scoring"
        )
        rows = collect_bounded(segments_df, MAX_SEGMENTS, "the saved segments")
        if not rows:
            raise InsufficientPointsError("the saved model has no segments")
        _, names, centres, scaled, fingerprints = zip(*sorted(rows))
        if set(fingerprints) != {_hash_scoring_model(score_model)}:
            raise StaleModelError(
                "the saved segments were fitted with another score model"
            )
        return cls(score_model, names, np.array(centres), scaled[0])

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [
            (
                segment_id,
                name,
                centre.tolist(),
                self.scaled,
                _hash_scoring_model(self.scoring),
            )
            for segment_id, (name, centre) in enumerate(
                zip(self.names, self.centres, strict=True)
            )
        ]
        return create_local_dataframe(spark, rows, SEGMENT_MODEL_SCHEMA)

    def apply(self, panel: DataFrame, spec: PanelSpec) -> DataFrame:
        """Score a new panel and assign all rows of an entity to the segment of its latest row.

        `segment_period` is the period of that row, so entities with late-arriving data are still
        assigned. A single shuffle by entity serves both imputation and assignment, and no entity's
        segment depends on another's rows. Empty input returns an empty DataFrame.
        """
        scores = self.scoring.apply(panel, spec)
        coordinates = get_segment_coordinates(self.scoring, self.scaled)
        nearest_segment = nearest_centroid(list(coordinates), self.centres)
        entity_window = Window.partitionBy(spec.entity)
        assigned_df = scores.withColumns(coordinates).select(
            *scores.columns,
            F.max(spec.period).over(entity_window).alias("segment_period"),
            F.max_by(nearest_segment, spec.period)
            .over(entity_window)
            .alias("segment_id"),
        )
        segment_name = map_lookup(F.col("segment_id"), dict(enumerate(self.names)))
        return assigned_df.withColumn("segment_name", segment_name)


def _hash_scoring_model(score_model: ScoreModel) -> str:
    return hashlib.sha256(json.dumps(astuple(score_model)).encode()).hexdigest()
