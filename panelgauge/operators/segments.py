"""Named segments of entities, fitted on the latest period and ordered by mean score."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelgauge.errors import InsufficientPointsError
from panelgauge.functions.geometry import (
    nearest_centroid,
    array_argmin,
    squared_distances,
    with_centroid_set_distances,
)
from panelgauge.functions.text import map_lookup, quoted
from panelgauge.operators import kmeans
from panelgauge.operators.periods import lag_one_period
from panelgauge.operators.placement import SegmentModel, get_segment_coordinates
from panelgauge.operators.scoring import ScoredPanel
from panelgauge.runtime import create_local_dataframe

SEGMENT_COLUMNS = ["segment_id", "segment_name"]


@dataclass(frozen=True)
class Segmentation:
    """A clustering of the latest period on the `coordinates` columns, the last being the score."""

    scored: ScoredPanel
    coordinates: tuple[str, ...]
    clustering: kmeans.Clustering
    names: tuple[str, ...]
    scaled: bool = False

    @property
    def order(self) -> list[int]:
        """The non-empty clusters by ascending mean score; the list index is the segment id."""
        return _sort_clusters_by_mean_score(self.clustering)

    @property
    def model(self) -> SegmentModel:
        """The model for assigning new data to these segments."""
        names = self.names[: len(self.order)]
        centroids = self.clustering.centres[self.order]
        return SegmentModel(self.scored.model, names, centroids, self.scaled)

    @property
    def means(self) -> np.ndarray:
        """The centroid of each segment, indexed by segment id."""
        return self.clustering.means[self.order]

    def latest(self) -> DataFrame:
        """Return the latest period's rows with their segments, without a join."""
        segment_ids = {cluster: segment for segment, cluster in enumerate(self.order)}
        segment = map_lookup(self.clustering.group(self.coordinates), segment_ids)
        name = map_lookup(F.col("segment_id"), dict(enumerate(self.names)))
        return self.scored.latest.withColumn("segment_id", segment).withColumn(
            "segment_name", name
        )

    def all_periods(self) -> DataFrame:
        """Return every scored row with its entity's segment.

        The segment is null for entities missing from the latest period. Both sides of the join
        share the panel's bucketing, so neither is shuffled, regardless of size.
        """
        entity = self.scored.spec.entity
        return self.scored.rows.join(
            self.latest().select(entity, *SEGMENT_COLUMNS), entity, "left"
        )

    def distances(self) -> DataFrame:
        """Return the rows of `latest` with the Euclidean `distance` to their segment's centroid."""
        squared_distance = F.get(
            squared_distances(self.coordinates, self.means), "segment_id"
        )
        return self.latest().withColumn("distance", F.sqrt(squared_distance))

    def centres(self) -> DataFrame:
        """Return one row per segment with its size, centroid coordinates and cost."""
        clusters = self.clustering
        rows = [
            (
                segment,
                self.names[segment],
                clusters.sizes[i],
                *clusters.means[i],
                clusters.costs[i],
            )
            for segment, i in enumerate(self.order)
        ]
        means_ddl = ", ".join(f"{quoted(name)} DOUBLE" for name in self.coordinates)
        schema = f"segment_id INT, segment_name STRING, size BIGINT, {means_ddl}, cost DOUBLE"
        return create_local_dataframe(
            self.scored.rows.sparkSession, rows, schema
        ).withColumns(
            {
                "total_size": F.lit(int(clusters.sizes.sum())).cast("long"),
                "total_cost": F.lit(clusters.total_cost),
            }
        )

    def silhouettes(self) -> DataFrame:
        """Return the rows of `latest` with their squared-distance `silhouette`, from -1 to 1.

        The coefficient compares a point's mean distance to its own segment with that to the nearest
        other segment. The mean squared distance to a segment's points equals the squared distance
        to their centroid plus their mean cost, so no pairwise distances are needed. A point in a
        singleton segment gets 0.
        """
        sizes = self.clustering.sizes[self.order]
        costs = self.clustering.costs[self.order]
        segment = F.col("segment_id")
        distances = F.col("_distances")
        mean_dists = [
            distances[index] + float(cost) for index, cost in enumerate(costs / sizes)
        ]
        size = F.lit(sizes.tolist())[segment]
        intra = F.try_divide(F.array(*mean_dists)[segment] * size, size - 1)
        other_dists = [
            F.when(segment != index, mean) for index, mean in enumerate(mean_dists)
        ]
        inter = F.array_min(F.array(*other_dists))
        silhouette = F.coalesce(
            F.try_divide(inter - intra, F.greatest(inter, intra)), F.lit(0.0)
        )
        return (
            self.latest()
            .withColumn("_distances", squared_distances(self.coordinates, self.means))
            .withColumn("silhouette", silhouette)
            .drop("_distances")
        )

    def consensus(self) -> DataFrame:
        """Count how many k-means runs (`starts`) agree with each latest-period entity's segment.

        Each run numbers its clusters by mean score; `lowest_segment` and `highest_segment` give the
        range of an entity's assignments. All runs are evaluated in one scan, within the panel's
        buckets.
        """
        runs = self.clustering.runs
        entity = self.scored.spec.entity
        segment_ids = F.lit(
            [np.argsort(_sort_clusters_empty_last(run)).tolist() for run in runs]
        )
        vote = segment_ids[F.col("set_no")][array_argmin(F.col("distances"))].alias(
            "vote"
        )
        vote_counts = [
            F.count_if(F.col("vote") == segment) for segment in range(len(self.names))
        ]
        vote_summary = (
            with_centroid_set_distances(
                self.scored.latest, self.coordinates, [run.centres for run in runs]
            )
            .select(entity, "score", "set_no", vote)
            .groupBy(entity, "score")
            .agg(
                F.min_by("vote", "set_no").alias("segment_id"),
                F.count("*").alias("starts"),
                F.array(*vote_counts).alias("votes"),
                F.min("vote").alias("lowest_segment"),
                F.max("vote").alias("highest_segment"),
            )
        )
        name = map_lookup(F.col("segment_id"), dict(enumerate(self.names))).alias(
            "segment_name"
        )
        agreeing = F.get("votes", "segment_id").alias("agreeing_starts")
        bounds = "lowest_segment", "highest_segment"
        return vote_summary.select(
            entity, "score", "segment_id", name, "starts", agreeing, *bounds
        )

    def migration(self) -> DataFrame:
        """Assign all rows to their nearest centroid and count transitions between periods."""
        spec = self.scored.spec
        segment = nearest_centroid(self.coordinates, self.means).alias("to_segment")
        transitions = (
            self.scored.rows.select(*spec.key, segment)
            .withColumn(
                "from_segment", lag_one_period("to_segment", [spec.entity], spec.period)
            )
            .filter(F.isnotnull("from_segment"))
            .groupBy(spec.period, "from_segment", "to_segment")
            .agg(F.count("*").alias("moves"))
        )
        source_total = F.sum("moves").over(
            Window.partitionBy(spec.period, "from_segment")
        )
        return transitions.withColumn("share", F.col("moves") / source_total)


def segment_panel(
    scored: ScoredPanel,
    names: Sequence[str],
    *,
    scaled: bool = False,
    reproducible: bool = False,
) -> Segmentation:
    """Cluster the latest period into one segment per name, in ascending order of mean score.

    Clustering uses the imputed features plus the score. Without scaling, the feature with the
    widest spread dominates the distance; `scaled` first scales all of them to [0, 1]. By default
    the best of ten seeded runs is used. `reproducible` instead uses one run initialized at fixed
    percentiles, which anyone can recompute, and returns fewer segments if a cluster ends up empty.
    """
    axes = get_segment_coordinates(scored.model, scaled)
    if scaled:
        scored = replace(scored, rows=scored.rows.withColumns(axes))
    points, coordinates = scored.latest, list(axes)
    if reproducible:
        clustering = kmeans.fit_kmeans_from_percentiles(points, coordinates, len(names))
    else:
        clustering = kmeans.fit_kmeans_with_restarts(
            points, coordinates, [len(names)]
        ).get(len(names))
    if clustering is None:
        raise InsufficientPointsError(
            f"the latest period has fewer than {len(names)} distinct points"
        )
    return Segmentation(scored, tuple(coordinates), clustering, tuple(names), scaled)


def sweep_segment_counts(scored: ScoredPanel, k_values: Sequence[int]) -> DataFrame:
    """Compare clusterings of the latest period for several values of k, using shared scans."""
    fits = kmeans.fit_kmeans_with_restarts(
        scored.latest, [*scored.model.names, "score"], k_values
    )
    rows = [
        (k, fit.sizes.sum(), fit.total_cost, fit.cost, fit.sizes.min(), fit.sizes.max())
        for k, fit in fits.items()
    ]
    schema = "k INT, points BIGINT, total_cost DOUBLE, cost DOUBLE, smallest BIGINT, largest BIGINT"
    explained = (1 - F.try_divide("cost", "total_cost")).alias("explained")
    return create_local_dataframe(scored.rows.sparkSession, rows, schema).select(
        "k", "points", "total_cost", "cost", explained, "smallest", "largest"
    )


def _sort_clusters_by_mean_score(clusters: kmeans.Clustering) -> list[int]:
    mean_scores = clusters.means[:, -1].round(9)
    return sorted(np.flatnonzero(clusters.sizes).tolist(), key=mean_scores.__getitem__)


def _sort_clusters_empty_last(clusters: kmeans.Clustering) -> list[int]:
    return (
        _sort_clusters_by_mean_score(clusters)
        + np.flatnonzero(clusters.sizes == 0).tolist()
    )
