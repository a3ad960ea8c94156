"""Distances to a fixed set of centroids, or to multiple sets that change between scans.

Both implementations sum the same terms in the same order, so the distances are bit-identical and
yield the same nearest centroid.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelgauge.functions.text import double_literal, quoted

# The JVM does not JIT-compile methods over 8,000 bytes, and interpreting them is about 30x slower.
TERMS_PER_METHOD = 35


def squared_distances(coordinate_cols: Sequence[str], centroids: np.ndarray) -> Column:
    """Return an array of squared Euclidean distances from a row to each centroid."""
    distances = [
        _squared_distance_sql(coordinate_cols, map(double_literal, centroid))
        for centroid in centroids
    ]
    return F.expr(f"array({', '.join(distances)})")


def nearest_centroid(coordinate_cols: Sequence[str], centroids: np.ndarray) -> Column:
    """Return the index of a row's nearest centroid, breaking ties by lowest index."""
    return array_argmin(squared_distances(coordinate_cols, centroids))


def array_argmin(distances: Column) -> Column:
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def with_centroid_set_distances(
    points: DataFrame,
    coordinate_cols: Sequence[str],
    centroid_sets: Sequence[np.ndarray],
) -> DataFrame:
    """Return one row per point and centroid set, with `set_no` and the squared `distances`.

    Shorter sets are padded by repeating their centroids. The centroids are passed to the plan as a
    single array value instead of being inlined in the generated code, so scans with different
    centroids reuse the class compiled for the first scan.
    """
    num_centroids = max(map(len, centroid_sets))
    num_dims = len(coordinate_cols)
    sets_json = json.dumps(
        [
            np.resize(centroids, num_centroids * num_dims).tolist()
            for centroids in centroid_sets
        ]
    )
    exploded_sets = F.posexplode(F.from_json(F.lit(sets_json), "ARRAY<ARRAY<DOUBLE>>"))
    pairs_df = points.select("*", exploded_sets.alias("set_no", "_at"))

    def build_distance_sql(centroid_idx: int) -> str:
        centroid_coords = (
            f"_at[{centroid_idx * num_dims + axis}]" for axis in range(num_dims)
        )
        return f"{_squared_distance_sql(coordinate_cols, centroid_coords)} AS _to{centroid_idx}"

    # Spark emits a separate method per generator, so batching keeps each under the JIT size limit.
    batch_size = max(TERMS_PER_METHOD // num_dims, 1)
    for start in range(0, num_centroids, batch_size):
        batch_sql = ", ".join(
            map(build_distance_sql, range(num_centroids)[start : start + batch_size])
        )
        pairs_df = pairs_df.selectExpr("*", f"inline(array(struct({batch_sql})))")
    distances = ", ".join(f"_to{centroid_idx}" for centroid_idx in range(num_centroids))
    return pairs_df.selectExpr("*", f"array({distances}) AS distances")


def _squared_distance_sql(
    coordinate_cols: Sequence[str], centroid: Iterable[str]
) -> str:
    pairs = zip(coordinate_cols, centroid, strict=True)
    return " + ".join(f"pow({quoted(name)} - {coord}, 2D)" for name, coord in pairs)
