"""Exact k-nearest-neighbour search without comparing all pairs.

Rows with equal coordinates are collapsed into one point, and a k-d tree partitions the points into
cells. A point's neighbours within its own cell give an upper bound on its search radius, so it is
only sent to the cells within that radius. The tree is fitted on a sample, which affects how
balanced the cells are, but never which neighbours are found.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelgauge.runtime import store

POINTS_PER_CELL = 16_384
SAMPLES_PER_CELL = 32
MAX_SAMPLE_SIZE = 1 << 20

# Within a task, each cell is split further into leaves, which are queried in batches.
LEAF_SIZE = 128
QUERY_BATCH_SIZE = 4096

# Prevents rounding error from pruning a cell that is just within a point's search radius.
SEARCH_RADIUS_MARGIN = 1 + 1e-9


def find_nearest_neighbours(
    rows: DataFrame,
    key: str,
    coordinates: Sequence[str],
    count: int,
    cell_points: int = POINTS_PER_CELL,
) -> DataFrame:
    """Pair each row with the `count` nearest other rows, dropping the coordinate columns.

    Adds the 1-based `rank`, the Euclidean `distance`, and the `neighbour`'s columns as a struct.
    Ties are broken by the lower `key`, which must be unique. Coordinates must be finite doubles.
    If there are too few rows, each is paired with all the others. `rows` is read twice.
    """
    payload_cols = [
        key,
        *(name for name in rows.columns if name not in [key, *coordinates]),
    ]
    packed_df = rows.select(
        F.struct(*payload_cols).alias("own"), F.array(*coordinates).alias("point")
    )
    # Among rows with the same coordinates, only the first count + 1 by key can be neighbours.
    row_number = F.row_number().over(
        Window.partitionBy("point").orderBy(F.col("own")[key])
    )
    points_df = store(
        packed_df.withColumn("place", row_number)
        .filter(F.col("place") <= count + 1)
        .groupBy("point")
        .agg(
            F.collect_list("own").alias("rows"), F.min(F.col("own")[key]).alias("first")
        ),
        "points",
    )
    sorted_candidates = F.sort_array(F.collect_list(F.struct("distance", "neighbour")))
    nearest_df = store(
        _find_candidate_neighbours(points_df, count + 1, cell_points)
        .withColumn("neighbour", F.explode("rows"))
        .groupBy("point")
        .agg(F.slice(sorted_candidates, 1, count + 1).alias("closest")),
        "neighbours",
    )
    neighbours = F.filter(
        "closest", lambda candidate: candidate.neighbour[key] != F.col("own")[key]
    )
    return (
        packed_df.join(nearest_df, "point")
        .select(
            "own", F.posexplode(F.slice(neighbours, 1, count)).alias("place", "near")
        )
        .select("own.*", (F.col("place") + 1).alias("rank"), "near.*")
    )


def _find_candidate_neighbours(
    points_df: DataFrame, count: int, cell_points: int
) -> DataFrame:
    """Return `rows` and `distance` for a superset of each `point`'s `count` nearest points."""
    num_points = max(points_df.count(), 1)
    sample_size = min(
        math.ceil(num_points / cell_points) * max(SAMPLES_PER_CELL, 4 * count),
        MAX_SAMPLE_SIZE,
    )
    sample = (
        points_df.filter(F.pmod(F.xxhash64("point"), num_points) < sample_size)
        .select("point")
        .toArrow()
    )
    tree = KDTree.fit(_to_matrix(sample), len(sample) * cell_points / num_points, count)
    # Small enough to broadcast: at most two nodes per sampled point.
    broadcast_tree = points_df.sparkSession.sparkContext.broadcast(vars(tree))

    def assign_cells(batches):
        for batch in batches:
            cell_ids = KDTree(**broadcast_tree.value).leaf_of(_to_matrix(batch))
            yield batch.append_column("cell", pa.array(cell_ids))

    def route_queries(cell: pa.Table) -> pa.Table:
        points = _to_matrix(cell)
        sq_radii = _query_knn(points, points, np.full(len(points), np.inf), count)[1][
            :, -1
        ]
        query_ids, cell_ids = KDTree(**broadcast_tree.value).leaves_within(
            points, sq_radii
        )
        queries = {
            "point": cell["point"].take(query_ids),
            "cell": cell_ids,
            "reach": sq_radii[query_ids],
        }
        return pa.table(queries)

    def search_cell(queries: pa.Table, cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("first")
        sq_radii = queries["reach"].to_numpy()
        neighbour_ids, sq_distances = _query_knn(
            _to_matrix(cell), _to_matrix(queries), sq_radii, count
        )
        matches = np.nonzero(
            np.isfinite(sq_distances) & (sq_distances <= sq_radii[:, None])
        )
        neighbours = {
            "rows": cell["rows"].take(neighbour_ids[matches]),
            "distance": np.sqrt(sq_distances[matches]),
        }
        return pa.table({"point": queries["point"].take(matches[0]), **neighbours})

    assigned_df = points_df.mapInArrow(
        assign_cells, f"{points_df.schema.toDDL()}, cell BIGINT"
    )
    queries_df = assigned_df.groupBy("cell").applyInArrow(
        route_queries, "point ARRAY<DOUBLE>, cell BIGINT, reach DOUBLE"
    )
    result_schema = f"{points_df.drop('first').schema.toDDL()}, distance DOUBLE"
    return (
        queries_df.groupBy("cell")
        .cogroup(assigned_df.groupBy("cell"))
        .applyInArrow(search_cell, result_schema)
    )


@dataclass(frozen=True)
class KDTree:
    """A k-d tree storing each node's split axis, threshold and left child index (0 for a leaf)."""

    axes: np.ndarray
    cuts: np.ndarray
    children: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, largest: float, smallest: int) -> KDTree:
        """Split on the highest-variance axis until leaves have about `largest` points.

        A split never produces a leaf with fewer than `smallest` points.
        """
        nodes, pending = [], deque([points])
        while pending:
            node_points, node = pending.popleft(), (0, 0.0, 0)
            if len(node_points) > largest:
                axis = node_points.var(axis=0).argmax()
                values = np.sort(node_points[:, axis])
                splits = np.flatnonzero(np.diff(values)) + 1
                splits = splits[
                    (splits >= smallest) & (splits <= len(node_points) - smallest)
                ]
                if len(splits):
                    threshold = values[
                        splits[np.abs(splits - len(node_points) / 2).argmin()] - 1
                    ]
                    node = axis, threshold, len(nodes) + len(pending) + 1
                    pending += [
                        node_points[node_points[:, axis] <= threshold],
                        node_points[node_points[:, axis] > threshold],
                    ]
            nodes.append(node)
        return cls(*map(np.array, zip(*nodes)))

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        query_ids, leaves = self.leaves_within(points, np.full(len(points), -1.0))
        return leaves[np.argsort(query_ids)]

    def leaves_within(self, points: np.ndarray, sq_radii: np.ndarray) -> np.ndarray:
        """Pair each point's index with its own leaf and all leaves within its squared radius."""
        query_ids = np.arange(len(points))
        nodes = np.zeros(len(points), np.int64)
        sq_offsets = np.zeros(points.shape)
        pairs = [np.zeros((2, 0), np.int64)]
        while len(query_ids):
            is_internal = self.children[nodes] > 0
            pairs.append([query_ids[~is_internal], nodes[~is_internal]])
            query_ids = query_ids[is_internal]
            nodes = nodes[is_internal]
            sq_offsets = sq_offsets[is_internal]
            offset = points[query_ids, self.axes[nodes]] - self.cuts[nodes]
            far_sq_offsets = sq_offsets.copy()
            far_sq_offsets[np.arange(len(nodes)), self.axes[nodes]] = offset**2
            crosses_split = (
                far_sq_offsets.sum(axis=1) <= sq_radii[query_ids] * SEARCH_RADIUS_MARGIN
            )
            near = self.children[nodes] + (offset > 0)
            far = self.children[nodes] + (offset <= 0)
            query_ids, nodes = np.hstack(
                [[query_ids, near], [query_ids[crosses_split], far[crosses_split]]]
            )
            sq_offsets = np.vstack([sq_offsets, far_sq_offsets[crosses_split]])
        return np.hstack(pairs)


def _query_knn(
    points: np.ndarray, queries: np.ndarray, sq_radii: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and squared distances of each query's `count` nearest points.

    Results are exact within the query's squared search radius.
    """
    tree = KDTree.fit(points, LEAF_SIZE, count)
    point_ids_by_leaf = _group_values(np.arange(len(points)), tree.leaf_of(points))
    sq_distances = np.full((len(queries), count), np.inf)
    neighbour_ids = np.zeros(sq_distances.shape, np.int64)

    def search_leaves(query_ids: np.ndarray, leaves: np.ndarray) -> None:
        for leaf, leaf_query_ids in _group_values(query_ids, leaves).items():
            point_ids = point_ids_by_leaf[leaf]
            axis_pairs = zip(queries[leaf_query_ids].T, points[point_ids].T)
            leaf_sq_distances = sum((q[:, None] - p) ** 2 for q, p in axis_pairs)
            candidate_ids = np.hstack(
                [
                    neighbour_ids[leaf_query_ids],
                    np.broadcast_to(point_ids, leaf_sq_distances.shape),
                ]
            )
            candidate_sq_distances = np.hstack(
                [sq_distances[leaf_query_ids], leaf_sq_distances]
            )
            top_k = (
                np.arange(len(leaf_query_ids))[:, None],
                np.lexsort((candidate_ids, candidate_sq_distances))[:, :count],
            )
            neighbour_ids[leaf_query_ids], sq_distances[leaf_query_ids] = (
                candidate_ids[top_k],
                candidate_sq_distances[top_k],
            )

    for start in range(0, len(queries), QUERY_BATCH_SIZE):
        batch = np.arange(start, min(start + QUERY_BATCH_SIZE, len(queries)))
        containing_leaves = tree.leaf_of(queries[batch])
        search_leaves(batch, containing_leaves)
        batch_sq_radii = np.minimum(sq_distances[batch, -1], sq_radii[batch])
        batch_positions, leaves = tree.leaves_within(queries[batch], batch_sq_radii)
        is_other_leaf = leaves != containing_leaves[batch_positions]
        search_leaves(batch[batch_positions[is_other_leaf]], leaves[is_other_leaf])
    return neighbour_ids, sq_distances


def _group_values(values: np.ndarray, keys: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return dict(zip(unique_keys, np.split(values[order], starts[1:])))


def _to_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    values = pa.table(rows)["point"].combine_chunks().flatten().to_numpy()
    return values.reshape(len(rows), len(values) // max(len(rows), 1))
