"""Cluster texts by the Jaccard similarity of their shingle sets.

1. Texts with identical sets are deduplicated into one node, so any number of copies counts once.
2. In each MinHash bucket, every node is paired with a single hub. These star graphs have fewer
   edges than the buckets have members. Edges are verified against the full sets and grouped into
   connected components.
3. Two leaves can be similar even if neither is similar to the hub, so stars that still span several
   components get a second pass. Leaves that provably cannot match are pruned. Overlapping stars,
   such as those of pages from one template, are merged so their leaves are compared once rather
   than once per band. Leaves outside a star's main component (minority leaves) are compared with
   its other leaves in bounded tiles, which return only new edges.

The resulting groups are exactly those an all-pairs comparison within every bucket would give.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelgauge.llm.arrays import (
    unflatten_lists,
    flatten_lists,
    lengths_to_offsets,
    sliced_udf,
)
from panelgauge.llm.columns import with_struct_fields
from panelgauge.llm.components import connected_components
from panelgauge.llm.joins import KeyFilter, join_sparse, join_group_totals
from panelgauge.llm.minhash import Banding
from panelgauge.llm.shingles import ShingleSets, Shingler
from panelgauge.runtime import materialize, store

TILE_SHINGLES = 1 << 18
# (target leaves per block, max blocks), used to balance load even when the leaves fit in one tile.
STRAY_BLOCKS, MAIN_BLOCKS = (64, 8), (16, 32)
# This many comparisons take a few seconds on one core, which is cheaper than merging the stars.
MAX_UNPOOLED_PAIRS = 5_000_000
SKETCH_SLICE_BYTES = 512 << 10


@dataclass(frozen=True)
class SimilarityLinker:
    """Clusters texts using a shingler, a signature function, LSH banding and a Jaccard threshold."""

    shingling: Shingler
    sign: Callable[[ShingleSets], np.ndarray]
    banding: Banding
    threshold: float
    tile_shingles: int = TILE_SHINGLES

    def groups(self, texts_df: DataFrame) -> DataFrame:
        """Return `key`, shingle set `size` and the group's minimum key (`first`) for each row.

        `texts_df` has the columns `key` and `text`. A row without shingles forms its own group.
        A row with a null key only joins a group through an identical shingle set.
        """
        sketch_udf = sliced_udf(
            self._sketch,
            "size BIGINT, fingerprint BINARY, buckets ARRAY<BIGINT>",
            SKETCH_SLICE_BYTES,
        )
        sketches_df = store(
            with_struct_fields(texts_df, sketch_udf(F.col("text"))).drop("text"),
            "sketches",
        )
        nodes_df = store(
            sketches_df.filter((F.col("size") > 0) & F.isnotnull("key"))
            .groupBy("fingerprint", "size")
            .agg(F.min("key").alias("key"), F.first("buckets").alias("buckets"))
            .withColumn("node", F.monotonically_increasing_id()),
            "distinct-sets",
        )

        edges_df = _build_star_edges(nodes_df)
        shingles_df = self._full_sets(texts_df, nodes_df, edges_df)
        components_df = connected_components(self._confirmed(edges_df, shingles_df))
        merges_df = connected_components(
            self._links_between_leaves(edges_df, shingles_df, components_df)
        )

        # Empty sets all share one fingerprint, so keep them out of the join to avoid skew.
        return (
            sketches_df.filter(F.col("size") > 0)
            .join(
                _min_component_keys(nodes_df, components_df, merges_df),
                "fingerprint",
                "left",
            )
            .select("key", "size", F.coalesce("first", "key").alias("first"))
            .union(sketches_df.filter(F.col("size") == 0).select("key", "size", "key"))
        )

    def reaches_threshold(self, overlap, total):
        """Check the Jaccard threshold exactly, given the intersection size and summed set sizes."""
        ratio = Fraction(str(self.threshold))
        return (
            overlap * (ratio.numerator + ratio.denominator) >= total * ratio.numerator
        )

    def _sketch(self, texts: pa.Array) -> dict:
        shingle_sets = self.shingling.sets(texts)
        non_empty = shingle_sets.sizes > 0
        buckets = self.banding.buckets(self.sign(shingle_sets)[non_empty])
        return {
            "size": shingle_sets.sizes,
            "fingerprint": shingle_sets.fingerprints(),
            "buckets": unflatten_lists(
                buckets.ravel(), lengths_to_offsets(non_empty * self.banding.bands)
            ),
        }

    def _full_sets(
        self, texts_df: DataFrame, nodes_df: DataFrame, edges_df: DataFrame
    ) -> DataFrame:
        """Recompute shingles for the few texts that are in a star, to avoid storing every set."""

        def compute_shingles(texts: pa.Array) -> dict:
            shingle_sets = self.shingling.sets(texts)
            shingles = unflatten_lists(
                shingle_sets.hashes.view(np.int64), shingle_sets.offsets
            )
            return {"found": shingle_sets.fingerprints(), "shingles": shingles}

        endpoints_df = edges_df.select(
            F.explode(F.array("hub", "node")).alias("node")
        ).distinct()
        candidates_df = materialize(
            nodes_df.select("node", "key", "fingerprint").join(endpoints_df, "node")
        )
        candidate_texts_df = (
            KeyFilter(candidates_df, "key")
            .maybe(texts_df)
            .groupBy("key")
            .agg(F.collect_set("text").alias("texts"))
            .join(candidates_df, "key")
            .select("node", "fingerprint", F.explode("texts").alias("text"))
        )
        record = sliced_udf(compute_shingles, "found BINARY, shingles ARRAY<BIGINT>")(
            F.col("text")
        )
        shingles_df = with_struct_fields(candidate_texts_df, record).filter(
            F.col("found") == F.col("fingerprint")
        )
        return materialize(shingles_df.select("node", "shingles"))

    def _confirmed(self, edges_df: DataFrame, shingles_df: DataFrame) -> DataFrame:
        total = F.col("size") + F.col("hub_size")
        overlap = F.size(F.array_intersect("shingles", "hub_shingles")).cast("long")
        return (
            edges_df.filter(self.reaches_threshold(F.least("size", "hub_size"), total))
            .join(shingles_df, "node")
            .join(shingles_df.toDF("hub", "hub_shingles"), "hub")
            .filter(self.reaches_threshold(overlap, total))
            .select("hub", "node")
        )

    def _links_between_leaves(
        self, edges_df: DataFrame, shingles_df: DataFrame, components_df: DataFrame
    ) -> DataFrame:
        """Return pairs of components connected by two similar leaves of the same star."""

        def compare_tile(tile: pa.Table) -> pa.Table:
            return self._compare_tile(tile)

        leaves = _with_component(edges_df.select("hub", "node", "size"), components_df)
        leaves = materialize(_filter_cross_component_leaves(leaves))
        candidates_df = materialize(self._without_loners(leaves, shingles_df))
        num_pairs = F.expr(
            "coalesce(sum(stray_count * (stray_count / 2 + main.count)), 0)"
        )
        if (
            _find_cross_component_stars(candidates_df).agg(num_pairs).collect()[0][0]
            > MAX_UNPOOLED_PAIRS
        ):
            candidates_df = materialize(_merge_overlapping_stars(candidates_df))
        tiles_df = _tiles(
            _filter_cross_component_leaves(candidates_df), self.tile_shingles
        ).join(shingles_df, "node")
        return tiles_df.groupBy("hub", "tile").applyInArrow(
            compare_tile, "one BIGINT, other BIGINT"
        )

    def _without_loners(self, leaves: DataFrame, shingles_df: DataFrame) -> DataFrame:
        """Prune leaves with too many unshared shingles to reach the threshold with another leaf."""
        unshared_counts_df = (
            join_sparse(shingles_df, leaves.select("node").distinct(), "node")
            .select("node", F.explode("shingles").alias("shingle"))
            .groupBy("shingle")
            .agg(F.min("node").alias("node"), F.count("*").alias("holders"))
            .filter(F.col("holders") == 1)
            .groupBy("node")
            .agg(F.count("*").alias("private"))
        )
        max_overlap = F.col("size") - F.coalesce("private", F.lit(0))
        can_match = self.reaches_threshold(
            max_overlap, F.col("size") + F.greatest(max_overlap, "smallest")
        )
        candidates_df = leaves.join(unshared_counts_df, "node", "left").filter(
            can_match
        )
        return candidates_df.select("hub", "node", "size", "component")

    def _compare_tile(self, tile: pa.Table) -> pa.Table:
        """Compare each `probes` row with the later `answers` rows. Emits fewer edges than rows."""
        tile = tile.sort_by([("probes", "descending")])
        shingles, offsets = flatten_lists(tile["shingles"].combine_chunks())
        codes = shingles.dictionary_encode().indices.to_numpy()
        sizes = np.diff(offsets)
        component = tile["component"].to_numpy().copy()
        in_probe, edges = np.zeros(len(codes), bool), []
        num_probe_only = np.count_nonzero(~tile["answers"].to_numpy())
        for probe in np.flatnonzero(tile["probes"].to_numpy()):
            candidates = slice(max(probe + 1, num_probe_only), None)
            starts = offsets[:-1][candidates]
            in_other_component = component[candidates] != component[probe]
            if not in_other_component.any():
                break
            probe_codes = codes[offsets[probe] : offsets[probe + 1]]
            candidate_codes = codes[starts[0] :]
            in_probe[probe_codes] = True
            overlap = np.add.reduceat(
                in_probe.take(candidate_codes), starts - starts[0], dtype=np.int64
            )
            in_probe[probe_codes] = False
            is_match = in_other_component & self.reaches_threshold(
                overlap, sizes[candidates] + sizes[probe]
            )
            matched_components = np.unique(component[candidates][is_match])
            edges += [(component[probe], target) for target in matched_components]
            component[np.isin(component, matched_components)] = component[probe]
        source, target = np.array(edges, np.int64).reshape(-1, 2).T
        return pa.table({"one": source, "other": target})


def _build_star_edges(nodes_df: DataFrame) -> DataFrame:
    """Return the distinct edges from each bucket's hub to its other members.

    The hub is the member with the most collisions across all its buckets. That tends to be the
    original of a group of edited copies, which most of them match, and the same node in every band.
    """
    node_buckets_df = nodes_df.select(
        "node", "size", F.explode("buckets").alias("bucket")
    )
    shared_buckets_df = materialize(
        node_buckets_df.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    members_df = materialize(join_sparse(node_buckets_df, shared_buckets_df, "bucket"))
    collision_counts_df = members_df.groupBy("node").agg(
        F.sum(F.col("count") - 1).alias("company")
    )
    hubs_df = (
        members_df.join(collision_counts_df, "node")
        .groupBy("bucket")
        .agg(F.max(F.struct("company", "node", "size")).alias("best"))
        .select(
            "bucket",
            F.col("best.node").alias("hub"),
            F.col("best.size").alias("hub_size"),
        )
    )
    edges_df = join_group_totals(members_df, hubs_df, "bucket").filter(
        F.col("node") != F.col("hub")
    )
    return materialize(edges_df.select("hub", "hub_size", "node", "size").distinct())


def _with_component(rows: DataFrame, components_df: DataFrame) -> DataFrame:
    labelled_df = rows.join(components_df, "node", "left")
    return labelled_df.withColumn("component", F.coalesce("component", "node"))


def _find_cross_component_stars(leaves: DataFrame) -> DataFrame:
    """Return the stars spanning several components. `stray_*` totals the leaves outside `main`."""
    component_stats_df = leaves.groupBy("hub", "component").agg(
        F.sum("size").alias("weight"),
        F.count("*").alias("count"),
        F.min("size").alias("smallest"),
    )
    main_component = F.max(F.struct("weight", "component", "count"))
    stars_df = component_stats_df.groupBy("hub").agg(
        main_component.alias("main"),
        F.min("smallest").alias("smallest"),
        *[
            (F.sum(name) - main_component[name]).alias(f"stray_{name}")
            for name in ("weight", "count")
        ],
    )
    return stars_df.filter(F.col("stray_count") > 0)


def _filter_cross_component_leaves(leaves: DataFrame) -> DataFrame:
    return join_group_totals(leaves, _find_cross_component_stars(leaves), "hub")


def _merge_overlapping_stars(leaves: DataFrame) -> DataFrame:
    """Merge stars connected by shared leaves, unless that increases the number of pairs."""
    # The collected list is bounded: a leaf has at most one hub per band.
    hubs_df = leaves.groupBy("node").agg(F.collect_list("hub").alias("hubs"))
    hub_edges_df = hubs_df.select(
        F.explode("hubs").alias("hub"), F.array_min("hubs").alias("lowest")
    )
    labelled_df = leaves.join(
        connected_components(hub_edges_df).toDF("hub", "pool"), "hub", "left"
    )
    labelled_df = materialize(labelled_df.withColumn("pool", F.coalesce("pool", "hub")))
    pair_counts_df = (
        labelled_df.groupBy("pool", "hub")
        .count()
        .selectExpr("pool", "pow(count, 2)", "0")
    )
    node_counts_df = (
        labelled_df.select("pool", "node").distinct().selectExpr("pool", "0D", "1")
    )
    is_dense = (F.pow(F.sum("nodes"), 2) <= F.sum("pairs")).alias("is_dense")
    density_df = (
        pair_counts_df.union(node_counts_df)
        .toDF("pool", "pairs", "nodes")
        .groupBy("pool")
        .agg(is_dense)
    )
    hub = F.when(F.col("is_dense"), F.col("pool")).otherwise(F.col("hub")).alias("hub")
    return (
        join_group_totals(labelled_df, density_df, "pool")
        .select(hub, "node", "size", "component")
        .distinct()
    )


def _tiles(leaves: DataFrame, tile_shingles: int) -> DataFrame:
    """Hash-partition each star's leaves into blocks and pair the blocks into tiles.

    Minority blocks come first, and each is paired with itself and every later block. A minority
    leaf is therefore compared with every other leaf once, and two main-component leaves never are.
    """

    def count_blocks(
        weight_col: str, count_col: str, block_size: int, max_blocks: int
    ) -> Column:
        min_blocks = F.least(F.ceil(F.col(count_col) / block_size), F.lit(max_blocks))
        return F.greatest(F.ceil(F.col(weight_col) / tile_shingles), min_blocks)

    minority_blocks = count_blocks("stray_weight", "stray_count", *STRAY_BLOCKS)
    main_blocks = count_blocks("main.weight", "main.count", *MAIN_BLOCKS)
    is_minority = F.col("component") != F.col("main.component")
    node_hash = F.xxhash64("node")
    block_id = F.when(is_minority, F.pmod(node_hash, minority_blocks)).otherwise(
        minority_blocks + F.pmod(node_hash, main_blocks)
    )
    paired_block_ids = F.sequence(
        F.lit(0), minority_blocks + F.when(is_minority, main_blocks).otherwise(0) - 1
    )
    block_pairs_df = leaves.select(
        "*", block_id.alias("own"), F.explode(paired_block_ids).alias("other")
    )
    tile_id = F.shiftleft(F.least("own", "other"), 32) + F.greatest("own", "other")
    side_flags = F.expr("own <= other AS probes"), F.expr("own >= other AS answers")
    return block_pairs_df.select(
        "hub", tile_id.alias("tile"), "node", "component", *side_flags
    )


def _min_component_keys(
    nodes_df: DataFrame, components_df: DataFrame, merges_df: DataFrame
) -> DataFrame:
    """Return the minimum key in each fingerprint's component."""
    labelled_df = materialize(
        _with_component(nodes_df.select("node", "fingerprint", "key"), components_df)
        .join(merges_df.toDF("component", "merged"), "component", "left")
        .select(
            "fingerprint", "key", F.coalesce("merged", "component").alias("component")
        )
    )
    min_keys_df = labelled_df.groupBy("component").agg(F.min("key").alias("first"))
    return join_group_totals(labelled_df, min_keys_df, "component").select(
        "fingerprint", "first"
    )
