"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelgauge.llm.joins import join_group_totals
from panelgauge.runtime import materialize_iteration


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each `node` of a two-column edge list with its `component`, the smallest reachable node.

    Converges in a logarithmic number of steps, even for long chains. Each step is an aggregation
    and a join, so a high-degree node's neighbours are never collected. Every iteration is
    checkpointed.
    """
    endpoints = F.greatest(*edge_list.columns).alias("high"), F.least(
        *edge_list.columns
    ).alias("low")
    edges = materialize_iteration(
        edge_list.select(*endpoints).filter(F.col("high") > F.col("low")).distinct()
    )
    while True:
        symmetric_edges = edges.union(edges.select("low", "high")).toDF(
            "node", "neighbour"
        )
        nodes = materialize_iteration(
            symmetric_edges.groupBy("node").agg(
                F.least(F.min("neighbour"), "node").alias("component"),
                F.count("*").alias("degree"),
            )
        )
        if not nodes.filter(
            (F.col("component") < F.col("node")) & (F.col("degree") > 1)
        ).count():
            return nodes.drop("degree")
        edges = materialize_iteration(_small_star(_large_star(edges, nodes)))


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(nodes, F.col("low") == F.col("node"))
    return joined.select("high", F.col("component").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = join_group_totals(
        edges, edges.groupBy("high").agg(F.min("low").alias("lowest")), "high"
    )
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()
