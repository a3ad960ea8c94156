"""Compare each entity's improvement with that of its nearest neighbours in the first period."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelgauge.functions.numbers import to_hundredths, round_half_even
from panelgauge.operators.movers import compute_endpoint_changes
from panelgauge.operators.neighbours import find_nearest_neighbours
from panelgauge.operators.scoring import ScoredPanel

DEFAULT_PEER_COUNT = 5


def compare_with_peers(
    scored: ScoredPanel, num_peers: int = DEFAULT_PEER_COUNT
) -> DataFrame:
    """Return one row per entity and peer, among entities scored in both the first and last period.

    Peers are the nearest neighbours by scaled features in the first period. `excess` is the
    entity's improvement minus the mean improvement of its peers.
    """
    spec = scored.spec.without_label()
    scaled_cols = {
        f"x{index}": feature.scaled()
        for index, feature in enumerate(scored.model.features)
    }
    start_df = scored.rows.filter(F.col(spec.period) == scored.periods[0])
    start_df = start_df.select(
        spec.entity, *[value.alias(name) for name, value in scaled_cols.items()]
    )
    changes_df = compute_endpoint_changes(scored.rows, spec, scored.periods).select(
        spec.entity, "improvement"
    )
    pairs_df = find_nearest_neighbours(
        start_df.join(changes_df, spec.entity),
        spec.entity,
        list(scaled_cols),
        num_peers,
    )

    peer = F.col("neighbour")
    excess_hundredths = to_hundredths(F.col("improvement")) - to_hundredths(
        peer.improvement
    )
    return pairs_df.select(
        spec.entity,
        F.col("rank").alias("peer_rank"),
        peer[spec.entity].alias("peer"),
        "distance",
        "improvement",
        peer.improvement.alias("peer_improvement"),
        round_half_even(
            F.avg(excess_hundredths).over(Window.partitionBy(spec.entity)) / 100, 6
        ).alias("excess"),
    )
