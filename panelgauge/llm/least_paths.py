"""Shortest paths through a layered graph, with ties broken by lexicographically smallest label.

A path's label is the sequence of its edge labels. Dynamic programming finds each node's cost to
the goal, and from that the edges that lie on a shortest path. Nodes are then ranked by the first
1, 2, 4, ... symbols of their smallest path label, as in prefix doubling for suffix arrays, so labels
are never compared symbol by symbol. Multiple graphs are concatenated and solved as one batch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from panelgauge.llm.arrays import lengths_to_offsets, concat_ranges


@dataclass(frozen=True)
class ShortestPaths:
    """Per node: `cost` to the goal, `rank` of its smallest path label, and that path's first edge.

    Node ids are `layer * num_states + state`. The first edge has label `letter` and leads to
    `following`. A goal has a self-loop with label 0, as does a node that cannot reach a goal,
    whose cost is infinite.
    """

    cost: np.ndarray
    rank: np.ndarray
    letter: np.ndarray
    following: np.ndarray

    @classmethod
    def of(
        cls,
        costs: np.ndarray,
        edge_labels: np.ndarray,
        offsets: np.ndarray,
        goals: np.ndarray,
    ) -> ShortestPaths:
        """Solve graphs whose layers start at `offsets`, with goal states `goals` in their last layers.

        `costs` and `edge_labels` are indexed by layer, state and target, and labels must be
        positive. The first half of the targets are states in the same layer and need a positive
        cost; the rest are states in the next layer. An infinite cost means there is no edge.
        """
        num_states = costs.shape[1]
        cost_to_go = _costs_to_go(costs, offsets, goals)
        target_cost = np.hstack([cost_to_go[:-1], cost_to_go[1:]])[:, None, :]
        source_cost = cost_to_go[:-1, :, None]
        layer, state, column = np.nonzero(
            (costs + target_cost == source_cost) & np.isfinite(source_cost)
        )

        num_nodes = len(costs) * num_states
        terminals = np.setdiff1d(np.arange(num_nodes), layer * num_states + state)
        source = np.concatenate([layer * num_states + state, terminals])
        target = np.concatenate([layer * num_states + column, terminals])
        label = np.concatenate(
            [edge_labels[layer, state, column], np.zeros_like(terminals)]
        )

        rank = _rank_path_labels(source, target, label, num_nodes)
        edge_order = np.lexsort((rank[target], label, source))
        best_edges = edge_order[
            np.searchsorted(source[edge_order], np.arange(num_nodes))
        ]
        return cls(source_cost.ravel(), rank, label[best_edges], target[best_edges])

    def walk(self, start_nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the nodes on the path from each start, excluding the goal, and the path offsets.

        Uses pointer jumping: each pass extends the first n nodes of a path with the next n.
        """
        path_ids = np.flatnonzero(self.letter[start_nodes])
        nodes = start_nodes[path_ids]
        jump = self.following
        while (has_next := self.letter[jump[nodes]] > 0).any():
            path_ids = np.concatenate([path_ids, path_ids[has_next]])
            nodes = np.concatenate([nodes, jump[nodes[has_next]]])
            jump = jump[jump]
        lengths = np.bincount(path_ids, minlength=len(start_nodes))
        return nodes[np.argsort(path_ids, kind="stable")], lengths_to_offsets(lengths)


def _costs_to_go(
    costs: np.ndarray, offsets: np.ndarray, goals: np.ndarray
) -> np.ndarray:
    """Return each node's minimum cost to its graph's goal, with one padding layer at the end."""
    cost_to_go = np.full((len(costs) + 1, costs.shape[1]), np.inf)
    layers = offsets[1:] - 1
    first_layers = offsets[:-1]
    cost_to_go[layers, goals] = 0
    while len(layers):
        same_layer_costs, next_layer_costs = np.split(costs[layers], 2, axis=2)
        best = np.minimum(
            cost_to_go[layers],
            (next_layer_costs + cost_to_go[layers + 1, None]).min(axis=2),
        )
        while (
            (relaxed := (same_layer_costs + best[:, None]).min(axis=2)) < best
        ).any():
            best = np.minimum(best, relaxed)
        cost_to_go[layers] = best
        layers, first_layers = (
            layers[layers > first_layers] - 1,
            first_layers[layers > first_layers],
        )
    return cost_to_go


def _rank_path_labels(
    source: np.ndarray, target: np.ndarray, label: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Rank all nodes by their smallest path label. Every node must have an outgoing edge.

    Each node points to all nodes where its smallest prefix of the current length can end. The
    prefix is doubled by continuing from the lowest-ranked of those nodes.
    """

    def min_by_source(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        min_values = np.full(num_nodes, np.iinfo(np.int64).max)
        np.minimum.at(min_values, source, values)
        return min_values, values == min_values[source]

    rank, is_min = min_by_source(label)
    is_terminal = rank == 0
    source, target = np.divmod(
        np.unique(source[is_min] * num_nodes + target[is_min]), num_nodes
    )
    while not is_terminal[target].all():
        second_half_rank, is_min = min_by_source(rank[target])
        rank = np.unique(
            rank * (rank.max() + 1) + second_half_rank, return_inverse=True
        )[1]
        offsets = lengths_to_offsets(np.bincount(source))
        via = target[is_min]
        out_degree = np.diff(offsets)[via]
        edge_keys = (
            np.repeat(source[is_min], out_degree) * num_nodes
            + target[concat_ranges(offsets[via], out_degree)]
        )
        source, target = np.divmod(np.unique(edge_keys), num_nodes)
    return rank
