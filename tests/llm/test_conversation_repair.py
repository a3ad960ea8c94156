"""Tests for conversation repair against a brute-force edit search. All turns are synthetic."""

import random
from dataclasses import asdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from panelgauge.llm import conversation_repair as repair
from panelgauge.llm.conversation_repair import (
    EditCosts,
    repair_conversations,
    build_repair_report,
)
from panelgauge.llm.least_paths import ShortestPaths
from panelgauge.llm.tables import CONVERSATIONS
from panelgauge.runtime import create_local_dataframe
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support import assert_same_rows, get_executed_plan

ROLES = ["user"] * 5 + ["assistant"] * 5 + ["system", "agent", "tool", "", None]


def random_conversation(rng: random.Random, length: int) -> list[tuple]:
    def sample_text(n):
        return rng.choice(
            [f"Turn {n}.", f"Why {n}? \n", f"cut {n}", "Again!", " ", None]
        )

    numbers = [rng.choice([turn, turn, turn, 2 * turn, None]) for turn in range(length)]
    return [
        (number, rng.choice(ROLES), sample_text(turn))
        for turn, number in enumerate(numbers)
    ]


def make_conversations_df(spark, conversations: dict):
    rows = [
        (conv_id, *row) for conv_id, turns in conversations.items() for row in turns
    ]
    random.Random(0).shuffle(rows)
    colliding_cols = [
        f"'mine' AS {name}" for name in ("key", "part", "audit", "cost", "turns", "row")
    ]
    return (
        create_local_dataframe(spark, rows, CONVERSATIONS.ddl)
        .coalesce(2)
        .selectExpr("*", *colliding_cols)
    )


def test_repairs_example_conversation(spark):
    turns = [
        (0, "system", "Be brief."),
        (1, "assistant", "Hello."),
        (2, "user", "Why?"),
        (2, "user", "Why?"),
        (5, "user", "Because"),
        (6, "user", "Thanks!"),
        (7, "assistant", None),
    ]
    (actual,) = repair_conversations(make_conversations_df(spark, {7: turns})).collect()
    assert actual[:-1] == (7, 0, False, 2, 1, 1, 1, 4, 18, "KIKKDDRD")
    assert list(map(tuple, actual.turns)) == [
        ("system", "Be brief."),
        *[("user", ""), ("assistant", "Hello.")],
        *[("user", "Why?"), ("assistant", "Thanks!")],
    ]


def test_solver_matches_brute_force_on_all_short_conversations():
    roles = ["system", "user", "assistant", "tool"]
    errors = [None, "truncated", "blank"]
    sequences = [seq for length in range(4) for seq in product(range(9), repeat=length)]
    symbols = pa.array(
        [[*seq, repair.END_SYMBOL_OFFSET + repair.CLOSED] for seq in sequences]
    )
    for seq, paths in zip(
        sequences, EditCosts().repairs(symbols)["repairs"].to_pylist()
    ):
        candidates = [
            tuple(path.values())
            for path in paths
            if path["entry"] in repair.START_STATES
        ]
        cost, *_, audit = min(candidates)
        rows = [(0, roles[symbol % 4], "", errors[symbol // 4]) for symbol in seq]
        assert (cost, audit) == brute_force.find_min_cost_repair(rows)[:2]


def test_ranks_distinguish_paths_differing_only_in_last_label():
    costs = np.full((101, 2, 4), np.inf)
    labels = np.full((101, 2, 4), 5)
    costs[0, 0, 2:] = costs[1:99, 0, 2] = costs[1:99, 1, 3] = costs[99, :, 2] = 1
    labels[99, 1, 2] = 4
    paths = ShortestPaths.of(costs, labels, np.array([0, 101]), np.array([0]))
    nodes, _ = paths.walk(np.array([0]))
    assert paths.letter[nodes].tolist() == [5] * 99 + [4]
    assert (nodes % 2).tolist() == [0] + [1] * 99


@pytest.mark.parametrize(
    "costs, part_bytes",
    [
        (EditCosts(), repair.PART_BYTES),
        (EditCosts(), 20_000),
        (EditCosts(2, 2, 1, 0), 30_000),
    ],
    ids=["whole", "in parts", "other costs"],
)
def test_reports_match_brute_force(spark, costs, part_bytes):
    rng = random.Random(1)
    conversations = {n: random_conversation(rng, 1 + n % 9) for n in range(150)}
    conversations |= {
        n: random_conversation(rng, 25) for n in (None, -1, -2, -3, -4, -5)
    }
    conversations[200] = [(None, "user", "The same row again.")] * 40
    conversations[201] = [(turn, "assistant", f"Only {turn}.") for turn in range(41)]
    conversations[202] = [
        (turn, "user", text) for turn, text in enumerate(EDGE_CASE_TEXTS)
    ]
    repaired = repair_conversations(
        make_conversations_df(spark, conversations), costs, part_bytes
    )
    cost_kwargs = asdict(costs)
    assert_same_rows(
        build_repair_report(repaired),
        [
            (n, *brute_force.repair_report(rows, **cost_kwargs))
            for n, rows in conversations.items()
        ],
    )
    if part_bytes < repair.PART_BYTES:
        assert repaired.filter("conv_id = 200").count() > 1


def test_texts_are_shuffled_once(spark, cluster_like):
    turns = make_conversations_df(spark, {1: [(0, "user", "Hi."), (1, "user", "Ho.")]})
    assert get_executed_plan(repair_conversations(turns)).count("Exchange") == 1


def test_handles_empty_input_and_rejects_zero_insert_cost(spark):
    assert build_repair_report(
        repair_conversations(make_conversations_df(spark, {}))
    ).isEmpty()
    with pytest.raises(ValueError):
        EditCosts(insert=0)
