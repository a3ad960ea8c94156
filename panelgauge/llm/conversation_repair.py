"""Repair conversation structure with minimum-cost edits and record an audit trail.

A valid conversation is empty, or has an optional system turn followed by user/assistant pairs.
Roles are matched by their first letter. Each turn is kept (K), reassigned to the other role (R) or
deleted (D), and empty turns can be inserted (I). Ties between minimum-cost repairs are broken by
the lexicographic order of their edit codes, so the result is deterministic.

A conversation too large for one row is split into parts. Each part is solved for every possible
entry and exit state, and the same algorithm then finds the shortest path through the parts.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import groupby, product
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from panelgauge.llm.arrays import (
    unflatten_bytes,
    unflatten_lists,
    flatten_lists,
    lengths_to_offsets,
    sliced_udf,
)
from panelgauge.llm.columns import evaluate_once
from panelgauge.llm.joins import join_group_totals
from panelgauge.llm.least_paths import ShortestPaths
from panelgauge.runtime import materialize, store

# A state is the role expected next. `CLOSED` marks the end of a conversation rather than of a part.
SYSTEM, USER, ASSISTANT, DONE, CLOSED = range(5)
NUM_STATES = 4
ROLE_INITIALS = ("s", "u", "a")
TRANSITIONS = ((SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER), (ASSISTANT, DONE))
START_STATES = (SYSTEM, USER, DONE)
VALID_ROLE_PAIRS = ("su", "ua", "au")

# A turn is encoded for the solver as `condition * NUM_STATES + role`, with 3 for unknown roles. The
# end of a part is encoded as `END_SYMBOL_OFFSET` plus the exit state.
SOUND, TRUNCATED, USELESS = range(3)
END_SYMBOL_OFFSET = 3 * NUM_STATES

COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
REPAIRS_SCHEMA = (
    "repairs ARRAY<STRUCT<cost: BIGINT, rank: BIGINT, entry: BIGINT, audit: STRING>>"
)

PART_BYTES = 8 << 20
# Fixed overhead added to each turn's size, so the number of turns per part is also bounded.
BYTES_PER_TURN = 2 << 10
TURNS_PER_SLICE = 1 << 15
MAX_BROADCAST_CONVERSATIONS = 1_000_000


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a turn is free, but retaining a `truncated` one adds a penalty."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert - 1, self.truncated) < 0:
            raise ValueError("costs can't be negative, and an insertion can't be free")

    def repairs(self, parts: pa.ListArray) -> dict:
        """Given each part's symbols, return its optimal repair from every feasible entry state."""
        symbols, offsets = flatten_lists(parts)
        symbols, (costs, labels) = symbols.to_numpy(), self._arcs
        goal_states = np.minimum(symbols[offsets[1:] - 1] - END_SYMBOL_OFFSET, DONE)
        paths = ShortestPaths.of(costs[symbols], labels[symbols], offsets, goal_states)

        entry_nodes = offsets[:-1, None] * NUM_STATES + np.arange(NUM_STATES)
        is_feasible = np.isfinite(paths.cost[entry_nodes])
        starts = entry_nodes[is_feasible]
        nodes, path_offsets = paths.walk(starts)
        audits = unflatten_bytes(
            paths.letter[nodes].astype(np.uint8), path_offsets, pa.string()
        )
        fields = [
            paths.cost[starts].astype(np.int64),
            paths.rank[starts],
            starts % NUM_STATES,
            audits,
        ]
        solutions = pa.StructArray.from_arrays(
            fields, ["cost", "rank", "entry", "audit"]
        )
        return {
            "repairs": unflatten_lists(
                solutions, lengths_to_offsets(is_feasible.sum(axis=1))
            )
        }

    @cached_property
    def _arcs(self) -> tuple[np.ndarray, np.ndarray]:
        """Arc costs and labels per symbol, for insertions before a turn and for edits to it."""
        shape = (END_SYMBOL_OFFSET + CLOSED + 1, NUM_STATES, 2 * NUM_STATES)
        costs = np.full(shape, np.inf)
        labels = np.zeros(shape, np.uint8)

        def add_arc(symbols, state: int, target: int, label: str, cost: int) -> None:
            costs[symbols, state, target], labels[symbols, state, target] = cost, ord(
                label
            )

        for state in range(NUM_STATES):
            add_arc(
                range(END_SYMBOL_OFFSET), state, NUM_STATES + state, "D", self.delete
            )
        for state, next_state in TRANSITIONS:
            if state != SYSTEM:
                add_arc(
                    [*range(END_SYMBOL_OFFSET), END_SYMBOL_OFFSET + CLOSED],
                    state,
                    next_state,
                    "I",
                    self.insert,
                )
            for condition, role in product((SOUND, TRUNCATED), range(NUM_STATES)):
                symbol = condition * NUM_STATES + role
                penalty = self.truncated * (condition == TRUNCATED)
                if role == state:
                    add_arc(symbol, state, NUM_STATES + next_state, "K", penalty)
                elif state != SYSTEM:
                    add_arc(
                        symbol,
                        state,
                        NUM_STATES + next_state,
                        "R",
                        penalty + self.rerole,
                    )
        return costs, labels


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), part_bytes: int = PART_BYTES
) -> DataFrame:
    """Return the repaired `turns` of each `conv_id`, with their `audit`, `cost` and fault counts.

    The input has `conv_id`, `turn`, `role` and `text`; other columns are ignored. Only a row's
    first matching fault is counted: `blank`, `duplicate` (same role and text as an earlier turn)
    or `truncated` (no sentence-ending punctuation). Blank and duplicate turns are always deleted.
    `gaps` counts missing turn numbers, and `illegal` counts invalid role transitions.

    A conversation larger than `part_bytes` is `split` across several rows, ordered by `part`.
    Summing their counts and concatenating their audits and turns gives the unsplit result.

    Rows are ordered by turn (nulls first), then role and text. Null text is blank, a null role is
    treated as unknown, and rows with a null `conv_id` form one conversation. Repeated rows count
    as duplicates. Texts of any length are compared and returned in full. Empty input returns no
    rows.
    """
    # Wrap the id in a struct to make the join key null-safe.
    df = turns.select(F.struct("conv_id").alias("key"), "turn", "role", "text")
    size = F.sum(
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + BYTES_PER_TURN
    )
    sizes = df.groupBy("key").agg(size.alias("bytes"))
    large_keys = materialize(sizes.where(F.col("bytes") > part_bytes))
    num_large, total_bytes = large_keys.agg(F.count("*"), F.sum("bytes")).first()
    if not num_large:
        return _repair_unsplit(df, costs)
    large_keys = (
        F.broadcast(large_keys)
        if num_large <= MAX_BROADCAST_CONVERSATIONS
        else large_keys
    )
    num_partitions = math.ceil(total_bytes / part_bytes)
    repaired_large = _repair_in_parts(
        df.join(large_keys, "key", "left_semi"), costs, num_partitions
    )
    return _repair_unsplit(df.join(large_keys, "key", "left_anti"), costs).union(
        repaired_large
    )


def build_repair_report(repaired: DataFrame) -> DataFrame:
    """Aggregate `repair_conversations` output per conversation: counts, audit and `repaired_sha256`.

    The hash covers the `role:text` lines and must be computed sequentially, so the parts of a
    split conversation stream through a single task, one batch at a time.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit(":"), turn.text)
    )
    report_cols = ["conv_id", *COUNT_COLUMNS, "audit"]
    transcript = F.array_join(lines, "\n")
    digest = F.sha2(transcript, 256).alias("repaired_sha256")
    unsplit_report = repaired.where(~F.col("split")).select(*report_cols, digest)
    schema = unsplit_report.schema.toNullable()
    return unsplit_report.union(
        repaired.where("split")
        .select(*report_cols, "part", transcript.cast("binary").alias("transcript"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(partial(_aggregate_parts, schema=to_arrow_schema(schema)), schema)
    )


def _aggregate_parts(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        totals = Counter()
        audits = []
        digest = hashlib.sha256()
        separator = b""
        for part in parts:
            totals.update({name: part[name] for name in COUNT_COLUMNS})
            audits.append(part["audit"])
            if part["transcript"]:
                digest.update(separator + part["transcript"])
                separator = b"\n"
        audit_fields = {"audit": "".join(audits), "repaired_sha256": digest.hexdigest()}
        yield pa.RecordBatch.from_pylist(
            [{"conv_id": conv_id, **totals, **audit_fields}], schema
        )


def _repair_unsplit(df: DataFrame, costs: EditCosts) -> DataFrame:
    """Repair conversations that fit in one row, shuffling their text only once."""
    parts = _collect_turns(
        df.repartition("key").withColumns({"part": F.lit(0), "seen": F.lit(False)})
    )
    candidates = F.filter(
        _solve_repairs(costs, F.lit(CLOSED)),
        lambda repair: repair.entry.isin(*START_STATES),
    )
    best = parts.select(
        "*", evaluate_once(F.array_min(candidates)).alias("repair")
    ).select("*", "repair.*")
    null_turn = F.struct(F.lit(None).alias("turn"), F.lit(None).alias("role"))
    return _apply_repairs(
        best.withColumn("before", F.when(F.lit(False), null_turn)), split=False
    )


def _repair_in_parts(df: DataFrame, costs: EditCosts, num_partitions: int) -> DataFrame:
    """Repair large conversations by splitting them into about `num_partitions` sorted ranges."""
    # A materialized row id breaks ties, so even a long run of duplicates is split across partitions.
    numbered = materialize(df.withColumn("row", F.monotonically_increasing_id()))
    dedup_key = F.struct("key", "role", F.sha2("text", 256).alias("digest"))
    partitioned = store(
        numbered.repartitionByRange(num_partitions, *numbered.columns).withColumns(
            {"part": F.spark_partition_id(), "said": dedup_key}
        ),
        "ranged-turns",
    )
    first_parts = partitioned.groupBy("said").agg(F.min("part").alias("first"))
    flagged = join_group_totals(partitioned, first_parts, "said").withColumn(
        "seen", F.col("part") > F.col("first")
    )
    parts = store(
        _collect_turns(flagged.repartition("key", "part")), "conversation-parts"
    )

    last_turns = partitioned.groupBy("key", "part").agg(
        F.max(F.struct("turn", "role")).alias("last")
    )
    prev_turn = (
        F.lag("last").over(Window.partitionBy("key").orderBy("part")).alias("before")
    )
    repairs = last_turns.select("key", "part", prev_turn).join(
        _select_optimal_repairs(parts, costs), ["key", "part"]
    )
    return _apply_repairs(parts.join(repairs, ["key", "part"]), split=True)


def _select_optimal_repairs(parts: DataFrame, costs: EditCosts) -> DataFrame:
    """Select the per-part repairs that make up each conversation's optimal repair.

    An insertion belongs to the part containing the next turn. No audit of an inner part is then a
    prefix of another, so their sort rank can serve as the arc label on the path through the parts.
    """
    exit_states = F.explode(F.sequence(F.lit(0), F.lit(CLOSED))).alias("exit")
    audit_window = Window.partitionBy("key", "part").orderBy("audit")
    candidates = materialize(
        parts.select("key", "part", "symbols", exit_states)
        .select("key", "part", "exit", F.inline(_solve_repairs(costs, F.col("exit"))))
        .withColumn("letter", F.dense_rank().over(audit_window))
    )
    arcs = candidates.select("key", "part", "entry", "exit", "cost", "letter")
    path = arcs.groupBy("key").applyInArrow(
        _shortest_path_through_parts, arcs.schema.toNullable()
    )
    return candidates.join(path, arcs.columns)


def _shortest_path_through_parts(arcs: pa.Table) -> pa.Table:
    """Return the arcs on a conversation's shortest path, one per part."""
    part, entry_state, exit_state, cost, label = (
        column.to_numpy() for column in arcs.columns[1:]
    )
    num_states = CLOSED + 1
    layer = np.unique(part, return_inverse=True)[1]
    shape = (layer.max() + 2, num_states, 2 * num_states)
    index = (layer, entry_state, num_states + exit_state)
    costs = np.full(shape, np.inf)
    labels = np.zeros(shape, np.uint8)
    costs[index], labels[index] = cost, label
    paths = ShortestPaths.of(
        costs, labels, np.array([0, len(costs)]), np.array([CLOSED])
    )
    start = min(START_STATES, key=lambda node: (paths.cost[node], paths.rank[node]))
    nodes, _ = paths.walk(np.array([start]))
    endpoints = nodes[layer] % num_states, paths.following[nodes[layer]] % num_states
    return arcs.filter((entry_state == endpoints[0]) & (exit_state == endpoints[1]))


def _collect_turns(df: DataFrame) -> DataFrame:
    """Collect each part's sorted `turns` with their faults, and encode them as solver `symbols`."""
    text = F.col("text")
    dedup_window = Window.partitionBy("key", "part", "role", "text").orderBy("turn")
    fault = (
        F.when(~F.coalesce(text.rlike(r"[^\x20\x09-\x0D]"), F.lit(False)), "blank")
        .when(F.col("seen") | (F.col("copy") > 1), "duplicate")
        .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*+\z"), "truncated")
    )

    def encode_turn(turn: Column) -> Column:
        role = F.coalesce(
            *[F.when(_role_initial(turn) == s, i) for i, s in enumerate(ROLE_INITIALS)]
        )
        condition = F.when(turn.fault.isNull(), SOUND).when(
            turn.fault == "truncated", TRUNCATED
        )
        return condition.otherwise(USELESS) * NUM_STATES + F.coalesce(
            role, F.lit(len(ROLE_INITIALS))
        )

    turn_struct = F.struct("turn", "role", "text", "copy", fault.alias("fault"))
    return (
        df.withColumn("copy", F.row_number().over(dedup_window))
        .groupBy("key", "part")
        .agg(F.sort_array(F.collect_list(turn_struct)).alias("turns"))
        .withColumn("symbols", F.transform("turns", encode_turn))
    )


def _role_initial(turn: Column) -> Column:
    return F.coalesce(F.substring(turn.role, 1, 1), F.lit(""))


def _solve_repairs(costs: EditCosts, exit_state: Column) -> Column:
    solve_udf = sliced_udf(costs.repairs, REPAIRS_SCHEMA, TURNS_PER_SLICE)
    return solve_udf(F.array_append("symbols", END_SYMBOL_OFFSET + exit_state)).repairs


def _apply_repairs(parts: DataFrame, split: bool) -> DataFrame:
    """Count each part's faults and apply the edits in its `audit`, starting from state `entry`."""
    turns = F.col("turns")

    def sum_over_adjacent_turns(metric) -> Column:
        def measure_turn(turn: Column, index: Column) -> Column:
            boundary_value = F.when(
                F.isnotnull("before"), metric(F.col("before"), turn)
            )
            return (
                F.when(index > 0, metric(turns[index - 1], turn))
                .otherwise(boundary_value)
                .cast("long")
            )

        values = F.array_compact(F.transform(turns, measure_turn))
        return F.aggregate(
            values, F.lit(0).cast("long"), lambda acc, value: acc + value
        )

    def count_missing_turns(prev_turn: Column, turn: Column) -> Column:
        return F.greatest(turn.turn - prev_turn.turn - 1, F.lit(0))

    def is_illegal_transition(prev_turn: Column, turn: Column) -> Column:
        return ~F.concat(_role_initial(prev_turn), _role_initial(turn)).isin(
            *VALID_ROLE_PAIRS
        )

    def count_faults(name: str) -> Column:
        return (
            F.size(F.filter(turns.fault, lambda fault: fault == name))
            .cast("long")
            .alias(name)
        )

    return parts.select(
        "key.conv_id",
        "part",
        F.lit(split).alias("split"),
        sum_over_adjacent_turns(count_missing_turns).alias("gaps"),
        *map(count_faults, ("blank", "duplicate", "truncated")),
        sum_over_adjacent_turns(is_illegal_transition).alias("illegal"),
        "cost",
        "audit",
        _apply_edits(turns, F.col("audit"), F.col("entry")).alias("turns"),
    )


def _apply_edits(turns: Column, audit: Column, entry_state: Column) -> Column:
    """Return the edited turns. Newly assigned roles alternate from the part's entry state."""

    def make_turn(role: Column, text: Column) -> Column:
        return F.struct(role.cast("string").alias("role"), text.alias("text"))

    def edit_turn(edits: Column, index: Column) -> Column:
        empty_turn = make_turn(F.lit(None), F.lit(""))
        original = F.get(turns, index)
        inserted = F.array_repeat(empty_turn, F.regexp_count(edits, F.lit("I")))
        retained = make_turn(F.when(edits.endswith("K"), original.role), original.text)
        return F.when(
            edits.rlike("[KR]"), F.array_append(inserted, retained)
        ).otherwise(inserted)

    def fill_role(turn: Column, index: Column) -> Column:
        expected_role = F.when((entry_state + index) % 2 == USER, "user").otherwise(
            "assistant"
        )
        return make_turn(F.coalesce(turn.role, expected_role), turn.text)

    edits_by_turn = F.regexp_extract_all(audit, F.lit("I*[DKR]|I+"), 0)
    return F.transform(F.flatten(F.transform(edits_by_turn, edit_turn)), fill_role)
