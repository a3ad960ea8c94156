"""Parse raw chat transcripts into canonical turns.

Speaker markers vary in format, may be missing, and can be confused with ordinary text. Lines are
therefore tagged with a hidden Markov model (HMM) that has two states per role: turn start and turn
continuation. Each line emits marker and layout features, and Viterbi decoding finds the most likely
state sequence.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelgauge.llm.arrays import unflatten_lists, flatten_lists, sliced_udf
from panelgauge.llm.columns import (
    with_struct_fields,
    between,
    bind,
    evaluate_once,
    running,
    unique_column_name,
    normalised_text,
)
from panelgauge.runtime import collect_bounded

ROLES = ("user", "assistant", "system")
UNKNOWN_ROLE = "unknown"
MAX_ROLES = 32

# A marker naming one of these roles sets the turn's role, even if no training label used it.
NAMED_ROLES = ("tool", "function", "developer")

# Marker formats, after an optional timestamp: <|name|>, <name>, [name], **name:**, ### name, name:
ROLE_NAME_PATTERN = r"\p{L}[\p{L}\p{N}_]{0,15}(?: [\p{L}\p{N}]{1,15})?"
ROLE_MARKER_PATTERN = (
    rf"\A(?:\[[0-9:./ -]{{4,20}}\] ?)?(?:<\|?{ROLE_NAME_PATTERN}\|?>|\[{ROLE_NAME_PATTERN}\]:?|\*\*{ROLE_NAME_PATTERN}:?\*\*:?"
    rf"|#{{1,4}} {ROLE_NAME_PATTERN}(?::|\z)|{ROLE_NAME_PATTERN}:(?= |\z)) ?"
)
# A line of three or more backticks, optionally followed by a language name.
CODE_FENCE_PATTERN = r"\A {0,3}`{3,}+[\w+#.-]*+\s*+\z"
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# Each feature's values are hashed into this many symbols to bound the model size.
NUM_SYMBOLS = 1024
NUM_FEATURES = 6
# Symbol for the marker detail features of an unmarked line, so a missing marker counts only once.
NOT_APPLICABLE = 0
# Pseudocount that smooths a state's emissions towards its state type (turn start or continuation).
PRIOR_PSEUDOCOUNT = 2.0
# Per-feature mixture weight of the background distribution shared by all states. It limits the
# influence of the last three (layout) features, so unusual layout can't outweigh a line's marker.
COMMON_SHARES = np.array([0.0, 0.0, 0.0, 0.05, 0.1, 0.1])


@dataclass(frozen=True)
class RoleModel:
    """HMM log probabilities. State `2 * r` starts a turn of role `r`; `2 * r + 1` continues it.

    The last row of `transitions` holds the initial state distribution.
    """

    roles: tuple[str, ...]
    transitions: np.ndarray
    emissions: np.ndarray

    def viterbi(self, scores: np.ndarray) -> np.ndarray:
        """Return the most likely states given per-line log emissions. Ties pick the lowest state."""
        path_scores = self.transitions[-1] + scores[0]
        transitions = self.transitions[:-1].T
        backpointers = np.zeros(scores.shape, np.int32)
        for i in range(1, len(scores)):
            candidates = transitions + path_scores
            backpointers[i], path_scores = (
                candidates.argmax(axis=1),
                candidates.max(axis=1) + scores[i],
            )
        states = np.full(len(scores), path_scores.argmax(), np.int32)
        for i in range(len(scores) - 1, 0, -1):
            states[i - 1] = backpointers[i, states[i]]
        return states

    def decode(self, transcripts: pa.ListArray) -> dict:
        symbols, offsets = flatten_lists(transcripts)
        scores = self.emissions[symbols.to_numpy().reshape(-1, NUM_FEATURES)].sum(
            axis=1
        )
        paths = [
            self.viterbi(scores[start:end])
            for start, end in pairwise(offsets // NUM_FEATURES)
        ]
        return {
            "states": unflatten_lists(np.concatenate(paths), offsets // NUM_FEATURES)
        }


def fit_role_model(labelled_df: DataFrame) -> RoleModel:
    """Fit the HMM from transition and emission counts over the `text` and `labels` columns.

    `labels` holds one struct of `role` and `opens` per line. The model learns every role present,
    treats a null role as `unknown`, and raises if there are more than `MAX_ROLES`. Lines with a
    null label are skipped. A model fitted without labels parses each transcript as a single turn.
    """

    def get_role(label: Column) -> Column:
        return F.when(label.isNotNull(), F.coalesce(label.role, F.lit(UNKNOWN_ROLE)))

    roles_df = (
        labelled_df.select(F.explode(F.transform("labels", get_role)))
        .dropna()
        .distinct()
    )
    observed_roles = {
        role for (role,) in collect_bounded(roles_df, MAX_ROLES, "the list of roles")
    }
    roles = [*ROLES, *sorted(observed_roles - set(ROLES))]

    def encode_state(label: Column) -> Column:
        role_index = F.array_position(F.lit(roles), get_role(label)) - 1
        return 2 * role_index + (~label.opens).cast("int")

    def build_events(states: Column) -> Column:
        def build_line_events(symbols: Column, index: Column) -> Column:
            prev_state = F.when(index > 0, F.get(states, index - 1)).otherwise(
                2 * len(roles)
            )
            # Encode the transition as an extra symbol, numbered after the feature symbols.
            events = F.array_append(
                symbols, (NUM_FEATURES * NUM_SYMBOLS + prev_state).cast("int")
            )
            return F.struct(F.get(states, index).alias("state"), events.alias("events"))

        return F.transform(
            bind(_split_lines(normalised_text()), _encode_line_features),
            build_line_events,
        )

    events_df = labelled_df.select(
        F.inline(bind(F.transform("labels", encode_state), build_events))
    )
    exploded_df = events_df.select("state", F.explode("events").alias("event")).dropna()
    counts = np.zeros((NUM_FEATURES * NUM_SYMBOLS + 2 * len(roles) + 1, 2 * len(roles)))
    for state_id, event, count in (
        exploded_df.groupBy("state", "event").count().collect()
    ):
        counts[event, state_id] = count
    emission_counts, transition_counts = np.split(counts, [NUM_FEATURES * NUM_SYMBOLS])
    emissions = _compute_log_emissions(emission_counts)
    # Named roles unseen in training reuse the emissions of the most frequent user speaker name.
    for symbol in (
        1 + zlib.crc32(role.encode()) % (NUM_SYMBOLS - 1) for role in NAMED_ROLES
    ):
        if not emission_counts[symbol].any():
            emissions[symbol] = emissions[emission_counts[:NUM_SYMBOLS, 0].argmax()]
    return RoleModel(tuple(roles), _transition_log_probs(transition_counts), emissions)


def parse_transcripts(transcripts_df: DataFrame, model: RoleModel) -> DataFrame:
    """Parse `text` and add `turns` (structs of `role` and `text`) and their ChatML form, `chat`.

    Markers are stripped only at the start of a turn, and turns are trimmed. A speaker unseen in
    training gets the most likely role, unless the marker is in `NAMED_ROLES`; ties pick the earlier
    role. Null or blank text yields no turns. Each transcript is decoded in full, independently and
    without a shuffle, so duplicate rows get identical results and empty input gives empty output.
    """
    symbols_col = unique_column_name(transcripts_df, "_symbols")
    states_col = unique_column_name(transcripts_df, "_states")
    symbols = F.flatten(bind(_split_lines(normalised_text()), _encode_line_features))
    state_path = sliced_udf(model.decode, "states ARRAY<INT>")(F.col(symbols_col))
    decoded_df = (
        transcripts_df.withColumn(symbols_col, evaluate_once(symbols))
        .withColumn(states_col, evaluate_once(state_path))
        .drop(symbols_col)
    )
    turns = bind(
        _split_lines(normalised_text()),
        lambda lines: _build_turns(lines, F.col(states_col).states, model.roles),
    )

    def build_result(parsed_turns: Column) -> Column:
        return F.struct(
            parsed_turns.alias("turns"), render_chat(parsed_turns).alias("chat")
        )

    turns_or_empty = F.when(normalised_text().rlike(r"\S"), turns).otherwise(F.array())
    return with_struct_fields(decoded_df, bind(turns_or_empty, build_result)).drop(
        states_col
    )


def render_chat(turns: Column) -> Column:
    """Render turns as ChatML, escaping delimiters in the text to prevent turn injection."""

    def render_turn(turn: Column) -> Column:
        text = F.regexp_replace(
            F.coalesce(turn.text, F.lit("")), r"<(?=\|im_(start|end)\|>)", "< "
        )
        return F.concat(
            F.lit(TURN_START), turn.role, F.lit("\n"), text, F.lit(TURN_END + "\n")
        )

    return F.array_join(F.transform(turns, render_turn), "")


def _split_lines(text: Column) -> Column:
    return F.split(text, r"\r?\n")


def _encode_line_features(lines: Column) -> Column:
    """Encode each line as an array of hashed symbols, one per feature."""

    def hash_feature(value: Column) -> Column:
        hashed = 1 + F.crc32(value.cast("string")) % (NUM_SYMBOLS - 1)
        return F.coalesce(hashed.cast("int"), F.lit(NOT_APPLICABLE))

    def extract_marker(line: Column) -> Column:
        marker = F.regexp_extract(line, ROLE_MARKER_PATTERN, 0)
        return F.struct(
            F.lower(F.regexp_extract(marker, ROLE_NAME_PATTERN, 0)).alias("speaker"),
            F.regexp_replace(marker, r"[\p{L}\p{N}_ ]+", "").alias("shape"),
        )

    def encode_lines(markers: Column, speakers: Column, fence_counts: Column) -> Column:
        def encode_line(line: Column, index: Column) -> Column:
            # Ignore markers inside a fenced code block, since they are part of the code.
            prior_fences = F.coalesce(F.get(fence_counts, index - 1), F.lit(0))
            outside_code = (prior_fences % 2 == 0) | (
                prior_fences == F.element_at(fence_counts, -1)
            )
            speaker = F.when(outside_code, markers[index].speaker).otherwise("")
            features = (
                speaker,
                F.when(speaker != "", markers[index].shape),
                F.when(speaker != "", F.array_position(speakers, speaker)),
                F.coalesce(F.trim(F.get(lines, index - 1)), F.lit("")) == "",
                F.floor(F.log2(F.length(line) + 1)),
                F.regexp_replace(
                    F.right(F.rtrim(line), F.lit(1)), r"[\p{L}\p{N}]", "a"
                ),
            )
            return F.array(
                *[
                    i * NUM_SYMBOLS + hash_feature(value)
                    for i, value in enumerate(features)
                ]
            )

        return F.transform(lines, encode_line)

    def is_fence(line: Column) -> Column:
        return (
            line.contains("```")
            & F.regexp_replace(line, ROLE_MARKER_PATTERN, "").rlike(CODE_FENCE_PATTERN)
        ).cast("int")

    def encode_with_context(markers: Column) -> Column:
        # Order of first appearance helps infer the roles of speakers unseen in training.
        first_speakers = F.slice(
            F.array_distinct(F.array_remove(markers.speaker, "")), 1, 3
        )
        fence_counts = running(F.transform(lines, is_fence))
        return bind(
            first_speakers,
            lambda speakers: bind(
                fence_counts, lambda counts: encode_lines(markers, speakers, counts)
            ),
        )

    return bind(F.transform(lines, extract_marker), encode_with_context)


def _build_turns(lines: Column, states: Column, roles: Sequence[str]) -> Column:
    def split_turns(turn_starts: Column) -> Column:
        def build_turn(start: Column, index: Column) -> Column:
            continuation = between(
                lines,
                start + 1,
                F.coalesce(F.get(turn_starts, index + 1), F.size(lines)),
            )
            text = F.concat_ws(
                "\n",
                F.regexp_replace(lines[start], ROLE_MARKER_PATTERN, ""),
                continuation,
            )
            speaker = F.lower(
                F.regexp_extract(
                    F.regexp_extract(lines[start], ROLE_MARKER_PATTERN, 0),
                    ROLE_NAME_PATTERN,
                    0,
                )
            )
            decoded_role = F.lit(list(roles))[F.shiftright(states[start], 1)]
            return F.struct(
                F.when(speaker.isin(*NAMED_ROLES), speaker)
                .otherwise(decoded_role)
                .alias("role"),
                F.btrim(text, F.lit(" \t\n")).alias("text"),
            )

        return F.transform(turn_starts, build_turn)

    line_indices = F.sequence(F.lit(0), F.size(lines) - 1)
    return bind(F.filter(line_indices, lambda i: states[i] % 2 == 0), split_turns)


def _transition_log_probs(counts: np.ndarray) -> np.ndarray:
    """Compute smoothed transition log probabilities.

    Any role seen in training can start a turn on any line; only the current role can continue one.
    """
    lines_per_role = counts.sum(axis=0).reshape(-1, 2).sum(axis=1)
    is_known_role = (lines_per_role > 0) | (not counts.any())
    from_state, to_state = np.indices(counts.shape)
    is_continuation = (to_state % 2 == 1) & (to_state // 2 == from_state // 2)
    is_allowed = is_continuation | ((to_state % 2 == 0) & is_known_role[to_state // 2])
    smoothed_counts = np.where(is_allowed, counts + 1 + is_continuation, 0)
    probs = smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)
    return np.log(probs, where=is_allowed, out=np.full(counts.shape, -np.inf))


def _compute_log_emissions(counts: np.ndarray) -> np.ndarray:
    """Compute smoothed emission log probabilities.

    Each state's prior is the distribution of its state type (turn start or continuation) across
    all roles. Unseen symbols score equally in every state.
    """
    counts = counts.reshape(NUM_FEATURES, NUM_SYMBOLS, -1, 2).copy()
    counts[:, NOT_APPLICABLE] = 0

    def normalise(symbol_counts: np.ndarray) -> np.ndarray:
        return symbol_counts / symbol_counts.sum(axis=1, keepdims=True)

    total_counts = counts.sum(axis=(2, 3), keepdims=True)
    background = normalise(total_counts + 1e-3)
    weight = COMMON_SHARES.reshape(-1, 1, 1, 1)
    prior = normalise(
        counts.sum(axis=2, keepdims=True) + PRIOR_PSEUDOCOUNT * background
    )
    log_probs = np.log(
        (1 - weight) * normalise(counts + PRIOR_PSEUDOCOUNT * prior)
        + weight * background
    )
    return np.where(total_counts > 0, log_probs, 0).reshape(
        NUM_FEATURES * NUM_SYMBOLS, -1
    )
