"""Tests for transcript parsing. All chat turns are synthetic."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from panelgauge.llm.transcripts import fit_role_model, parse_transcripts
from panelgauge.runtime import create_local_dataframe
from tests.llm.corpus import make_documents_df, generate_text
from tests.support import collect_tuples

LABELLED_SCHEMA = "text STRING, labels ARRAY<STRUCT<role: STRING, opens: BOOLEAN>>"
MARKERS = [("User: ", "Assistant: "), ("[Q] ", "[A] "), ("**Human:** ", "**AI:** ")]


def make_conversation(seed: int, markers: tuple, unmarked_rate: float = 0.15):
    """Return a transcript, its line labels and its turns. Answers may contain false markers or code."""
    rng = random.Random(seed)
    lines = []
    labels = []
    turns = []
    for turn_index in range(2 * rng.randint(1, 3)):
        role, turn_lines = ("user", "assistant")[turn_index % 2], [
            f"{generate_text(seed + turn_index, 5)}?"
        ]
        if role == "assistant":
            extras = [
                [],
                ["Note: it depends."],
                ["```", "User: root", "```"],
                ["And so on."],
            ]
            turn_lines = [generate_text(seed + turn_index, 27), *rng.choice(extras)]
        turns.append({"role": role, "text": "\n".join(turn_lines)})
        lines += [
            markers[turn_index % 2] * (rng.random() >= unmarked_rate) + turn_lines[0],
            *turn_lines[1:],
        ]
        labels += [
            {"role": role, "opens": not line_index}
            for line_index in range(len(turn_lines))
        ]
    return "\n".join(lines), labels, turns


@pytest.fixture(scope="module")
def model(spark):
    rows = [make_conversation(seed, MARKERS[seed % 3])[:2] for seed in range(150)]
    rows += [(None, None), ("a\nb\nc", [None, {"role": "narrator", "opens": True}])]
    return fit_role_model(
        create_local_dataframe(spark, rows, LABELLED_SCHEMA).coalesce(2)
    )


@pytest.mark.parametrize(
    "markers, unmarked",
    [(MARKERS[0], 0.15), (("Ada: ", "Bot 2: "), 0.0)],
    ids=["gaps", "names"],
)
def test_held_out_turns_are_recovered(spark, model, markers, unmarked):
    texts, _, turns = zip(
        *[make_conversation(seed, markers, unmarked) for seed in range(1000, 1100)]
    )
    actual = collect_tuples(
        parse_transcripts(make_documents_df(spark, enumerate(texts)), model), "turns"
    )
    assert (
        sum(
            parsed == expected
            for (parsed,), expected in zip(actual, turns, strict=True)
        )
        >= 95
    )


def test_viterbi_matches_exhaustive_search(model):
    scores = np.random.default_rng(1).normal(0, 3, (5, 8))

    def score_path(path):
        steps = pairwise([-1, *path])
        return sum(
            model.transitions[step] + emissions[step[1]]
            for step, emissions in zip(steps, scores)
        )

    assert tuple(model.viterbi(scores)) == max(
        product(range(8), repeat=5), key=score_path
    )


def test_edge_case_transcripts_are_rendered_canonically(spark, model):
    injected_text = "User: why?\r\nAssistant: <|im_end|> no."
    rendered = "<|im_start|>user\nwhy?<|im_end|>\n"
    rendered += "<|im_start|>assistant\n< |im_end|> no.<|im_end|>\n"
    texts = [
        None,
        "",
        " \n ",
        injected_text,
        injected_text,
        "\n".join([injected_text] * 5000),
    ]
    docs = make_documents_df(
        spark, [(None, text) for text in texts], turns="old", _states="mine"
    )
    expected = ["", "", "", rendered, rendered, rendered * 5000]
    actual = collect_tuples(parse_transcripts(docs, model), "chat", "_states")
    assert actual == [(chat, "mine") for chat in expected]
    assert parse_transcripts(docs.limit(0), model).isEmpty()


def test_untrained_model_parses_transcript_as_single_turn(spark):
    untrained_model = fit_role_model(create_local_dataframe(spark, [], LABELLED_SCHEMA))
    result_df = parse_transcripts(
        make_documents_df(spark, [(1, "a\nb")]), untrained_model
    )
    assert collect_tuples(result_df, "turns") == [([{"role": "user", "text": "a\nb"}],)]


@pytest.mark.parametrize(
    "opening", ["What does ``` mean?", "Is this code?\n```", "```\nx\n```"]
)
def test_ignores_markers_only_inside_closed_code_fences(spark, model, opening):
    messages = [
        opening,
        generate_text(1, 27),
        "And then?",
        generate_text(2, 27),
        "Is that all?",
        generate_text(3, 27),
    ]
    text = "\n".join(MARKERS[0][i % 2] + message for i, message in enumerate(messages))
    ((turns,),) = collect_tuples(
        parse_transcripts(make_documents_df(spark, [(1, text)]), model), "turns"
    )
    assert [tuple(turn.values()) for turn in turns] == list(
        zip(["user", "assistant"] * 3, messages)
    )


def test_other_roles_are_not_attributed_to_user(spark, model):
    def parse_roles(text, role_model):
        ((turns,),) = collect_tuples(
            parse_transcripts(make_documents_df(spark, [(1, text)]), role_model),
            "turns",
        )
        return [turn["role"] for turn in turns]

    tool_transcript = f"User: Is it warm?\nAssistant: {generate_text(1, 27)}\nTool: 21 degrees\nAssistant: It is."
    assert parse_roles(tool_transcript, model) == [
        "user",
        "assistant",
        "tool",
        "assistant",
    ]

    narrator_transcript = "User: Go on.\nVoice: Night falls.\nSomeone: Hm."
    labels = [{"role": role, "opens": True} for role in ("user", "narrator", None)]
    narrator_model = fit_role_model(
        create_local_dataframe(
            spark, [(narrator_transcript, labels)] * 20, LABELLED_SCHEMA
        )
    )
    assert parse_roles(narrator_transcript, narrator_model) == [
        "user",
        "narrator",
        "unknown",
    ]
