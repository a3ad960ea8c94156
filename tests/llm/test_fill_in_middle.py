"""Tests for fill-in-the-middle against a regex-based reference. All texts are synthetic."""

import random
import re
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelgauge.llm.arrays import flatten_bytes
from panelgauge.llm.fill_in_middle import (
    Sentinels,
    fill_in_middle,
    build_end_masks,
    restore_text,
)
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df
from tests.support import assert_same_rows, get_executed_plan, collect_tuples

# ASCII letters and adjacent code points, characters of every UTF-8 length, and partial sentinels.
FRAGMENTS = [
    *"azAZ@[`{ \n\0\x7f",
    "word",
    "Á",
    "ḁ",
    "漢",
    "😀",
    "﻿",
    "<",
    "P",
    "<S",
    "M>",
]
RESULT_COLUMNS = ["n_units", "form", "prefix_chars", "middle_chars", "output"]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_rank_and_select_find_all_unit_boundaries(texts):
    units = [unit for text in texts for unit in re.findall("[A-Za-z]+|[^A-Za-z]", text)]
    end_offsets = np.array(
        list(accumulate(len(unit.encode()) for unit in units)), np.int64
    )
    ranks = np.arange(1, len(end_offsets) + 1)
    unit_mask, char_mask = build_end_masks(*flatten_bytes(pa.array(texts)))
    assert unit_mask.select(ranks).tolist() == end_offsets.tolist()
    assert unit_mask.rank(end_offsets).tolist() == ranks.tolist()
    assert char_mask.rank(end_offsets).tolist() == list(accumulate(map(len, units)))


def test_outputs_match_brute_force_and_round_trip(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=n % 40)) for n in range(1500)]
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS * 4, "a <M> b", "<S>"], start=-5))
    rows += [rows[20], (None, "no id at all")]
    result = fill_in_middle(
        make_documents_df(spark, rows, form="old", output="old", _cut="mine")
    )
    restored = restore_text(F.col("output"), F.col("form"))
    assert_same_rows(
        result.select("doc_id", *RESULT_COLUMNS, restored, "_cut"),
        [
            (key, *brute_force.apply_fill_in_middle(key, text), text or "", "mine")
            for key, text in rows
        ],
    )
    assert set(collect_tuples(result, "form")) == {("plain",), ("psm",), ("spm",)}
    assert "Exchange" not in get_executed_plan(result)


def test_supports_custom_sentinels_and_rates(spark):
    markers = Sentinels("<|fim_prefix|>", "<|fim_suffix|>", "<|fim_middle|>")
    docs = make_documents_df(
        spark, [(n, "if a <P> b: return <|fim") for n in range(50)]
    )
    result = fill_in_middle(
        docs, seed=2, percent=100, spm_percent=100, sentinels=markers
    )
    is_restored = restore_text(F.col("output"), F.col("form"), markers) == F.col("text")
    assert set(collect_tuples(result.select("form", is_restored))) == {("spm", True)}


@pytest.mark.parametrize(
    "markers", [("aa", "<S>", "<M>"), ("<P>", "P", "<M>"), ("[a]", "]b", "")]
)
def test_rejects_ambiguous_sentinels(markers):
    with pytest.raises(ValueError):
        Sentinels(*markers)


def test_empty_input_returns_no_rows(spark):
    assert fill_in_middle(make_documents_df(spark, [])).isEmpty()
