"""Tests for speculative BPE, using the tokenizers library as the reference."""

import json
import random
import string

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from panelgauge.llm import bpe
from panelgauge.llm.vocabulary import UnsupportedTokenizer, Vocabulary
from panelgauge.runtime import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import collect_tuples

VOCABULARY = Vocabulary.load()
REFERENCE_TOKENIZER = Tokenizer.from_str(VOCABULARY.source)
MERGE_TABLE = bpe.MergeTable(VOCABULARY)
FRAGMENTS = [" ", " ", "\n", " ", "　", "a", "aa", "the", "'s", "1", "=", "é", "՘"]
FRAGMENTS += [".", ","]
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from([*FRAGMENTS, "<|endoftext|>", "<|"]), max_size=30
).map("".join)


def expected_ids(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(), min_size=1, max_size=6))
def test_token_ids_match_reference_tokenizer(texts):
    def encode_all(strings):
        return bpe.encode_strings(MERGE_TABLE, VOCABULARY.special, strings)

    actual = VOCABULARY.encode_with(encode_all, pa.array(texts))
    assert actual.to_pylist() == list(map(expected_ids, texts))


def test_token_pair_is_compatible_iff_it_round_trips():
    left, right = np.random.default_rng(1).integers(0, 3000, (2, 3000))
    expected = [
        [
            token.id
            for token in REFERENCE_TOKENIZER.model.tokenize(
                "".join(map(REFERENCE_TOKENIZER.id_to_token, pair))
            )
        ]
        == list(pair)
        for pair in zip(left.tolist(), right.tolist())
    ]
    assert (
        MERGE_TABLE.compatible(left, right, np.full(3000, bpe.NO_MERGE_RANK)).tolist()
        == expected
    )
    assert 0 < sum(expected) < 3000


def test_long_random_word_is_not_rescanned_per_merge(monkeypatch):
    word = "".join(random.Random(1).choices(string.ascii_letters, k=100_000))
    lookup_sizes, original_rank = [], MERGE_TABLE.rank

    def rank_spy(left, right):
        lookup_sizes.append(len(left))
        return original_rank(left, right)

    monkeypatch.setattr(MERGE_TABLE, "rank", rank_spy)
    assert bpe.encode_strings(MERGE_TABLE, {}, [word]).tolist() == expected_ids(word)
    assert sum(lookup_sizes) < 60 * len(word)


@pytest.mark.parametrize("steps", [0, 1, 3, 12])
def test_queue_fallback_matches_reference_after_any_step(monkeypatch, steps):
    rng = random.Random(steps)
    alphabets = ["a", "ab", "ehst", "=-", "01", "éß漢", string.ascii_lowercase]
    words = [
        "".join(rng.choices(chars, k=size))
        for chars in alphabets
        for size in range(1, 80)
    ]
    monkeypatch.setattr(bpe, "STEPS_TOGETHER", steps)
    for text in (" ".join(words), "the", "theaatble"):
        assert bpe.encode_strings(MERGE_TABLE, {}, [text]).tolist() == expected_ids(
            text
        )


def test_exact_merge_runs_only_on_words_with_incompatible_pairs(monkeypatch):
    merged = []
    original_merge = MERGE_TABLE.merge_exactly

    def merge_spy(content, word):
        merged.append(content.tobytes())
        return original_merge(content, word)

    monkeypatch.setattr(MERGE_TABLE, "merge_exactly", merge_spy)
    text = "the quick theaatble fox"
    assert bpe.encode_strings(MERGE_TABLE, {}, [text]).tolist() == expected_ids(text)
    assert merged == [b" theaatble"]


def test_edge_case_texts_round_trip(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 300),
        generate_text(1, 300),
        "a <|endoftext|>b",
    ]
    docs = make_documents_df(
        spark, [(None, text) for text in texts], token_ids="old", _record="mine"
    )
    actual = bpe.decode(bpe.encode(docs, VOCABULARY), VOCABULARY)
    assert collect_tuples(actual, "token_ids", "decoded", "_record") == [
        (expected_ids(text), text or "", "mine") for text in texts
    ]
    assert bpe.encode(docs.limit(0), VOCABULARY).isEmpty()


def test_encodes_special_tokens_as_plain_text_with_packed_ids(spark):
    docs = make_documents_df(spark, [(1, "<|endoftext|>"), (2, None)])
    actual = bpe.encode(
        docs, VOCABULARY, match_special=False, packed=True, with_decoded=True
    )
    ids = np.array(expected_ids("<|") + expected_ids("endoftext|>"), "<u4")
    assert collect_tuples(actual, "token_ids", "n_tokens", "decoded") == [
        (ids.tobytes(), len(ids), "<|endoftext|>"),
        (b"", 0, ""),
    ]


def test_malformed_id_arrays_are_decoded_best_effort(spark):
    partial_char_ids = expected_ids("😀")[:1]
    arrays = [None, [64, None, -1, 10**6, 65], partial_char_ids]
    actual = bpe.decode(
        create_local_dataframe(spark, zip(arrays), "token_ids ARRAY<INT>"), VOCABULARY
    )
    assert collect_tuples(actual, "decoded") == [
        ("",),
        ("ab",),
        (REFERENCE_TOKENIZER.decode(partial_char_ids),),
    ]


def test_rejects_unsupported_tokenizer(tmp_path):
    path = tmp_path / "tokenizer.json"
    path.write_text(
        json.dumps(json.loads(VOCABULARY.source) | {"normalizer": {"type": "NFC"}})
    )
    with pytest.raises(UnsupportedTokenizer):
        Vocabulary.load(str(path))
