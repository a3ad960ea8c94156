"""Tests for secret scanning. All keys and passwords are synthetic and grant no access."""

import math
import random
import re
import string
from itertools import pairwise
from pathlib import Path
from statistics import mean

import pytest
from pyspark.sql import functions as F

from panelgauge.llm.secret_scan import (
    MIN_BITS,
    fit_randomness_model,
    generate_labelled_samples,
    scan_secrets,
)
from panelgauge.runtime import create_local_dataframe
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import get_executed_plan, collect_tuples

FRAGMENTS = ["token", "API_Key", "passwd", "=", ":", " ", '"', "'", "abc"]
FRAGMENTS += ["0f" * 6, "AKIA", "Z9" * 4]


@pytest.fixture(scope="module")
def model(spark):
    rows = [(seed, generate_text(seed, 300)) for seed in range(40)] + [
        (None, None),
        (99, ""),
    ]
    return fit_randomness_model(
        generate_labelled_samples(make_documents_df(spark, rows))
    )


def test_fixed_patterns_match_brute_force(spark, model):
    rng = random.Random(1)
    texts = ["".join(rng.choices([*FRAGMENTS, "😀", "\n"], k=60)) for _ in range(300)]
    texts += [*EDGE_CASE_TEXTS, "token:token:abcdefg", "😀 secret = 'hunter22' " * 5000]
    scanned_df = scan_secrets(
        make_documents_df(spark, [(None, text) for text in texts]), model
    )
    actual = [
        [
            (span["kind"], span["start"], span["end"])
            for span in spans
            if span["kind"] != "random"
        ]
        for (spans,) in collect_tuples(scanned_df, "spans")
    ]
    assert actual == list(map(brute_force.secret_spans, texts))
    assert {kind for spans in actual for kind, *_ in spans} == {
        "assign",
        "access",
        "hex",
    }
    assert not re.search("Python|Arrow|Pandas|Exchange", get_executed_plan(scanned_df))


def test_distinguishes_held_out_random_strings_from_identifiers(spark, model):
    rng = random.Random(2)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=24))
        for _ in range(100)
    ]
    identifiers = [generate_text(seed, 5).replace(" ", "_") for seed in range(500, 550)]
    identifiers += [
        generate_text(seed, 5).title().replace(" ", "") for seed in range(550, 600)
    ]
    scanned_df = scan_secrets(
        make_documents_df(spark, enumerate(keys + identifiers)), model
    )
    flagged = [bool(spans) for (spans,) in collect_tuples(scanned_df, "spans")]
    assert sum(flagged[:100]) >= 98 and sum(flagged[100:]) <= 2


def generate_keys(rng: random.Random, count: int, length: int = 24) -> list[str]:
    alphabet = string.ascii_letters + string.digits
    return ["".join(rng.choices(alphabet, k=length)) for _ in range(count)]


def make_labelled_df(spark, keys, identifiers):
    rows = [(key, True) for key in keys] + [
        (identifier, False) for identifier in identifiers
    ]
    return create_local_dataframe(spark, rows, "sample STRING, is_random BOOLEAN")


def flagged_fraction(spark, model, tokens) -> float:
    scanned_df = scan_secrets(make_documents_df(spark, enumerate(tokens)), model)
    return mean(bool(spans) for (spans,) in collect_tuples(scanned_df, "spans"))


def test_scores_match_reference_markov_log_likelihood_ratio(spark):
    def char_class(char: str) -> tuple:
        return char.isdigit(), char.islower(), char.isupper(), char.lower() in "aeiouy"

    def transition_probability(samples: list[str], first: str, second: str) -> float:
        bigrams = [bigram for sample in samples for bigram in pairwise(sample)]
        next_classes = [
            char_class(char)
            for prev, char in bigrams
            if char_class(prev) == char_class(first)
        ]
        next_chars = [char for prev, char in bigrams if prev == first]
        class_size = [char_class(char) for char in alphabet].count(char_class(second))
        backoff_prob = (
            next_classes.count(char_class(second)) / class_size + 1 / 66
        ) / (len(next_classes) + 1)
        return (
            0.88 * (next_chars.count(second) + backoff_prob) / (len(next_chars) + 1)
            + 0.1 * backoff_prob
            + 0.02 / 66
        )

    def log_likelihood_ratio(bigram: tuple) -> float:
        return math.log2(
            transition_probability(keys[5:], *bigram)
            / transition_probability(identifiers[5:], *bigram)
        )

    alphabet = string.ascii_letters + string.digits + "+/_-"
    keys = generate_keys(random.Random(3), 35)
    identifiers = [
        generate_text(seed, 4).title().replace(" ", "_") for seed in range(35)
    ]
    tokens = [*keys[:5], *identifiers[:5], "+/_-"]
    score = fit_randomness_model(
        make_labelled_df(spark, keys[5:], identifiers[5:])
    ).score(F.col("text"))
    scored_df = make_documents_df(spark, enumerate(tokens)).withColumn("bits", score)
    actual = [bits for (bits,) in collect_tuples(scored_df, "bits")]
    assert actual == pytest.approx(
        [mean(map(log_likelihood_ratio, pairwise(token))) for token in tokens], abs=5e-4
    )


def test_low_false_positive_rate_after_training_on_real_identifiers(spark):
    stdlib_dir = Path(random.__file__).parent
    sources = [path.read_text(errors="ignore") for path in stdlib_dir.glob("*.py")]
    identifiers = sorted(
        set(re.findall(r"\b[A-Za-z_][A-Za-z0-9_]{15,}\b", "\n".join(sources)))
    )
    keys = generate_keys(random.Random(4), 1500)
    model = fit_randomness_model(
        make_labelled_df(spark, keys[300:], identifiers[::2]), max_false_share=0.005
    )
    assert flagged_fraction(spark, model, identifiers[1::2]) < 0.01
    assert flagged_fraction(spark, model, keys[:300]) > 0.98


def test_threshold_increases_when_negative_samples_look_random(spark):
    def generate_negatives(seeds: range) -> list[str]:
        return [
            generate_text(seed, 4).replace(" ", "_") for seed in seeds
        ] + generate_keys(rng, 100, 16)

    rng = random.Random(5)
    samples_df = make_labelled_df(
        spark, generate_keys(rng, 1000), generate_negatives(range(900))
    )
    held_out = generate_negatives(range(900, 1800))
    lenient, strict = (
        fit_randomness_model(samples_df, max_false_share=rate) for rate in (0.5, 0.0)
    )
    assert (
        lenient.min_bits == MIN_BITS < strict.min_bits and lenient.bits == strict.bits
    )
    false_positive_rates = [
        flagged_fraction(spark, model, held_out) for model in (strict, lenient)
    ]
    assert false_positive_rates[0] < min(
        false_positive_rates[1], 0.02
    ), false_positive_rates


def test_overlapping_secrets_are_redacted_once(spark, model):
    text = f"﻿😀 token = {'0f9a' * 8}﻿, q8Zx1LmV0pKd7RbY3wNc and 1234567890123456."
    docs = make_documents_df(
        spark, [(1, text), (1, text), (2, None)], spans="old", _record="mine"
    )
    redacted = "﻿😀 [ASSIGN]﻿, [RANDOM] and 1234567890123456."
    actual = collect_tuples(scan_secrets(docs, model), "redacted", "_record")
    assert actual == [(redacted, "mine"), (redacted, "mine"), ("", "mine")]
    assert scan_secrets(docs.limit(0), model).isEmpty()


def test_markov_chains_learn_from_labels_and_require_both_classes(spark):
    rows = [("abababab", False), ("aaaabbbb", True), (None, True), ("aaaa", None)]
    samples_df = create_local_dataframe(spark, rows, "sample STRING, is_random BOOLEAN")
    score = fit_randomness_model(samples_df).score
    scores = (
        spark.range(1)
        .select(*[score(F.lit(token)) for token in ("aabb", "baba", "a")])
        .first()
    )
    assert scores[0] > 0 > scores[1] and scores[2] is None
    assert not any(
        fit_randomness_model(
            generate_labelled_samples(make_documents_df(spark, []))
        ).bits
    )
