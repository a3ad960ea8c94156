"""Tests for PII sanitisation. All names, addresses and numbers are synthetic."""

import math
import random
import re
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from panelgauge.llm.personal_data import (
    RedactionPolicy,
    find_disclosing_terms,
    sanitise,
)
from panelgauge.runtime import create_local_dataframe
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df
from tests.support import (
    assert_same_rows,
    measure_shuffle_bytes,
    get_executed_plan,
    collect_tuples,
)

FRAGMENTS = [
    "a",
    "_",
    "@",
    "b.c",
    ".",
    "1.2",
    "256",
    "007",
    " ",
    "-",
    "+1",
    "(555) 01",
    "😀",
]
CARD = "4111 1111 1111 1111"
TERMS_SCHEMA = "term STRING, disclosure DOUBLE, replacement STRING"

# The email address appears in 3 of 16 distinct texts. The 100 duplicates must not affect counts.
TARGET_DOCS = [
    f"the Quillon marmot {n} writes to q@example.org about the tea"
    for n in ("x", "y", "z")
]
BACKGROUND_DOCS = [f"the market sells tea {n}" for n in range(11)] + [
    "a marmot",
    f"the rare card {CARD}",
]
CORPUS = [*TARGET_DOCS, *BACKGROUND_DOCS, *BACKGROUND_DOCS[-1:] * 100, None]
NOTICES = [f"write to the office {n}" for n in range(100)]


def test_pii_pattern_spans_match_brute_force(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices([*FRAGMENTS, CARD], k=50)) for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1 " * 50_000,
        "a@b" + ".c" * 50_000,
        "10.0.0.1, " * 5000,
    ]
    docs = make_documents_df(spark, enumerate(texts))
    result = sanitise(docs, create_local_dataframe(spark, [], TERMS_SCHEMA))
    actual = [
        [(span["kind"], span["start"], span["end"]) for span in spans]
        for _, spans in sorted(collect_tuples(result, "doc_id", "spans"))
    ]
    assert actual == list(map(brute_force.personal_spans, texts))
    assert {kind for spans in actual for kind, *_ in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(None, text) for text in CORPUS]
    return make_documents_df(
        spark, rows, spans="old", term="mine", _terms="mine", _key="mine"
    )


def test_terms_are_scored_then_generalised_or_redacted(spark, docs):
    terms = find_disclosing_terms(docs)
    marmot_score = math.log2(3 / 16 / (3 / 16 * 4 / 16)) / math.log2(16 / 3)
    fully_disclosing = [
        "quillon",
        "quill*",
        "qui*",
        "writes",
        "wri*",
        "to",
        "about",
        "abo*",
    ]
    assert_same_rows(
        terms,
        [
            ("marmot", marmot_score, "mar*"),
            *((term, 1.0, None) for term in fully_disclosing),
        ],
    )

    masked = "the [REMOVED] mar* {} [REMOVED] [REMOVED] [EMAIL] [REMOVED] the tea"
    expected = [*map(masked.format, "xyz"), *BACKGROUND_DOCS[:-2], "a mar*", ""]
    expected += ["the rare card [CARD]"] * 101
    actual = sanitise(docs, terms).select("sanitised", "term", "_terms", "_key")
    assert_same_rows(actual, [(text, "mine", "mine", "mine") for text in expected])


def test_selects_most_specific_safe_taxonomy_level(spark, docs):
    taxonomy_path = ["rodent", "tea", "the"]
    policy = RedactionPolicy(
        generalise=lambda term: F.when(term == "marmot", F.lit(taxonomy_path))
    )
    result = sanitise(docs, find_disclosing_terms(docs, policy), policy)
    actual = {text for (text,) in collect_tuples(result, "sanitised")}
    assert {
        "a tea",
        "the [REMOVED] tea x [REMOVED] [REMOVED] [EMAIL] [REMOVED] the tea",
    } <= actual


def test_redacts_names_cooccurring_with_rare_emails_and_keeps_incidental_words(spark):
    texts = {
        "write soon to Quillon q@example.org": "write soon to [REMOVED] [EMAIL]",
        "write to Zorvath z@example.org": "write to [REMOVED] [EMAIL]",
        "Zorvath z@example.org": "[REMOVED] [EMAIL]",
        **{text: text for text in ["write soon", *NOTICES]},
    }
    docs = make_documents_df(spark, enumerate(texts))
    num_docs = len(texts)
    terms = find_disclosing_terms(docs)
    seen_once_score = 1 + math.log2(0.5 + 0.5 / num_docs) / math.log2(num_docs)
    seen_twice_score = 1 + math.log2((1.5 + 0.5 * 2 / num_docs) / 2) / math.log2(
        num_docs / 2
    )
    expected = dict.fromkeys(["quillon", "quill*", "qui*"], seen_once_score)
    expected |= dict.fromkeys(["zorvath", "zorva*", "zor*"], seen_twice_score)
    assert_same_rows(terms, [(term, score, None) for term, score in expected.items()])
    assert_same_rows(
        sanitise(docs, terms).select("text", "sanitised"), list(texts.items())
    )
    assert ("soon",) in collect_tuples(
        find_disclosing_terms(docs, RedactionPolicy(discount=0)), "term"
    )


def test_single_incidental_cooccurrence_in_large_corpus_is_not_redacted(spark):
    texts = {
        "a marmot wrote to m@example.org": "a marmot wrote to [EMAIL]",
        "a marmot wrote": "a marmot wrote",
        "Zorvath z@example.org": "[REMOVED] [EMAIL]",
        "write to Zorvath z@example.org": "write to [REMOVED] [EMAIL]",
        "Zorvath wrote": "[REMOVED] wrote",
    }
    filler_texts = [f"a clerk wrote to the office {n}" for n in range(20_000)]
    terms = find_disclosing_terms(
        make_documents_df(spark, enumerate([*texts, *NOTICES, *filler_texts]))
    )
    actual = sanitise(make_documents_df(spark, enumerate(texts)), terms)
    assert_same_rows(actual.select("text", "sanitised"), list(texts.items()))


def test_term_counts_cover_full_text_excluding_entity_spans(spark):
    body = "write to the office " * 30
    long_texts = [f"Quillon {n} {body}q@example.org 10.0.0.1" for n in range(3)]
    name_in_email_texts = [f"write to quillon@host{n}.example" for n in range(9)]
    docs = make_documents_df(
        spark, enumerate([*long_texts, *name_in_email_texts, *NOTICES])
    )
    expected = [(term, 1.0, None) for term in ("quillon", "quill*", "qui*")]
    assert_same_rows(find_disclosing_terms(docs), expected)


def test_disclosure_scores_match_brute_force_over_entity_term_pairs(spark):
    rng = random.Random(1)

    def sample_values(template: str, id_limit: int, count_limit: int) -> frozenset:
        count = rng.randrange(count_limit)
        return frozenset(
            template.format(int(id_limit ** rng.random())) for _ in range(count)
        )

    contents = {
        (sample_values("m{}@example.org", 60, 4), sample_values("w{}", 300, 12))
        for _ in range(200)
    }
    doc_freq = Counter(
        item for entities, words in contents for item in entities | words
    )
    cooccurrences = Counter(pair for content in contents for pair in product(*content))
    expected = {}
    for (entity, word), pair_count in cooccurrences.items():
        inverse_freq = len(contents) / doc_freq[entity]
        discount = 0.5 if doc_freq[word] == pair_count else 1
        smoothed = pair_count - discount * (pair_count < 3) * (1 - 1 / inverse_freq)
        score = math.log(smoothed / doc_freq[word] * inverse_freq, inverse_freq)
        if score > max(0.6, expected.get(word, 0)):
            expected[word] = score
    texts = [" ".join(sorted(entities | words)) for entities, words in contents]
    actual = find_disclosing_terms(
        make_documents_df(spark, enumerate(texts)), RedactionPolicy(max_disclosure=0.6)
    )
    assert_same_rows(actual.select("term", "disclosure"), list(expected.items()))


def test_contact_list_shuffle_scales_linearly_and_names_are_redacted_everywhere(spark):
    def check_redaction_and_measure_shuffle(size: int) -> int:
        entries = [f"n{n} m{n}@example.org" for n in range(size)]
        texts = [
            "😀 " + ", ".join(entries),
            *entries,
            *(f"😀 hello N{n}!" for n in range(size)),
        ]
        docs = make_documents_df(spark, enumerate(texts))
        terms = []
        shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: terms.append(find_disclosing_terms(docs))
        )
        actual = Counter(
            text for (text,) in collect_tuples(sanitise(docs, terms[0]), "sanitised")
        )
        assert actual["[REMOVED] [EMAIL]"] == actual["😀 hello [REMOVED]!"] == size
        return shuffle_bytes

    assert check_redaction_and_measure_shuffle(
        1000
    ) < 5 * check_redaction_and_measure_shuffle(250)


@pytest.mark.parametrize(
    "texts", [[], TARGET_DOCS], ids=["no texts", "an entity in every text"]
)
def test_uninformative_corpus_has_no_disclosing_terms(spark, texts):
    docs = make_documents_df(spark, enumerate(texts))
    actual = sanitise(docs, find_disclosing_terms(docs)).select("sanitised")
    assert_same_rows(
        actual, [(text.replace("q@example.org", "[EMAIL]"),) for text in texts]
    )
