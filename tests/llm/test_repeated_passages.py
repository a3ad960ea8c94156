"""Tests for deduplicating paragraphs and passages embedded in other text."""

import random
import re

from panelgauge.llm.repeated_passages import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_words,
    generate_text,
)
from tests.support import collect_tuples


def test_removes_later_duplicates_and_preserves_other_text(spark):
    paragraph = generate_text(1, 200)
    passage = generate_text(2, 50)
    footer = generate_text(3, 30)
    # The second duplicate matches the original only via the first and shares no long shingle with it.
    near_duplicate = replace_words(paragraph, 30, 60, 90)
    transitive_duplicate = replace_words(paragraph, *range(30, 200, 30))
    rewrapped = passage.upper().replace(". ", ".\n")
    texts = {
        1: f"Opening.\n{paragraph}\n{footer}",
        2: f"😀 first\n{near_duplicate}\nlast",
        3: f"{footer}\n{transitive_duplicate}",
        4: f"{generate_text(4, 80)} {passage} {generate_text(5, 80)}",
        5: f"é {generate_text(6, 70)} {rewrapped} {generate_text(7, 70)}",
        6: f"{generate_text(8, 90)}\n{footer}",
        7: f"{generate_text(9, 60)}\nbetween\n{generate_text(9, 60)}",
        **dict(enumerate(EDGE_CASE_TEXTS, start=10)),
    }
    rows = [*texts.items(), (6, texts[6]), (None, generate_text(10, 60))]
    docs = make_documents_df(spark, rows, removed="old", _removed="mine", key="mine")
    columns = ["doc_id", "clean_text", "has_repeats", "removed", "_removed"]
    actual = collect_tuples(remove_repeated_passages(docs), *columns)
    assert len(actual) == len(rows) and {row[-1] for row in actual} == {"mine"}
    clean_texts = {doc_id: text for doc_id, text, *_ in actual}

    assert {doc_id for doc_id, _, has_repeats, *_ in actual if has_repeats} == {
        1,
        2,
        3,
        4,
        5,
        7,
        16,
    }
    assert all(
        clean_texts[doc_id] == (text or "")
        for doc_id, text in rows
        if doc_id not in (2, 3, 5, 7, 16)
    )
    assert [clean_texts[2], clean_texts[3]] == ["😀 first\n\nlast", f"{footer}\n"]
    assert clean_texts[7] == f"{generate_text(9, 60)}\nbetween\n"
    assert clean_texts[5].startswith(f"é {generate_text(6, 70)} ") and clean_texts[
        5
    ].endswith(f" {generate_text(7, 70)}")
    assert len(brute_force.words(clean_texts[5])) <= 141 + 14
    assert (
        clean_texts[16].startswith("word ")
        and len(brute_force.words(clean_texts[16])) < 50
    )
    for doc_id, text, _, removed_spans, _ in actual:
        removed_chars = sum(span["end"] - span["start"] for span in removed_spans)
        assert len(text) + removed_chars == len(dict(rows)[doc_id] or "")


def test_removes_only_repeated_spans_meeting_minimum_length(spark):
    passage = generate_text(1, 200).split()
    rng = random.Random(1)
    # Early excerpts are too short to remove but contain the first occurrences of later excerpts' seeds.
    excerpts = [(start, 49) for start in range(0, 30, 3)] + [(5, 60), (5, 60), (10, 50)]
    excerpts += [(rng.randrange(120), rng.randint(36, 80)) for _ in range(40)]
    texts = [
        " ".join(
            [
                "😀",
                generate_text(100 + n, 70),
                *passage[start : start + length],
                generate_text(200 + n, 70),
            ]
        )
        for n, (start, length) in enumerate(excerpts)
    ]
    seen, expected = set(), []
    for text in texts:
        words, removed_offsets = list(re.finditer(r"\S+", text)), set()
        for first, last in zip(words, words[49:]):
            if (shingle := text[first.start() : last.end()]) in seen:
                removed_offsets.update(range(first.start(), last.end()))
            seen.add(shingle)
        expected.append(
            "".join(
                char
                for offset, char in enumerate(text)
                if offset not in removed_offsets
            )
        )

    result_df = remove_repeated_passages(make_documents_df(spark, enumerate(texts)))
    assert sorted(collect_tuples(result_df, "doc_id", "clean_text")) == list(
        enumerate(expected)
    )
    assert (
        expected[:11] == texts[:11]
        and expected[11] == f"😀 {generate_text(111, 70)}  {generate_text(211, 70)}"
    )


def test_paragraph_deduplication_matches_brute_force(spark):
    rng = random.Random(1)
    base_texts = [generate_text(seed, 120) for seed in range(4)]
    lines = [
        replace_words(base_texts[n % 4], *rng.sample(range(0, 120, 9), n % 7))
        for n in range(80)
    ]
    rows = [(doc_id, f"Heading.\n{line}") for doc_id, line in enumerate(lines)]
    result_df = remove_repeated_passages(make_documents_df(spark, rows))
    assert sorted(collect_tuples(result_df, "doc_id", "removed_paragraphs")) == [
        (doc_id, [] if kept else [{"start": 9, "end": 9 + len(lines[doc_id])}])
        for doc_id, *_, kept in brute_force.find_near_duplicates(
            list(enumerate(lines)), 5
        )
    ]


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).isEmpty()
