"""Tests for line-level and document-level quality filters. The spam and menus are synthetic."""

import random
import re
import textwrap

from panelgauge.llm.quality import (
    LINE_RULES,
    LineRule,
    QualityRules,
    clean_lines,
    learn_boilerplate,
)
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import collect_tuples

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def test_metrics_match_brute_force(spark):
    eight_gram = "a b c d e f g h"
    texts = [
        *EDGE_CASE_TEXTS,
        f"{eight_gram} {generate_text(1, 40)}\n{eight_gram}",
        "#a <b>|\n \n \n#a <b>|",
        eight_gram,
        eight_gram,
    ]
    texts += [
        generate_text(2, 19),
        generate_text(2, 20),
        f"{generate_text(3, 15)} {generate_text(4, 70)} {generate_text(3, 15)}",
    ]
    result_df = clean_lines(make_documents_df(spark, [(None, text) for text in texts]))
    assert collect_tuples(result_df, *METRIC_COLUMNS) == list(
        map(brute_force.quality_measures, texts)
    )


def test_removes_low_quality_lines_and_rejects_documents_over_loss_threshold(spark):
    body = f"{generate_text(1, 60)}\n\n{generate_text(2, 60)}\nThe end."
    low_quality_lines = [
        "Home | News | Shop",
        "Read more »",
        "All rights reserved.",
        "no stop",
        "BUY!! NOW!!",
    ]
    legal_prose = f"{generate_text(3, 30)} It was released under protest."
    menus = "\n".join(
        [" | ".join(generate_text(seed, 12).split()) for seed in range(4)]
        + ["A sentence."]
    )
    texts = [
        body,
        "\n".join([*low_quality_lines, body, "The end."]),
        legal_prose,
        menus,
        None,
    ]
    result_df = clean_lines(make_documents_df(spark, enumerate(texts)))
    count_columns = ["n_navigation_lines", "n_boilerplate_lines", "n_punctuation_lines"]
    assert collect_tuples(result_df, "kept", "clean_text", *count_columns) == [
        (True, body, 0, 0, 0),
        (True, body, 2, 2, 2),
        (True, legal_prose, 0, 0, 0),
        (False, "A sentence.", 4, 0, 0),
        (False, "", 0, 0, 0),
    ]


def test_loss_threshold_is_inclusive(spark):
    rules = QualityRules((LineRule("boilerplate", "^ad"),), min_words=1)
    result_df = clean_lines(
        make_documents_df(spark, enumerate(["ad\nok", "ads\nok"])), rules
    )
    assert collect_tuples(result_df, "lost_share", "kept") == [
        (0.5, True),
        (0.6, False),
    ]


def test_handles_column_name_conflicts_and_empty_input(spark):
    docs = make_documents_df(
        spark, [(1, generate_text(1, 30))] * 2, KEPT="old", _record="mine"
    )
    assert collect_tuples(clean_lines(docs), "kept", "_record") == [(True, "mine")] * 2
    assert clean_lines(docs.limit(0), learn_boilerplate(docs.limit(0))).isEmpty()


def test_preserves_hard_wrapped_prose(spark):
    sentence = generate_text(1, 70).replace(".", "")
    wrapped = [textwrap.fill(f"{sentence}.", width) for width in (60, 72, 120)]
    texts = [textwrap.fill(sentence, 72), *wrapped]
    actual = collect_tuples(
        clean_lines(make_documents_df(spark, enumerate(texts))), "kept", "clean_text"
    )
    assert actual == [(False, ""), *((True, text) for text in wrapped)]


def test_learned_boilerplate_removes_non_english_footer_but_not_near_duplicate_content(
    spark,
):
    footer = "Все права защищены."
    heading = "A heading that was copied."
    bodies = [generate_text(seed, 60) for seed in range(25)]
    near_duplicates = [
        f"{heading}\n{generate_text(99, 200)} edit{n % 60}." for n in range(300)
    ]
    texts = [*(f"{body}\n{footer}" for body in bodies), *near_duplicates]
    docs = make_documents_df(spark, enumerate([*texts, *EDGE_CASE_TEXTS]), lines="mine")
    actual = collect_tuples(clean_lines(docs, learn_boilerplate(docs)), "clean_text")
    assert actual[: len(texts)] == list(zip(bodies + near_duplicates))


def test_filter_results_match_line_by_line_reference(spark):
    def violates_rule(rule, line):
        n_words = len(brute_force.words(line))
        min_matches = max(rule.min_matches, rule.per_word * n_words)
        return (
            0 < n_words <= rule.max_words
            and len(re.findall(rule.pattern, line)) >= min_matches
        )

    def should_drop_line(rule, lines):
        line, *next_lines = lines
        is_wrapped = (
            rule.spares_wrapped
            and 40 <= len(line) <= 132
            and next_lines
            and next_lines[0].strip()
        )
        return violates_rule(rule, line) and (
            not is_wrapped or should_drop_line(rule, next_lines)
        )

    def apply_reference_filter(text):
        lines = text.split("\n")
        clean_text = "\n".join(
            line
            for i, line in enumerate(lines)
            if not any(should_drop_line(rule, lines[i:]) for rule in LINE_RULES)
            and not (line.strip() and line in lines[:i])
        )
        retained_chars, total_chars = (
            len("".join(brute_force.words(content))) for content in (clean_text, text)
        )
        return (
            not brute_force.quality_measures(text)[-1]
            and 2 * retained_chars >= total_chars,
            clean_text,
        )

    rng = random.Random(1)
    lines = ["", "Home | News", "Menu", "© 2020 Nobody", "WOW!!", "## a ## b", "Short."]
    lines += [
        generate_text(seed, 3 + seed).replace(".", "." * (seed % 2))
        for seed in range(30)
    ]
    texts = ["\n".join(rng.choices(lines, k=1 + n % 9)) for n in range(400)]
    actual = collect_tuples(
        clean_lines(make_documents_df(spark, enumerate(texts))), "kept", "clean_text"
    )
    assert actual == list(map(apply_reference_filter, texts)) and {
        kept for kept, _ in actual
    } == {True, False}
