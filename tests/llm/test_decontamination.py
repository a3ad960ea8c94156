"""Tests for the positional index and benchmark n-gram matching. All texts are synthetic."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from panelgauge.llm import positional_index
from panelgauge.llm.decontamination import detect_contamination, drop_contaminated
from panelgauge.llm.positional_index import PositionalIndex, terms
from panelgauge.llm.tables import BENCHMARK
from panelgauge.runtime import create_local_dataframe
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_words,
    generate_text,
)
from tests.support import assert_same_rows, get_executed_plan, collect_tuples

QUESTION = generate_text(1, 25)


def test_contamination_matches_brute_force(spark, tmp_path):
    rng = random.Random(1)

    def sample_text(num_words):
        return " ".join(rng.choices(["a", "B,", "b"], k=num_words))

    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(2, 40)} {QUESTION.upper()}!",
        replace_words(QUESTION, 12),
        "école one",
    ]
    texts += [" ".join(QUESTION.split()[:9]), *(sample_text(80) for _ in range(20))]
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (10, QUESTION[30:]),
        (2, "École İstanbul"),
        (3, None),
    ]
    items += [
        (4, "?"),
        (None, "ONE"),
        (5, "word " * 12),
        *((n, sample_text(14)) for n in range(20, 26)),
    ]
    rows = list(enumerate(texts))
    rows += [(None, QUESTION), (None, generate_text(3, 30)), (None, None)]
    docs = make_documents_df(
        spark, [*rows, rows[8]], term="mine", doc_key="mine", _listed="mine"
    )
    index = PositionalIndex.build(docs, str(tmp_path / "index"))
    report = detect_contamination(
        index, create_local_dataframe(spark, items, BENCHMARK.ddl)
    )
    expected = brute_force.measure_contamination(rows, items)
    assert_same_rows(report.select("doc_id", "n_words", "n_hit", "items"), expected)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_executed_plan(report)
    )

    clean_rows = [
        (doc_id, "mine") for doc_id, _, hit_count, _ in expected if not hit_count
    ]
    assert clean_rows.count((None, "mine")) == 2
    assert_same_rows(
        drop_contaminated(docs, report).select("doc_id", "_listed"), clean_rows
    )


def test_proximity_search_reports_term_displacement(spark, tmp_path):
    texts = [
        "so red fox runs",
        "red old fox runs",
        "fox red runs",
        "red a b c fox runs",
        "fox",
    ]
    PositionalIndex.build(
        make_documents_df(spark, enumerate(texts)), str(tmp_path / "index")
    )
    index = PositionalIndex.open(spark, str(tmp_path / "index"))
    phrases = (
        spark.range(1)
        .select("id", terms(F.lit("Red fox runs")))
        .toDF("phrase", "terms")
    )
    actual = index.search(phrases, slop=2).select(
        "doc_key", "start", "length", "displacement"
    )
    assert_same_rows(actual, [(0, 1, 3, 0), (1, 0, 3, 1), (2, 1, 3, 2)])


def test_common_term_search_matches_brute_force_and_materializes_few_rows(
    spark, monkeypatch
):
    rng = random.Random(1)
    vocabulary = [f"w{n}" for n in range(60)]
    texts = [rng.choices(vocabulary, k=100) for _ in range(60)]
    queries = [rng.sample(vocabulary, 4) for _ in range(500)]
    counts = Counter(word for text in texts for word in text)
    expected = []
    num_candidates = 0
    for phrase_id, phrase in enumerate(queries):
        anchor = min(range(4), key=lambda offset: counts[phrase[offset]])
        for key, text in enumerate(texts):
            for start in (
                i - anchor for i, word in enumerate(text) if word == phrase[anchor]
            ):
                window = [
                    (i - start, text[i])
                    for i in range(100)[max(start - 2, 0) : start + 6]
                ]
                displacement = max(
                    min(
                        (abs(i - offset) for i, word in window if word == term),
                        default=3,
                    )
                    for offset, term in enumerate(phrase)
                )
                expected += [(phrase_id, key, start, 4, displacement)] * (
                    displacement <= 2
                )
                num_candidates += 1

    materialized = []
    original_materialize = positional_index.materialize
    monkeypatch.setattr(
        positional_index,
        "materialize",
        lambda df: materialized.append(df) or original_materialize(df),
    )
    index = PositionalIndex.build(
        make_documents_df(spark, enumerate(map(" ".join, texts)))
    )
    phrases = make_documents_df(spark, enumerate(map(" ".join, queries)))
    phrases = phrases.select("doc_id", terms(F.col("text"))).toDF("phrase", "terms")
    assert_same_rows(index.search(phrases, slop=2), expected)
    assert (
        expected
        and sum(df.count() for df in materialized)
        < index.postings.count()
        < num_candidates / 5
    )


@pytest.mark.parametrize("rows, items", [([], [(1, QUESTION)]), ([(1, QUESTION)], [])])
def test_empty_corpus_or_benchmark_reports_no_contamination(
    spark, tmp_path, rows, items
):
    index = PositionalIndex.build(
        make_documents_df(spark, rows), str(tmp_path / "index")
    )
    report = detect_contamination(
        index, create_local_dataframe(spark, items, BENCHMARK.ddl)
    )
    assert collect_tuples(report) == [(1, 25, 0, [], False, [], 1)] * len(rows)
