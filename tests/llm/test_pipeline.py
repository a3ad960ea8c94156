"""End-to-end pipeline tests with one case per stage. The email address is synthetic."""

from tokenizers import Tokenizer

import corpus_pipeline
from panelgauge.llm.tables import BENCHMARK, DOCUMENTS
from panelgauge.llm.vocabulary import Vocabulary
from panelgauge.runtime import create_local_dataframe, store
from tests import awkward
from tests.llm.corpus import EDGE_CASE_TEXTS, replace_words, generate_text
from tests.support import assert_same_rows, collect_tuples

QUESTION = generate_text(50, 20)
CLEAN_TEXTS = {
    1: generate_text(1, 100),
    2: generate_text(2, 100),
    3: f"{generate_text(3, 40)} [EMAIL] ends.",
}
RAW_ROWS = [
    (1, CLEAN_TEXTS[1]),
    (1, CLEAN_TEXTS[1]),
    (2, f"Home | News | Shop\n{CLEAN_TEXTS[2]}"),
    (3, CLEAN_TEXTS[3].replace("[EMAIL]", "someone@example.org")),
    (4, replace_words(CLEAN_TEXTS[1], 50)),
    (5, f"{generate_text(5, 40)} {QUESTION}"),
    (6, "too short."),
    (7, None),
    (None, f"{generate_text(8, 40)} {QUESTION}"),
    (None, replace_words(CLEAN_TEXTS[1], 20)),
]


def write_tables(data_dir, rows) -> str:
    awkward.write_table(data_dir, DOCUMENTS, [(*row, None, None, None) for row in rows])
    awkward.write_table(data_dir, BENCHMARK, [(1, QUESTION)])
    return str(data_dir)


def test_pipeline_applies_all_stages(spark, tmp_path):
    tokenizer = Tokenizer.from_str(Vocabulary.load().source)
    actual = sorted(
        collect_tuples(corpus_pipeline.run(spark, write_tables(tmp_path, RAW_ROWS)))
    )
    assert [(doc_id, tokenizer.decode(ids)) for doc_id, _, ids, _ in actual] == list(
        CLEAN_TEXTS.items()
    )
    assert all(
        n_tokens == len(ids) and round_trips for _, n_tokens, ids, round_trips in actual
    )


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [])).isEmpty()


def test_stages_handle_edge_cases_and_preserve_input_columns(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS, start=10),
        *RAW_ROWS[:2],
        (None, CLEAN_TEXTS[2]),
    ]
    conflicting_columns = [
        "kept",
        "clean_text",
        "spans",
        "sanitised",
        "term",
        "key",
        "token_ids",
        "_2",
    ]
    docs = create_local_dataframe(
        spark, [(*row, None, None, None) for row in rows], DOCUMENTS.ddl
    )
    docs = docs.coalesce(2).selectExpr(
        "*", *[f"'mine' AS {name}" for name in conflicting_columns]
    )
    all_ids = [doc_id for doc_id, _ in rows]
    expected_ids_by_stage = {"quality_rules": [1, 1, None], "near_dedup": set(all_ids)}
    for name, stage in corpus_pipeline.STAGES:
        result_df = store(stage(spark, docs, write_tables(tmp_path, [])), name)
        assert_same_rows(
            result_df.select("doc_id"),
            list(zip(expected_ids_by_stage.get(name, all_ids))),
        )
        if stage is not corpus_pipeline.tokenize:
            assert result_df.dtypes == docs.dtypes
            assert set(collect_tuples(result_df, *conflicting_columns)) == {
                ("mine",) * len(conflicting_columns)
            }
