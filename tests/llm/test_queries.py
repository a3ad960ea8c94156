"""Check report schemas and compare full-table digests with brute-force references."""

import hashlib
import zlib
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from panelgauge.llm import queries
from panelgauge.llm.vocabulary import Vocabulary
from tests.llm import brute_force
from tests.support import run_sql, collect_tuples


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def collect_leading_columns(df, schema: str) -> list[tuple]:
    """Check the names and types of the leading columns, then collect them sorted by doc_id."""
    expected_dtypes = [
        tuple(column.split()) for column in f"doc_id bigint, {schema}".split(",")
    ]
    assert df.dtypes[: len(expected_dtypes)] == expected_dtypes
    return sorted(collect_tuples(df, *dict(expected_dtypes)))


@pytest.fixture(scope="module")
def docs(sample_dir):
    return collect_tuples(
        run_sql(sample_dir, "SELECT doc_id, text FROM documents ORDER BY doc_id")
    )


def test_token_reports(spark, sample_dir, docs):
    tokenizer = Tokenizer.from_str(Vocabulary.load().source)
    encodings = tokenizer.encode_batch_fast(
        [text for _, text in docs], add_special_tokens=False
    )
    token_arrays = [np.array(encoding.ids, "<u4") for encoding in encodings]
    schema = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    assert collect_leading_columns(
        queries.bpe_round_trip(spark, sample_dir), schema
    ) == [
        (doc_id, len(ids), sha256(ids.tobytes()), sha256(text))
        for (doc_id, text), ids in zip(docs, token_arrays)
    ]
    offsets = accumulate((len(ids) + 1 for ids in token_arrays), initial=0)
    schema = "start bigint, n_tokens bigint, ids_crc32 bigint"
    assert collect_leading_columns(
        queries.token_store_round_trip(spark, sample_dir), schema
    ) == [
        (doc_id, offset, len(ids) + 1, zlib.crc32(ids.tobytes() + bytes(4)))
        for (doc_id, _), offset, ids in zip(docs, offsets, token_arrays)
    ]


def test_held_out_language_accuracy(spark, sample_dir):
    schema = "held_out boolean, lang_pred string, score double"
    actual = collect_leading_columns(
        queries.document_languages(spark, sample_dir), schema
    )
    labels = dict(
        collect_tuples(run_sql(sample_dir, "SELECT doc_id, lang FROM documents"))
    )
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, held_out, *_ in actual
    )
    assert (
        np.mean(
            [
                language == labels[doc_id]
                for doc_id, held_out, language, _ in actual
                if held_out
            ]
        )
        > 0.98
    )


def test_quality_filter_matches_labels(spark, sample_dir, docs):
    schema = (
        "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,"
        " n_repeat_words bigint, base_failed boolean, kept boolean"
    )
    actual = collect_leading_columns(queries.line_quality(spark, sample_dir), schema)
    assert [row[1:-1] for row in actual] == [
        brute_force.quality_measures(text) for _, text in docs
    ]
    labels = dict(
        collect_tuples(run_sql(sample_dir, "SELECT doc_id, quality FROM labels"))
    )
    matches = [
        kept == labels[doc_id]
        for doc_id, *_, failed, kept in actual
        if doc_id in labels and not failed
    ]
    assert np.mean(matches) > 0.98


@pytest.mark.parametrize(
    "query, search, kinds",
    [
        (queries.secret_spans, brute_force.secret_spans, ["assign", "access", "hex"]),
        (
            queries.personal_data_spans,
            brute_force.personal_spans,
            ["email", "ip", "card", "phone"],
        ),
    ],
)
def test_span_reports(spark, sample_dir, docs, query, search, kinds):
    schema = (
        "".join(f"n_{kind} bigint, " for kind in kinds)
        + "base_sha256 string, spans string"
    )
    actual = collect_leading_columns(query(spark, sample_dir), schema)
    for (_, *counts, digest, reported_spans), (_, text) in zip(
        actual, docs, strict=True
    ):
        expected_spans = [":".join(map(str, span)) for span in search(text)]
        assert counts == [
            sum(span.startswith(kind) for span in expected_spans) for kind in kinds
        ]
        assert digest == sha256(",".join(expected_spans))
        assert set(expected_spans) <= set(reported_spans.split(","))
        for extra_span in set(reported_spans.split(",")) - {"", *expected_spans}:
            kind, start, end = extra_span.split(":")
            assert (
                expected_spans
                if kind == "random"
                else text[int(start) : int(end)].isalnum()
            )


def test_benchmark_overlap(spark, sample_dir, docs):
    items = collect_tuples(run_sql(sample_dir, "SELECT item_id, text FROM benchmark"))
    schema = "n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean"
    assert collect_leading_columns(
        queries.benchmark_overlap(spark, sample_dir), schema
    ) == [
        (doc_id, n_words, n_hit, len(item_ids), sha256(",".join(item_ids)), n_hit > 0)
        for doc_id, n_words, n_hit, item_ids in brute_force.measure_contamination(
            docs, items
        )
    ]


def test_shuffled_shards(spark, sample_dir, docs):
    schema = "size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int"
    actual = collect_leading_columns(queries.shuffled_shards(spark, sample_dir), schema)
    assert [row[:4] for row in actual] == [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows")
        for doc_id, text in docs
    ]
    sizes = np.diff(np.arange(17) * len(docs) // 16)
    expected_positions = [
        (shard, slot, None) for shard, size in enumerate(sizes) for slot in range(size)
    ]
    assert sorted(row[4:] for row in actual) == expected_positions


def test_infilling_examples(spark, sample_dir, docs):
    schema = (
        "n bigint, form string, prefix_chars bigint, middle_chars bigint, output_sha256 string,"
        " restored_sha256 string"
    )
    examples = [brute_force.apply_fill_in_middle(*row) for row in docs]
    assert collect_leading_columns(
        queries.infilling_examples(spark, sample_dir), schema
    ) == [
        (doc_id, *metadata, sha256(output), sha256(text))
        for (doc_id, text), (*metadata, output) in zip(docs, examples)
    ]
