"""Tests for writing token IDs to compressed frames and reading back all or a subset of them."""

from dataclasses import replace
from itertools import accumulate

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from panelgauge.llm.token_store import (
    TokenStoreError,
    CompressionConfig,
    TokenStore,
    write_token_store,
)
from panelgauge.llm.vocabulary import Vocabulary
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import collect_tuples

VOCABULARY = Vocabulary.load()
REFERENCE_TOKENIZER = Tokenizer.from_str(VOCABULARY.source)
TEXTS = [
    *EDGE_CASE_TEXTS,
    "a<|endoftext|>",
    *(generate_text(seed, 25) for seed in range(400)),
]
ROWS = [(None, "no id"), (-7, "twice"), (-7, "twice"), *enumerate(TEXTS)]


def expected_store_rows(rows, eos_id=0):
    sequences = [
        [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, eos_id]
        for _, text in rows
    ]
    offsets = accumulate(map(len, sequences), initial=0)
    return [
        (row[0], offset, len(ids), ids)
        for row, offset, ids in zip(rows, offsets, sequences)
    ]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("a store")
    config_key = "spark.sql.adaptive.enabled"
    docs = make_documents_df(spark, ROWS[::-1], shard="mine", start="mine")
    spark.conf.set(config_key, "false")
    try:
        write_token_store(
            docs, str(path), VOCABULARY, 0, CompressionConfig(dictionary_bytes=4096)
        )
    finally:
        spark.conf.set(config_key, "true")
    return path


def test_token_ids_round_trip_in_document_order(spark, folder):
    store = TokenStore.open(spark, str(folder))
    assert len(list(folder.glob("frames/*.zst"))) > 1
    assert sorted(
        collect_tuples(store.read(store.index(spark))), key=lambda row: row[1]
    ) == expected_store_rows(ROWS)
    subset_df = store.read(store.index(spark).filter("doc_id IN (20, 22, 300)"))
    assert sorted(collect_tuples(subset_df)) == [
        row for row in expected_store_rows(ROWS) if row[0] in (20, 22, 300)
    ]


def test_shards_are_valid_zstandard_and_dictionary_improves_compression(spark, folder):
    dictionary = zstandard.ZstdCompressionDict(
        (folder / "dictionary.zdict").read_bytes()
    )
    frames = b"".join(path.read_bytes() for path in sorted(folder.glob("frames/*.zst")))
    reader = zstandard.ZstdDecompressor(dictionary).stream_reader(
        frames, read_across_frames=True
    )
    payloads = [np.array(ids, "<u2").tobytes() for *_, ids in expected_store_rows(ROWS)]
    assert reader.read() == b"".join(payloads)

    index_df = TokenStore.open(spark, str(folder)).index(spark).filter("doc_id >= 8")
    size_without_dictionary = sum(
        len(zstandard.compress(payload)) for payload in payloads[-400:]
    )
    assert (
        sum(length for (length,) in collect_tuples(index_df, "length"))
        < 0.9 * size_without_dictionary
    )


def test_rejects_dictionary_checksum_mismatch_and_existing_store(spark, folder):
    with pytest.raises(TokenStoreError):
        replace(
            TokenStore.open(spark, str(folder)), dictionary_sha256="00"
        ).dictionary()
    with pytest.raises(TokenStoreError):
        write_token_store(make_documents_df(spark, []), str(folder), VOCABULARY, 0)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "long " * 5000)]])
def test_writes_store_with_insufficient_dictionary_training_data(spark, tmp_path, rows):
    store = write_token_store(
        make_documents_df(spark, rows), str(tmp_path), VOCABULARY, 70_000
    )
    assert collect_tuples(store.read(store.index(spark))) == expected_store_rows(
        rows, 70_000
    )
    assert not TokenStore.open(spark, str(tmp_path)).dictionary_trained


def test_trains_dictionary_when_all_documents_are_long(spark, tmp_path):
    docs = make_documents_df(
        spark, [(seed, generate_text(seed, 20_000)) for seed in range(3)]
    )
    write_token_store(docs, str(tmp_path), VOCABULARY, 0)
    store = TokenStore.open(spark, str(tmp_path))
    dictionary = zstandard.ZstdCompressionDict(
        (tmp_path / "dictionary.zdict").read_bytes()
    )
    assert store.dictionary_trained and dictionary.dict_id() != 0
