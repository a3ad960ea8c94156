"""Queries that apply each corpus operator to a full table, replacing large outputs with digests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelgauge.llm import bpe
from panelgauge.llm.decontamination import detect_contamination
from panelgauge.llm.fill_in_middle import fill_in_middle, restore_text
from panelgauge.llm.language import fit_language_model
from panelgauge.llm.near_duplicates import find_near_duplicate_groups
from panelgauge.llm.personal_data import PII_PATTERNS, find_disclosing_terms, sanitise
from panelgauge.llm.positional_index import PositionalIndex
from panelgauge.llm.quality import RULE_CATEGORIES, clean_lines, learn_boilerplate
from panelgauge.llm.repeated_passages import remove_repeated_passages
from panelgauge.llm.secret_scan import (
    BASE_PATTERNS,
    fit_randomness_model,
    generate_labelled_samples,
    scan_secrets,
)
from panelgauge.llm.sharding import shuffle_into_shards
from panelgauge.llm.spans import SpanPattern, format_spans
from panelgauge.llm.tables import BENCHMARK, read_documents
from panelgauge.llm.token_store import TokenStore, write_token_store
from panelgauge.llm.vocabulary import Vocabulary
from panelgauge.runtime import remove_at_exit, make_scratch_path
from panelgauge.sources.tables import read_input

EOS_TOKEN_ID = 0


def is_held_out(key: str) -> Column:
    """Return true for the 25% of ids that are held out from training for evaluation."""
    return (F.crc32(F.col(key).cast("string")) % 4).eqNullSafe(2)


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, read them back, and return their offsets and CRCs."""
    folder = make_scratch_path(spark, "tokens")
    write_token_store(
        read_documents(spark, data_dir), folder, Vocabulary.load(), EOS_TOKEN_ID
    )
    remove_at_exit(spark, folder)
    store = TokenStore.open(spark, folder)
    stored = store.read(store.index(spark), packed=True)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, cosine similarity and low-confidence flag."""
    docs = read_documents(spark, data_dir)
    model = fit_language_model(docs.filter(~is_held_out("doc_id")))
    return model.predict(docs.select("doc_id", "text")).select(
        "doc_id",
        is_held_out("doc_id").alias("held_out"),
        F.col("nearest_language").alias("lang_pred"),
        F.col("cosine").alias("score"),
        "rejected",
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, removed line counts and `kept` flag."""
    docs = read_documents(spark, data_dir)
    return clean_lines(docs, learn_boilerplate(docs)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "lost_share",
        *[f"n_{category}_lines" for category in RULE_CATEGORIES],
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return hashes of its token ids and decoded text."""
    docs = read_documents(spark, data_dir)
    return bpe.encode(docs, Vocabulary.load(), packed=True, with_decoded=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's spans of credentials and random-looking tokens, omitting values."""
    docs = read_documents(spark, data_dir)
    return _span_report(
        scan_secrets(docs, fit_randomness_model(generate_labelled_samples(docs))),
        BASE_PATTERNS,
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's spans of PII and disclosing terms, omitting values."""
    docs = read_documents(spark, data_dir)
    return _span_report(sanitise(docs, find_disclosing_terms(docs)), PII_PATTERNS)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap and its count of additional near-matching items."""
    index = PositionalIndex.build(read_documents(spark, data_dir))
    return detect_contamination(index, read_input(spark, data_dir, BENCHMARK)).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles, and flag which ones to keep."""
    return find_near_duplicate_groups(read_documents(spark, data_dir), shingle_words=4)


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with duplicate passages removed, along with the removed ranges."""
    lengths = F.transform("removed", lambda span: span.end - span.start)
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        "has_repeats",
        F.size("removed").cast("long").alias("n_removed"),
        F.aggregate(lengths, F.lit(0), lambda total, length: total + length)
        .cast("long")
        .alias("removed_chars"),
        "removed",
        "removed_paragraphs",
        "clean_text",
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents uniformly into 16 shards and return each one's shard, slot, size and CRC.

    Shards are balanced by row count, so `grown_shard`, the assignment after adding a shard, is null.
    """
    content = F.coalesce("text", F.lit("")).cast("binary")
    return shuffle_into_shards(read_documents(spark, data_dir), shards=16).select(
        "doc_id",
        (F.length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with hashes of the output and restored text."""
    return fill_in_middle(read_documents(spark, data_dir)).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore_text(F.col("output"), F.col("form")), 256).alias(
            "restored_sha256"
        ),
    )


def _span_report(scanned: DataFrame, patterns: Sequence[SpanPattern]) -> DataFrame:
    """Count and hash the spans that match `patterns`, and format all spans for output."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    kinds = [pattern.kind for pattern in patterns]
    return scanned.select(
        "doc_id",
        *[F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds],
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
