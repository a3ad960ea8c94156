"""Convert raw documents to token ids: clean, deduplicate, decontaminate, sanitise and encode.

Each stage consumes the output of the previous stage. All but the last preserve the input columns
and keep `n_chars` in sync with the text. Texts are never truncated, rows with a null id are
processed like any other row, and empty input produces empty output.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelgauge.llm import bpe
from panelgauge.llm.columns import apply_preserving_columns
from panelgauge.llm.decontamination import detect_contamination, drop_contaminated
from panelgauge.llm.near_duplicates import drop_near_duplicates
from panelgauge.llm.personal_data import find_disclosing_terms, sanitise
from panelgauge.llm.positional_index import PositionalIndex
from panelgauge.llm.quality import clean_lines, learn_boilerplate
from panelgauge.llm.tables import BENCHMARK, read_documents
from panelgauge.llm.vocabulary import Vocabulary
from panelgauge.runtime import build_session, store
from panelgauge.sources.tables import read_input


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines and documents that fail the quality rules, including null and empty texts.

    Duplicate rows are either all kept or all dropped.
    """
    rules = learn_boilerplate(docs)
    clean_text = F.col("clean_text")
    return apply_preserving_columns(
        docs, lambda df: clean_lines(df, rules).filter("kept"), clean_text
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate group, and one copy of duplicate rows.

    Texts with no words, including null texts, are never treated as duplicates.
    """
    return apply_preserving_columns(docs, drop_near_duplicates)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows that quote the benchmark, including duplicates. Keep null and empty texts."""
    index = PositionalIndex.build(docs)
    report = detect_contamination(index, read_input(spark, sf_dir, BENCHMARK), slop=0)
    return drop_contaminated(docs, report)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data and the terms that disclose it, preserving all rows and null texts.

    Duplicate texts are counted once and masked identically.
    """
    terms = find_disclosing_terms(docs)
    masked_text = F.when(F.isnotnull("text"), F.col("sanitised"))
    return apply_preserving_columns(docs, lambda df: sanitise(df, terms), masked_text)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as `token_ids` and flag whether it round-trips. Null texts have no ids."""
    encoded = bpe.encode(
        docs.select("doc_id", "text"), Vocabulary.load(), with_decoded=True
    )
    round_trips = F.col("decoded") == F.coalesce("text", F.lit(""))
    return encoded.select(
        "doc_id", "n_tokens", "token_ids", round_trips.alias("round_trips")
    )


STAGES = [
    ("quality_rules", keep_quality),
    ("near_dedup", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("personal_data", mask_personal_data),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, writing each result to Parquet."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
