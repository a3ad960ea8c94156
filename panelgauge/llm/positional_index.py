"""A positional inverted index of a corpus, built and queried with built-in Spark functions."""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelgauge.llm.columns import document_key, normalised_text
from panelgauge.llm.joins import KeyFilter
from panelgauge.runtime import (
    broadcast_if_small,
    materialize,
    remove_at_exit,
    make_scratch_path,
    store,
)

WORD_PATTERN = r"[0-9a-z\x{80}-\x{10FFFF}]+"
POSTINGS_SCHEMA = "term BIGINT, doc_key BIGINT, has_id BOOLEAN, position INT"

# Join posting lists on position blocks to limit fan-out when a word repeats throughout a document.
BLOCK_BITS = 5
POSTING_LIST_KEY = ["doc_key", "term", "block"]
MAX_BROADCAST_SLOTS = 1_000_000


def terms(text: Column) -> Column:
    """Return 64-bit word hashes. Words consist of digits, a-z (case-insensitive) and non-ASCII."""
    ascii_lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    lowered = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        ascii_lowered
    )
    return F.transform(
        F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0),
        lambda word: F.xxhash64(word),
    )


@dataclass(frozen=True)
class PositionalIndex:
    """An index with one posting per word occurrence and a null-term sentinel after each document."""

    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, folder: str | None = None) -> PositionalIndex:
        """Index all rows into a new folder, by default a temporary one that is removed at exit.

        Each task writes the postings of its own documents to one file, sorted by term. This needs
        no shuffle and spreads even the most frequent word's posting list across all files. A row's
        `doc_key` is its id, falling back to a hash of its text.
        """
        words = F.array_append(terms(normalised_text()), F.lit(None).cast("long"))
        keyed_docs = docs.select(document_key(), F.isnotnull("doc_id"), "text")
        postings = keyed_docs.toDF("doc_key", "has_id", "text").select(
            "doc_key", "has_id", F.posexplode(words).alias("position", "term")
        )
        spark = docs.sparkSession
        path = folder or make_scratch_path(spark, "postings")
        postings.sortWithinPartitions("term").write.parquet(path, compression="zstd")
        if not folder:
            remove_at_exit(spark, path)
        return cls.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> PositionalIndex:
        return cls(spark.read.schema(POSTINGS_SCHEMA).parquet(folder))

    def lengths(self) -> DataFrame:
        """Return `doc_key`, `doc_id` and `n_words` for every document."""
        sentinels = self.postings.filter(F.isnull("term"))
        doc_id = F.when(F.col("has_id"), F.col("doc_key")).alias("doc_id")
        return sentinels.groupBy("doc_key", doc_id).agg(
            F.max("position").cast("long").alias("n_words")
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences of phrases, given as rows with a unique `phrase` id and its `terms`.

        A phrase is anchored at each occurrence of its rarest term, with ties broken by offset. It
        matches if every other term is within `slop` words of its expected position. Returns
        `phrase`, `doc_key`, `start`, `length` and `displacement`: the maximum distance of any term
        from its expected position, or 0 for an exact match.
        """
        slots = self._slots_by_rarity(phrases)

        def select_slots(min_rank: Column, max_rank: Column) -> DataFrame:
            bounds = F.least(min_rank, "length"), F.least(max_rank, "length")
            selected = slots.filter(F.col("rarity").between(*bounds))
            return selected.withColumn("needed", bounds[1] - bounds[0] + 1)

        rare_postings = KeyFilter(select_slots(F.lit(1), F.lit(2)), "term").maybe(
            self.postings
        )
        rare_posting_lists = _with_block_id(
            store(rare_postings.drop("has_id"), "rare-postings")
        )
        anchors = rare_posting_lists.join(
            slots.filter(F.col("rarity") == 1), "term"
        ).selectExpr(
            "phrase", "doc_key", "position - offset AS start", "0 AS displacement"
        )
        # Phrases of common words produce many anchors. These rows are never stored, and only
        # those that pass the approximate filter for their second-rarest term are shuffled.
        probes = _probes(anchors, select_slots(F.lit(2), F.lit(2)), slop)
        probes = KeyFilter(rare_posting_lists, *POSTING_LIST_KEY).maybe(probes)
        candidates = materialize(
            _intersect_postings(probes, rare_posting_lists, slop).drop("length")
        )

        # Few candidates remain, so most entries in the long posting lists can be pruned.
        remaining_slots = select_slots(F.lit(3), F.col("length"))
        probes = _probes(candidates, remaining_slots, slop)
        posting_lists = _with_block_id(
            KeyFilter(remaining_slots, "term").maybe(self.postings)
        )
        return _intersect_postings(
            probes, KeyFilter(probes, *POSTING_LIST_KEY).maybe(posting_lists), slop
        )

    def _slots_by_rarity(self, phrases: DataFrame) -> DataFrame:
        """Return each phrase term with its `offset`, ranked by ascending corpus frequency."""
        length = F.size("terms").alias("length")
        slots = phrases.select(
            "phrase", length, F.posexplode("terms").alias("offset", "term")
        )
        term_counts = (
            KeyFilter(slots, "term").maybe(self.postings).groupBy("term").count()
        )
        rarity_window = Window.partitionBy("phrase").orderBy(
            F.asc_nulls_first("count"), "offset"
        )
        ranked = slots.join(term_counts, "term", "left").select(
            *slots.columns, F.row_number().over(rarity_window).alias("rarity")
        )
        return broadcast_if_small(ranked, MAX_BROADCAST_SLOTS)


def _with_block_id(postings: DataFrame) -> DataFrame:
    return postings.withColumn("block", F.shiftright("position", BLOCK_BITS))


def _probes(candidates: DataFrame, slots: DataFrame, slop: int) -> DataFrame:
    """Return one row per candidate, phrase slot and block that could contain the slot's term."""
    expected_position = F.col("start") + F.col("offset")
    blocks = F.sequence(
        *[
            F.shiftright(expected_position + delta, BLOCK_BITS)
            for delta in (-slop, slop)
        ]
    )
    return candidates.join(slots, "phrase").withColumn("block", F.explode(blocks))


def _intersect_postings(
    probes: DataFrame, posting_lists: DataFrame, slop: int
) -> DataFrame:
    """Return the candidates whose `needed` phrase slots all match within `slop` positions."""
    match_keys = ["phrase", "doc_key", "start", "length", "needed"]
    distance = F.abs(F.col("position") - F.col("start") - F.col("offset"))
    return (
        probes.join(posting_lists, POSTING_LIST_KEY)
        .filter(distance <= slop)
        .groupBy(*match_keys, "offset")
        .agg(F.min(F.greatest(distance, "displacement")).alias("displacement"))
        .groupBy(*match_keys)
        .agg(F.count("*").alias("found"), F.max("displacement").alias("displacement"))
        .filter(F.col("found") == F.col("needed"))
        .drop("found", "needed")
    )
