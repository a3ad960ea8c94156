"""Near-duplicate detection using one-permutation MinHash, LSH banding and star graphs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelgauge.llm.columns import document_key, unique_column_name, normalised_text
from panelgauge.llm.joins import KeyFilter
from panelgauge.llm.linking import SimilarityLinker
from panelgauge.llm.minhash import Banding, LshBanding
from panelgauge.llm.shingles import Shingler
from panelgauge.runtime import materialize


def find_near_duplicate_groups(docs: DataFrame, **options) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` per row, ignoring extra columns.

    Documents are linked if the Jaccard similarity of their full shingle sets is at least
    `threshold` (default 0.8). Shingles are 64-bit hashes of `shingle_words` words (default 5).
    `component_id` is the lowest id in the connected component, and that document is kept. A pair
    exactly at the threshold becomes a candidate with probability `recall`, using at most `max_bins`
    hashes.

    A null or empty text has no shingles and forms its own group. Long texts are not truncated.
    Duplicate rows get identical results, and empty input gives empty output. Rows with a null id
    are linked like any others but sort last. In a group of only such rows, one text is kept and
    `component_id` is null.
    """

    def extract_doc_id(key: Column) -> Column:
        return F.when(~key.anonymous, key.number)

    return _compute_groups(docs, **options).select(
        extract_doc_id(F.col("key")).alias("doc_id"),
        F.col("size").alias("n_shingles"),
        extract_doc_id(F.col("first")).alias("component_id"),
        (F.col("key") == F.col("first")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the documents kept by `find_near_duplicate_groups`, with all their columns.

    Exact duplicate rows are reduced to one. Only candidates for removal are shuffled.
    """
    grouped_by_key = _compute_groups(docs, **options).groupBy("key")
    key_stats_df = grouped_by_key.agg(
        F.expr("bool_or(key = first) AS kept"), F.count("*").alias("rows")
    )
    duplicate_keys_df = materialize(
        key_stats_df.filter(~F.col("kept") | (F.col("rows") > 1))
    )
    key_filter = KeyFilter(duplicate_keys_df, "key")
    key = _key()
    key_col = unique_column_name(docs, "_dropped")
    dropped_keys_df = duplicate_keys_df.filter(~F.col("kept")).select(
        F.col("key").alias(key_col)
    )
    retained_df = key_filter.maybe(docs, key).join(
        dropped_keys_df, key == F.col(key_col), "left_anti"
    )
    return key_filter.surely_not(docs, key).unionByName(
        retained_df.dropDuplicates(["doc_id", "text"])
    )


def _key() -> Column:
    return F.struct(
        F.isnull("doc_id").alias("anonymous"), document_key().alias("number")
    )


def _compute_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.99999,
    max_bins: int = 384,
) -> DataFrame:
    banding = Banding.tuned(threshold, recall, max_bins)
    linker = SimilarityLinker(
        Shingler(shingle_words), LshBanding(banding.hashes), banding, threshold
    )
    return linker.groups(
        docs.select(_key().alias("key"), normalised_text().alias("text"))
    )
