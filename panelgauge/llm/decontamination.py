"""Detect benchmark contamination in documents using a positional index of the corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelgauge.llm.columns import between, bind, document_key, normalised_text
from panelgauge.llm.joins import exclude_keys
from panelgauge.llm.positional_index import PositionalIndex, terms
from panelgauge.runtime import materialize


def detect_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    *,
    window_words: int = 10,
    slop: int = 2,
) -> DataFrame:
    """Return one row per indexed document, with its overlap with a benchmark (`item_id`, `text`).

    Items are split into sliding windows of `window_words` words; a shorter item is one window.
    `n_hit` counts the document's words covered by exact matches, `items` lists the matched item
    ids as sorted strings, and any exact match marks it `contaminated`. `near_items` lists the
    other items with a window whose words all appear, displaced by at most `slop` positions.

    Null and empty texts have no words, and long texts are searched in full. Duplicate rows count
    once. Documents that share an id are treated as one, and those with a null id are distinguished
    by `doc_key`. An item with a null id is matched but not listed. An empty corpus returns no
    rows, and an empty benchmark flags no documents.
    """
    windows = materialize(_extract_windows(benchmark, window_words))
    phrases = windows.select("phrase", "terms").distinct()
    matches = materialize(index.search(phrases, slop))

    is_exact = F.col("displacement") == 0
    covered_positions = F.sequence("start", F.col("start") + F.col("length") - 1)
    hit_counts = (
        matches.filter(is_exact)
        .select("doc_key", F.explode(covered_positions).alias("position"))
        .groupBy("doc_key")
        .agg(F.count_distinct("position").alias("n_hit"))
    )
    matched_items = (
        matches.join(windows.select("phrase", "item"), "phrase")
        .groupBy("doc_key")
        .agg(
            F.collect_set(F.when(is_exact, F.col("item"))).alias("exact"),
            F.collect_set("item").alias("any"),
        )
    )

    def sort_or_empty(ids: Column) -> Column:
        return F.sort_array(F.coalesce(ids, F.array()))

    return (
        index.lengths()
        .join(hit_counts, "doc_key", "left")
        .join(matched_items, "doc_key", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            sort_or_empty(F.col("exact")).alias("items"),
            F.isnotnull("n_hit").alias("contaminated"),
            sort_or_empty(F.array_except("any", "exact")).alias("near_items"),
            "doc_key",
        )
    )


def drop_contaminated(docs: DataFrame, report: DataFrame) -> DataFrame:
    """Drop the documents flagged in a `detect_contamination` report, including those without an id."""
    contaminated_keys = materialize(report.filter("contaminated").select("doc_key"))
    return exclude_keys(docs, document_key(), contaminated_keys)


def _extract_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct sliding windows of each item. Identical windows share a `phrase` id."""

    def build_windows(words: Column) -> Column:
        starts = F.sequence(
            F.lit(0), F.greatest(F.size(words) - window_words, F.lit(0))
        )
        return F.transform(
            starts, lambda start: between(words, start, start + window_words)
        )

    item = F.col("item_id").cast("string").alias("item")
    windows = benchmark.select(
        item, F.explode(bind(terms(normalised_text()), build_windows)).alias("terms")
    )
    return (
        windows.filter(F.size("terms") > 0)
        .distinct()
        .withColumn("phrase", F.xxhash64("terms"))
    )
