"""Deduplicate passages across a corpus, keeping the first occurrence of each.

Paragraphs are MinHashed with LSH bands tuned for high recall. Candidate pairs are verified by exact
Jaccard similarity and clustered into connected components. Only the first paragraph of each is kept.

Paragraph similarity misses passages that are embedded in a longer paragraph or span several short
ones. To detect those, each window of text is also fingerprinted with the minimum hash of its long
shingles (winnowing: Schleimer et al., 2003). Colliding shingles act as seeds, from which each match
is extended to its first and last word.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelgauge.llm.arrays import (
    unflatten_lists,
    flatten_bytes,
    concat_ranges,
    run_offsets,
    sliced_udf,
)
from panelgauge.llm.columns import (
    with_struct_fields,
    bind,
    running,
    unique_column_name,
    normalised_text,
)
from panelgauge.llm.joins import KeyFilter, attach, join_sparse
from panelgauge.llm.linking import SimilarityLinker
from panelgauge.llm.minhash import Banding, ClassicMinHash
from panelgauge.llm.shingles import HASH_BASES, WHITESPACE, Shingler, TokenizedTexts
from panelgauge.llm.spans import BYTE_ORDER_MARK, split_around_spans
from panelgauge.runtime import materialize, store

SIGNATURES_SCHEMA = (
    "signs ARRAY<STRUCT<hash BIGINT, check BIGINT, start INT, length INT>>"
)
# Long shingle length as a fraction of the minimum passage length. Only affects performance.
LONG_SHINGLE_SHARE = 0.72


def remove_repeated_passages(
    docs: DataFrame,
    *,
    min_words: int = 50,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
    max_hashes: int = 96,
) -> DataFrame:
    """Add `clean_text`, the `removed` code point ranges and a `has_repeats` flag.

    A paragraph is a line of at least `min_words` words. It is removed if it is linked to an earlier
    one at a Jaccard similarity of `threshold`. Any other run of at least `min_words` words that
    occurred earlier, ignoring whitespace and ASCII case, is removed in full; shorter runs never
    are. Occurrences are ordered by `doc_id` (nulls first), then by position in the text. The text
    with the first occurrence keeps it, but is also flagged with `has_repeats`. `removed_paragraphs`
    lists the ranges removed as near-duplicate paragraphs; the rest of `removed` is repeated runs.

    Null text is treated as empty. Duplicate rows count as one document, long texts are scanned in
    full, and empty input yields an empty result.
    """
    doc_key = F.struct("doc_id", F.hash("text").alias("version"))
    texts = docs.select(doc_key.alias("document"), normalised_text().alias("text"))
    banding = Banding.tuned(threshold, recall, max_hashes)
    shingler = Shingler(shingle_words, min_words)
    linker = SimilarityLinker(
        shingler, ClassicMinHash(banding.hashes), banding, threshold
    )

    paragraphs = linker.groups(_extract_paragraphs(texts, min_words)).select(
        "key", "first"
    )
    runs = _find_repeated_runs(texts, min_words).withColumn(
        "is_paragraph", F.lit(False)
    )
    duplicates = (
        paragraphs.withColumn("is_paragraph", F.lit(True))
        .union(runs)
        .filter("key != first")
    )
    ranges_col = unique_column_name(docs, "_removed")
    annotated = attach(
        docs, doc_key, materialize(_ranges_by_document(duplicates)), ranges_col
    )

    removed = F.coalesce(F.col(ranges_col).removed, F.array())
    return with_struct_fields(
        annotated,
        F.struct(
            F.isnotnull(ranges_col).alias("has_repeats"),
            removed.alias("removed"),
            F.coalesce(F.col(ranges_col).paragraphs, F.array()).alias(
                "removed_paragraphs"
            ),
            F.array_join(split_around_spans(normalised_text(), removed), "").alias(
                "clean_text"
            ),
        ),
    ).drop(ranges_col)


def _location_key(start: Column, end: Column) -> Column:
    return F.struct("document", start.alias("start"), end.alias("end")).alias("key")


def _extract_paragraphs(texts: DataFrame, min_words: int) -> DataFrame:
    def add_locations(lines: Column) -> Column:
        def build_line_struct(next_start: Column, index: Column) -> Column:
            key = _location_key(next_start - 1 - F.length(lines[index]), next_start - 1)
            return F.struct(key, lines[index].alias("text"))

        return F.transform(
            running(F.transform(lines, lambda text: F.length(text) + 1)),
            build_line_struct,
        )

    lines = texts.select(F.inline(bind(F.split("text", "\n"), add_locations)))
    return lines.filter(F.octet_length("text") >= 2 * min_words - 1)


def _find_repeated_runs(texts: DataFrame, min_words: int) -> DataFrame:
    """Return spans covering all repeated runs of `min_words` words, with their `first` occurrences.

    Identical runs have identical seeds. If the spans around the seeds are also identical, one
    comparison resolves all their runs. Otherwise the first occurrence of each span variant is
    compared run by run, so a repeat is found even if its seed first occurred in another context.
    """
    seed_words = round(min_words * LONG_SHINGLE_SHARE)
    span_matches, variants = _find_collisions(
        texts.withColumn("shift", F.lit(0)), seed_words, min_words
    )
    candidate_spans = _filter_collision_candidates(variants).select("first.*")
    run_matches, _ = _find_collisions(
        _extract_excerpts(texts, candidate_spans), min_words, min_words
    )
    return span_matches.union(run_matches)


def _find_collisions(
    texts: DataFrame, width: int, min_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return the spans with colliding seeds, and the `first` occurrence of each span variant.

    `shift` is the offset of a text within its document, in code points.
    """
    winnow = sliced_udf(
        partial(_winnow, width, min_words - width + 1), SIGNATURES_SCHEMA
    )
    fingerprints = with_struct_fields(texts, winnow(F.col("text"))).select(
        "document", "shift", F.inline("signs")
    )
    fingerprints = fingerprints.withColumn(
        "start", F.col("start") + F.col("shift")
    ).drop("shift")
    location = _location_key(F.col("start"), F.col("start") + F.col("length"))
    collisions = store(
        _filter_collision_candidates(store(fingerprints, "long-shingles")),
        "colliding-shingles",
    )
    collisions = collisions.select("hash", "check", location)
    first_occurrences = store(
        collisions.groupBy("hash", "check").agg(F.min("key").alias("first")), "firsts"
    )
    return (
        collisions.join(first_occurrences, ["hash", "check"]).select("key", "first"),
        first_occurrences,
    )


def _filter_collision_candidates(fingerprints: DataFrame) -> DataFrame:
    """Return all rows with a duplicate `hash`. The result may include a few false positives."""
    return KeyFilter(
        fingerprints.groupBy("hash").count().filter(F.col("count") > 1), "hash"
    ).maybe(fingerprints)


def _extract_excerpts(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Return each span's `text` and offset (`shift`), slicing UTF-32 to avoid a scan per span."""

    def slice_spans(utf32_bytes: Column) -> Column:
        def slice_span(span: Column) -> Column:
            content = F.substr(
                utf32_bytes, span.start * 4 + 1, (span.end - span.start) * 4
            )
            text = F.decode(F.concat(F.lit(BYTE_ORDER_MARK), content), "UTF-32")
            return F.struct(span.start.alias("shift"), text.alias("text"))

        return F.transform("places", slice_span)

    spans_by_doc = spans.groupBy("document").agg(
        F.collect_set(F.struct("start", "end")).alias("places")
    )
    matched_texts = join_sparse(texts, store(spans_by_doc, "places"), "document")
    return matched_texts.select(
        "document", F.inline(bind(F.encode("text", "UTF-32"), slice_spans))
    )


def _winnow(width: int, stretch: int, texts: pa.Array) -> dict:
    """Select the minimum-hash shingle of `width` words in each window of `stretch` shingles.

    `hash` is the hash of the selected seed. `check`, `start` and `length` cover all the windows in
    which it was selected.
    """
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    starts, offsets = words.windows(width)
    hashes = words.hash_runs(starts, starts + width)
    window_starts = concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - stretch + 1, 0)
    )
    min_positions = sliding_window_view(np.pad(hashes, (0, stretch)), stretch).argmin(
        axis=1
    )
    selected = window_starts + min_positions[window_starts]
    run_bounds = run_offsets(selected)
    seeds = selected[run_bounds[:-1]]
    span_starts = starts[window_starts[run_bounds[:-1]]]
    span_ends = starts[window_starts[run_bounds[1:] - 1]] + stretch - 1 + width

    word_starts, word_ends = _word_offsets(texts, words)
    fields = {
        "hash": hashes[seeds].view(np.int64),
        "check": words.hash_runs(span_starts, span_ends, HASH_BASES[1]).view(np.int64),
        "start": word_starts[span_starts],
        "length": word_ends[span_ends - 1] - word_starts[span_starts],
    }
    seed_offsets = np.searchsorted(seeds, offsets)
    return {
        "signs": unflatten_lists(
            pa.record_batch(fields).to_struct_array(), seed_offsets
        )
    }


def _word_offsets(texts: pa.Array, words: TokenizedTexts) -> np.ndarray:
    """Return the start and end offsets of each word within its text, in code points."""
    content, _ = flatten_bytes(pc.binary_join_element_wise(texts, "", " "))
    whitespace_table = bytes(value in WHITESPACE for value in range(256))
    continuation_bytes = bytes(range(0x80, 0xC0))
    is_whitespace = np.frombuffer(
        content.tobytes().translate(whitespace_table, continuation_bytes), bool
    )
    boundaries = np.flatnonzero(np.diff(is_whitespace, prepend=True)).reshape(-1, 2).T
    lengths = pc.utf8_length(texts).to_numpy() + 1
    return (boundaries - np.repeat(np.cumsum(lengths) - lengths, words.counts)).astype(
        np.int32
    )


def _ranges_by_document(duplicates: DataFrame) -> DataFrame:
    """Return the merged ranges to remove per document, empty if it only has first occurrences."""
    removed_range = F.struct("key.start", "key.end")
    entries = F.array(
        F.struct("key.document", removed_range.alias("range")),
        F.struct("first.document", F.lit(None).alias("range")),
    )
    grouped = duplicates.select("is_paragraph", F.inline(entries)).groupBy("document")
    doc_ranges = grouped.agg(
        F.sort_array(F.collect_set("range")).alias("ranges"),
        F.sort_array(F.collect_set(F.expr("if(is_paragraph, range, NULL)"))).alias(
            "paragraphs"
        ),
    )
    removed = _merge_ranges(F.col("ranges")).alias("removed")
    return doc_ranges.select("document", F.struct(removed, "paragraphs"))


def _merge_ranges(sorted_ranges: Column) -> Column:
    """Merge adjacent or overlapping ranges in a sorted array."""

    def merge(max_ends: Column) -> Column:
        def is_group_start(index: Column) -> Column:
            return sorted_ranges[index].start > F.coalesce(
                F.get(max_ends, index - 1), F.lit(-1)
            )

        def merge_groups(group_starts: Column) -> Column:
            def merge_group(first: Column, index: Column) -> Column:
                last = (
                    F.coalesce(F.get(group_starts, index + 1), F.size(sorted_ranges))
                    - 1
                )
                return F.struct(
                    sorted_ranges[first].start.alias("start"),
                    max_ends[last].alias("end"),
                )

            return F.transform(group_starts, merge_group)

        return bind(
            F.filter(F.sequence(F.lit(0), F.size(sorted_ranges) - 1), is_group_start),
            merge_groups,
        )

    max_ends = running(F.transform(sorted_ranges, lambda span: span.end), F.greatest)
    return F.when(F.size(sorted_ranges) > 0, bind(max_ends, merge)).otherwise(
        sorted_ranges
    )
