"""Language identification with a nearest-centroid classifier.

Each text is an L2-normalised vector of TF-IDF weights over hashed character n-grams. Spherical
k-means fits several centroids per language to cover its scripts and registers. A text is assigned
the language of the centroid with the highest cosine similarity, and is rejected if it scores lower
than nearly all of that language's training texts of a similar size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelgauge.functions.text import map_lookup
from panelgauge.llm.arrays import (
    unflatten_lists,
    flatten_bytes,
    flatten_lists,
    lengths_to_offsets,
    parent_indices,
    run_offsets,
    sliced_udf,
    iter_slices,
)
from panelgauge.llm.columns import with_struct_fields, normalised_text
from panelgauge.llm.sampling import OVERSAMPLING_FACTOR, hash_to_unit_interval
from panelgauge.llm.sharing import share
from panelgauge.runtime import collect_bounded

UNDETERMINED = "und"
FEATURE_BITS = 16
NUM_FEATURES = 1 << FEATURE_BITS
MAX_NGRAM_LENGTH = 3
SLICE_BYTES = 256 << 10

# A text's size class is the bit length of its number of distinct n-grams.
NUM_SIZE_CLASSES = FEATURE_BITS + 2
COSINE_BINS = 100
MIN_TEXTS_PER_CLASS = 20
MIN_COSINE = 0.05
# The centroids were fitted on training texts, so relax the thresholds slightly for unseen texts.
THRESHOLD_MARGIN = 0.9

PREDICTION_SCHEMA = "language STRING, nearest_language STRING, cosine DOUBLE, rejected BOOLEAN, size_class INT"


@dataclass(frozen=True)
class SparseVectors:
    """Sparse rows in CSR layout: row `i` has `values` at `features`, starting at `offsets[i]`."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def unit_tf_idf(self, idf: np.ndarray) -> SparseVectors:
        """Convert term counts to L2-normalised TF-IDF weights with sublinear term frequency."""
        weights = (1 + np.log(self.values, dtype=np.float32)) * idf[self.features]
        row_indices = parent_indices(self.offsets)
        norms = np.sqrt(np.bincount(row_indices, weights * weights), dtype=np.float32)
        return replace(self, values=weights / norms[row_indices])

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with each column of a dense matrix."""
        products = np.zeros((len(self.offsets) - 1, matrix.shape[1]))
        for row, (start, end) in enumerate(pairwise(self.offsets.tolist())):
            products[row] = self.values[start:end] @ matrix.take(
                self.features[start:end], axis=0
            )
        return products

    def direction(self, row_mask: np.ndarray) -> np.ndarray:
        """Return the sum of the selected rows as a dense, L2-normalised vector."""
        entry_mask = np.repeat(row_mask, np.diff(self.offsets))
        total = np.bincount(
            self.features[entry_mask], self.values[entry_mask], NUM_FEATURES
        )
        return (total / np.linalg.norm(total)).astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """Centroids (one per column), their languages, and their rejection thresholds by size class."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray
    floors: np.ndarray

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add `nearest_language`, its `cosine`, `rejected`, and `language` (`und` if rejected).

        A text that is null or has no letters gets `und` in both language columns and a cosine of
        0, as does every text if the model had no training data. Ties go to the language that sorts
        first. Texts are not truncated, and each row is classified independently.
        """
        get_model = share(docs.sparkSession, self)
        predict_udf = sliced_udf(
            lambda texts: get_model().judge(texts), PREDICTION_SCHEMA, SLICE_BYTES
        )
        return with_struct_fields(docs, predict_udf(normalised_text()))

    def judge(self, texts: pa.Array) -> dict:
        vectors = count_ngrams(texts).unit_tf_idf(self.idf)
        cosines = vectors.times(self.centroids)
        sizes = np.diff(vectors.offsets)
        nearest_centroid = cosines.argmax(axis=1)
        max_cosine = cosines.max(axis=1).clip(0, 1)
        size_class = np.frexp(sizes)[1]
        nearest_language = np.where(
            sizes > 0, self.languages[nearest_centroid], UNDETERMINED
        )
        rejected = max_cosine < self.floors[nearest_centroid, size_class]
        return {
            "language": np.where(rejected, UNDETERMINED, nearest_language),
            "nearest_language": nearest_language,
            "cosine": max_cosine,
            "rejected": rejected,
            "size_class": size_class,
        }


def fit_language_model(
    labelled_df: DataFrame,
    *,
    centroids_per_language: int = 4,
    sample_per_language: int = 1000,
    max_rejection_rate: float = 0.005,
    max_languages: int = 256,
) -> LanguageModel:
    """Fit a model on the rows that have a non-null `lang` and at least one letter in `text`.

    Document frequencies and rejection thresholds are computed from all of these rows. Of those
    whose nearest language is correct, at most `max_rejection_rate` would be rejected. Centroids are
    fitted on at most `sample_per_language` rows per language, sampled by a hash of `doc_id` and
    `text`. Each centroid takes 256 KiB, so more than `max_languages` labels raises an error.
    """
    train_df = labelled_df.filter(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}"))
    train_df = train_df.select("doc_id", "lang", normalised_text().alias("text"))
    lang_counts = dict(
        collect_bounded(train_df.groupBy("lang").count(), max_languages, "languages")
    )
    idf = _compute_idf(train_df, sum(lang_counts.values()))

    labelled_centroids = []
    if lang_counts:
        sample_df = _sample_vectors(train_df, lang_counts, sample_per_language, idf)
        labelled_centroids = _cluster_languages(sample_df, centroids_per_language)
    languages, centroids = zip(
        *labelled_centroids or [(UNDETERMINED, np.zeros(NUM_FEATURES, np.float32))]
    )
    thresholds = np.full((len(languages), NUM_SIZE_CLASSES), MIN_COSINE)
    model = LanguageModel(
        idf, np.column_stack(centroids), np.array(languages, object), thresholds
    )
    return replace(
        model, floors=_fit_rejection_thresholds(model, train_df, max_rejection_rate)
    )


def count_ngrams(texts: pa.Array) -> SparseVectors:
    """Count hashed n-grams of lower-cased letters and marks. Other characters separate words."""
    padded = pc.binary_join_element_wise(" ", texts, " ", "")
    code_points = np.frombuffer(
        flatten_bytes(padded)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    char_counts = np.bincount(code_points)
    case_map = np.full(len(char_counts), ord(" "), np.uint32)
    is_letter = np.zeros(len(char_counts), bool)
    for char in regex.findall(
        r"[\p{L}\p{M}]", "".join(map(chr, np.flatnonzero(char_counts)))
    ):
        case_map[ord(char)], is_letter[ord(char)] = ord(char.lower()[0]), char.isalpha()

    has_letter = np.logical_or.reduceat(is_letter.take(code_points), offsets[:-1])
    code_points = case_map.take(code_points)
    keep_mask = (code_points != ord(" ")) | (np.roll(code_points, 1) != ord(" "))
    keep_mask[offsets[:-1]] = True
    keep_mask &= np.repeat(has_letter, np.diff(offsets))
    row_keys = np.arange(
        len(offsets), dtype=np.min_scalar_type(len(offsets) << FEATURE_BITS)
    )
    row_keys <<= FEATURE_BITS
    code_points = code_points[keep_mask]
    char_row_keys = np.repeat(row_keys[:-1], np.diff(offsets))[keep_mask]

    keys = []
    ngram_hashes = np.zeros(len(code_points) + 1, np.uint32)
    for end_offset in range(MAX_NGRAM_LENGTH):
        ngram_hashes = (ngram_hashes[:-1] + code_points[end_offset:]) * np.uint32(
            0x9E3779B1
        )
        in_same_row = char_row_keys[end_offset:] == char_row_keys[: len(ngram_hashes)]
        keys.append(
            (char_row_keys[end_offset:] | (ngram_hashes >> (32 - FEATURE_BITS)))[
                in_same_row
            ]
        )
    keys = np.sort(np.concatenate(keys))
    runs = run_offsets(keys)
    unique_keys = keys[runs[:-1]]
    features = (unique_keys & (NUM_FEATURES - 1)).astype(np.int64)
    return SparseVectors(
        features,
        np.diff(runs).astype(np.float32),
        np.searchsorted(unique_keys, row_keys),
    )


def spherical_kmeans(
    vectors: SparseVectors, num_clusters: int, max_iter: int = 20
) -> list[np.ndarray]:
    """Fit up to `num_clusters` unit centroids, seeded at even quantiles of similarity to the mean."""
    num_rows = len(vectors.offsets) - 1
    similarity_to_mean = vectors.times(
        vectors.direction(np.ones(num_rows, bool))[:, None]
    )[:, 0]
    ranks = ((np.arange(num_clusters) + 0.5) * num_rows / num_clusters).astype(int)
    seeds = np.unique(np.argsort(similarity_to_mean, kind="stable")[ranks])
    centroids, labels = [
        vectors.direction(np.arange(num_rows) == seed) for seed in seeds
    ], None
    for _ in range(max_iter):
        previous_labels, labels = labels, vectors.times(
            np.column_stack(centroids)
        ).argmax(axis=1)
        if np.array_equal(previous_labels, labels):
            break
        centroids = [
            vectors.direction(labels == cluster) for cluster in np.unique(labels)
        ]
    return centroids


def _compute_idf(train_df: DataFrame, num_docs: int) -> np.ndarray:
    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(NUM_FEATURES, np.int64)
        for batch in batches:
            for texts in iter_slices(batch["text"], SLICE_BYTES):
                counts += np.bincount(
                    count_ngrams(texts).features, minlength=NUM_FEATURES
                )
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "docs": counts[counts > 0]}
        )

    partial_counts_df = train_df.select("text").mapInArrow(
        count_documents, "feature BIGINT, docs BIGINT"
    )
    totals = (
        partial_counts_df.groupBy("feature").agg(F.sum("docs").alias("docs")).toArrow()
    )
    doc_freqs = np.zeros(NUM_FEATURES)
    doc_freqs[totals["feature"].to_numpy()] = totals["docs"].to_numpy()
    return (1 + np.log((1 + num_docs) / (1 + doc_freqs))).astype(np.float32)


def _sample_vectors(
    train_df: DataFrame, lang_counts: dict, limit: int, idf: np.ndarray
) -> DataFrame:
    def vectorise(texts: pa.Array) -> dict:
        vectors = count_ngrams(texts).unit_tf_idf(idf)
        return {
            "features": unflatten_lists(
                vectors.features.astype(np.int32), vectors.offsets
            ),
            "weights": unflatten_lists(vectors.values, vectors.offsets),
        }

    # Sample before the shuffle so that a dominant language does not skew the partitions.
    sample_df = train_df.withColumn("lot", hash_to_unit_interval("doc_id", "text"))
    sample_df = sample_df.filter(
        F.col("lot") * map_lookup(F.col("lang"), lang_counts)
        < OVERSAMPLING_FACTOR * limit
    )
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("lot"))
    vectorise_udf = sliced_udf(
        vectorise, "features ARRAY<INT>, weights ARRAY<FLOAT>", SLICE_BYTES
    )
    vectors_df = with_struct_fields(sample_df, vectorise_udf(F.col("text"))).drop(
        "doc_id", "text"
    )
    ranked_df = vectors_df.filter(F.size("features") > 0).withColumn(
        "place", row_number
    )
    return ranked_df.filter(F.col("place") <= limit)


def _cluster_languages(
    sample_df: DataFrame, num_clusters: int
) -> list[tuple[str, np.ndarray]]:
    def fit_centroids(group: pa.Table) -> pa.Table:
        group = group.sort_by("place")
        features, offsets = flatten_lists(group["features"].combine_chunks())
        weights = group["weights"].combine_chunks().flatten().to_numpy()
        centroids = spherical_kmeans(
            SparseVectors(features.to_numpy(), weights, offsets), num_clusters
        )
        return pa.table(
            {"lang": group["lang"][:1], "centroids": [np.stack(centroids).tobytes()]}
        )

    centroids_df = sample_df.groupBy("lang").applyInArrow(
        fit_centroids, "lang STRING, centroids BINARY"
    )
    return [
        (language, centroid)
        for language, centroid_bytes in sorted(centroids_df.collect())
        for centroid in np.frombuffer(centroid_bytes, np.float32).reshape(
            -1, NUM_FEATURES
        )
    ]


def _fit_rejection_thresholds(
    model: LanguageModel, train_df: DataFrame, quantile: float
) -> np.ndarray:
    """Estimate a low quantile of training cosines per language and size class from a histogram."""
    correct_df = model.predict(train_df).filter(
        F.col("nearest_language") == F.col("lang")
    )
    histogram_df = correct_df.groupBy(
        "lang", "size_class", F.floor(F.col("cosine") * COSINE_BINS)
    ).count()
    counts = np.zeros((*model.floors.shape, COSINE_BINS + 1))
    for language, size_class, cosine_bin, count in histogram_df.collect():
        counts[model.languages == language, size_class, cosine_bin] = count
    totals = counts.sum(axis=2)
    thresholds = (counts.cumsum(axis=2) > quantile * totals[..., None]).argmax(
        axis=2
    ) / COSINE_BINS
    # A size class with too few training texts falls back to the next smaller class that has enough.
    valid_classes = np.where(
        totals >= MIN_TEXTS_PER_CLASS, np.arange(NUM_SIZE_CLASSES), 0
    )
    thresholds = np.take_along_axis(
        thresholds, np.maximum.accumulate(valid_classes, axis=1), axis=1
    )
    return np.maximum(thresholds * THRESHOLD_MARGIN, MIN_COSINE)
