"""Tests for language identification, using synthetic languages."""

import math
from collections import Counter
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest
import regex

from panelgauge.llm.language import count_ngrams, fit_language_model
from panelgauge.runtime import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents_df,
    generate_text,
)
from tests.support import collect_tuples

# One language uses two scripts, which a single centroid would represent poorly.
LANGUAGE_SYLLABLES = [
    ("en", SYLLABLES),
    ("de", "sch en ein ung keit ge ver ü ä lich ch er".split()),
    ("sr", "ko vi ja ću šta po da nje ra ski".split()),
    ("sr", "ко ви ја ћу шта по да ње ра ски".split()),
]


def make_examples(seeds):
    return [
        (
            seed,
            generate_text(seed, 30, LANGUAGE_SYLLABLES[seed % 4][1]),
            LANGUAGE_SYLLABLES[seed % 4][0],
        )
        for seed in seeds
    ]


def make_labelled_df(spark, rows):
    return create_local_dataframe(
        spark, rows, "doc_id BIGINT, text STRING, lang STRING"
    ).coalesce(2)


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, generate_text(0, 30), "en"),
        (900, None, "xx"),
        (901, "123", "xx"),
        (902, "abc", None),
    ]
    training_df = make_labelled_df(spark, make_examples(range(200)) + edge_cases * 2)
    return fit_language_model(training_df, sample_per_language=40)


def test_predicts_language_of_held_out_texts(spark, model):
    actual = (
        model.predict(make_labelled_df(spark, make_examples(range(1000, 1200))))
        .toArrow()
        .to_pandas()
    )
    assert set(model.languages) == {"de", "en", "sr"} and len(model.languages) > 3
    assert (actual.nearest_language == actual.lang).all()
    assert actual.cosine.between(0, 1).all() and actual.rejected.mean() < 0.1


def reference_ngram_counts(text: str) -> Counter:
    """Count a text's hashed character n-grams without vectorisation."""

    def hash_ngram(ngram: str) -> int:
        return (
            reduce(lambda acc, char: (acc + ord(char)) * 0x9E3779B1 % 2**32, ngram, 0)
            >> 16
        )

    padded = " ".join(["", *regex.findall(r"[\p{L}\p{M}]+", text.lower()), ""])
    ngrams = [padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)]
    return Counter(map(hash_ngram, ngrams))


def test_predictions_match_dense_tfidf_reference(spark):
    training = make_examples(range(80))
    doc_freq = Counter(
        feature for _, text, _ in training for feature in reference_ngram_counts(text)
    )

    def normalise(vector: np.ndarray) -> np.ndarray:
        return vector / np.linalg.norm(vector)

    def compute_tfidf(text: str) -> np.ndarray:
        vector = np.zeros(2**16)
        for feature, count in reference_ngram_counts(text).items():
            vector[feature] = (1 + math.log(count)) * (
                1 + math.log(81 / (1 + doc_freq[feature]))
            )
        return normalise(vector)

    model = fit_language_model(make_labelled_df(spark, training))
    for language in ("de", "en", "sr"):
        vectors = np.array(
            [compute_tfidf(text) for _, text, lang in training if lang == language]
        )
        centroids = model.centroids[:, model.languages == language]
        nearest = (vectors @ centroids).argmax(axis=1)
        for cluster, centroid in enumerate(centroids.T):
            assert np.allclose(
                centroid, normalise(vectors[nearest == cluster].sum(axis=0)), atol=1e-5
            )

    texts = [text for _, text, _ in make_examples(range(2000, 2040))]
    texts += [
        f"{first.upper()}, 12 😀 {second[:70]}"
        for first, second in zip(texts, texts[1:])
    ]
    cosines = np.array(list(map(compute_tfidf, texts))) @ model.centroids
    actual = (
        model.predict(make_documents_df(spark, enumerate(texts)))
        .toArrow()
        .sort_by("doc_id")
    )
    assert (
        actual["nearest_language"].to_pylist()
        == model.languages[cosines.argmax(axis=1)].tolist()
    )
    assert actual["cosine"].to_numpy() == pytest.approx(cosines.max(axis=1), abs=1e-5)


def test_multiple_centroids_improve_similarity_for_two_script_language(spark, model):
    baseline = fit_language_model(
        make_labelled_df(spark, make_examples(range(200))), centroids_per_language=1
    )
    texts = pa.array(
        [text for _, text, lang in make_examples(range(1000, 1100)) if lang == "sr"]
    )
    assert model.judge(texts)["cosine"].min() > baseline.judge(texts)["cosine"].max()


def test_rejects_unknown_language_by_distance(spark, model):
    unknown_texts = [
        generate_text(1, 30, "tio ana re ko on mä ää ssa in".split()),
        "αβγ δεζ ηθι",
    ]
    actual = collect_tuples(
        model.predict(make_documents_df(spark, enumerate(unknown_texts))),
        "language",
        "rejected",
    )
    assert actual == [("und", True)] * 2


def test_handles_edge_case_texts_column_collisions_and_empty_input(spark, model):
    texts = [*EDGE_CASE_TEXTS, "12 + 3 ́!"]
    docs = make_documents_df(
        spark, [(None, text) for text in texts], cosine="old", _record="mine"
    )
    actual = collect_tuples(
        model.predict(docs), "nearest_language", "cosine", "_record"
    )
    for text, (language, cosine, passthrough) in zip(texts, actual, strict=True):
        assert (language == "und") == (not any(map(str.isalpha, text or "")))
        assert 0 <= cosine <= (language != "und") and passthrough == "mine"
    assert model.predict(docs.limit(0)).isEmpty()


def test_empty_model_predicts_undetermined_and_ties_break_alphabetically(spark):
    docs = make_documents_df(spark, [(1, "abc")])
    for rows, expected in (([], "und"), ([(1, "abc", "zz"), (2, "abc", "aa")], "aa")):
        actual = fit_language_model(make_labelled_df(spark, rows)).predict(docs)
        assert collect_tuples(actual, "nearest_language") == [(expected,)]


def test_ngrams_ignore_case_punctuation_and_adjacent_texts():
    matrix = count_ngrams(pa.array(["xyz", "Ab, ab!", "", "ab ab"]))
    features = np.split(matrix.features, matrix.offsets[1:-1])
    counts = np.split(matrix.values, matrix.offsets[1:-1])
    assert features[1].tolist() == features[3].tolist() and not len(features[2])
    assert counts[1].sum() == 7 + 6 + 5
