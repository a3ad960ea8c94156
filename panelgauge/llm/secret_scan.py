"""Credential detection using regex patterns and a random-string classifier.

Two first-order, character-level Markov chains are trained on labelled strings: one on random
strings and one on ordinary identifiers. A long token is flagged as a secret if its likelihood
ratio reaches a threshold calibrated for a low false positive rate on held-out identifiers.
Training and scanning use only built-in Spark functions.
"""

from __future__ import annotations

import json
import math
import string
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, replace
from itertools import product

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from panelgauge.llm.columns import with_struct_fields, between, bind, normalised_text
from panelgauge.llm.sampling import hash_to_unit_interval, sample_documents
from panelgauge.llm.spans import SpanPattern, find_spans, placeholder, replace_spans
from panelgauge.runtime import materialize

ASSIGNMENT_PATTERN = r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)"""
BASE_PATTERNS = (
    SpanPattern(
        "assign",
        ASSIGNMENT_PATTERN,
        accept=lambda match: F.length(F.regexp_extract(match, ASSIGNMENT_PATTERN, 1))
        >= 6,
        clues=(":", "="),
    ),
    SpanPattern("access", r"AKIA[A-Z0-9]{16,}", clues=("AKIA",)),
    SpanPattern("hex", r"[0-9a-f]{24,}"),
)

# Characters allowed in scored tokens. All are ASCII, so character codes serve as Markov states.
TOKEN_CHARACTERS = "[A-Za-z0-9+/_-]"
VOWELS = "aeiouy"
CONSONANTS = "bcdfghjklmnpqrstvwxz"
CHAR_CLASSES = (
    VOWELS,
    CONSONANTS,
    VOWELS.upper(),
    CONSONANTS.upper(),
    string.digits,
    "+/_-",
)
CHAR_TO_CLASS = {
    ord(char): char_class for char_class in CHAR_CLASSES for char in char_class
}
NUM_STATES = 128
# Interpolation weights that smooth unseen transitions: one for the character-class model, which
# generalises across languages, and one for the uniform distribution.
SHARE_BY_KIND, SHARE_EVEN = 0.1, 0.02

# Lower bound on the threshold, since ordinary tokens far outnumber secrets in a corpus.
MIN_BITS = 0.75
HELD_OUT_SHARE = 0.2
BINS_PER_BIT = 100


@dataclass(frozen=True)
class RandomnessModel:
    """Log2 likelihood ratios (random vs. ordinary) for each character transition.

    A token is classified as random if its score is at least `min_bits`.
    """

    bits: tuple[float, ...]
    min_bits: float = MIN_BITS

    def score(self, token: Column) -> Column:
        """Return an ASCII token's mean log ratio per transition, or null if it has none."""
        log_ratios = F.from_json(F.lit(json.dumps(self.bits)), "ARRAY<DOUBLE>")
        total = F.aggregate(
            _transition_indices(token), F.lit(0.0), lambda acc, i: acc + log_ratios[i]
        )
        return F.when(F.length(token) > 1, total / (F.length(token) - 1))


def fit_randomness_model(
    samples: DataFrame, *, max_false_share: float = 0.002, min_length: int = 16
) -> RandomnessModel:
    """Train both Markov chains on the `sample` (string) and `is_random` (boolean) columns.

    The threshold is calibrated with a model trained with 20% of the tokens held out, so that the
    false positive rate on held-out tokens of at least `min_length` characters is at most
    `max_false_share`. Rows with nulls are ignored. If either class has no examples, no token is
    classified as random.
    """
    matches = F.regexp_extract_all("sample", F.lit(f"{TOKEN_CHARACTERS}{{2,}}"), 0)
    tokens_df = materialize(
        samples.filter(F.isnotnull("is_random"))
        .select("is_random", F.explode(matches).alias("token"))
        .withColumn("held_out", hash_to_unit_interval("token") < HELD_OUT_SHARE)
    )
    transitions_df = tokens_df.withColumn(
        "pair", F.explode(_transition_indices(F.col("token")))
    )
    # Safe to collect: at most four rows per character pair in the alphabet.
    counts = transitions_df.groupBy("held_out", "is_random", "pair").count().collect()
    calibration_model = _model_from_counts(row for row in counts if not row.held_out)
    negatives_df = tokens_df.filter("held_out AND NOT is_random").filter(
        F.length("token") >= min_length
    )
    return replace(
        _model_from_counts(counts),
        min_bits=_calibrate_threshold(calibration_model, negatives_df, max_false_share),
    )


def generate_labelled_samples(docs: DataFrame, max_docs: int = 300) -> DataFrame:
    """Generate synthetic training samples from up to `max_docs` unlabelled documents.

    Negative samples are identifiers built from groups of three words in common naming styles.
    Each is paired with a positive sample: the hash of its words in a typical key encoding.
    """
    tokens = F.regexp_extract_all(normalised_text(), F.lit("[A-Za-z0-9]+"), 0)
    words = F.filter(tokens, lambda token: token.rlike(r"\A[A-Za-z][a-z]+\z"))

    def chunk_into_triples(all_words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(all_words), F.lit(3))
        return F.transform(starts, lambda start: between(all_words, start, start + 3))

    names_df = (
        sample_documents(docs, max_docs)
        .select(F.explode(bind(words, chunk_into_triples)).alias("parts"))
        .select(F.lower(F.array_join("parts", " ")).alias("name"))
        .filter(F.col("name") != "")
        .distinct()
    )
    name, digest = F.col("name"), F.sha2("name", 256)
    snake_case = F.translate(name, " ", "_")
    base64 = F.base64(F.unhex(digest))
    identifiers = [
        snake_case,
        F.upper(snake_case),
        F.concat_ws("_", snake_case, F.crc32(name) % 100),
        F.translate(F.initcap(name), " ", ""),
        *[F.translate(name, " ", separator) for separator in ("", "-", "/")],
    ]
    # Truncate hex samples: hex has few distinct transitions, so long samples would overweight them.
    hexadecimal = F.substring(digest, 1, 16)
    random_strings = [
        hexadecimal,
        F.upper(hexadecimal),
        base64,
        F.lower(base64),
        F.upper(base64),
    ]
    random_strings.append(F.translate(base64, "+/", "-_"))

    def choose_sample(variants: list[Column], is_random: bool) -> Column:
        sample = F.elt(F.pmod(F.hash(name), len(variants)) + 1, *variants)
        return F.struct(sample.alias("sample"), F.lit(is_random).alias("is_random"))

    return names_df.select(
        F.inline(
            F.array(
                choose_sample(identifiers, False), choose_sample(random_strings, True)
            )
        )
    )


def scan_secrets(
    docs: DataFrame, model: RandomnessModel, *, min_length: int = 16
) -> DataFrame:
    """Add the detected secrets as `spans` and the text with placeholders as `redacted`.

    In addition to the fixed patterns, a token is reported with kind `random` if it has at least
    `min_length` characters, contains a letter and scores at least `model.min_bits`. Spans of
    different kinds may overlap. Null text is treated as empty and has no spans. Each text is
    scanned in full, with no shuffle or deduplication. Empty input produces empty output.
    """

    def is_random_token(token: Column) -> Column:
        return token.rlike("[A-Za-z]") & (model.score(token) >= model.min_bits)

    patterns = (
        *BASE_PATTERNS,
        SpanPattern("random", f"{TOKEN_CHARACTERS}{{{min_length},}}+", is_random_token),
    )

    def build_result(text: Column, spans: Column) -> Column:
        return F.struct(
            spans.alias("spans"),
            replace_spans(text, spans, placeholder).alias("redacted"),
        )

    def scan_text(text: Column) -> Column:
        return bind(find_spans(text, patterns), lambda spans: build_result(text, spans))

    return with_struct_fields(docs, bind(normalised_text(), scan_text))


def _transition_indices(token: Column) -> Column:
    """Return the index of each character bigram in the flattened transition matrix."""

    def encode_bigrams(codes: Column) -> Column:
        next_codes = F.slice(codes, 2, F.size(codes))
        return F.transform(
            next_codes, lambda code, index: codes[index] * NUM_STATES + code
        )

    return bind(
        F.transform(F.split(token, ""), lambda char: F.ascii(char) % NUM_STATES),
        encode_bigrams,
    )


def _model_from_counts(rows: Iterable[Row]) -> RandomnessModel:
    counts = {True: Counter(), False: Counter()}
    for row in rows:
        counts[row.is_random][row.pair] += row["count"]
    if not all(counts.values()):
        return RandomnessModel((0.0,) * NUM_STATES**2)
    log_probs = zip(
        _transition_log_probs(counts[True]), _transition_log_probs(counts[False])
    )
    return RandomnessModel(
        tuple(
            round(random_logp - ordinary_logp, 3)
            for random_logp, ordinary_logp in log_probs
        )
    )


def _calibrate_threshold(
    model: RandomnessModel, negatives_df: DataFrame, max_fpr: float
) -> float:
    """Return the lowest bin edge >= `MIN_BITS` with a false positive rate of at most `max_fpr`."""
    # Safe to collect: smoothing bounds the scores, so there are at most a few thousand bins.
    histogram = (
        negatives_df.groupBy(F.floor(model.score(F.col("token")) * BINS_PER_BIT))
        .count()
        .collect()
    )
    false_positive_budget = max_fpr * sum(count for _, count in histogram)
    for score_bin, count in sorted(histogram, reverse=True):
        false_positive_budget -= count
        if false_positive_budget < 0:
            return max((score_bin + 1) / BINS_PER_BIT, MIN_BITS)
    return MIN_BITS


def _transition_log_probs(counts: Counter) -> list[float]:
    """Return smoothed log2 transition probabilities, with 0 for pairs outside the alphabet."""
    char_totals = Counter()
    class_totals = Counter()
    class_pair_counts = Counter()
    for pair, count in counts.items():
        prev_code, next_code = divmod(pair, NUM_STATES)
        char_totals[prev_code] += count
        class_totals[CHAR_TO_CLASS[prev_code]] += count
        class_pair_counts[CHAR_TO_CLASS[prev_code], CHAR_TO_CLASS[next_code]] += count

    p_uniform = 1 / len(CHAR_TO_CLASS)
    log_probs = [0.0] * NUM_STATES**2
    for (prev_code, prev_class), (next_code, next_class) in product(
        CHAR_TO_CLASS.items(), repeat=2
    ):
        pair = prev_code * NUM_STATES + next_code
        p_class = (
            class_pair_counts[prev_class, next_class] / len(next_class) + p_uniform
        ) / (class_totals[prev_class] + 1)
        p_bigram = (counts[pair] + p_class) / (char_totals[prev_code] + 1)
        smoothing = SHARE_BY_KIND * (p_class - p_bigram) + SHARE_EVEN * (
            p_uniform - p_bigram
        )
        log_probs[pair] = math.log2(p_bigram + smoothing)
    return log_probs
