"""Line-level quality filtering: drop failing lines, then reject documents that lose too much text."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelgauge.llm.arrays import (
    count_true,
    unflatten_lists,
    flatten_bytes,
    flatten_lists,
    lengths_to_offsets,
    parent_indices,
    sliced_udf,
)
from panelgauge.llm.columns import with_struct_fields, normalised_text
from panelgauge.llm.shingles import WHITESPACE, TokenizedTexts, mix64
from panelgauge.runtime import store

SYMBOLS = b"#*$%&|<>"
RULE_CATEGORIES = ("navigation", "boilerplate", "punctuation")

# Minimum and maximum length of a hard-wrapped line, in characters.
WRAP_WIDTHS = (40, 132)

VERDICT_SCHEMA = (
    "n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT,"
    " n_repeat_words BIGINT, base_failed BOOLEAN, kept BOOLEAN, lost_share DOUBLE,"
    " n_navigation_lines BIGINT, n_boilerplate_lines BIGINT, n_punctuation_lines BIGINT,"
    " clean_text STRING"
)


@dataclass(frozen=True)
class LineRule:
    """A rule that fails lines with at least `min_matches` RE2 matches and `per_word` per word.

    Lines longer than `max_words` are exempt, since prose may legitimately mention licences or
    cookies. With `spares_wrapped`, hard-wrapped lines that continue into a passing line are too.
    """

    family: str
    pattern: str
    min_matches: int = 1
    per_word: float = 0.0
    max_words: float = np.inf
    spares_wrapped: bool = False

    def fails(
        self, lines: pa.Array, word_counts: np.ndarray, texts: np.ndarray
    ) -> np.ndarray:
        is_eligible = (word_counts > 0) & (word_counts <= self.max_words)
        matches = pc.count_substring_regex(
            lines.filter(is_eligible), self.pattern
        ).to_numpy()
        failed = np.zeros(len(lines), bool)
        failed[is_eligible] = matches >= np.maximum(
            self.min_matches, self.per_word * word_counts[is_eligible]
        )
        if self.spares_wrapped:
            failed &= ~_find_wrapped_lines(lines, texts, is_eligible & ~failed)
        return failed


LINE_RULES = (
    # Menus, breadcrumbs and standalone link labels.
    LineRule("navigation", r"\s(?:[|>»›·•/]|::)(?:\s|$)", per_word=0.2),
    LineRule(
        "navigation",
        r"(?i)^\W*(?:home|menu|next|previous|back to top|skip to (?:main )?content|read more"
        r"|share this|contact us|(?:log|sign) ?(?:in|out|up))\W*$",
        max_words=6,
    ),
    # Legal notices, banners and placeholder text.
    LineRule(
        "boilerplate",
        r"(?i)all rights reserved|©|copyright (?:\(c\) )?\d{4}|(?:licensed|released) under"
        r"|privacy policy|terms of (?:use|service)|uses? cookies|cookie policy|enable javascript"
        r"|subscribe to our|lorem ipsum",
        max_words=25,
    ),
    # No sentence-ending punctuation, excessive markup or symbols, and repeated punctuation.
    LineRule("punctuation", r"^[^.!?:…。！？؟।]+$", spares_wrapped=True),
    LineRule("punctuation", r"[#*$%&|<>=~^]+", min_matches=2, per_word=0.5),
    LineRule("punctuation", r"[!?]{2,}|[#*$%&]{3,}", per_word=0.3),
)


@dataclass(frozen=True)
class QualityRules:
    """Line rules, boilerplate line hashes (`common_lines`) and document-level thresholds."""

    line_rules: tuple[LineRule, ...] = LINE_RULES
    max_lost_share: float = 0.5
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    common_lines: tuple[int, ...] = ()


def learn_boilerplate(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    max_words: int = 25,
    min_texts: int = 20,
    min_share: float = 1e-5,
) -> QualityRules:
    """Return `rules` with `common_lines` set to the hashes of frequent short lines in any language.

    Texts are grouped by their minimum shingle hash, which most near-duplicates share. A line is
    common if it occurs in at least `min_texts` groups and its group count is more than half the
    number of distinct texts containing it. That count must also be at least `min_share` of the
    total over all lines, so at most `1 / min_share` lines are collected to the driver.
    """
    hash_lines = sliced_udf(
        partial(_hash_short_lines, max_words), "likeness BIGINT, lines ARRAY<BIGINT>"
    )
    hashed = with_struct_fields(docs.select("text"), hash_lines(normalised_text()))
    occurrences = hashed.select(
        F.explode("lines").alias("line"), "likeness", F.xxhash64("text")
    ).distinct()
    counts = store(
        occurrences.groupBy("line").agg(
            F.count_distinct("likeness").alias("unlike"), F.count("*")
        ),
        "line-counts",
    ).toDF("line", "unlike", "texts")
    min_count = max(
        min_texts, min_share * (counts.agg(F.sum("unlike")).first()[0] or 0)
    )
    common = counts.filter(
        (F.col("unlike") >= min_count) & (2 * F.col("unlike") > F.col("texts"))
    )
    return replace(
        rules, common_lines=tuple(sorted(row.line for row in common.collect()))
    )


def clean_lines(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add each document's `clean_text`, `kept` flag and underlying quality metrics.

    A line is removed if it fails a rule, and is counted under the family of the first rule it
    fails. Otherwise it is removed as boilerplate if it is common or duplicates an earlier line of
    the same text. Blank lines are preserved.

    `base_failed` flags texts with too few words, or too many words in repeated n-grams. Other texts
    are kept unless `lost_share`, the fraction of non-whitespace characters removed, exceeds the
    threshold. Null or empty text has no words and fails. Texts are never truncated, and every row,
    including duplicates, is evaluated independently without a shuffle. Empty input yields an empty
    result.
    """
    return with_struct_fields(
        docs,
        sliced_udf(partial(_evaluate_quality, rules), VERDICT_SCHEMA)(
            normalised_text()
        ),
    )


def _evaluate_quality(rules: QualityRules, texts: pa.Array) -> dict:
    lines, offsets = flatten_lists(pc.split_pattern(texts, "\n"))
    line_tokens = TokenizedTexts.of(lines)
    text_tokens = TokenizedTexts(line_tokens.hashes, line_tokens.offsets[offsets])
    char_counts = pc.utf8_length(lines).to_numpy() - _count_bytes(lines, WHITESPACE)
    is_duplicate = _flag_duplicate_lines(lines, offsets) & (line_tokens.counts > 0)
    is_common = np.isin(
        _line_hashes(line_tokens), np.array(rules.common_lines, np.int64)
    )

    failures = [
        rule.fails(lines, line_tokens.counts, parent_indices(offsets))
        for rule in rules.line_rules
    ]
    failure_categories = np.select(
        [*failures, is_duplicate | is_common],
        [*(rule.family for rule in rules.line_rules), "boilerplate"],
        default="",
    )
    keep_mask = failure_categories == ""
    valid_lines = unflatten_lists(
        lines.filter(keep_mask), lengths_to_offsets(count_true(keep_mask, offsets))
    )

    word_chars = np.add.reduceat(char_counts, offsets[:-1])
    lost_share = np.add.reduceat(char_counts * ~keep_mask, offsets[:-1]) / np.maximum(
        word_chars, 1
    )
    n_words = text_tokens.counts
    n_repeat_words = _count_repeat_words(text_tokens, rules.repeat_window)
    is_repetitive = 100 * n_repeat_words > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": _count_bytes(texts, SYMBOLS),
        "n_dup_lines": count_true(is_duplicate, offsets),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (lost_share <= rules.max_lost_share),
        "lost_share": lost_share,
        **{
            f"n_{category}_lines": count_true(failure_categories == category, offsets)
            for category in RULE_CATEGORIES
        },
        "clean_text": pc.binary_join(valid_lines, "\n"),
    }


def _find_wrapped_lines(
    lines: pa.Array, texts: np.ndarray, pass_mask: np.ndarray
) -> np.ndarray:
    """Flag runs of hard-wrapped lines that continue into a passing line of the same text."""
    width = pc.utf8_length(lines).to_numpy()
    is_last = np.diff(texts, append=-1) != 0
    is_candidate = (
        ~pass_mask & ~is_last & (width >= WRAP_WIDTHS[0]) & (width <= WRAP_WIDTHS[1])
    )
    run_ends = np.flatnonzero(~is_candidate)
    return (
        is_candidate
        & pass_mask[run_ends[np.searchsorted(run_ends, np.arange(len(lines)))]]
    )


def _line_hashes(line_tokens: TokenizedTexts) -> np.ndarray:
    return line_tokens.hash_runs(
        line_tokens.offsets[:-1], line_tokens.offsets[1:]
    ).view(np.int64)


def _hash_short_lines(max_words: int, texts: pa.Array) -> dict:
    """Return each text's short-line hashes and its minimum three-word shingle hash."""
    lines, offsets = flatten_lists(pc.split_pattern(texts, "\n"))
    line_tokens = TokenizedTexts.of(lines)
    is_short = (line_tokens.counts > 0) & (line_tokens.counts <= max_words)
    starts, shingle_offsets = TokenizedTexts(
        line_tokens.hashes, line_tokens.offsets[offsets]
    ).windows(3)
    min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(
        min_hashes,
        parent_indices(shingle_offsets),
        line_tokens.hash_runs(starts, starts + 3).view(np.int64),
    )
    short_line_hashes = unflatten_lists(
        _line_hashes(line_tokens)[is_short],
        lengths_to_offsets(count_true(is_short, offsets)),
    )
    return {"likeness": min_hashes, "lines": short_line_hashes}


def _count_bytes(texts: pa.Array, target_bytes: bytes) -> np.ndarray:
    content, offsets = flatten_bytes(texts)
    flags = content.tobytes().translate(
        bytes(value in target_bytes for value in range(256))
    )
    return count_true(np.frombuffer(flags, bool), offsets)


def _flag_duplicate_lines(lines: pa.Array, offsets: np.ndarray) -> np.ndarray:
    keys = (
        parent_indices(offsets) << 32
    ) | lines.dictionary_encode().indices.to_numpy()
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[np.unique(keys, return_index=True)[1]] = False
    return is_duplicate


def _count_repeat_words(words: TokenizedTexts, ngram_size: int) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    starts, offsets = words.windows(ngram_size)
    keys = words.hash_runs(starts, starts + ngram_size) ^ mix64(
        parent_indices(offsets).astype(np.uint64)
    )
    sorted_keys = np.sort(keys)
    duplicate_keys = pa.array(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
    repeat_starts = starts[
        pc.is_in(keys, value_set=duplicate_keys).to_numpy(zero_copy_only=False)
    ]
    covered = np.zeros(len(words.hashes), bool)
    for step in range(ngram_size):
        covered[repeat_starts + step] = True
    return count_true(covered, words.offsets)
