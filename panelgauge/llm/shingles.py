"""64-bit hashing of words and shingles (word n-grams). Words are split on ASCII whitespace."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from panelgauge.llm.arrays import (
    count_true,
    unflatten_bytes,
    flatten_lists,
    lengths_to_offsets,
    concat_ranges,
)

WHITESPACE = b" \t\n\v\f\r"

# Odd multipliers for two independent polynomial hashes over word hashes.
HASH_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def deterministic_noise(count: int) -> np.ndarray:
    """Return pseudo-random integers that are identical across tasks and NumPy versions."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * HASH_BASES[0])


@dataclass(frozen=True)
class TokenizedTexts:
    """Flattened word hashes for a batch of texts, where text `i` starts at `offsets[i]`."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        tokens, offsets = flatten_lists(pc.ascii_split_whitespace(texts))
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.cast(pa.binary()).dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )
        counts = count_true(is_word, offsets)
        return cls(
            hashes[encoded.indices.to_numpy()[is_word]], lengths_to_offsets(counts)
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts of each text's `width`-word windows, and per-text offsets into them."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), lengths_to_offsets(counts)

    def hash_runs(
        self, starts: np.ndarray, ends: np.ndarray, base: int = HASH_BASES[0]
    ) -> np.ndarray:
        """Hash each word range using prefix sums, so the cost is independent of range length."""
        count = len(self.hashes) + 1
        powers = np.cumprod(np.full(count - 1, base, np.uint64))
        inverse_powers = np.cumprod(np.full(count, pow(base, -1, 1 << 64), np.uint64))
        prefix_sums = np.zeros(count, np.uint64)
        np.cumsum(self.hashes * powers, out=prefix_sums[1:])
        return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])


@dataclass(frozen=True)
class ShingleSets:
    """Shingle hashes for a batch of texts, deduplicated and sorted ascending within each text."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def fingerprints(self) -> pa.Array:
        """Return a 128-bit fingerprint per set. Equal sets have equal fingerprints."""
        bounds = pairwise(self.offsets.tolist())
        digests = b"".join(
            xxhash.xxh3_128_digest(self.hashes[start:end]) for start, end in bounds
        )
        offsets = np.arange(0, len(digests) + 1, 16)
        return unflatten_bytes(np.frombuffer(digests, np.uint8), offsets, pa.binary())


@dataclass(frozen=True)
class Shingler:
    """Builds shingles of `width` words after lowercasing ASCII letters.

    A text with fewer than `min_words` words yields no shingles. Otherwise, a text with fewer than
    `width` words yields a single shingle.
    """

    width: int = 5
    min_words: int = 1

    def sets(self, texts: pa.Array) -> ShingleSets:
        words = TokenizedTexts.of(pc.ascii_lower(texts))
        counts = np.maximum(words.counts - self.width + 1, 1) * (
            words.counts >= self.min_words
        )
        starts = concat_ranges(words.offsets[:-1], counts)
        ends = np.minimum(starts + self.width, np.repeat(words.offsets[1:], counts))
        hashes = words.hash_runs(starts, ends)
        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_new = np.ones(len(hashes) + 1, bool)
        is_new[1:-1] = hashes[1:] != hashes[:-1]
        is_new[offsets] = True
        return ShingleSets(
            hashes[is_new[:-1]], lengths_to_offsets(count_true(is_new, offsets))
        )
