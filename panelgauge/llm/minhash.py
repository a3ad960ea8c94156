"""MinHash signatures of shingle sets, and LSH banding of the signatures into buckets."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from panelgauge.llm.arrays import parent_indices, run_offsets
from panelgauge.llm.shingles import ShingleSets, deterministic_noise, mix64


@dataclass(frozen=True)
class Banding:
    """LSH parameters: two sets share a bucket if all `rows` hashes match in any of the `bands`."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, threshold: float, recall: float, max_hashes: int) -> Banding:
        """Choose the most rows per band that still reach `recall`, to minimise false positives.

        `recall` is the probability of finding a pair exactly at `threshold`. More similar pairs
        are more likely to be found.
        """
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).collision_chance(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes can't find {recall} of the pairs at {threshold}"
        )

    @property
    def hashes(self) -> int:
        return self.bands * self.rows

    def collision_chance(self, similarity: float) -> float:
        return 1 - math.pow(1 - similarity**self.rows, self.bands)

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return a 64-bit bucket key per set and band. Different bands only collide by chance."""
        salted_hashes = mix64(
            signatures.astype(np.uint64) + deterministic_noise(self.hashes)
        )
        return (
            salted_hashes.reshape(-1, self.bands, self.rows).sum(axis=2).view(np.int64)
        )


@dataclass(frozen=True)
class LshBanding:
    """One-permutation hashing with optimal densification (Shrivastava, 2017).

    The range of one hash function is split into bins, and each keeps its minimum shingle hash. An
    empty bin probes the others in its own random order and copies the first non-empty one.
    """

    bins: int

    def __call__(self, shingle_sets: ShingleSets) -> np.ndarray:
        bin_indices = ((shingle_sets.hashes >> 32) * self.bins >> 32).astype(np.int64)
        cells = parent_indices(shingle_sets.offsets) * self.bins + bin_indices
        min_indices = run_offsets(cells)[:-1]
        signatures = np.zeros((len(shingle_sets.sizes), self.bins), np.uint64)
        filled = np.zeros(signatures.shape, bool)
        signatures.flat[cells[min_indices]], filled.flat[cells[min_indices]] = (
            shingle_sets.hashes[min_indices],
            True,
        )
        for row in np.flatnonzero(filled.any(axis=1) & ~filled.all(axis=1)):
            source_bins = self._probes[filled[row]].min(axis=0) % self.bins
            signatures[row] = signatures[row, source_bins]
        return signatures

    @cached_property
    def _probes(self) -> np.ndarray:
        """Probe order: `[j, i]` is `attempt * bins + j`, where bin `i` probes bin `j` on `attempt`."""
        sort_keys = deterministic_noise(self.bins**2).reshape(self.bins, self.bins)
        np.fill_diagonal(sort_keys, 0)
        attempts = sort_keys.argsort(axis=0).argsort(axis=0)
        return (attempts * self.bins + np.arange(self.bins)[:, None]).astype(np.int32)


@dataclass(frozen=True)
class ClassicMinHash:
    """Classic MinHash: the minimum shingle hash under each of `count` independent hash functions."""

    count: int

    def __call__(self, shingle_sets: ShingleSets) -> np.ndarray:
        hashes = shingle_sets.hashes.astype(np.uint32)
        non_empty = shingle_sets.sizes > 0
        starts = shingle_sets.offsets[:-1][non_empty]
        signatures = np.zeros((len(non_empty), self.count), np.uint32)
        coefficients = (
            deterministic_noise(2 * self.count).astype(np.uint32).reshape(-1, 2)
        )
        for column, (multiplier, offset) in enumerate(coefficients):
            signatures[non_empty, column] = np.minimum.reduceat(
                hashes * (multiplier | 1) + offset, starts
            )
        return signatures
