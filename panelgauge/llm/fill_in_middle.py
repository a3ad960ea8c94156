"""Fill-in-the-middle (Bavarian et al., 2022): move a random span of each text to its end.

Texts are split at unit boundaries, where a unit is a run of ASCII letters or any other single
character. Units are detected eight bytes at a time (SWAR): the UTF-8 buffer is viewed as 64-bit
words, and bitwise arithmetic sets the high bit of each byte that ends a unit. A cumulative popcount
locates the word containing a given unit, and further bitwise arithmetic locates its byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import cached_property, reduce
from itertools import pairwise, permutations, product
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelgauge.llm.arrays import cuts, flatten_bytes
from panelgauge.llm.columns import (
    with_struct_fields,
    evaluate_once,
    unique_column_name,
    normalised_text,
)

SPLIT_FIELDS = (
    "n_units",
    "prefix_bytes",
    "middle_bytes",
    "prefix_chars",
    "middle_chars",
)
SLICE_BYTES = 256 << 10

# Masks for the low bit and the high bit of each byte in a 64-bit word.
ONES = 0x0101010101010101
TOPS = 0x8080808080808080


@dataclass(frozen=True)
class Sentinels:
    """Markers that precede the three segments. They must not overlap, so parsing is unambiguous."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        markers = astuple(self)
        has_nested = any(marker in other for marker, other in permutations(markers, 2))
        if has_nested or any(
            other.startswith(marker[start:])
            for marker, other in product(markers, markers)
            for start in range(1, len(marker))
        ):
            raise ValueError(f"the sentinels {markers} can overlap")


def fill_in_middle(
    docs: DataFrame,
    *,
    seed: int = 1,
    percent: int = 90,
    spm_percent: int = 20,
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Add each document's `output` and its `form`, `n_units`, `prefix_chars` and `middle_chars`.

    About `percent`% of the documents are transformed: `spm_percent`% of those to suffix-prefix-middle
    order (`spm`) and the rest to prefix-suffix-middle (`psm`). The two split points and the form
    derive from the SHA-256 of the seed and `doc_id`, so they are deterministic across runs and
    retries.

    Text that is null, empty or contains a sentinel stays `plain`, with null lengths; null text
    becomes an empty string. Equal split points give an empty middle. Long texts are never
    truncated. Duplicate rows get identical results, and rows with a null id share the same random
    draws. No shuffle is needed, and empty input returns no rows.
    """
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256
    )
    draws = [
        F.conv(F.substring(digest, offset + 1, 8), 16, 10).cast("long")
        for offset in range(0, 32, 8)
    ]
    split_udf = F.arrow_udf(
        _find_split_points, ", ".join(f"{field} BIGINT" for field in SPLIT_FIELDS)
    )
    text = normalised_text()
    name = unique_column_name(docs, "_cut")
    split = F.col(name)

    has_sentinel = reduce(or_, map(text.contains, astuple(sentinels)))
    is_plain = (text == "") | (draws[2] % 100 >= percent) | has_sentinel
    text_bytes = text.cast("binary")
    middle_end = split.prefix_bytes + split.middle_bytes

    def build_segment(
        marker: str, start: Column, length: Column | None = None
    ) -> Column:
        return F.concat(
            F.lit(marker), F.substr(text_bytes, start + 1, length).cast("string")
        )

    def build_result(form: str, output: Column) -> Column:
        lengths = [
            F.when(F.lit(form != "plain"), split[f]).alias(f) for f in SPLIT_FIELDS[-2:]
        ]
        metadata = split.n_units.alias("n_units"), F.lit(form).alias("form")
        return F.struct(*metadata, *lengths, output.alias("output"))

    prefix = build_segment(sentinels.prefix, F.lit(0), split.prefix_bytes)
    middle = build_segment(sentinels.middle, split.prefix_bytes, split.middle_bytes)
    suffix = build_segment(sentinels.suffix, middle_end)
    record = (
        F.when(is_plain, build_result("plain", text))
        .when(
            draws[3] % 100 < spm_percent,
            build_result("spm", F.concat(suffix, prefix, middle)),
        )
        .otherwise(build_result("psm", F.concat(prefix, suffix, middle)))
    )
    return with_struct_fields(
        docs.withColumn(name, evaluate_once(split_udf(text, *draws[:2]))), record
    ).drop(name)


def restore_text(
    output: Column, form: Column, sentinels: Sentinels = Sentinels()
) -> Column:
    """Reconstruct the exact original text from a `fill_in_middle` `output` and its `form`."""

    def extract(start_marker: str, end_marker: str | None = None) -> Column:
        head = F.substring_index(output, end_marker, 1) if end_marker else output
        return F.substring_index(head, start_marker, -1)

    prefix, suffix, middle = astuple(sentinels)
    return (
        F.when(
            form == "psm",
            F.concat(extract(prefix, suffix), extract(middle), extract(suffix, middle)),
        )
        .when(
            form == "spm",
            F.concat(extract(prefix, middle), extract(middle), extract(suffix, prefix)),
        )
        .otherwise(output)
    )


@dataclass(frozen=True)
class ByteMask:
    """Rank/select over bytes flagged by their high bit. Needs at least one trailing padding byte."""

    words: np.ndarray

    @cached_property
    def _running(self) -> np.ndarray:
        return np.bitwise_count(self.words).cumsum(dtype=np.int64)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the flagged bytes before each position."""
        remaining_flags = self.words[positions >> 3] >> _bit_offsets(positions)
        return self._running[positions >> 3] - np.bitwise_count(remaining_flags)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the position just after the flagged byte with each 1-based rank."""
        word_index = np.searchsorted(self._running, ranks)
        flags = self.words[word_index]
        rank_in_word = (
            ranks - self._running[word_index] + np.bitwise_count(flags)
        ).astype(np.uint64)
        prefix_counts = (flags >> 7) * ONES
        rank_reached = ((prefix_counts | TOPS) - rank_in_word * ONES) & TOPS
        return word_index * 8 + 9 - np.bitwise_count(rank_reached)


def build_end_masks(
    content: np.ndarray, offsets: np.ndarray
) -> tuple[ByteMask, ByteMask]:
    """Build masks for the last byte of each unit and of each character in concatenated texts."""
    words = np.zeros(len(content) // 8 + 2, "<u8")
    words.view(np.uint8)[: len(content)] = content

    def get_next_byte_flags(flags: np.ndarray) -> np.ndarray:
        return (flags[:-1] >> 8) | (flags[1:] << 56)

    # Adding to a 7-bit value sets the high bit at a threshold, and never carries into the next byte.
    lowercased = (words | 0x20 * ONES) & 0x7F * ONES
    at_least_a = lowercased + (0x80 - ord("a")) * ONES
    above_z = lowercased + (0x7F - ord("z")) * ONES
    letters = at_least_a & ~above_z & ~words & TOPS
    char_ends = get_next_byte_flags(words & ~(words << 1) & TOPS) ^ TOPS
    unit_ends = char_ends & ~(letters[:-1] & get_next_byte_flags(letters))

    last_positions = offsets[offsets > 0] - 1
    np.bitwise_or.at(
        unit_ends, last_positions >> 3, np.uint64(0x80) << _bit_offsets(last_positions)
    )
    return ByteMask(unit_ends), ByteMask(char_ends)


def _bit_offsets(positions: np.ndarray) -> np.ndarray:
    return (positions & 7).astype(np.uint64) * 8


def _find_split_points(
    batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for texts, *draws in batches:
        draws = np.array([draw.to_numpy() for draw in draws])
        for start, end in pairwise(
            cuts(pc.binary_length(texts).to_numpy(), SLICE_BYTES)
        ):
            yield _compute_slice_splits(
                texts[start:end].cast(pa.string()), draws[:, start:end]
            )


def _compute_slice_splits(texts: pa.Array, draws: np.ndarray) -> pa.Array:
    content, offsets = flatten_bytes(texts)
    unit_ends, char_ends = build_end_masks(content, offsets)
    unit_offsets = unit_ends.rank(offsets)
    starts = offsets[:-1]
    unit_counts = np.diff(unit_offsets)
    splits = np.sort(draws % (unit_counts + 1), axis=0)
    positions = np.vstack(
        [
            starts,
            np.where(splits > 0, unit_ends.select(unit_offsets[:-1] + splits), starts),
        ]
    )
    lengths = *np.diff(positions, axis=0), *np.diff(char_ends.rank(positions), axis=0)
    return pa.StructArray.from_arrays([unit_counts, *lengths], SPLIT_FIELDS)
