"""Byte-level BPE using speculative tokenization and verification.

Greedy longest match proposes the tokens of every word. A token sequence is the BPE encoding of its
bytes if and only if each adjacent pair is the encoding of its own bytes, and that check can be
vectorized over all pairs. Only words with a failing pair fall back to step-by-step merging.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from functools import cached_property
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from panelgauge.llm.arrays import (
    count_true,
    unflatten_bytes,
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
from panelgauge.llm.sharing import share
from panelgauge.llm.vocabulary import (
    ENCODING_SLICE_BYTES,
    UnsupportedTokenizer,
    Vocabulary,
    get_ids_sql_type,
    pack_ids,
)

# Pre-tokenization pattern that byte-level tokenizers use to split text into words.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
NO_TOKEN = -1
NO_MERGE_RANK = np.iinfo(np.int32).max
# Typical words finish within this many vectorized merge steps. Each step scans all unfinished words.
STEPS_TOGETHER = 48


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    match_special: bool = True,
    packed: bool = False,
    with_decoded: bool = False,
) -> DataFrame:
    """Add `token_ids`, `n_tokens` and, optionally, the `decoded` text of those ids.

    Special token strings map to their ids unless `match_special` is false. With `packed`, ids are
    stored as little-endian 32-bit integers in a binary column. Null or empty text yields no ids,
    and long text is never truncated. Every row, including duplicates, is encoded without a
    shuffle. Empty input returns no rows.
    """
    encode_texts = _make_encoder(docs.sparkSession, vocabulary, match_special)
    tokens = vocabulary.tokens

    def encode_batch(texts: pa.Array) -> dict:
        ids = encode_texts(texts)
        fields = {
            "token_ids": pack_ids(ids) if packed else ids,
            "n_tokens": ids.value_lengths(),
        }
        if with_decoded:
            fields["decoded"] = pa.concat_arrays(
                [_decode_ids(tokens, chunk) for chunk in iter_slices(ids)]
            )
        return fields

    schema = f"token_ids {get_ids_sql_type(packed)}, n_tokens BIGINT"
    if with_decoded:
        schema += ", decoded STRING"
    return with_struct_fields(
        docs, sliced_udf(encode_batch, schema, ENCODING_SLICE_BYTES)(normalised_text())
    )


def decode(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the `token_ids` array, including special tokens, into a `decoded` column.

    Null and unknown ids are skipped, a null array is treated as empty, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    tokens = vocabulary.tokens
    decode_udf = sliced_udf(
        lambda ids: {"decoded": _decode_ids(tokens, ids)}, "decoded STRING"
    )
    return with_struct_fields(rows, decode_udf(F.col("token_ids")))


class MergeTable:
    """A vocabulary's merges as arrays, and a trie of the tokens that BPE can produce."""

    def __init__(self, vocabulary: Vocabulary):
        token_bytes = vocabulary.tokens.to_pylist()
        left, right, self.made = vocabulary.merges().T
        ids = {piece: token for token, piece in enumerate(token_bytes)}
        self.byte_ids = np.array(
            [ids.get(bytes([byte]), NO_TOKEN) for byte in range(256)]
        )
        self.pairs = pd.Index((left << 32) | right)
        self.born, self.left, self.right = np.full((3, len(token_bytes)), -1)
        ranks = np.arange(len(self.made))
        self.born[self.made], self.left[self.made], self.right[self.made] = (
            ranks,
            left,
            right,
        )
        is_ordered = np.maximum(self.born[left], self.born[right]) < ranks
        if (
            NO_TOKEN in self.byte_ids
            or not (is_ordered & (self.born[self.made] == ranks)).all()
        ):
            raise UnsupportedTokenizer(
                "each byte needs a token, and each other token one merge"
            )

        reachable = set(self.byte_ids.tolist())
        for rank in np.flatnonzero(self.compatible(left, right, ranks)).tolist():
            if left[rank] in reachable and right[rank] in reachable:
                reachable.add(int(self.made[rank]))
        edges, token_by_node = {}, {}
        for token in sorted(reachable):
            node = 0
            for byte in token_bytes[token]:
                node = edges.setdefault((node << 8) | byte, len(edges) + 1)
            token_by_node[node] = token
        self.edges = pd.Index(list(edges))
        self.token_of = np.array(
            [token_by_node.get(node, NO_TOKEN) for node in range(len(edges) + 1)]
        )

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        content, offsets = flatten_bytes(words)
        word_ids = parent_indices(offsets)
        token_at = self.speculate(content, offsets)

        starts = np.flatnonzero(token_at != NO_TOKEN)
        same_word = word_ids[starts[1:]] == word_ids[starts[:-1]]
        left = starts[:-1][same_word]
        right = starts[1:][same_word]
        is_compatible = self.compatible(
            token_at[left], token_at[right], np.full(len(right), NO_MERGE_RANK)
        )
        failed = np.zeros(len(words), bool)
        failed[word_ids[right[~is_compatible]]] = True

        needs_fallback = failed[word_ids]
        token_at[needs_fallback] = self.merge_exactly(
            content[needs_fallback], word_ids[needs_fallback]
        )
        is_start = token_at != NO_TOKEN
        return unflatten_lists(
            token_at[is_start], lengths_to_offsets(count_true(is_start, offsets))
        )

    def speculate(self, content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Propose tokens by greedy longest match, storing each at its starting byte offset."""
        size = len(content)
        is_boundary = np.zeros(size + 1, bool)
        is_boundary[offsets] = True
        longest = np.full(size, NO_TOKEN)
        next_start = np.full(size + 1, size)
        start = np.arange(size)
        node = np.zeros(size, np.int64)
        depth = 0
        while len(start):
            node = self.edges.get_indexer((node << 8) | content[start + depth]) + 1
            depth += 1
            token = self.token_of[node]
            matched = np.flatnonzero(token != NO_TOKEN)
            longest[start[matched]], next_start[start[matched]] = (
                token[matched],
                start[matched] + depth,
            )
            active = np.flatnonzero((node > 0) & ~is_boundary[start + depth])
            start, node = start[active], node[active]
        # Follow the matches from each word's first byte using pointer doubling.
        reached = is_boundary
        while not reached[targets := next_start[reached]].all():
            reached[targets] = True
            next_start = next_start[next_start]
        return np.where(reached[:-1], longest, NO_TOKEN)

    def compatible(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Check that no merge ranked below `rank_limit` would cross each token pair's boundary.

        Repeatedly undoing the more recent merge enumerates every pair that was ever adjacent at
        the boundary, along with the rank at which one of its tokens was consumed.
        """
        is_compatible = np.ones(len(left), bool)
        pair = np.arange(len(left))
        while len(pair):
            crossed = self.rank(left, right) < rank_limit
            is_compatible[pair[crossed]] = False
            left_rank = self.born[left]
            right_rank = self.born[right]
            undo_left = left_rank > right_rank
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)
            left = np.where(undo_left, self.right[left], left)
            right = np.where(undo_left, right, self.left[right])
            active = np.flatnonzero(~crossed & (np.maximum(left_rank, right_rank) >= 0))
            pair = pair[active]
            left = left[active]
            right = right[active]
            rank_limit = rank_limit[active]
        return is_compatible

    def merge_exactly(self, content: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Run standard BPE on many words at once, applying each one's lowest-ranked merge per step.

        Long, varied words can need thousands of distinct merges, so they are finished with a
        priority queue.
        """
        token_at = np.full(len(content), NO_TOKEN)
        symbols = self.byte_ids[content]
        positions = np.arange(len(content))
        for _ in range(STEPS_TOGETHER):
            if not len(symbols):
                return token_at
            offsets = run_offsets(word_ids[positions])
            ranks = np.append(self.rank(symbols[:-1], symbols[1:]), NO_MERGE_RANK)
            ranks[offsets[1:] - 1] = NO_MERGE_RANK
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, offsets[:-1]), np.diff(offsets)
            )
            is_done = min_ranks == NO_MERGE_RANK
            token_at[positions[is_done]] = symbols[is_done]
            to_merge = np.flatnonzero((ranks == min_ranks) & ~is_done)
            # For overlapping pairs, as in "aaa", merge every other one starting from the left.
            run_starts = np.maximum.accumulate(
                np.where(np.diff(to_merge, prepend=-2) > 1, to_merge, 0)
            )
            to_merge = to_merge[(to_merge - run_starts) & 1 == 0]
            symbols[to_merge] = self.made[ranks[to_merge]]
            is_done[to_merge + 1] = True
            symbols = symbols[~is_done]
            positions = positions[~is_done]
        for start, end in pairwise(run_offsets(word_ids[positions])):
            token_at[positions[start:end]] = self._merge_by_queue(symbols[start:end])
        return token_at

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self.pairs.get_indexer((left << 32) | right)
        return np.where(ranks < 0, NO_MERGE_RANK, ranks)

    def _merge_by_queue(self, word: np.ndarray) -> list[int]:
        """Merge one word using a priority queue, storing each token at its first symbol's index.

        Each merge rechecks only its two neighbours.
        """
        size = len(word)
        initial_ranks = self.rank(word[:-1], word[1:])
        queue = np.sort(
            ((initial_ranks << 32) | np.arange(size - 1))[initial_ranks < NO_MERGE_RANK]
        ).tolist()
        # The trailing sentinel acts as the neighbour of both ends.
        symbols = [*word.tolist(), NO_TOKEN]
        prev_index = list(range(-1, size))
        next_index = [*range(1, size + 1), size]

        def rank_at(left: int) -> int | None:
            return self._ranks.get((symbols[left] << 32) | symbols[next_index[left]])

        while queue:
            rank, left = divmod(heappop(queue), 1 << 32)
            if rank_at(left) != rank:
                continue
            right = next_index[left]
            symbols[left], symbols[right] = int(self.made[rank]), NO_TOKEN
            next_index[left], prev_index[next_index[right]] = next_index[right], left
            for changed in (prev_index[left], left):
                if (new_rank := rank_at(changed)) is not None:
                    heappush(queue, (new_rank << 32) | changed)
        return symbols[:-1]

    @cached_property
    def _ranks(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self.pairs.tolist())}


def encode_strings(
    table: MergeTable, special_tokens: dict[str, int], strings: list[str]
) -> np.ndarray:
    """Encode the strings and return their concatenated token ids."""
    words, special_positions, special_ids = [], [], []
    alternatives = "|".join(
        map(regex.escape, sorted(special_tokens, key=len, reverse=True))
    )
    special_pattern = regex.compile(f"({alternatives or '(?!)'})")
    for string in strings:
        for part in special_pattern.split(string):
            if part in special_tokens:
                special_positions.append(len(words))
                special_ids.append(special_tokens[part])
            else:
                words += _pre_tokenize(part)
    dict_encoded = pa.array(words, pa.string()).dictionary_encode()
    ids, offsets = flatten_lists(
        table.encode_words(dict_encoded.dictionary).take(dict_encoded.indices)
    )
    return np.insert(ids.to_numpy(), offsets[special_positions], special_ids)


def _pre_tokenize(text: str) -> list[str]:
    if text.isprintable() or "Cn" not in map(unicodedata.category, set(text)):
        return regex.findall(SPLIT_PATTERN, text)
    # Regex engines disagree on recently assigned code points, so use the tokenizer's own engine.
    splitter = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return [text[start:end] for _, (start, end) in splitter.pre_tokenize_str(text)]


def _make_encoder(
    spark: SparkSession, vocabulary: Vocabulary, match_special: bool
) -> Callable[[pa.Array], pa.ListArray]:
    get_shared = share(spark, (vocabulary, MergeTable(vocabulary)))
    special_tokens = vocabulary.special if match_special else {}

    def encode_texts(texts: pa.Array) -> pa.ListArray:
        shared_vocab, table = get_shared()
        return shared_vocab.encode_with(
            lambda strings: encode_strings(table, special_tokens, strings), texts
        )

    return encode_texts


def _decode_ids(tokens: pa.BinaryArray, ids: pa.ListArray) -> pa.StringArray:
    elements, offsets = flatten_lists(ids)
    flat_ids = elements.fill_null(NO_TOKEN).to_numpy()
    is_valid = (flat_ids >= 0) & (flat_ids < len(tokens))
    content, starts = flatten_bytes(tokens.take(flat_ids[is_valid]))
    decoded = unflatten_bytes(
        content, starts[lengths_to_offsets(count_true(is_valid, offsets))], pa.binary()
    )
    try:
        return decoded.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([text.decode(errors="replace") for text in decoded.to_pylist()])
