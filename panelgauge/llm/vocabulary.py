"""Load byte-level BPE tokenizers and encode text, tokenizing each distinct word once per batch."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa

from panelgauge.errors import PanelError
from panelgauge.llm.arrays import (
    unflatten_bytes,
    unflatten_lists,
    cuts,
    flatten_bytes,
    flatten_lists,
    lengths_to_offsets,
)

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Larger slices have a higher share of repeated words, so deduplication saves more work.
ENCODING_SLICE_BYTES = 36 << 20
PIECES_PER_RUN = 64
BYTES_PER_CALL = 128 << 10

# UTF-8 lead bytes of the non-ASCII whitespace characters.
WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


class UnsupportedTokenizer(PanelError):
    """Raised when a tokenizer file does not describe plain byte-level BPE."""


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes indexed by id, special token ids, and the raw tokenizer JSON."""

    tokens: pa.BinaryArray
    special: dict[str, int]
    source: str

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Read a `tokenizer.json`, by default `byte_bpe_50k.json` in `$TOKENIZER_DIR`.

        Only the calling process opens the file. Tasks get its content, which has a fixed size.
        """
        file_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        )
        source = file_path.read_text(encoding="utf-8")
        config = json.loads(source)
        _require_byte_level_bpe(config, file_path)
        unicode_to_byte = _build_unicode_to_byte_map()
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        bytes_by_id = {
            token_id: (
                text.encode()
                if text in special_tokens
                else bytes(map(unicode_to_byte.get, text))
            )
            for text, token_id in (config["model"]["vocab"] | special_tokens).items()
        }
        tokens = [
            bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)
        ]
        return cls(pa.array(tokens, pa.binary()), special_tokens, source)

    def merges(self) -> np.ndarray:
        """Return the (left, right, merged) token ids of each BPE merge, in rank order."""
        model = json.loads(self.source)["model"]
        vocab = model["vocab"]
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        merge_ids = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        return np.array(merge_ids, np.int64).reshape(-1, 3)

    def encode_with(
        self, encode_batch: Callable[[list[str]], np.ndarray], texts: pa.Array
    ) -> pa.ListArray:
        """Tokenize each text with `encode_batch`, which maps strings to their concatenated ids.

        The pre-tokenizer regex always starts a new match at a space before a visible character,
        and at a full stop or comma after a letter. Texts are split at these boundaries, and the
        pieces are deduplicated and concatenated into runs before being passed to `encode_batch`.
        """
        data, offsets = flatten_bytes(texts)
        is_boundary = self._fresh_starts(data, offsets)
        is_boundary[offsets] = is_boundary[self._stops_after_letters(data)] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        pieces = unflatten_bytes(data, boundaries, pa.string()).dictionary_encode()
        encoded = self._encode_pieces(encode_batch, pieces.dictionary).take(
            pieces.indices
        )
        first_piece_indices = np.searchsorted(boundaries, offsets)
        return unflatten_lists(
            encoded.values, encoded.offsets.to_numpy()[first_piece_indices]
        )

    def _encode_pieces(self, encode_batch: Callable, pieces: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(pieces)
        is_run_boundary = ~self._fresh_starts(data, offsets)[offsets]
        is_run_boundary[::PIECES_PER_RUN] = True
        runs = unflatten_bytes(data, offsets[is_run_boundary], pa.string())
        batch_ranges = pairwise(cuts(np.diff(offsets[is_run_boundary]), BYTES_PER_CALL))
        encoded_batches = [
            encode_batch(runs[start:end].to_pylist()) for start, end in batch_ranges
        ]
        ids = np.concatenate([np.zeros(0, np.int32), *encoded_batches], dtype=np.int32)
        token_starts = lengths_to_offsets(np.diff(flatten_bytes(self.tokens)[1])[ids])
        return unflatten_lists(ids, np.searchsorted(token_starts, offsets))

    def _stops_after_letters(self, data: np.ndarray) -> np.ndarray:
        punctuation = set(b".,") - set("".join(self.special).encode())
        mask = (
            data[1:]
            .tobytes()
            .translate(bytes(value in punctuation for value in range(256)))
        )
        prev_indices = np.flatnonzero(np.frombuffer(mask, bool))
        return (
            prev_indices[
                (data[prev_indices] >= ord("a")) & (data[prev_indices] <= ord("z"))
            ]
            + 1
        )

    def _fresh_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        unsafe_bytes = WHITESPACE_LEAD_BYTES + bytes(
            text.encode()[0] for text in self.special
        )
        visible_lookup = bytes(
            value > ord(" ") and value not in unsafe_bytes for value in range(256)
        )
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[:-2] = data[:-1] == ord(" ")
        is_word_start[:-2] &= np.frombuffer(
            data[1:].tobytes().translate(visible_lookup), bool
        )
        is_word_start[offsets - 1] = False
        return is_word_start


def get_ids_sql_type(packed: bool) -> str:
    return "BINARY" if packed else "ARRAY<INT>"


def pack_ids(ids: pa.ListArray, dtype: str = "<u4") -> pa.BinaryArray:
    """Pack each list of token ids into bytes, as little-endian uint32 by default."""
    flat_ids, offsets = flatten_lists(ids)
    packed = flat_ids.to_numpy().astype(dtype)
    return unflatten_bytes(
        packed.view(np.uint8), offsets * packed.itemsize, pa.binary()
    )


def _build_unicode_to_byte_map() -> dict[str, int]:
    """Map the characters of the byte-level BPE alphabet to byte values.

    Printable Latin-1 bytes other than space keep their code point; the rest use U+0100 onwards.
    """
    printable = [
        value for value in range(256) if chr(value).isprintable() and value != ord(" ")
    ]
    non_printable = [value for value in range(256) if value not in printable]
    remapped = {chr(256 + i): value for i, value in enumerate(non_printable)}
    return {chr(value): value for value in printable} | remapped


def _require_byte_level_bpe(config: dict, file_path: Path) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_supported = (
        model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options))
        and not config["normalizer"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or " " in token["content"]
            for token in config["added_tokens"]
        )
    )
    if not is_supported:
        raise UnsupportedTokenizer(
            f"{file_path} is not a plain byte-level BPE tokenizer"
        )
