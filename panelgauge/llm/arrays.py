"""Helpers for processing Arrow batches in bounded slices, as flat NumPy arrays with offsets."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator, Mapping
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_SIZE = 1 << 20


def sliced_udf(
    func: Callable[[pa.Array], Mapping], schema: str, slice_size: int = SLICE_SIZE
) -> Callable[[Column], Column]:
    """Create a struct-valued Arrow UDF that applies `func` to its input one slice at a time.

    `func` maps each field name in `schema` to an array with one entry per input value.
    """
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def process_batch(batch: pa.Array) -> Iterator[pa.Array]:
        for values in iter_slices(batch, slice_size):
            yield pa.RecordBatch.from_pydict(
                func(values), arrow_schema
            ).to_struct_array()

    @F.arrow_udf(return_type)
    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from chain.from_iterable(map(process_batch, batches))
        release_memory()

    return apply_in_slices


def release_memory() -> None:
    """Return freed memory to the OS. Workers are reused across tasks and would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def iter_slices(values: pa.Array, slice_size: int = SLICE_SIZE) -> Iterator[pa.Array]:
    """Yield slices of about `slice_size` text bytes or list elements, without splitting a value."""
    if pa.types.is_list(values.type):
        lengths = pc.list_value_length(values)
    else:
        values = values.cast(pa.string())
        lengths = pc.binary_length(values)
    for start, end in pairwise(cuts(lengths.fill_null(0).to_numpy(), slice_size)):
        yield values[start:end]


def cuts(lengths: np.ndarray, slice_size: int) -> np.ndarray:
    """Return the boundaries of slices whose entry lengths sum to about `slice_size`."""
    return run_offsets(lengths_to_offsets(lengths)[:-1] // slice_size)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that contains each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def count_true(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values of `mask` in each run delimited by `offsets`."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and value offsets for a string or binary array without nulls."""
    _, offsets_buffer, data_buffer = values.buffers()
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int32)
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(values) + 1, 4 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(
    data: np.ndarray, offsets: np.ndarray, dtype: pa.DataType
) -> pa.Array:
    """Build a string or binary array from bytes and offsets; the inverse of `flatten_bytes`."""
    offsets_buffer = pa.array(offsets).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        dtype, len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def flatten_lists(values: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened elements and list offsets, treating null lists as empty."""
    return values.flatten(), lengths_to_offsets(
        pc.list_value_length(values).fill_null(0).to_numpy()
    )


def unflatten_lists(elements, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), elements)
