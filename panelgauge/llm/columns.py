"""Helpers for building complex per-document column expressions."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def normalised_text(name: str = "text") -> Column:
    """Return a text column as valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(name), F.lit("")))


def document_key() -> Column:
    """Return `doc_id`, falling back to a 64-bit hash of the text when it is null."""
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that doesn't collide with an existing column."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def evaluate_once(value: Column) -> Column:
    """Wrap a select expression so the optimizer can't inline it into filters and recompute it."""
    return F.explode(F.array(value))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Compute a struct once per row and add its fields, replacing columns of the same names."""
    name = unique_column_name(df, "_record")
    df = df.select("*", evaluate_once(struct_col).alias(name))
    fields = df.schema[name].dataType.names
    return df.drop(*fields).select("*", f"{name}.*").drop(name)


def apply_preserving_columns(
    docs: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    text: Column | None = None,
) -> DataFrame:
    """Apply a transform to `doc_id` and `text`, and return its rows with the input's columns.

    The other columns pass through under temporary aliases so the transform can't overwrite them.
    If `text` is given, it replaces the text column, and `n_chars` is updated to its length.
    """
    input_cols = ("doc_id", "text")
    aliases = [
        name if name in input_cols else f"_{index}"
        for index, name in enumerate(docs.columns)
    ]
    overrides = (
        {} if text is None else {"text": text, "n_chars": F.length(text).cast("long")}
    )
    columns = [overrides.get(name, alias) for name, alias in zip(docs.columns, aliases)]
    return transform(docs.toDF(*aliases)).select(*columns).toDF(*docs.columns)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even with repeated or nested references."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def between(values: Column, start: Column, end: Column) -> Column:
    """Return `values[start:end]`, clamped to bounds. Unlike `slice`, this avoids a full array copy."""
    first = F.greatest(start, F.lit(0))
    last = F.least(end, F.size(values)) - 1
    sliced = F.transform(F.sequence(first, last), lambda index: values[index])
    return F.when(first <= last, sliced).otherwise(F.array())


def running(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Return the prefix sums of a non-empty int array, or its prefix scan from zero with `combine`.

    Appending to an array copies it, so a single fold would be quadratic. Instead, scan blocks of
    about sqrt(n) elements, seeding each with the total of the preceding blocks.
    """

    def scan(items: Column, initial: Column) -> Column:
        return F.aggregate(
            items,
            F.array(initial),
            lambda acc, item: F.array_append(acc, combine(F.element_at(acc, -1), item)),
        )

    def split_into_blocks(items: Column) -> Column:
        block_size = F.ceil(F.sqrt(F.size(items))).cast("int")
        starts = F.sequence(F.lit(0), F.size(items) - 1, block_size)
        return F.transform(
            starts, lambda start: between(items, start, start + block_size)
        )

    def scan_blocks(blocks: Column) -> Column:
        def reduce_block(block: Column) -> Column:
            return F.aggregate(block, F.lit(0), lambda acc, item: combine(acc, item))

        def scan_from_offsets(offsets: Column) -> Column:
            return F.transform(
                blocks,
                lambda block, index: F.slice(
                    scan(block, offsets[index]), 2, F.size(block)
                ),
            )

        return F.flatten(
            bind(scan(F.transform(blocks, reduce_block), F.lit(0)), scan_from_offsets)
        )

    return bind(bind(values, split_into_blocks), scan_blocks)
