"""Deterministic, size-limited sampling for model fitting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Oversample in the initial filter so that it rarely returns fewer rows than requested.
OVERSAMPLING_FACTOR = 1.5


def hash_to_unit_interval(*key_cols: Column | str) -> Column:
    """Hash the key columns to a deterministic pseudo-random value in [0, 1)."""
    return F.pmod(F.xxhash64(*key_cols), 1 << 53) / (1 << 53)


def sample_documents(docs: DataFrame, limit: int) -> DataFrame:
    """Sample up to `limit` documents by `doc_id` hash, independently of partitioning."""
    sampled_df = docs.filter(
        hash_to_unit_interval("doc_id") * docs.count() < OVERSAMPLING_FACTOR * limit
    )
    return (
        sampled_df.select("doc_id", "text")
        .orderBy(hash_to_unit_interval("doc_id"), "text")
        .limit(limit)
    )
