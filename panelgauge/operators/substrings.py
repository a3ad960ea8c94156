"""Bulk substring search over names, using an inverted n-gram index to avoid a cross join.

The index maps each n-gram of 1, 2, 4 or 8 characters to the distinct names containing it. A name
can only match a search term if it contains all of the term's n-grams. Each term therefore reads one
posting list, for its rarest n-gram of the largest size that fits, and verifies those candidates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelgauge.functions.text import has_text
from panelgauge.runtime import broadcast_if_small, materialize

NGRAM_SIZES = (8, 4, 2, 1)
MAX_BROADCAST_NGRAMS = 1_000_000


@dataclass(frozen=True)
class NameIndex:
    """Inverted index with one `postings` row per distinct `name` and lowercase `gram`."""

    postings: DataFrame

    @classmethod
    def build(cls, df: DataFrame, column: str) -> NameIndex:
        names = df.select(F.col(column).alias("name")).dropna().distinct()
        ngrams = F.concat(
            *[_extract_ngrams(F.col("folded"), F.lit(size)) for size in NGRAM_SIZES]
        )
        normalized = materialize(names.withColumn("folded", F.lower("name")))
        return cls(normalized.select("name", F.explode(ngrams).alias("gram")))

    def search(self, searches: DataFrame, column: str) -> DataFrame:
        """Match each distinct `search` term to every `name` containing it, ignoring case.

        Terms are literal, with no wildcards. Null and empty terms return no matches.
        """
        return self.candidates(searches, column).filter(
            F.lower("name").contains(F.lower("search"))
        )

    def candidates(self, searches: DataFrame, column: str) -> DataFrame:
        """Pair each term with the names containing its rarest n-gram, for `search` to verify."""
        normalized = F.col("folded")
        ngram_size = F.coalesce(
            *[F.when(F.length(normalized) >= n, n) for n in NGRAM_SIZES]
        )
        terms = searches.select(F.col(column).alias("search")).filter(
            has_text(F.col("search"))
        )
        term_ngrams = materialize(
            terms.distinct()
            .withColumn("folded", F.lower("search"))
            .select(
                "search",
                F.explode(_extract_ngrams(normalized, ngram_size)).alias("gram"),
            )
        )
        ngrams = broadcast_if_small(
            term_ngrams.select("gram").distinct(), MAX_BROADCAST_NGRAMS
        )
        matched_postings = materialize(self.postings.join(ngrams, "gram", "left_semi"))
        # An n-gram missing from the index has a null count, which sorts first.
        rarest_ngrams = (
            term_ngrams.join(matched_postings.groupBy("gram").count(), "gram", "left")
            .groupBy("search")
            .agg(F.min(F.struct("count", "gram")).gram.alias("gram"))
        )
        lookup_keys = broadcast_if_small(rarest_ngrams, MAX_BROADCAST_NGRAMS)
        return matched_postings.join(lookup_keys, "gram").select("search", "name")


def _extract_ngrams(text: Column, size: Column) -> Column:
    """Return the distinct n-grams of length `size`, or an empty array if the text is shorter."""
    starts = F.sequence(F.lit(1), F.length(text) - size + 1)
    ngrams = F.array_distinct(
        F.transform(starts, lambda start: F.substr(text, start, size))
    )
    return F.when(F.length(text) >= size, ngrams).otherwise(F.array())
