"""Find and replace text spans using only column expressions.

A span is a struct with `start` and `end` offsets (in code points, end exclusive), its `kind`, the
`rank` of that kind, and the matched `value`. Arrays of spans sort by start, then by rank.
"""

from __future__ import annotations

import codecs
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelgauge.llm.columns import bind, running

# Prepended to each UTF-32 segment so the decoder doesn't mistake a leading U+FEFF for a BOM.
BYTE_ORDER_MARK = codecs.BOM_UTF32_BE


@dataclass(frozen=True)
class SpanPattern:
    """Finds the leftmost non-overlapping matches of a Java regex, optionally filtered by `accept`.

    `clues` is an optional substring prefilter: texts containing none of the substrings skip the
    regex search, so every match must contain at least one.
    """

    kind: str
    regex: str
    accept: Callable[[Column], Column] | None = None
    clues: tuple[str, ...] = ()

    def find(self, text: Column, rank: int) -> Column:
        def build_spans(matches: Column, gaps: Column) -> Column:
            end_deltas = F.transform(
                matches, lambda match, i: F.length(gaps[i]) + F.length(match)
            )
            return F.transform(
                running(end_deltas),
                lambda end, i: make_span(
                    end - F.length(matches[i]), end, F.lit(self.kind), rank, matches[i]
                ),
            )

        def locate_matches(matches: Column) -> Column:
            spans = bind(
                F.split(text, self.regex), lambda gaps: build_spans(matches, gaps)
            )
            if self.accept:
                spans = F.filter(spans, lambda span: self.accept(span.value))
            return F.when(F.size(matches) > 0, spans).otherwise(F.array())

        return bind(F.regexp_extract_all(text, F.lit(self.regex), 0), locate_matches)


def make_span(
    start: Column, end: Column, kind: Column, rank: int, value: Column
) -> Column:
    fields = {
        "start": start,
        "rank": F.lit(rank),
        "end": end,
        "kind": kind,
        "value": value,
    }
    return F.struct(*[field.alias(name) for name, field in fields.items()])


def find_spans(text: Column, patterns: Sequence[SpanPattern]) -> Column:
    """Return the sorted spans of all patterns. Spans from different patterns may overlap."""

    def find_all(bound_text: Column) -> Column:
        span_arrays = []
        for substrings, ranked_patterns in groupby(
            enumerate(patterns), lambda entry: entry[1].clues
        ):
            spans = F.concat(
                *[pattern.find(bound_text, rank) for rank, pattern in ranked_patterns]
            )
            passes_prefilter = reduce(
                operator.or_,
                map(bound_text.contains, substrings),
                F.lit(not substrings),
            )
            span_arrays.append(F.when(passes_prefilter, spans).otherwise(F.array()))
        return F.concat(*span_arrays)

    return F.sort_array(bind(text, find_all))


def split_around_spans(text: Column, spans: Column) -> Column:
    """Return the text segments outside sorted spans: one before each span and one after the last.

    Segments are sliced from UTF-32, whose fixed width allows indexing without a linear scan.
    """

    def extract_segments(utf32: Column, starts: Column) -> Column:
        def extract_segment(start: Column, index: Column) -> Column:
            end = F.coalesce(F.get(spans, index).start * 4, F.length(utf32))
            content = F.substr(
                utf32, start * 4 + 1, F.greatest(end - start * 4, F.lit(0))
            )
            return F.decode(F.concat(F.lit(BYTE_ORDER_MARK), content), "UTF-32")

        return F.transform(starts, extract_segment)

    max_ends = running(F.transform(spans, lambda found: found.end), F.greatest)
    segments = bind(
        F.encode(text, "UTF-32"),
        lambda utf32: extract_segments(utf32, F.array_prepend(max_ends, 0)),
    )
    return F.when(F.size(spans) > 0, segments).otherwise(F.array(text))


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace sorted spans in the text, skipping any span fully covered by earlier ones."""

    def join_segments(max_ends: Column) -> Column:
        def append_replacement(gap: Column, index: Column) -> Column:
            span = F.get(spans, index)
            extends_coverage = span.end > F.coalesce(
                F.get(max_ends, index - 1), F.lit(0)
            )
            return F.when(extends_coverage, F.concat(gap, replacement(span))).otherwise(
                gap
            )

        return F.array_join(
            F.transform(split_around_spans(text, spans), append_replacement), ""
        )

    max_ends = running(F.transform(spans, lambda found: found.end), F.greatest)
    return F.when(F.size(spans) > 0, bind(max_ends, join_segments)).otherwise(text)


def placeholder(found: Column) -> Column:
    """Return the span's uppercased kind in brackets, such as `[EMAIL]`."""
    return F.concat(F.lit("["), F.upper(found.kind), F.lit("]"))


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated `kind:start:end` entries, omitting the matched values."""
    return F.array_join(
        F.transform(
            spans, lambda found: F.concat_ws(":", found.kind, found.start, found.end)
        ),
        ",",
    )
