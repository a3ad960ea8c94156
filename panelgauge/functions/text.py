"""Strict string parsing and display label formatting."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelgauge.functions.numbers import finite

FOUR_DIGIT_PATTERN = r"\A *[0-9]{4} *\z"
DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"


def parse_year(text: Column) -> Column:
    """Parse a four-digit year; return null for anything else, such as `2019Q3` or `2017.0`."""
    return F.when(text.rlike(FOUR_DIGIT_PATTERN), text.try_cast("int"))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal; unlike a plain cast, return null for input such as `NaN` or `1d`."""
    return F.when(text.rlike(DECIMAL_PATTERN), finite(text.try_cast("double")))


def parse_count(text: Column) -> Column:
    """Parse a non-negative integer in any decimal notation, capped at 2**62; null if invalid."""
    number = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    is_count = (number >= 0) & (number == F.rint(number))
    return F.when(is_count, F.least(number, F.lit(2.0**62)).cast("long"))


def has_text(text: Column) -> Column:
    """Check that `text` is neither null nor empty. Whitespace counts as text."""
    return text.isNotNull() & (text != "")


def map_lookup(key: Column, mapping: Mapping) -> Column:
    """Look up `key` in a constant mapping, returning null if it is missing."""
    entries = [F.lit(item) for pair in mapping.items() for item in pair]
    return F.try_element_at(F.create_map(*entries), key)


def percent_label(percent: Column) -> Column:
    """Format a percentage with one decimal place, such as `12.5%`."""
    return F.concat(F.format_number(percent, 1), F.lit("%"))


def quoted(name: str) -> str:
    """Quote a column, table or path name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def double_literal(value: float) -> str:
    """Format a finite number as a SQL double literal that round-trips exactly."""
    return f"{float(value)!r}D"
