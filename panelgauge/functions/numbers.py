"""Missing values, rounding, and means that don't depend on the order of summation."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(value: Column) -> Column:
    """Replace NaN and infinities with null, so Spark doesn't count them as valid values."""
    return F.when(F.abs(value) < math.inf, value)


def sum_columns(columns: Iterable[Column]) -> Column:
    """Sum the columns from left to right."""
    return reduce(operator.add, columns)


def round_half_even(value: Column, places: int = 2) -> Column:
    """Round as NumPy does: scale, round to the nearest integer with ties to even, and scale back.

    Spark's `bround` rounds the double's decimal representation instead, which gives different
    results near ties. Adding zero normalises -0.0 to 0.0.
    """
    scale = 10.0**places
    return F.rint(value * scale) / scale + 0.0


def round_half_away(value: Column) -> Column:
    """Round to the nearest integer, ties away from zero, avoiding Spark's decimal conversion."""
    nearest = F.rint(value)
    return F.when(F.abs(value - nearest) == 0.5, value + F.signum(value) / 2).otherwise(
        nearest
    )


def to_hundredths(value: Column) -> Column:
    """Convert a two-decimal value to integer hundredths so that sums are exact."""
    return F.rint(value * 100).cast("long")


def exact_mean(value: Column) -> Column:
    """Aggregate two-decimal values to a mean that is independent of partitioning."""
    return F.try_divide(F.sum(to_hundredths(value)), F.count(value) * 100)


def rounded_mean(value: Column, *, ties_to_even: bool) -> Column:
    """Aggregate two-decimal values to their exact mean, rounded to two decimals."""
    return rounded_quotient(
        F.sum(to_hundredths(value)), F.count(value), ties_to_even=ties_to_even
    )


def rounded_quotient(total: Column, divisor: Column, *, ties_to_even: bool) -> Column:
    """Divide `total` (in hundredths) by a positive integer `divisor` and round to two decimals.

    Rounding uses the integer remainder, so floating-point error cannot affect tie detection. Ties
    round to even if `ties_to_even` is set, and away from zero otherwise.
    """
    quotient = F.call_function("div", F.abs(total), divisor)
    twice_remainder = F.abs(total) % divisor * 2
    is_tie = twice_remainder == divisor
    rounds_up = (twice_remainder > divisor) | (
        is_tie & (quotient % 2 == 1) if ties_to_even else is_tie
    )
    return F.signum(total) * (quotient + rounds_up.cast("int")) / 100 + 0.0
