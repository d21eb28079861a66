"""Numeric column helpers, and bitsets for exact distinct counts of small integers."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_or,
    call_function,
    col,
    get,
    lit,
    pmod,
    shiftright,
    when,
)

MAX_DOUBLE = sys.float_info.max


def is_finite(value: Column | str) -> Column:
    """Return false for infinities and NaN (which Spark sorts above all numbers); null for null."""
    return F.abs(value) <= MAX_DOUBLE


def finite_or_null(value: Column | str) -> Column:
    """Return the value if it is finite, otherwise null."""
    return when(is_finite(value), col(value) if isinstance(value, str) else value)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def middle(sorted_values: Column | str) -> Column:
    """Return the median of a sorted array."""
    n = array_size(sorted_values)
    lower, upper = (get(sorted_values, shiftright(index, 1)) for index in (n - 1, n))
    return lower / 2 + upper / 2


def bitset_word_index(position: Column | str) -> Column:
    """Return the index of the 64-bit bitset word that contains ``position``."""
    return shiftright(position, 6)


def bitset_mask(position: Column | str) -> Column:
    """Return a 64-bit mask with only the bit for ``position`` set."""
    return call_function("shiftleft", lit(1).cast("long"), pmod(position, 64))


def bit_or_if(mask: Column, condition: Column) -> Column:
    """Aggregate ``mask`` with bitwise OR over the rows that match ``condition``."""
    return bit_or(when(condition, mask).otherwise(0))
