"""Numeric expressions that behave the same with and without ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_FRACTION_BITS = 53


def is_finite(value: Column) -> Column:
    """Check that a value is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < float("inf")


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def quantize_change(delta: Column, tolerance: float) -> Column:
    """Return the absolute change in whole multiples of ``tolerance``; 0 for any change below it."""
    return F.floor(F.abs(delta) / tolerance)


def ranking_order(
    score_col: str = "rank", tie_break_col: str = "node_id"
) -> list[Column]:
    """Return the sort keys for published rankings: score as a 32-bit float descending, then id ascending.

    Comparing at single precision keeps the order independent of the low-order bits of a floating-point
    sum, which vary with partitioning.
    """
    return [F.col(score_col).cast("float").desc(), F.col(tie_break_col).asc()]


def hash_fraction(*columns: Column | str) -> Column:
    """Hash columns to a pseudorandom number in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - _FRACTION_BITS) / float(
        1 << _FRACTION_BITS
    )
