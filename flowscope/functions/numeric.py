"""Numeric column expressions shared by every module."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(c: Column | str) -> Column:
    """The value when it is a finite number, else null (NaN and both infinities are missing)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def round_half_up(c: Column | str, places: int) -> Column:
    """Round half away from zero for non-negative values: floor(x * 10^d + 0.5) / 10^d.

    Spark's round() and Python's round() disagree on binary ties; this form is the
    same in every engine that does IEEE double arithmetic.
    """
    c = F.col(c) if isinstance(c, str) else c
    scale = float(10 ** places)
    return F.floor(c * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def ratio_or_zero(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when the denominator is 0 or null."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))
