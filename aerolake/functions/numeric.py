"""Exact rounding helpers for report arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up_int(value: Column | str) -> Column:
    """Round a number half away from zero to an integer; null stays null.

    Compares the exact rest after the whole part, as ``F.round`` turns every double into a decimal, which takes far longer.
    """
    v = _col(value)
    whole = v.cast("int")
    rest = v - whole
    return (whole + F.when(rest >= 0.5, 1).when(rest <= -0.5, -1).otherwise(0)).cast("int")


def rounded_mean(total: Column | str, count: Column | str) -> Column:
    """Mean ``total / count`` of integers, rounded half away from zero, exactly.

    Uses integer arithmetic, so a mean of 22.5 always gives 23 and -22.5 gives -23.
    """
    s = _col(total).cast("long")
    n = _col(count).cast("long")
    mag = F.floor((F.abs(s) * 2 + n) / (n * 2))
    return F.when(n > 0, F.when(s < 0, -mag).otherwise(mag)).cast("long")


def percent_half_up(part: Column | str, whole: Column | str) -> Column:
    """``100 * part / whole`` rounded half up to two decimals, exactly, as a double."""
    k = _col(part).cast("long")
    n = _col(whole).cast("long")
    return F.when(n > 0, F.floor((k * 20000 + n) / (n * 2)) / F.lit(100.0)).cast("double")
