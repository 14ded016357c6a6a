"""Percentages and rounding.

Rates multiply before they divide (``100 * a / b``) and round halves away
from zero, so that 1/16 gives 6.3 and 23/80 gives 28.8. ``try_divide`` turns a
zero denominator into null instead of raising under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: str | Column, digits: int = 1) -> Column:
    """Round a numeric column, halves away from zero, as double."""
    return F.round(_col(c).cast("double"), digits)


def pct(a: str | Column, b: str | Column, digits: int = 1, scale: int = 100) -> Column:
    """``round(scale * a / b, digits)``; null when ``b`` is 0 or null."""
    return F.round(F.try_divide(_col(a) * F.lit(scale), _col(b)).cast("double"), digits)


def count_if(cond: Column) -> Column:
    """Count of rows where ``cond`` is true, as bigint (nulls count as false)."""
    return F.count_if(cond)


def flag(cond: Column) -> Column:
    """0/1 integer indicator; a null condition gives 0."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("int")
