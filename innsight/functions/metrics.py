"""Guarded ratios used by every report.

Money is summed as decimal and both operands are cast to double before
dividing, so results do not depend on decimal precision rules.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(num: Column, den: Column, scale: float = 1.0) -> Column:
    """``num / den * scale``; null when ``den`` is 0 or null (never infinite)."""
    d = den.cast("double")
    return F.when(d != 0, num.cast("double") / d * F.lit(scale))


def ratio_or_zero(num: Column, den: Column, scale: float = 1.0) -> Column:
    """``num / den * scale`` when ``den`` > 0, else 0."""
    d = den.cast("double")
    return F.when(d > 0, num.cast("double") / d * F.lit(scale)).otherwise(F.lit(0.0))


def change_pct(cur: Column, prev: Column) -> Column:
    """``(cur - prev) / prev * 100``; null when ``prev`` is 0.

    A negative previous value keeps the formula (the sign flips), as a
    revenue manager's spreadsheet would compute it.
    """
    p = prev.cast("double")
    return F.when(p != 0, (cur.cast("double") - p) / p * F.lit(100.0))
