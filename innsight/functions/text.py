"""Keyword tests on text columns.

Reports classify bookings by plain substring tests against keyword lists
(breakfast codes, group markets, online travel agencies).  The keywords are
literal text, not patterns: ``B.F`` must match a dot, so they are tested with
``contains`` rather than a regular expression.
"""

from __future__ import annotations

from functools import reduce
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def upper_text(c: Column | str) -> Column:
    """Upper-case; Korean and other caseless scripts stay unchanged."""
    return F.upper(F.col(c) if isinstance(c, str) else c)


def contains_any(c: Column, keywords: Iterable[str]) -> Column:
    """True when ``c`` contains any keyword literally; null when ``c`` is null."""
    tests = [c.contains(F.lit(k)) for k in keywords]
    return reduce(lambda a, b: a | b, tests)
