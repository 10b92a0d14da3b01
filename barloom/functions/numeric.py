"""Numeric column predicates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(col: str | Column) -> Column:
    """Not null, not NaN and not infinite (false for null)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), F.lit(False))


def all_finite(cols: list[str]) -> Column:
    """True when every listed column holds a finite value."""
    return reduce(lambda a, b: a & b, [is_finite(c) for c in cols])


def all_not_null(cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
