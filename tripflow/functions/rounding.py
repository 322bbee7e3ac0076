"""Rounding rules.

Metrics tables round half away from zero (SQL ``ROUND``).  Stored predictions
round half to even on ``x * 100`` in double arithmetic, as array rounding does,
and never keep a negative zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(col: Column, places: int = 2) -> Column:
    """Round to ``places`` decimals, halves away from zero."""
    return F.round(col, places)


def round_cents_even(col: Column) -> Column:
    """Round to cents as half-to-even of ``x * 100``, then ``/ 100``; no -0.0."""
    return F.rint(col * 100.0) / 100.0 + F.lit(0.0)


def residual(actual: Column, predicted_rounded: Column) -> Column:
    """Actual minus the rounded prediction, rounded to cents the same way."""
    return round_cents_even(actual - predicted_rounded)
