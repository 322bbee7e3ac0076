"""Code-to-name lookups as ``CASE`` expressions (no join, no Python)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.schemas import DAY_NAMES, PAYMENT_NAMES


def lookup(col: Column, names: Mapping[int, str]) -> Column:
    """Name for a code; null for an unknown code and for null."""
    expr = None
    for code, name in names.items():
        expr = F.when(col == code, name) if expr is None else expr.when(col == code, name)
    return expr


def day_name(weekday: Column) -> Column:
    """Sunday ... Saturday for weekday numbers 0-6."""
    return lookup(weekday, DAY_NAMES)


def payment_name(payment_type: Column) -> Column:
    """Credit Card, Cash, No Charge, Dispute, Unknown, Voided for codes 1-6."""
    return lookup(payment_type, PAYMENT_NAMES)
