"""Scalar column expressions: conversion, calendar features, lookups, rounding."""

from tripflow.functions.codes import day_name, payment_name
from tripflow.functions.conversion import convert, failed
from tripflow.functions.rounding import residual, round_cents_even, round_half_away
from tripflow.functions.time import minute_boundaries, pickup_hour, pickup_weekday

__all__ = [
    "convert",
    "day_name",
    "failed",
    "minute_boundaries",
    "payment_name",
    "pickup_hour",
    "pickup_weekday",
    "residual",
    "round_cents_even",
    "round_half_away",
]
