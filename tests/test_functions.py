"""Scalar expressions: conversion, calendar features, lookups and rounding."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions import (
    convert,
    day_name,
    failed,
    minute_boundaries,
    payment_name,
    pickup_hour,
    pickup_weekday,
    residual,
    round_cents_even,
)


def test_text_to_bigint_rounds_half_away_and_rejects_junk(spark):
    values = ["1", "1.0", " 2 ", "48.5", "-0.5", "2.4999", "CSH", "NV", "0,3", "", None,
              "NaN", "Infinity", "1.5d", "99999999999999999999"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    out = df.select("s", convert(F.col("s"), T.StringType(), T.LongType()).alias("v"))
    got = {r["s"]: r["v"] for r in out.collect()}
    assert got["1"] == 1 and got["1.0"] == 1 and got[" 2 "] == 2
    assert got["48.5"] == 49 and got["-0.5"] == -1 and got["2.4999"] == 2
    for junk in ["CSH", "NV", "0,3", "", "NaN", "Infinity", "1.5d", "99999999999999999999", None]:
        assert got[junk] is None


def test_text_to_double_and_failure_flag(spark):
    df = spark.createDataFrame([("0.3",), ("0.30",), ("-0.3",), ("0,3",), (None,)], "s string")
    conv = convert(F.col("s"), T.StringType(), T.DoubleType())
    rows = df.select("s", conv.alias("v"), failed(F.col("s"), conv).alias("bad")).collect()
    got = {r["s"]: (r["v"], r["bad"]) for r in rows}
    assert got["0.3"] == (0.3, False) and got["0.30"] == (0.3, False)
    assert got["-0.3"] == (-0.3, False)
    assert got["0,3"] == (None, True)
    assert got[None] == (None, False)


def test_numbers_convert_from_any_numeric_type(spark):
    df = spark.createDataFrame([(2.5, 7, float("nan"))], "d double, i int, n double")
    row = df.select(
        convert(F.col("d"), T.DoubleType(), T.LongType()).alias("d"),
        convert(F.col("i"), T.IntegerType(), T.LongType()).alias("i"),
        convert(F.col("n"), T.DoubleType(), T.LongType()).alias("n"),
    ).first()
    assert (row["d"], row["i"], row["n"]) == (3, 7, None)


@pytest.mark.parametrize(
    "start, end, minutes",
    [
        ("2019-01-01 10:00:59", "2019-01-01 10:01:00", 1),
        ("2019-01-01 10:00:00", "2019-01-01 10:00:59", 0),
        ("2019-01-01 10:00:59", "2019-01-01 14:00:59", 240),
        ("2019-01-01 10:00:59", "2019-01-01 14:01:00", 241),
        # Across the spring-forward gap: the zone-less clock ignores daylight saving.
        ("2019-03-10 01:50:00", "2019-03-10 02:30:00", 40),
        ("1969-12-31 23:59:30", "1970-01-01 00:00:10", 1),
        ("2019-01-01 10:05:00", "2019-01-01 10:00:00", -5),
        ("2088-02-28 23:59:00", "2088-02-29 00:01:00", 2),
    ],
)
def test_minute_boundaries(spark, start, end, minutes):
    df = spark.createDataFrame(
        [(dt.datetime.fromisoformat(start), dt.datetime.fromisoformat(end))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert df.select(minute_boundaries(F.col("a"), F.col("b"))).first()[0] == minutes


def test_minute_boundaries_null(spark):
    df = spark.createDataFrame([(None, dt.datetime(2019, 1, 1))], "a timestamp_ntz, b timestamp_ntz")
    assert df.select(minute_boundaries(F.col("a"), F.col("b"))).first()[0] is None


def test_hour_and_weekday(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2019, 1, 6, 23, 59),), (dt.datetime(1969, 12, 31, 23, 59, 30),), (None,)],
        "ts timestamp_ntz",
    )
    rows = df.select(pickup_hour(F.col("ts")), pickup_weekday(F.col("ts"))).collect()
    assert [tuple(r) for r in rows] == [(23, 0), (23, 3), (None, None)]


def test_lookups_have_no_default(spark):
    df = spark.createDataFrame([(0,), (6,), (7,), (None,)], "c long")
    days = [r[0] for r in df.select(day_name(F.col("c"))).collect()]
    assert days == ["Sunday", "Saturday", None, None]
    df = spark.createDataFrame([(1,), (5,), (6,), (9,), (None,)], "c long")
    names = [r[0] for r in df.select(payment_name(F.col("c"))).collect()]
    assert names == ["Credit Card", "Unknown", "Voided", None, None]


def test_prediction_rounding_is_half_even_on_cents(spark):
    df = spark.createDataFrame([(0.125, 1.0), (-0.001, 0.0), (2.675, 3.0)], "p double, a double")
    rows = df.select(
        round_cents_even(F.col("p")).alias("p2"),
        residual(F.col("a"), round_cents_even(F.col("p"))).alias("r"),
    ).collect()
    assert rows[0]["p2"] == 0.12 and rows[0]["r"] == 0.88
    # -0.001 rounds to zero, stored as 0.0, never -0.0.
    assert str(rows[1]["p2"]) == "0.0" and str(rows[1]["r"]) == "0.0"


def test_text_with_control_characters_and_infinite_values_are_rejected(spark):
    values = ["\t5", "5\n", "1e999", "-1e999", " 5 "]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    for target, five in ((T.LongType(), 5), (T.DoubleType(), 5.0)):
        got = [r[0] for r in df.select(convert(F.col("s"), T.StringType(), target)).collect()]
        assert got == [None, None, None, None, five]
