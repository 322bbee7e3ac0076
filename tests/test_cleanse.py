"""Cleaning rules, the cleaned layer and its reconciliation."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from support import assert_matches_sql
from tripflow.operators import cleanse
from tripflow.plans import jobs
from tripflow.schemas import BRONZE_SCHEMA, SILVER_COLUMNS

T0 = dt.datetime(2019, 1, 1, 10, 0, 0)


def trip(fare=10.0, distance=2.0, passengers=1, start=T0, minutes=10.0, **extra):
    """A made-up raw-layer row; every field not named takes a plain value."""
    end = None if minutes is None or start is None else start + dt.timedelta(minutes=minutes)
    row = {f.name: None for f in BRONZE_SCHEMA.fields}
    row.update(
        vendor_id=1, tpep_pickup_datetime=start, tpep_dropoff_datetime=end,
        passenger_count=passengers, trip_distance=distance, rate_code_id=1,
        store_and_fwd_flag="N", pu_location_id=161, do_location_id=230, payment_type=1,
        fare_amount=fare, extra=0.5, mta_tax=0.5, tip_amount=1.0, tolls_amount=0.0,
        improvement_surcharge=0.3, total_amount=12.3, load_timestamp=dt.datetime(2026, 11, 2),
    )
    row.update(extra)
    return tuple(row[f.name] for f in BRONZE_SCHEMA.fields)


BOUNDARIES = [
    ("fare", trip(fare=0.01), True),
    ("fare", trip(fare=499.99), True),
    ("fare", trip(fare=0.0), False),
    ("fare", trip(fare=500.0), False),
    ("fare", trip(fare=-5.0), False),
    ("fare", trip(fare=float("nan")), False),
    ("fare", trip(fare=None), False),
    ("distance", trip(distance=99.99), True),
    ("distance", trip(distance=0.0), False),
    ("distance", trip(distance=100.0), False),
    ("distance", trip(distance=float("nan")), False),
    ("passengers", trip(passengers=1), True),
    ("passengers", trip(passengers=6), True),
    ("passengers", trip(passengers=0), False),
    ("passengers", trip(passengers=7), False),
    ("passengers", trip(passengers=None), False),
    ("time_order", trip(minutes=0.0), False),
    ("time_order", trip(minutes=-3.0), False),
    ("time_order", trip(minutes=None), False),
    ("duration", trip(start=T0 + dt.timedelta(seconds=59), minutes=240.0), True),
    ("duration", trip(start=T0 + dt.timedelta(seconds=59), minutes=240.02), False),
    ("duration", trip(start=T0, minutes=59 / 60), False),
    ("duration", trip(start=T0 + dt.timedelta(seconds=59), minutes=1 / 60), True),
]


@pytest.mark.parametrize("rule, row, keep", BOUNDARIES)
def test_rule_boundaries(spark, rule, row, keep):
    df = spark.createDataFrame([row], BRONZE_SCHEMA)
    assert cleanse.keep_rule(df, rule).count() == (1 if keep else 0)


def test_silver_keeps_repeats_and_adds_features(spark):
    rows = [trip(), trip(), trip(fare=0.0)]
    silver = cleanse.silver(spark.createDataFrame(rows, BRONZE_SCHEMA))
    assert silver.columns == SILVER_COLUMNS
    out = silver.collect()
    assert len(out) == 2
    assert (out[0]["pickup_hour"], out[0]["pickup_day_of_week"], out[0]["trip_duration_minutes"]) == (10, 2, 10)


def test_silver_plan_is_one_narrow_stage_with_pushed_filters(spark, small):
    silver = jobs._silver(spark, small)
    plan = silver._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert "PushedFilters" in plan and "fare_amount" in plan.split("PushedFilters")[1]


@pytest.mark.parametrize(
    "name, sql",
    [
        ("silver_trips", cleanse.CLEANED_TRIPS_SQL),
        ("trip_time_features", cleanse.TRIP_TIME_FEATURES_SQL),
        ("filter_fare", cleanse.FARE_FILTER_SQL),
        ("filter_distance", cleanse.DISTANCE_FILTER_SQL),
        ("filter_passengers", cleanse.PASSENGERS_FILTER_SQL),
        ("filter_time_order", cleanse.TIME_ORDER_FILTER_SQL),
        ("filter_duration", cleanse.DURATION_FILTER_SQL),
        ("silver_reject_rate", cleanse.REJECT_RATE_SQL),
        ("silver_rule_failures", cleanse.RULE_FAILURES_SQL),
        ("silver_rejects", cleanse.CLEANING_REJECTS_SQL),
    ],
)
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_cleaning_matches_sql(spark, request, name, sql, folder):
    path = request.getfixturevalue(folder)
    assert_matches_sql(getattr(jobs, name)(spark, path), path, sql)


def test_kept_plus_rejected_is_everything(spark, odd):
    bronze = jobs._bronze(spark, odd)
    rate = cleanse.reject_rate(bronze).first()
    assert rate["silver_rows"] + rate["rejected_rows"] == rate["bronze_rows"] == bronze.count()
    assert cleanse.silver_rejects(bronze).count() == rate["rejected_rows"]
    failures = {r["rule"]: r for r in cleanse.rule_failures(bronze).collect()}
    assert list(failures) == list(cleanse.RULE_NAMES)
    assert sum(r["only_rule_rows"] for r in failures.values()) <= rate["rejected_rows"]


def test_reject_rate_of_empty_table_is_null(spark):
    empty = spark.createDataFrame([], BRONZE_SCHEMA)
    row = cleanse.reject_rate(empty).first()
    assert (row["bronze_rows"], row["silver_rows"], row["reject_rate"]) == (0, 0, None)


def test_rejects_name_every_failed_rule_in_order(spark):
    df = spark.createDataFrame([trip(fare=0.0, passengers=9, minutes=0.0)], BRONZE_SCHEMA)
    row = cleanse.silver_rejects(df).first()
    assert row["failed_rules"] == ["fare", "passengers", "time_order", "duration"]
    assert F is not None
