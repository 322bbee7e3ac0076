"""Demand, travel times and prices per zone, and the monthly backtest."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from support import assert_matches_sql
from tripflow.operators import demand, drift, model, reports, robust_model
from tripflow.plans import jobs
from tripflow.schemas import FEATURE_COLUMNS


@pytest.mark.parametrize(
    "name, sql",
    [
        ("fare_per_mile_by_zone", demand.FARE_PER_MILE_SQL),
        ("zone_pair_travel_times", demand.ZONE_PAIR_MINUTES_SQL),
        ("trips_in_progress", demand.TRIPS_IN_PROGRESS_SQL),
        ("zone_demand_forecast", demand.ZONE_FORECAST_SQL),
        ("zone_taxi_reserve", demand.TAXI_RESERVE_SQL),
        ("load_drift", drift.LOAD_DRIFT_SQL),
        ("kpis_by_load", reports.KPIS_BY_LOAD_SQL),
    ],
)
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_demand_matches_sql(spark, request, name, sql, folder):
    path = request.getfixturevalue(folder)
    assert_matches_sql(getattr(jobs, name)(spark, path), path, sql)


def test_trips_that_only_touch_do_not_overlap(spark):
    # Made-up trips: two meet at 10:30, one of them ends on the full hour.
    day = dt.datetime(2019, 3, 10)
    spans = [((10, 0), (10, 30)), ((10, 30), (11, 0)), ((10, 59), (12, 1))]
    rows = [(day.replace(hour=a, minute=b), day.replace(hour=c, minute=d)) for (a, b), (c, d) in spans]
    trips = spark.createDataFrame(rows, "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz")
    found = {r["hour_start"].hour: (r["peak_trips"], round(r["average_trips"] * 60)) for r in demand.trips_in_progress(trips).collect()}
    assert found == {10: (2, 61), 11: (1, 60), 12: (1, 1)}


def test_taxis_wait_where_they_dropped_off(spark):
    # Made-up trips from zone 1 at 8:00 and 9:00; a taxi arrives there in between, at 9:00 or too late.
    day = dt.datetime(2019, 3, 10)
    for arrival, needed in ((day.replace(hour=8, minute=30), 1), (day.replace(hour=9), 1), (day.replace(hour=9, minute=30), 2)):
        rows = [(1, 2, day.replace(hour=8), day.replace(hour=10)), (1, 2, day.replace(hour=9), day.replace(hour=10))]
        rows.append((None, 1, day.replace(hour=7), arrival))
        schema = "pu_location_id long, do_location_id long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz"
        found = {r["zone_id"]: tuple(r)[2:] for r in demand.taxi_reserve(spark.createDataFrame(rows, schema)).collect()}
        assert found == {1: (2, 1, needed), 2: (0, 2, 0), None: (1, 0, 1)}


def test_drift_in_small_steps_and_with_repeated_rows(spark, small, monkeypatch):
    bronze = jobs._bronze(spark, small)
    whole = sorted(map(tuple, drift.load_drift(bronze).collect()))
    monkeypatch.setattr(drift, "COUNTS_AT_ONCE", 20)
    again = sorted(map(tuple, drift.load_drift(bronze.unionAll(bronze)).collect()))
    assert [r[:2] for r in whole] == [r[:2] for r in again]
    for one, other in zip(whole, again):
        assert one[2:] == pytest.approx(other[2:])
    assert drift.load_drift(bronze.where("false")).count() == 0


def test_robust_model_has_the_least_absolute_error(spark):
    # Made-up trips, one with an extreme fare.  Some best model goes through as many trips as it has terms.
    random = np.random.default_rng(3)
    inputs = np.column_stack([np.ones(13), *random.integers(0, [24, 7, 20, 6, 60], (13, 5)).T])
    fares = inputs @ [2.5, 0, 0.1, 2.5, 0, 0.3] + random.normal(0, 1, 13)
    fares[4] = 450
    through = (np.linalg.lstsq(inputs[list(p)], fares[list(p)], rcond=None)[0] for p in combinations(range(13), 6))
    least = min(np.abs(fares - inputs @ c).mean() for c in through)
    schema = ", ".join(f"{c} double" for c in (*FEATURE_COLUMNS, "fare_amount"))
    trips = spark.createDataFrame(np.column_stack([inputs[:, 1:], fares]).tolist(), schema)
    found = robust_model.fitted(trips).first()
    assert found["mae"] == pytest.approx(np.abs(fares - inputs @ list(found)[:6]).mean(), abs=1e-6)
    assert found["mae"] <= least * 1.005 + 1e-4 and found["trips"] == 13
    assert found["least_squares_mae"] > found["mae"]
    assert robust_model.fitted(trips.where("false")).count() == 0


def test_backtest_equals_separate_fits(spark, small):
    trips = jobs._silver(spark, small).where("year(tpep_pickup_datetime) = 2019").toPandas()
    month = trips["tpep_pickup_datetime"].dt.month
    inputs = np.column_stack([np.ones(len(trips)), trips[list(FEATURE_COLUMNS)].astype(float)])
    fares = trips["fare_amount"].to_numpy()
    found = jobs.fare_model_backtest(spark, small).collect()
    assert [r["month"].month for r in found] == sorted(set(month))[1:]
    for row in found:
        train, test = (month < row["month"].month).to_numpy(), (month == row["month"].month).to_numpy()
        fitted = np.linalg.lstsq(inputs[train], fares[train], rcond=None)[0]
        errors = fares[test] - inputs[test] @ fitted
        assert (row["training_rows"], row["test_rows"]) == (train.sum(), test.sum())
        assert row["mae"] == pytest.approx(np.abs(errors).mean(), rel=1e-6)
        assert row["r2"] == pytest.approx(1 - (errors**2).sum() / ((fares[test] - fares[test].mean()) ** 2).sum(), rel=1e-6)


def test_backtest_without_trips_has_no_rows(spark, small):
    assert model.backtest(jobs._silver(spark, small).where("false")).count() == 0


def test_features_far_from_zero_leave_the_slopes_alone(spark, small):
    trips = jobs._silver(spark, small).withColumn("month", F.lit(1))
    plain = model._fit_moments(model._moments_by_month(trips))
    shifted = trips.withColumn("trip_distance", F.col("trip_distance") + 1e8)
    moved = model._fit_moments(model._moments_by_month(shifted))
    assert moved.coefficients == pytest.approx(plain.coefficients, rel=1e-5)


def test_error_ranges_match_redrawn_rows(spark, small):
    silver = jobs._silver(spark, small)
    found = [tuple(r) for r in model.backtest_ranges(silver).collect()]
    again = model.backtest_ranges(silver.repartition(5)).collect()
    plain = [(r["month"], r["test_rows"], r["mae"], r["r2"]) for r in jobs.fare_model_backtest(spark, small).collect()]
    assert [r[0] for r in found] == [r[0] for r in again] == [r[0] for r in plain]
    for one, other, own in zip(found, again, plain):
        assert one[1:] == pytest.approx(tuple(other)[1:]) and (one[1], one[2], one[5]) == pytest.approx(own[1:])
    tested, random = model._tested_trips(silver, 2019)[0].select("month", "fare", "prediction").toPandas(), np.random.default_rng(1)
    for month, _, _, mae_low, mae_high, _, r2_low, r2_high in found:
        own = tested[tested["month"] == month.month]
        fare, error = own["fare"].to_numpy(), (own["fare"] - own["prediction"]).to_numpy()
        picks = random.integers(0, len(own), (20_000, len(own)))
        maes, r2s = np.abs(error)[picks].mean(1), 1 - (error**2)[picks].sum(1) / (fare[picks].var(1) * len(own))
        for values, low, high in ((maes, mae_low, mae_high), (r2s, r2_low, r2_high)):
            assert 0.01 <= (values < low).mean() <= 0.04 and 0.96 <= (values < high).mean() <= 0.99


def test_error_ranges_without_trips_have_no_rows(spark, small):
    assert model.backtest_ranges(jobs._silver(spark, small).where("false")).count() == 0
