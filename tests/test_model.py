"""The least-squares fare model, its metrics and stored tables."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tripflow.operators import model, reports, sampling
from tripflow.plans import jobs, refresh
from tripflow.plans import tables as t
from tripflow.plans.tables import Lakehouse
from tripflow.schemas import FEATURE_COLUMNS, SILVER_SCHEMA

SCHEMA = "pickup_hour long, pickup_day_of_week long, trip_distance double, passenger_count long, " \
         "trip_duration_minutes long, fare_amount double"


def _linear_rows(n=60, passengers_constant=False):
    # Made-up noise-free fares: fare = 2.5 + 0.1 h - 0.2 d + 2 dist + 0.5 p + 0.3 m.
    rows = []
    for i in range(n):
        h, d, dist = i % 24, i % 7, 0.5 + (i * 37 % 100) / 10
        p = 1 if passengers_constant else 1 + i % 5
        m = 3 + (i * 13) % 50
        fare = 2.5 + 0.1 * h - 0.2 * d + 2.0 * dist + 0.5 * p + 0.3 * m
        rows.append((h, d, dist, p, m, fare))
    return rows


def test_noise_free_fares_give_exact_coefficients(spark):
    fitted = model.fit(spark.createDataFrame(_linear_rows(), SCHEMA))
    assert fitted.intercept == pytest.approx(2.5, abs=1e-8)
    assert fitted.coefficients == pytest.approx((0.1, -0.2, 2.0, 0.5, 0.3), abs=1e-8)


def test_constant_feature_gets_zero(spark):
    fitted = model.fit(spark.createDataFrame(_linear_rows(passengers_constant=True), SCHEMA))
    assert fitted.coefficients[3] == 0.0


def test_empty_training_set_fails(spark):
    with pytest.raises(model.EmptyTrainingSet):
        model.fit(spark.createDataFrame([], SCHEMA))


def test_split_metrics_rules(spark):
    scored = spark.createDataFrame(
        [("train", 5.0, 5.0), ("train", 5.0, 5.0), ("test", 5.0, 4.0), ("test", 5.0, 6.0),
         ("lone", 3.0, 1.0)],
        "split string, fare_amount double, prediction double",
    )
    got = {r["split"]: r for r in model.split_metrics(scored).collect()}
    assert got["train"]["r2"] == 1.0 and got["train"]["mae"] == 0.0
    assert got["test"]["r2"] == 0.0 and got["test"]["mae"] == 1.0
    assert got["lone"]["r2"] is None


def test_prediction_is_affine_and_metrics_recompute(spark, small):
    result = refresh.train(spark, jobs._silver(spark, small))
    scored = result.scored.collect()
    m = result.model
    for row in scored[:200]:
        expected = m.intercept + sum(c * row[f] for c, f in zip(m.coefficients, FEATURE_COLUMNS))
        assert row["prediction"] == pytest.approx(expected, rel=1e-9, abs=1e-9)
    test = [r for r in scored if r["split"] == "test"]
    mae = sum(abs(r["fare_amount"] - r["prediction"]) for r in test) / len(test)
    assert result.test_metric("mae") == pytest.approx(mae, rel=1e-9)
    assert result.test_rows == sampling.test_size(len(scored), 0.2)


def test_training_job_stores_tables_and_card(spark, small, tmp_path):
    lakehouse = Lakehouse(str(tmp_path / "lake"))
    silver = jobs._silver(spark, small)
    result = refresh.train_and_store(spark, silver, lakehouse)
    card = result.card.first()
    assert card["model_name"] == "LinearRegression_FarePrediction"
    assert json.loads(card["features"]) == [c.upper() for c in FEATURE_COLUMNS]
    coefficients = json.loads(card["coefficients"])
    assert list(coefficients) == [c.upper() for c in FEATURE_COLUMNS]
    assert coefficients["TRIP_DISTANCE"] == round(result.model.coefficients[2], 4)
    predictions = lakehouse.read(spark, t.PREDICTIONS)
    assert predictions.count() == card["test_rows"] == result.test_rows
    assert card["training_rows"] + card["test_rows"] == silver.count()
    bad = predictions.where(
        F.abs(F.col("residual") - (F.col("actual_fare") - F.col("predicted_fare"))) > 0.0051
    )
    assert bad.count() == 0
    # Stored metrics recompute from stored predictions (to rounding of cents).
    stored_mae = predictions.agg(F.avg(F.abs("residual"))).first()[0]
    assert abs(stored_mae - card["mae"]) <= 0.01
    card_view = reports.model_card(lakehouse.read(spark, t.MODEL_METRICS)).collect()
    assert len(card_view) == 1


def test_empty_training_set_writes_nothing(spark, tmp_path):
    lakehouse = Lakehouse(str(tmp_path / "lake"))
    with pytest.raises(model.EmptyTrainingSet):
        refresh.train_and_store(spark, spark.createDataFrame([], SILVER_SCHEMA), lakehouse)
    assert not lakehouse.exists(spark, t.PREDICTIONS)
    assert not lakehouse.exists(spark, t.MODEL_METRICS)


def test_full_training_close_to_full_fit(spark):
    # Made-up trips: the noise-free fares above plus a bounded pseudo-random term.
    base = spark.createDataFrame(_linear_rows(24 * 7 * 30), SCHEMA)
    noisy = base.withColumn(
        "fare_amount",
        F.col("fare_amount") + (F.xxhash64(*base.columns) % 1000) / 1000.0,
    ).withColumn("tpep_pickup_datetime", F.lit(None).cast("timestamp_ntz"))
    result = refresh.train_full(spark, noisy)
    assert result.training_rows + result.test_rows == noisy.count()
    full = model.score(model.model_inputs(noisy), model.fit(model.model_inputs(noisy)))
    full_mae = full.agg(F.avg(F.abs(F.col("fare_amount") - F.col("prediction")))).first()[0]
    assert abs(result.test_metric("mae") - full_mae) <= 0.02 * full_mae + 0.02


def test_feature_vectors_are_plain_numbers(spark, small):
    vectors = jobs.feature_vectors(spark, small)
    inputs = jobs.model_inputs(spark, small)
    assert vectors.count() == inputs.count()
    first = vectors.first()
    assert len(first["features"]) == 5 and isinstance(first["label"], float)
