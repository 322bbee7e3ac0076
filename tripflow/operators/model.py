"""Least-squares fare model on the cleaned trips.

Fitting uses MLlib's normal-equation solver: executors aggregate the 6 x 6
Gram matrix in one pass (``treeAggregate``) and only that small system is
solved on the driver, so the fit scales with the data.  Scoring is the affine
function itself written as a column expression, which stays in whole-stage
codegen and gives the same value as ``LinearRegressionModel.transform``.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.rounding import residual, round_cents_even
from tripflow.operators.cleanse import CLEANED_TRIPS_SQL
from tripflow.schemas import (
    FEATURE_COLUMNS,
    LABEL_COLUMN,
    MODEL_METRICS_SCHEMA,
    MODEL_NAME,
    PREDICTION_SCHEMA,
)

VECTOR = "features"
PREDICTION = "prediction"
SPLIT = "split"
# Parts of a month's cells that are redrawn separately.
DRAW_BLOCKS = 16
BACKTEST_SCHEMA = "month date, training_rows bigint, test_rows bigint, mae double, r2 double"


class EmptyTrainingSet(ValueError):
    """Raised before anything is written when no row is left to train on."""


def model_inputs(silver: DataFrame, *others: str) -> DataFrame:
    """The five features and the label, in the model's column order, then ``others``."""
    return silver.select(*FEATURE_COLUMNS, LABEL_COLUMN, *others)


def assembler(features: Sequence[str] = FEATURE_COLUMNS) -> VectorAssembler:
    """Plain numeric features, no scaling or encoding; nulls kept, never dropped."""
    return VectorAssembler(inputCols=list(features), outputCol=VECTOR, handleInvalid="keep")


def feature_vectors(silver: DataFrame) -> DataFrame:
    """Each trip's five features as one numeric vector, next to its label."""
    assembled = assembler().transform(model_inputs(silver))
    return assembled.select(
        vector_to_array(VECTOR).alias("features"), F.col(LABEL_COLUMN).cast("double").alias("label")
    )


@dataclass(frozen=True)
class FareModel:
    """Fitted coefficients, in feature order, and the intercept."""

    intercept: float
    coefficients: tuple[float, ...]
    features: tuple[str, ...] = FEATURE_COLUMNS

    def predict(self) -> Column:
        """The model as a column expression: intercept + sum(coefficient x feature)."""
        expr = F.lit(float(self.intercept))
        for name, coef in zip(self.features, self.coefficients):
            expr = expr + F.lit(float(coef)) * F.col(name).cast("double")
        return expr

    def terms(self, spark: SparkSession) -> DataFrame:
        """(term, value) rows: the intercept, then one per feature."""
        rows = [("intercept", float(self.intercept))]
        rows += [(n, float(c)) for n, c in zip(self.features, self.coefficients)]
        return spark.createDataFrame(rows, "term string, value double")


def fit(train: DataFrame, features: Sequence[str] = FEATURE_COLUMNS) -> FareModel:
    """Ordinary least squares with an intercept and no penalty.

    A constant feature gets coefficient 0.  Raises ``EmptyTrainingSet`` when
    ``train`` has no rows.
    """
    if train.select(*features, LABEL_COLUMN).limit(1).count() == 0:
        raise EmptyTrainingSet("the training set is empty; no model was fitted")
    regression = LinearRegression(
        featuresCol=VECTOR,
        labelCol=LABEL_COLUMN,
        predictionCol=PREDICTION,
        solver="normal",
        regParam=0.0,
        elasticNetParam=0.0,
        fitIntercept=True,
    )
    pipeline = Pipeline(stages=[assembler(features), regression])
    fitted = pipeline.fit(train.select(*features, F.col(LABEL_COLUMN).cast("double")))
    lr_model = fitted.stages[-1]
    return FareModel(
        float(lr_model.intercept),
        tuple(float(c) for c in lr_model.coefficients.toArray()),
        tuple(features),
    )


def score(df: DataFrame, model: FareModel) -> DataFrame:
    """Add the unrounded, unclipped ``prediction``."""
    return df.withColumn(PREDICTION, model.predict())


def split_metrics(scored: DataFrame, label: str = LABEL_COLUMN) -> DataFrame:
    """Rows, MAE and R squared per split, from unrounded predictions, in one pass.

    R squared is 1 - SSE/SST about the split's own mean; with a constant label
    it is 1 for an exact fit and 0 otherwise, and null below two rows.
    """
    y = F.col(label).cast("double")
    err = y - F.col(PREDICTION)
    stats = scored.groupBy(SPLIT).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("sse"),
        (F.var_pop(y) * F.count(y)).alias("sst"),
        F.avg(y * y).alias("y2"),
    )
    exact = F.col("sse") <= F.lit(1e-18) * F.col("rows") * (F.lit(1.0) + F.col("y2"))
    r2 = (
        F.when(F.col("rows") < 2, F.lit(None).cast("double"))
        .when(F.col("sst") == 0, F.when(exact, 1.0).otherwise(0.0))
        .otherwise(1.0 - F.col("sse") / F.col("sst"))
    )
    return stats.select(SPLIT, "rows", "mae", r2.alias("r2")).orderBy(F.desc(SPLIT))


def _moments_by_month(trips: DataFrame) -> list:
    """Per month: rows, and means, extremes and covariances of features and label.

    The moments are centred, so features far from zero lose no digits.
    """
    names = [*FEATURE_COLUMNS, LABEL_COLUMN]
    value = {name: F.col(name).cast("double") for name in names}
    means = [F.avg(value[n]).alias(f"mean_{n}") for n in names]
    extremes = [f(value[n]).alias(f"{f.__name__}_{n}") for n in FEATURE_COLUMNS for f in (F.min, F.max)]
    spreads = [F.covar_pop(value[a], value[b]).alias(f"{a}*{b}") for i, a in enumerate(names) for b in names[i:]]
    return trips.groupBy("month").agg(F.count(F.lit(1)).alias("rows"), *means, *extremes, *spreads).collect()


def _fit_moments(months: list) -> FareModel:
    """Least squares from the moments of some months; a constant feature gets coefficient 0."""
    names = [*FEATURE_COLUMNS, LABEL_COLUMN]
    rows = np.array([m["rows"] for m in months], float)
    by_month = np.array([[m[f"mean_{n}"] for n in names] for m in months])
    means = by_month[0] + rows @ (by_month - by_month[0]) / rows.sum()
    apart = by_month - means
    spread = (apart * rows[:, None]).T @ apart / rows.sum()
    for i, a in enumerate(names):
        for j, b in enumerate(names[i:], i):
            within = sum(m["rows"] * m[f"{a}*{b}"] for m in months) / rows.sum()
            spread[i, j] += within
            spread[j, i] = spread[i, j]
    varying = [
        i for i, n in enumerate(FEATURE_COLUMNS)
        if min(m[f"min_{n}"] for m in months) < max(m[f"max_{n}"] for m in months)
    ]
    coefficients = np.zeros(len(FEATURE_COLUMNS))
    if varying:
        scale = np.sqrt(np.diag(spread)[varying])
        between = spread[np.ix_(varying, varying)] / np.outer(scale, scale)
        solved = np.linalg.lstsq(between, spread[varying, -1] / scale, rcond=1e-10)[0]
        coefficients[varying] = solved / scale
    return FareModel(float(means[-1] - coefficients @ means[:-1]), tuple(map(float, coefficients)))


def _tested_trips(silver: DataFrame, year: int) -> tuple[DataFrame, dict[int, int]]:
    """Trips of each month with the fare predicted from the year's earlier months, and how many those have."""
    pickup = F.col("tpep_pickup_datetime")
    trips = model_inputs(silver.where(F.year(pickup) == year).withColumn("month", F.month(pickup)), "month")
    months = sorted(_moments_by_month(trips), key=lambda m: m["month"])
    prediction = F.lit(None).cast("double")
    for i, month in enumerate(months[1:], 1):
        prediction = F.when(F.col("month") == month["month"], _fit_moments(months[:i]).predict()).otherwise(prediction)
    before = {m["month"]: sum(e["rows"] for e in months[:i]) for i, m in enumerate(months) if i}
    tested = trips.where(F.col("month").isin(*before)).withColumn(PREDICTION, prediction)
    return tested.withColumn("fare", F.col(LABEL_COLUMN).cast("double")), before


def _month_errors(tested: DataFrame) -> DataFrame:
    """Per month: test rows, mean absolute error and R squared about the month's own mean."""
    error = F.col("fare") - F.col(PREDICTION)
    measured = tested.groupBy("month").agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(F.abs(error)).alias("mae"),
        F.sum(error * error).alias("sse"),
        (F.var_pop("fare") * F.count("fare")).alias("sst"),
    )
    r2 = F.when(F.col("sst") > 0, 1 - F.col("sse") / F.col("sst"))
    return measured.select("month", "test_rows", "mae", r2.alias("r2"))


def backtest(silver: DataFrame, year: int = 2019) -> DataFrame:
    """Per month of ``year``: error of the model learnt from the year's earlier months.

    One pass adds up each month's least-squares moments, of which twelve small
    rows reach the driver and give every model; a second pass measures the
    errors.  A month without earlier trips has no row.
    """
    tested, before = _tested_trips(silver, year)
    if not before:
        return silver.sparkSession.createDataFrame([], BACKTEST_SCHEMA)
    training_rows = F.element_at(F.create_map(*[F.lit(x) for pair in before.items() for x in pair]), F.col("month"))
    return _month_errors(tested).select(
        F.make_date(F.lit(year), F.col("month"), F.lit(1)).alias("month"),
        training_rows.cast("bigint").alias("training_rows"),
        "test_rows",
        "mae",
        "r2",
    ).orderBy("month")


def backtest_ranges(silver: DataFrame, year: int = 2019, draws: int = 2_000, seed: int = 42) -> DataFrame:
    """The backtest's errors with the range that holds 95% of them in redrawn months.

    A few extreme fares can carry most of an error, so each month's test rows are drawn
    again ``draws`` times, with replacement and as many on average, and both errors
    recomputed.  How often a row is drawn has a Poisson distribution.

    Rows that agree in fare and error to a tenth of a dollar are drawn together, each
    standing for their mean.  The cleaning rules bound fares, so there is a bounded
    number of such cells, however many trips; a row with an extreme fare is alone in its
    cell.  The draws follow from the cells alone, not from how rows are partitioned.
    """
    tested, before = _tested_trips(silver, year)
    schema = "month date, test_rows bigint, mae double, mae_low double, mae_high double, r2 double, r2_low double, r2_high double"
    if not before:
        return silver.sparkSession.createDataFrame([], schema)
    error = F.col("fare") - F.col(PREDICTION)
    keys = ["month", F.rint(F.col("fare") * 10).alias("fare_cell"), F.rint(error * 10).alias("error_cell")]
    cells = tested.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.abs(error)).alias("off"), F.avg(error * error).alias("off2"),
        F.avg("fare").alias("fare"), F.avg(F.col("fare") * F.col("fare")).alias("fare2"),
    )

    def redraw(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["fare_cell", "error_cell"])
        random = np.random.default_rng([seed, *map(int, key)])
        values = block[["off", "off2", "fare", "fare2"]].to_numpy()
        values = np.column_stack([np.ones(len(block)), values])
        sums = np.zeros((draws, values.shape[1]))
        for at in range(0, len(block), 1_000):
            times = random.poisson(block["rows"].to_numpy()[at : at + 1_000], (draws, len(values[at : at + 1_000])))
            sums += times @ values[at : at + 1_000]
        found = pd.DataFrame(sums, columns=["drawn", "off", "off2", "fare", "fare2"])
        return found.assign(month=key[0], draw=np.arange(draws))

    block = F.pmod(F.xxhash64("fare_cell", "error_cell"), F.lit(DRAW_BLOCKS)).alias("block")
    drawn = cells.groupBy("month", block).applyInPandas(
        redraw, "drawn double, off double, off2 double, fare double, fare2 double, month int, draw int"
    )
    totals = drawn.groupBy("month", "draw").agg(*[F.sum(c).alias(c) for c in ("drawn", "off", "off2", "fare", "fare2")])
    spread = F.col("fare2") - F.col("fare") * F.col("fare") / F.col("drawn")
    # A draw of equal fares leaves only rounding.
    varies = (F.col("drawn") > 0) & (spread > F.col("fare2") * 1e-12)
    figures = totals.select(
        "month", F.try_divide("off", "drawn").alias("mae"), F.when(varies, 1 - F.col("off2") / spread).alias("r2")
    )
    ends = F.array(F.lit(0.025), F.lit(0.975))
    ranges = figures.groupBy("month").agg(F.percentile("mae", ends).alias("mae_ends"), F.percentile("r2", ends).alias("r2_ends"))
    return _month_errors(tested).join(ranges, "month").select(
        F.make_date(F.lit(year), F.col("month"), F.lit(1)).alias("month"),
        "test_rows",
        "mae",
        *[F.get("mae_ends", F.lit(i)).alias(name) for i, name in enumerate(("mae_low", "mae_high"))],
        "r2",
        *[F.when(F.col("r2").isNotNull(), F.get("r2_ends", F.lit(i))).alias(name) for i, name in enumerate(("r2_low", "r2_high"))],
    ).orderBy("month")


def prediction_rows(scored: DataFrame) -> DataFrame:
    """Stored predictions of test rows: features, actual, rounded prediction, residual."""
    test = scored.where(F.col(SPLIT) == "test")
    predicted = round_cents_even(F.col(PREDICTION))
    actual = F.col(LABEL_COLUMN).cast("double")
    return test.select(
        *FEATURE_COLUMNS,
        actual.alias("actual_fare"),
        predicted.alias("predicted_fare"),
        residual(actual, predicted).alias("residual"),
    ).select(*[F.col(f.name).cast(f.dataType) for f in PREDICTION_SCHEMA.fields])


def model_card(
    spark: SparkSession,
    model: FareModel,
    test_mae: float | None,
    test_r2: float | None,
    training_rows: int,
    test_rows: int,
) -> DataFrame:
    """The one-row model card with JSON feature list and coefficients."""
    names = [f.upper() for f in model.features]

    def four(x: float | None) -> float | None:
        return None if x is None else round(float(x), 4)

    row = (
        MODEL_NAME,
        four(test_mae),
        four(test_r2),
        json.dumps(names),
        four(model.intercept),
        json.dumps(dict(zip(names, [four(c) for c in model.coefficients]))),
        int(training_rows),
        int(test_rows),
    )
    return spark.createDataFrame([row], MODEL_METRICS_SCHEMA)


# Reference SQL (DuckDB dialect) over a view ``bronze_trips``.
MODEL_INPUTS_SQL = f"""
SELECT pickup_hour, pickup_day_of_week, trip_distance, passenger_count, trip_duration_minutes,
       fare_amount
FROM ({CLEANED_TRIPS_SQL})
"""

FEATURE_VECTORS_SQL = f"""
SELECT [CAST(pickup_hour AS DOUBLE), CAST(pickup_day_of_week AS DOUBLE), trip_distance,
        CAST(passenger_count AS DOUBLE), CAST(trip_duration_minutes AS DOUBLE)] AS features,
       fare_amount AS label
FROM ({CLEANED_TRIPS_SQL})
"""
