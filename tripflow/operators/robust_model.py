"""Fare model with the smallest mean absolute error, which a few extreme fares can't swing.

Least squares is repeated with each trip weighted by one over its last error, which
leads to the least absolute errors.  A bounded sample gives the start; passes over all
trips then improve it until they gain nothing, so few passes are needed at any size.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.operators.model import FareModel, _fit_moments, _moments_by_month, model_inputs
from tripflow.operators.sampling import sample_rows
from tripflow.schemas import FEATURE_COLUMNS, LABEL_COLUMN

START_ROWS = 50_000
# Smaller errors than this share of the mean one weigh the same.
LEAST_ERROR = 0.002
# Passes end when one improves the error by less than this share.
GAIN, MOST_PASSES = 1e-4, 30
SCHEMA = ", ".join(f"{c} double" for c in ("intercept", *FEATURE_COLUMNS)) + ", trips bigint, mae double, least_squares_mae double"


def _start(inputs: np.ndarray, fares: np.ndarray) -> np.ndarray:
    """Coefficients for the sample; the least error falls step by step, so that no early fit gets stuck."""
    found = np.linalg.lstsq(inputs, fares, rcond=None)[0]
    least = np.abs(fares - inputs @ found).mean()
    for _ in range(100):
        least = max(least * 0.9, 1e-6)
        root = np.sqrt(1 / np.maximum(np.abs(fares - inputs @ found), least))
        found = np.linalg.lstsq(inputs * root[:, None], fares * root, rcond=None)[0]
    return found


def fitted(silver: DataFrame) -> DataFrame:
    """One row: the coefficients, the number of trips, and the error beside that of least squares.

    No row without trips.  A constant feature gets coefficient 0.
    """
    spark = silver.sparkSession
    trips = model_inputs(silver).select(*[F.col(c).cast("double").alias(c) for c in (*FEATURE_COLUMNS, LABEL_COLUMN)]).checkpoint()
    moments = _moments_by_month(trips.withColumn("month", F.lit(1)))
    if not moments:
        return spark.createDataFrame([], SCHEMA)
    total = moments[0]
    squares = _fit_moments(moments)
    # Features are centred and scaled, so the sums of products keep their digits.
    centre = np.array([total[f"mean_{c}"] for c in FEATURE_COLUMNS])
    varies = np.array([total[f"min_{c}"] < total[f"max_{c}"] for c in FEATURE_COLUMNS])
    scale = np.where(varies, np.sqrt([total[f"{c}*{c}"] for c in FEATURE_COLUMNS]), np.inf)

    def plain(found: np.ndarray) -> FareModel:
        slopes = found[1:] / scale
        return FareModel(float(found[0] - slopes @ centre), tuple(map(float, slopes)))

    x = [F.lit(1.0), *[(F.col(c) - float(m)) / float(s) for c, m, s in zip(FEATURE_COLUMNS, centre, scale)]]
    pairs = [(i, j) for i in range(len(x)) for j in range(i, len(x))]

    def weighted(found: np.ndarray, least: float) -> tuple[float, np.ndarray]:
        """Mean absolute error of ``found``, and the next coefficients."""
        rows = trips.select(*[c.alias(f"x{i}") for i, c in enumerate(x)], (F.col(LABEL_COLUMN) - plain(found).predict()).alias("e"))
        rows = rows.withColumn("w", 1 / F.greatest(F.abs("e"), F.lit(least)))
        products = [F.avg(F.col("w") * F.col(f"x{i}") * F.col(f"x{j}")) for i, j in pairs]
        mae, *sums = rows.agg(F.avg(F.abs("e")), *products, *[F.avg(F.col("w") * F.col(f"x{i}") * F.col("e")) for i in range(len(x))]).first()
        spread = np.zeros((len(x), len(x)))
        for (i, j), value in zip(pairs, sums):
            spread[i, j] = spread[j, i] = value
        return mae, found + np.linalg.lstsq(spread, np.array(sums[len(pairs) :]), rcond=1e-12)[0]

    sample = sample_rows(model_inputs(silver), START_ROWS).toPandas().astype(float)
    inputs = np.column_stack([np.ones(len(sample)), (sample[list(FEATURE_COLUMNS)].to_numpy() - centre) / scale])
    candidate = _start(inputs, sample[LABEL_COLUMN].to_numpy())
    squares_mae = trips.agg(F.avg(F.abs(F.col(LABEL_COLUMN) - squares.predict()))).first()[0]
    best, mae = squares, squares_mae
    for _ in range(MOST_PASSES):
        tried, (error, candidate) = plain(candidate), weighted(candidate, max(LEAST_ERROR * mae, 1e-6))
        gain = mae - error
        if gain > 0:
            best, mae = tried, error
        if gain <= GAIN * mae:
            break
    return spark.createDataFrame([(best.intercept, *best.coefficients, total["rows"], mae, squares_mae)], SCHEMA)
