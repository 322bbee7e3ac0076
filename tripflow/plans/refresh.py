"""Refresh jobs: load the raw layer, rebuild cleaned and gold tables, train.

Each job takes DataFrames in and writes layer tables out; every write replaces
its table, so any job can be rerun from the start after a stop.  Within a
refresh the cleaned layer is read back from storage once and summarised into
trip cells, so the three gold tables cost one scan of the cleaned layer.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators import cleanse, metrics, model, sampling
from tripflow.plans import tables as t
from tripflow.session import checkpoint_root
from tripflow.plans.tables import Lakehouse
from tripflow.schemas import SILVER_SCHEMA
from tripflow.operators.cleanse import ALL_RULES_SQL, CLEANED_TRIPS_SQL
from tripflow.sources.bronze import LOADED_ROWS_SQL
from tripflow.sources.raw_layer import RawLayer
from tripflow.sources.records import LoadScope

COUNT_SCHEMA = "table_name string, row_count bigint"


def ingest_bronze(
    spark: SparkSession,
    records: DataFrame,
    listing: DataFrame,
    lakehouse: Lakehouse,
    scope: LoadScope = LoadScope(),
    stamp: dt.datetime | None = None,
) -> DataFrame:
    """Full load of the raw layer from the in-scope source files; returns the stored rows.

    Every row that converts goes to the raw table, stamped with one load time,
    the others to the reject table.  Objects that are no Parquet files are
    listed and skipped, and the ledger records every file.
    """
    layer = RawLayer(spark, lakehouse, scope=scope)
    layer.load_all(records, listing, stamp)
    return layer.rows()


@dataclass(frozen=True)
class TransformResult:
    silver: DataFrame
    hourly: DataFrame
    daily: DataFrame
    payment: DataFrame
    counts: DataFrame


def transform(spark: SparkSession, bronze: DataFrame, lakehouse: Lakehouse) -> TransformResult:
    """Rebuild the cleaned table and the three metrics tables from the raw layer."""
    lakehouse.create_namespaces(spark)
    silver = lakehouse.replace(spark, t.CLEAN_TRIPS, cleanse.silver(bronze), SILVER_SCHEMA)
    # At most 24 x 7 x (payment codes) rows: cheap to keep for three rollups.
    cells = metrics.trip_cells(silver).cache()
    try:
        hourly = lakehouse.replace(spark, t.HOURLY, metrics.hourly(cells))
        daily = lakehouse.replace(spark, t.DAILY, metrics.weekday(cells))
        payment = lakehouse.replace(spark, t.PAYMENT, metrics.payment(cells))
        # Row counts of all four tables from the cells, in one small job.
        sizes = cells.agg(
            F.sum("trips").alias("silver"),
            F.count_distinct("pickup_hour").alias("hours"),
            F.count_distinct("pickup_day_of_week").alias("days"),
            F.count_distinct(F.coalesce(F.col("payment_type").cast("string"), F.lit("null"))).alias("codes"),
        ).first()
    finally:
        cells.unpersist()
    counts = spark.createDataFrame(
        [
            (lakehouse.name(t.CLEAN_TRIPS), int(sizes["silver"] or 0)),
            (lakehouse.name(t.HOURLY), int(sizes["hours"])),
            (lakehouse.name(t.DAILY), int(sizes["days"])),
            (lakehouse.name(t.PAYMENT), int(sizes["codes"])),
        ],
        COUNT_SCHEMA,
    )
    return TransformResult(silver, hourly, daily, payment, counts)


@dataclass(frozen=True)
class TrainingResult:
    model: model.FareModel
    scored: DataFrame
    split_metrics: list
    training_rows: int
    test_rows: int
    predictions: DataFrame | None = None
    card: DataFrame | None = None

    def test_metric(self, name: str) -> float | None:
        for row in self.split_metrics:
            if row["split"] == "test":
                return row[name]
        return None


def train(
    spark: SparkSession,
    silver: DataFrame,
    n: int | None = 100_000,
    test_fraction: float = 0.2,
    seed: int = 42,
) -> TrainingResult:
    """Sample, split exactly, fit and evaluate; writes nothing.

    The sample's model inputs (at most ``n`` rows) are checkpointed to the
    session's checkpoint folder, so the split, the fit (two passes), scoring
    and evaluation read that bounded set instead of recomputing the sample
    from the cleaned layer.
    """
    checkpoint_root(spark)
    sample, rows = sampling.sample_with_size(silver, n, seed)
    k = sampling.sample_size(rows, n)
    inputs = model.model_inputs(sample).checkpoint(eager=True)
    split = sampling.split_rows(inputs, test_fraction, seed, rows=k)
    fitted = model.fit(split.where(F.col(model.SPLIT) == "train"))
    scored = model.score(split, fitted)
    stats = model.split_metrics(scored).collect()
    by_split = {r["split"]: r["rows"] for r in stats}
    return TrainingResult(fitted, scored, stats, by_split.get("train", 0), by_split.get("test", 0))


def train_full(
    spark: SparkSession, silver: DataFrame, test_fraction: float = 0.2, seed: int = 42
) -> TrainingResult:
    """Fit on every cleaned row with an approximate hash split; writes nothing.

    No sample and no exact cut: each row's split follows from its own hash,
    so the job is three narrow passes (fit, evaluate, store) at any size.
    """
    split = sampling.split_by_threshold(model.model_inputs(silver), test_fraction, seed)
    fitted = model.fit(split.where(F.col(model.SPLIT) == "train"))
    scored = model.score(split, fitted)
    stats = model.split_metrics(scored).collect()
    by_split = {r["split"]: r["rows"] for r in stats}
    return TrainingResult(fitted, scored, stats, by_split.get("train", 0), by_split.get("test", 0))


def store_model(spark: SparkSession, result: TrainingResult, lakehouse: Lakehouse) -> TrainingResult:
    """Replace the predictions table with the test rows and the model card."""
    lakehouse.create_namespaces(spark)
    predictions = lakehouse.replace(spark, t.PREDICTIONS, model.prediction_rows(result.scored))
    card = lakehouse.replace(
        spark,
        t.MODEL_METRICS,
        model.model_card(
            spark,
            result.model,
            result.test_metric("mae"),
            result.test_metric("r2"),
            result.training_rows,
            result.test_rows,
        ),
    )
    return TrainingResult(
        result.model,
        result.scored,
        result.split_metrics,
        result.training_rows,
        result.test_rows,
        predictions,
        card,
    )


def train_and_store(
    spark: SparkSession,
    silver: DataFrame,
    lakehouse: Lakehouse,
    n: int | None = 100_000,
    full: bool = False,
) -> TrainingResult:
    """The training job: fit first (failing on an empty training set), then write."""
    result = train_full(spark, silver) if full else train(spark, silver, n)
    return store_model(spark, result, lakehouse)


def full_refresh(
    spark: SparkSession,
    records: DataFrame,
    listing: DataFrame,
    lakehouse: Lakehouse,
    scope: LoadScope = LoadScope(),
    n: int | None = 100_000,
) -> DataFrame:
    """Rebuild all seven tables in order from the source files; returns row counts."""
    ingest_bronze(spark, records, listing, lakehouse, scope)
    return rebuild(spark, lakehouse, n)


def rebuild(spark: SparkSession, lakehouse: Lakehouse, n: int | None = 100_000) -> DataFrame:
    """Rebuild the six tables that follow from the stored raw layer; row counts of all seven."""
    layer = RawLayer(spark, lakehouse)
    bronze_rows = layer.row_count()
    refreshed = transform(spark, layer.rows(), lakehouse)
    trained = train_and_store(spark, refreshed.silver, lakehouse, n)
    model_counts = spark.createDataFrame(
        [
            (lakehouse.name(t.RAW_TRIPS), bronze_rows),
            (lakehouse.name(t.PREDICTIONS), trained.test_rows),
            (lakehouse.name(t.MODEL_METRICS), 1),
        ],
        COUNT_SCHEMA,
    )
    return model_counts.unionByName(refreshed.counts)


# Reference SQL (DuckDB dialect) for the row counts a refresh reports.
_TRANSFORM_COUNTS_BODY = """
SELECT 'silver.cleaned_yellow_tripdata' AS table_name, CAST(count(*) AS BIGINT) AS row_count
FROM silver
UNION ALL SELECT 'gold.hourly_trip_metrics',
  CAST((SELECT count(*) FROM (SELECT DISTINCT pickup_hour FROM silver)) AS BIGINT)
UNION ALL SELECT 'gold.daily_trip_metrics',
  CAST((SELECT count(*) FROM (SELECT DISTINCT pickup_day_of_week FROM silver)) AS BIGINT)
UNION ALL SELECT 'gold.payment_type_metrics',
  CAST((SELECT count(*) FROM (SELECT DISTINCT payment_type FROM silver)) AS BIGINT)
"""

# Over a view ``bronze_trips``.
TRANSFORM_COUNTS_SQL = f"WITH silver AS ({CLEANED_TRIPS_SQL}) {_TRANSFORM_COUNTS_BODY}"

# Over views ``trip_records`` and ``source_files``: the raw layer is loaded first.
FULL_REFRESH_COUNTS_SQL = f"""
WITH bronze_trips AS ({LOADED_ROWS_SQL}),
silver AS ({CLEANED_TRIPS_SQL})
SELECT 'bronze.raw_yellow_tripdata' AS table_name, CAST(count(*) AS BIGINT) AS row_count
FROM bronze_trips
UNION ALL {_TRANSFORM_COUNTS_BODY}
UNION ALL SELECT 'gold.taxi_predictions',
  CAST((least((SELECT count(*) FROM silver), 100000) + 4) // 5 AS BIGINT)
UNION ALL SELECT 'gold.model_metrics', CAST(1 AS BIGINT)
"""

# Over a view ``bronze_trips``: sample is min(100000, silver), predictions ceil(20%).
LAYER_COUNTS_SQL = f"""
WITH c AS (
  SELECT count(*) AS b, count(*) FILTER (WHERE {ALL_RULES_SQL}) AS s FROM bronze_trips
)
SELECT 'bronze' AS layer, CAST(b AS BIGINT) AS row_count FROM c
UNION ALL SELECT 'silver', CAST(s AS BIGINT) FROM c
UNION ALL SELECT 'sample', CAST(least(s, 100000) AS BIGINT) FROM c
UNION ALL SELECT 'predictions', CAST((least(s, 100000) + 4) // 5 AS BIGINT) FROM c
"""
