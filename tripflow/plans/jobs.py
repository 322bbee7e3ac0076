"""Runnable jobs over a folder of input tables.

Every job takes a ``SparkSession`` and a folder that holds the input tables as
``<name>.parquet`` (``trip_records``, ``source_files``, ``load_history``,
``bronze_trips``) and returns a DataFrame.  Jobs that maintain tables write
them to a lakehouse kept apart per input folder and per pipeline, under the
session's warehouse location, so runs over different inputs never collide.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators import cleanse, demand, drift, metrics, model, quality, reports, robust_model, sampling
from tripflow.plans import by_load, refresh
from tripflow.plans import tables as t
from tripflow.plans.state import input_state, lakehouse_for
from tripflow.plans.tables import Lakehouse
from tripflow.schemas import MODEL_NAME, SILVER_SCHEMA
from tripflow.sources import bronze as raw
from tripflow.sources import incremental
from tripflow.sources.raw_layer import RawLayer
from tripflow.sources.records import LoadScope, list_objects, unreadable_objects
from tripflow.streaming import live


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Input table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def _bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "bronze_trips")


def _silver(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleanse.silver(_bronze(spark, source_dir))


def _lakehouse(spark: SparkSession, source_dir: str, pipeline: str) -> Lakehouse:
    return lakehouse_for(spark, f"{source_dir.rstrip('/')}#{pipeline}")


# ---------------------------------------------------------------- raw layer


def scan_year_partition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows of every 2019 source file, chosen by path, before conversion."""
    records = read_table(spark, source_dir, "trip_records")
    return LoadScope().records(records, read_table(spark, source_dir, "source_files"))


def typed_source_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every source row of every year converted, failing fields marked."""
    return raw.typed_rows(read_table(spark, source_dir, "trip_records"))


def bronze_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full load of the raw layer from the 2019 source files."""
    return refresh.ingest_bronze(
        spark,
        read_table(spark, source_dir, "trip_records"),
        read_table(spark, source_dir, "source_files"),
        _lakehouse(spark, source_dir, "load"),
    )


def bronze_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine of the 2019 source rows with a field that fails conversion."""
    records = read_table(spark, source_dir, "trip_records")
    layer = RawLayer(spark, _lakehouse(spark, source_dir, "load"))
    layer.load_all(records, read_table(spark, source_dir, "source_files"))
    return layer.rejects(records.schema)


def bronze_load_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-file outcome of the full 2019 load."""
    return raw.load_report(
        read_table(spark, source_dir, "trip_records"), read_table(spark, source_dir, "source_files")
    )


def bronze_load_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load completeness per 2019 partition month."""
    return raw.month_report(
        read_table(spark, source_dir, "trip_records"), read_table(spark, source_dir, "source_files")
    )


def list_source_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source objects of January 2019: path, size, checksum, modification time."""
    return list_objects(read_table(spark, source_dir, "source_files"))


def unreadable_source_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Objects in the 2019 load scope that are not Parquet files."""
    return unreadable_objects(read_table(spark, source_dir, "source_files"))


def files_due_for_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dry run of the load-once ingest: files it would load now, and why."""
    return incremental.due_files(
        read_table(spark, source_dir, "source_files"), read_table(spark, source_dir, "load_history")
    )


def bronze_ingest_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load-once ingest: append rows of due files; reruns add nothing twice."""
    layer = RawLayer(spark, _lakehouse(spark, source_dir, "incremental"), read_table(spark, source_dir, "load_history"))
    layer.load_due(read_table(spark, source_dir, "trip_records"), read_table(spark, source_dir, "source_files"))
    return layer.rows()


def bronze_catch_up(
    spark: SparkSession, source_dir: str, cutoff: dt.datetime = dt.datetime(2026, 10, 15)
) -> DataFrame:
    """A full load of the files older than ``cutoff``, two load-once runs over all, and a full load.

    All four fill one raw layer; each row tells what it holds after a run.
    """
    records, listing = (read_table(spark, source_dir, name) for name in ("trip_records", "source_files"))
    layer = RawLayer(spark, _lakehouse(spark, source_dir, f"catch-up-{uuid.uuid4().hex}"))

    def full(files: DataFrame) -> str:
        listed = files.select(F.col("path").alias("source_file"))
        return layer.load_all(records.join(listed, "source_file", "left_semi"), files)

    runs = (
        lambda: full(listing.where(F.col("last_modified") < F.lit(cutoff))),
        lambda: layer.load_due(records, listing),
        lambda: layer.load_due(records, listing),
        lambda: full(listing),
    )
    found = []
    for number, run in enumerate(runs, 1):
        load = run()
        files = layer.entries([load]).count() if load else 0
        found.append((number, files, layer.rows().count(), layer.rejects().count()))
    return spark.createDataFrame(found, "run bigint, files bigint, raw_rows bigint, reject_rows bigint")


def pickup_year_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw and cleaned rows per pickup year of the raw layer."""
    return metrics.pickup_year_profile(_bronze(spark, source_dir))


# ------------------------------------------------------------ cleaned layer


def silver_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the cleaned layer from the raw layer."""
    lakehouse = _lakehouse(spark, source_dir, "tables")
    lakehouse.create_namespaces(spark)
    return lakehouse.replace(spark, t.CLEAN_TRIPS, _silver(spark, source_dir), SILVER_SCHEMA)


def trip_time_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pickup hour, weekday and minutes of every raw-layer trip."""
    return cleanse.trip_time_features(_bronze(spark, source_dir))


def filter_fare(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw-layer trips with 0 < fare < 500."""
    return cleanse.keep_rule(_bronze(spark, source_dir), "fare")


def filter_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw-layer trips with 0 < distance < 100 miles."""
    return cleanse.keep_rule(_bronze(spark, source_dir), "distance")


def filter_passengers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw-layer trips with one to six passengers."""
    return cleanse.keep_rule(_bronze(spark, source_dir), "passengers")


def filter_time_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw-layer trips whose pickup is strictly before drop-off."""
    return cleanse.keep_rule(_bronze(spark, source_dir), "time_order")


def filter_duration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw-layer trips lasting 1 to 240 minutes, counted as minute boundaries."""
    return cleanse.keep_rule(_bronze(spark, source_dir), "duration")


def silver_reject_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw, kept and dropped row counts and the share dropped."""
    return cleanse.reject_rate(_bronze(spark, source_dir))


def silver_rule_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows failing each cleaning rule, and rows failing only that rule."""
    return cleanse.rule_failures(_bronze(spark, source_dir))


def silver_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store and return the raw-layer rows the cleaned layer drops."""
    lakehouse = _lakehouse(spark, source_dir, "tables")
    lakehouse.create_namespaces(spark)
    return lakehouse.replace(spark, t.CLEAN_REJECTS, cleanse.silver_rejects(_bronze(spark, source_dir)))


def silver_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned layer maintained by a stream over the raw-layer files."""
    return live.clean_stream(spark, f"{source_dir.rstrip('/')}/bronze_trips.parquet",
                             _lakehouse(spark, source_dir, "stream"))


def gold_hourly_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly metrics maintained by a stateful stream over the raw-layer files."""
    return live.hourly_stream(spark, f"{source_dir.rstrip('/')}/bronze_trips.parquet",
                              _lakehouse(spark, source_dir, "stream"))


# ------------------------------------------------------------------- gold


def _store(spark: SparkSession, source_dir: str, table: tuple[str, str], df: DataFrame) -> DataFrame:
    lakehouse = _lakehouse(spark, source_dir, "tables")
    lakehouse.create_namespaces(spark)
    return lakehouse.replace(spark, table, df)


def gold_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace and return the hourly metrics table."""
    cells = metrics.trip_cells(_silver(spark, source_dir), ["pickup_hour"])
    return _store(spark, source_dir, t.HOURLY, metrics.hourly(cells)).orderBy("pickup_hour")


def gold_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace and return the weekday metrics table."""
    cells = metrics.trip_cells(_silver(spark, source_dir), ["pickup_day_of_week"])
    return _store(spark, source_dir, t.DAILY, metrics.weekday(cells)).orderBy("pickup_day_of_week")


def gold_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace and return the payment metrics table."""
    cells = metrics.trip_cells(_silver(spark, source_dir), ["payment_type"])
    stored = _store(spark, source_dir, t.PAYMENT, metrics.payment(cells))
    return stored.orderBy(F.desc("total_trips"), F.asc_nulls_last("payment_type"))


def transform_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the cleaned and three metrics tables; their row counts."""
    return refresh.transform(
        spark, _bronze(spark, source_dir), _lakehouse(spark, source_dir, "tables")
    ).counts


def gold_grouping_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly, weekday and payment metrics as one long table."""
    return metrics.grouping_sets(metrics.trip_cells(_silver(spark, source_dir)))


def hourly_weekday_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekday-by-hour grid of trips, fare, minutes and revenue."""
    cells = metrics.trip_cells(_silver(spark, source_dir), ["pickup_day_of_week", "pickup_hour"])
    return metrics.weekday_hour_grid(cells)


def payment_hour_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment-type-by-hour grid of trips, fare, tip and revenue."""
    cells = metrics.trip_cells(_silver(spark, source_dir), ["payment_type", "pickup_hour"])
    return metrics.payment_hour_grid(cells)


def layer_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw, cleaned, sample and stored-prediction row counts, from one pass."""
    counts = cleanse.reject_rate(_bronze(spark, source_dir)).first()
    silver_rows = counts["silver_rows"]
    sample = sampling.sample_size(silver_rows, 100_000)
    return spark.createDataFrame(
        [
            ("bronze", counts["bronze_rows"]),
            ("silver", silver_rows),
            ("sample", sample),
            ("predictions", sampling.test_size(sample, 0.2)),
        ],
        "layer string, row_count bigint",
    )


# ------------------------------------------------------------------ model


def _trained(spark: SparkSession, source_dir: str) -> refresh.TrainingResult:
    return refresh.train(spark, _silver(spark, source_dir))


def _stored_model(spark: SparkSession, source_dir: str) -> refresh.TrainingResult:
    return refresh.store_model(
        spark, _trained(spark, source_dir), _lakehouse(spark, source_dir, "tables")
    )


def _summary(result: refresh.TrainingResult, spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [
            (
                MODEL_NAME,
                result.test_metric("mae"),
                result.test_metric("r2"),
                result.training_rows,
                result.test_rows,
            )
        ],
        "model_name string, test_mae double, test_r2 double, training_rows bigint, test_rows bigint",
    )


def train_fare_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole training job: stores predictions and model card, returns the summary."""
    return _summary(_stored_model(spark, source_dir), spark)


def train_fare_model_full(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training on every cleaned row with an approximate 80/20 split."""
    result = refresh.train_and_store(
        spark, _silver(spark, source_dir), _lakehouse(spark, source_dir, "full-model"), full=True
    )
    return _summary(result, spark)


def sample_training_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Uniform sample of at most 100,000 cleaned trips."""
    return sampling.sample_rows(_silver(spark, source_dir), 100_000)


def model_inputs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five model features and the fare label of every cleaned trip."""
    return model.model_inputs(_silver(spark, source_dir))


def feature_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each cleaned trip's features as one numeric array, with its label."""
    return model.feature_vectors(_silver(spark, source_dir))


def train_test_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """The training sample with an exact 80/20 train/test split."""
    sample, rows = sampling.sample_with_size(_silver(spark, source_dir), 100_000)
    inputs = model.model_inputs(sample)
    return sampling.split_rows(inputs, 0.2, 42, rows=sampling.sample_size(rows, 100_000))


def model_coefficients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Intercept and coefficients of the fare model fitted on the train rows."""
    return _trained(spark, source_dir).model.terms(spark)


def predict_fare(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train and test rows of the sample with unrounded predictions."""
    return _trained(spark, source_dir).scored


def model_split_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, MAE and R squared of the fare model per split."""
    result = _trained(spark, source_dir)
    return spark.createDataFrame(result.split_metrics, "split string, rows bigint, mae double, r2 double")


def fare_model_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Error of the fare model on each month after training on the months before."""
    return model.backtest(_silver(spark, source_dir))


def fare_model_error_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """The backtest's monthly errors, each with a 95% range."""
    return model.backtest_ranges(_silver(spark, source_dir))


def robust_fare_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fare model with the smallest mean absolute error over all cleaned trips."""
    return robust_model.fitted(_silver(spark, source_dir))


def gold_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store and return the test-set predictions."""
    return _stored_model(spark, source_dir).predictions


def gold_model_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store and return the one-row model card."""
    return _stored_model(spark, source_dir).card


def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild all seven tables from the source files; their row counts."""
    return refresh.full_refresh(
        spark,
        read_table(spark, source_dir, "trip_records"),
        read_table(spark, source_dir, "source_files"),
        _lakehouse(spark, source_dir, "refresh"),
    )


# ---------------------------------------------------------------- reports


def _report_tables(spark: SparkSession, source_dir: str) -> Lakehouse:
    """Tables behind the reports; raw-layer files that change start new ones."""
    state = input_state(spark, f"{source_dir.rstrip('/')}/bronze_trips.parquet")
    return _lakehouse(spark, source_dir, f"reports-{state}")


def _gold(spark: SparkSession, source_dir: str, table: tuple[str, str], build) -> DataFrame:
    """The stored metrics table, built first if it is missing."""
    lakehouse = _report_tables(spark, source_dir)
    if not lakehouse.exists(spark, table):
        lakehouse.replace(spark, table, build(metrics.trip_cells(_silver(spark, source_dir))))
    return lakehouse.read(spark, table)


def _model_table(spark: SparkSession, source_dir: str, table: tuple[str, str]) -> DataFrame | None:
    """A stored table of the fare model, trained first if missing; None without cleaned trips."""
    lakehouse = _report_tables(spark, source_dir)
    if not lakehouse.exists(spark, t.MODEL_METRICS):
        if _silver(spark, source_dir).isEmpty():
            return None
        refresh.store_model(spark, _trained(spark, source_dir), lakehouse)
    return lakehouse.read(spark, table)


def dashboard_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total trips, mean of hourly average fares, and total revenue."""
    return reports.kpis(_gold(spark, source_dir, t.HOURLY, metrics.hourly))


def kpis_by_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The dashboard's figures as they stood after each load."""
    hourly = by_load.hourly_by_load(
        spark, f"{source_dir.rstrip('/')}/bronze_trips.parquet", _lakehouse(spark, source_dir, "by-load")
    )
    return reports.kpis(hourly, "load_date")


def report_hourly_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips by pickup hour."""
    return reports.hourly_volume(_gold(spark, source_dir, t.HOURLY, metrics.hourly))


def report_hourly_fare_tip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average fare and tip by pickup hour."""
    return reports.hourly_fare_tip(_gold(spark, source_dir, t.HOURLY, metrics.hourly))


def report_weekday_chart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and average fare by weekday name, Sunday first."""
    return reports.weekday_chart(_gold(spark, source_dir, t.DAILY, metrics.weekday))


def report_payment_chart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips by payment type name, most first."""
    return reports.payment_chart(_gold(spark, source_dir, t.PAYMENT, metrics.payment))


def report_model_card(spark: SparkSession, source_dir: str) -> DataFrame:
    """Model name, test MAE and R squared of the stored model; no row without one."""
    card = _model_table(spark, source_dir, t.MODEL_METRICS)
    if card is None:
        return spark.createDataFrame([], "model_name string, mae double, r2_score double")
    return reports.model_card(card)


def _predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    stored = _model_table(spark, source_dir, t.PREDICTIONS)
    if stored is None:
        raise ValueError("no cleaned trips to train the fare model on")
    return stored


def report_actual_vs_predicted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Up to 5,000 (actual, predicted) fare pairs of stored predictions."""
    return reports.actual_vs_predicted(_predictions(spark, source_dir))


def report_prediction_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Up to 100 full rows of the stored predictions."""
    return reports.prediction_preview(_predictions(spark, source_dir))


def prediction_error_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, mean absolute residual and mean residual per pickup hour."""
    return reports.error_by_hour(_predictions(spark, source_dir))


# ----------------------------------------------------------- data quality


def pickup_zone_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips, average fare and distance, and revenue per pickup zone."""
    return quality.zone_metrics(_silver(spark, source_dir))


def total_amount_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw-layer trips whose total is not the sum of its fare components."""
    return quality.total_mismatches(_bronze(spark, source_dir))


def repeated_raw_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw-layer rows stored more than once, with their number of copies."""
    return quality.repeated_rows(_bronze(spark, source_dir))


def source_partition_timing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source partition: rows picked up before, after or inside its month."""
    return quality.partition_timing(read_table(spark, source_dir, "trip_records"))


def zone_hour_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips, average fare and revenue per pickup zone and hour."""
    return quality.zone_hour_demand(_silver(spark, source_dir))


def rejects_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw-layer rows the cleaning rules drop, per pickup month and rule."""
    return quality.rejects_by_month(_bronze(spark, source_dir))


def fare_per_mile_by_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fares over miles per pickup zone, very short trips left out."""
    return demand.fare_per_mile(_silver(spark, source_dir))


def zone_pair_travel_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median and 90th percentile of minutes from each zone to each other."""
    return demand.zone_pair_minutes(_silver(spark, source_dir))


def trips_in_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    """Peak and average number of trips under way per clock hour."""
    return demand.trips_in_progress(_silver(spark, source_dir))


def zone_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips per pickup zone and hour expected from the four weeks before."""
    return demand.zone_forecast(_silver(spark, source_dir))


def zone_taxi_reserve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Free taxis each zone needs at midnight so that every pickup of the day finds one."""
    return demand.taxi_reserve(_silver(spark, source_dir))


def load_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each load's values are from those of all earlier loads, per numeric field."""
    return drift.load_drift(_bronze(spark, source_dir))


def load_history_by_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files and load attempts per load week and status of the earlier loads."""
    return incremental.history_by_week(read_table(spark, source_dir, "load_history"))


def ledger_by_week(
    spark: SparkSession, source_dir: str, load_time: dt.datetime = dt.datetime(2027, 3, 1, 3)
) -> DataFrame:
    """Files and load attempts per week and status, a load-once run at ``load_time`` included."""
    lakehouse = _lakehouse(spark, source_dir, f"ledger-{load_time:%Y%m%d%H%M%S}")
    layer = RawLayer(spark, lakehouse, read_table(spark, source_dir, "load_history"))
    layer.load_due(read_table(spark, source_dir, "trip_records"), read_table(spark, source_dir, "source_files"), load_time)
    return incremental.ledger_by_week(layer.ledger())
