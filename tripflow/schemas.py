"""Table layouts, the source-to-raw field map and the code lookups.

Every layer table has a declared ``StructType`` so that writes never depend on
schema inference, and every column is nullable: the raw data promises nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

LONG = T.LongType()
DOUBLE = T.DoubleType()
STRING = T.StringType()
TS = T.TimestampNTZType()


@dataclass(frozen=True)
class SourceField:
    """One business field of a source record and the raw-layer column it feeds."""

    source: str
    target: str
    dtype: T.DataType


# The 17 business fields in load order: source name, raw-layer name, raw-layer type.
SOURCE_FIELDS: tuple[SourceField, ...] = (
    SourceField("vendorID", "vendor_id", LONG),
    SourceField("tpepPickupDateTime", "tpep_pickup_datetime", TS),
    SourceField("tpepDropoffDateTime", "tpep_dropoff_datetime", TS),
    SourceField("passengerCount", "passenger_count", LONG),
    SourceField("tripDistance", "trip_distance", DOUBLE),
    SourceField("rateCodeId", "rate_code_id", LONG),
    SourceField("storeAndFwdFlag", "store_and_fwd_flag", STRING),
    SourceField("puLocationId", "pu_location_id", LONG),
    SourceField("doLocationId", "do_location_id", LONG),
    SourceField("paymentType", "payment_type", LONG),
    SourceField("fareAmount", "fare_amount", DOUBLE),
    SourceField("extra", "extra", DOUBLE),
    SourceField("mtaTax", "mta_tax", DOUBLE),
    SourceField("tipAmount", "tip_amount", DOUBLE),
    SourceField("tollsAmount", "tolls_amount", DOUBLE),
    SourceField("improvementSurcharge", "improvement_surcharge", DOUBLE),
    SourceField("totalAmount", "total_amount", DOUBLE),
)

SOURCE_NAMES = [f.source for f in SOURCE_FIELDS]
BUSINESS_COLUMNS = [f.target for f in SOURCE_FIELDS]

# Partition values and the path column that travel with every source row.
SOURCE_FILE = "source_file"
PARTITION_COLUMNS = ("puYear", "puMonth")

BRONZE_SCHEMA = T.StructType(
    [T.StructField(f.target, f.dtype, True) for f in SOURCE_FIELDS]
    + [T.StructField("load_timestamp", TS, True)]
)
BRONZE_COLUMNS = [f.name for f in BRONZE_SCHEMA.fields]

TIME_FEATURES = ("pickup_hour", "pickup_day_of_week", "trip_duration_minutes")
SILVER_SCHEMA = T.StructType(
    [T.StructField(f.target, f.dtype, True) for f in SOURCE_FIELDS]
    + [T.StructField(name, LONG, True) for name in TIME_FEATURES]
)
SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]

# Model inputs in the model's order, then the label.
FEATURE_COLUMNS = (
    "pickup_hour",
    "pickup_day_of_week",
    "trip_distance",
    "passenger_count",
    "trip_duration_minutes",
)
LABEL_COLUMN = "fare_amount"
MODEL_NAME = "LinearRegression_FarePrediction"

PREDICTION_SCHEMA = T.StructType(
    [
        T.StructField("pickup_hour", LONG, True),
        T.StructField("pickup_day_of_week", LONG, True),
        T.StructField("trip_distance", DOUBLE, True),
        T.StructField("passenger_count", LONG, True),
        T.StructField("trip_duration_minutes", LONG, True),
        T.StructField("actual_fare", DOUBLE, True),
        T.StructField("predicted_fare", DOUBLE, True),
        T.StructField("residual", DOUBLE, True),
    ]
)

MODEL_METRICS_SCHEMA = T.StructType(
    [
        T.StructField("model_name", STRING, True),
        T.StructField("mae", DOUBLE, True),
        T.StructField("r2_score", DOUBLE, True),
        T.StructField("features", STRING, True),
        T.StructField("intercept", DOUBLE, True),
        T.StructField("coefficients", STRING, True),
        T.StructField("training_rows", LONG, True),
        T.StructField("test_rows", LONG, True),
    ]
)

# Weekday numbers (0 = Sunday) and their names.
DAY_NAMES = {
    0: "Sunday",
    1: "Monday",
    2: "Tuesday",
    3: "Wednesday",
    4: "Thursday",
    5: "Friday",
    6: "Saturday",
}

# Payment codes and their names; any other code has no name.
PAYMENT_NAMES = {
    1: "Credit Card",
    2: "Cash",
    3: "No Charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided",
}

# The magic bytes that open every readable Parquet object.
PARQUET_MAGIC = b"PAR1"

# Load outcomes as a bulk loader reports them, and the history statuses that
# count as "already loaded".
LOADED, PARTIALLY_LOADED, LOAD_FAILED = "LOADED", "PARTIALLY_LOADED", "LOAD_FAILED"
HISTORY_LOADED_STATUSES = ("Loaded", "Partially loaded")
