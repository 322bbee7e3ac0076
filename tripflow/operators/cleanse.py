"""Cleaning rules that turn raw-layer trips into the cleaned layer.

Each rule is a named boolean column.  A null or NaN tested value fails the
rule (``coalesce(..., False)``), so a rule is never "unknown".  The cleaned
layer is a single filter plus a projection: no shuffle, and the fare,
distance and passenger bounds push down into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.conversion import names_where
from tripflow.functions.time import minute_boundaries, pickup_hour, pickup_weekday
from tripflow.schemas import BRONZE_COLUMNS, BUSINESS_COLUMNS, SILVER_COLUMNS

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# Rule names in the order in which they are reported.
RULE_NAMES = ("fare", "distance", "passengers", "time_order", "duration")


def trip_minutes() -> Column:
    """Boundary-counted minutes from pickup to drop-off."""
    return minute_boundaries(F.col(PICKUP), F.col(DROPOFF))


def predicates() -> dict[str, Column]:
    """The rules as bare predicates, null when a tested value is null.

    Used in filters, where null already drops a row; bare comparisons on
    columns are what the Parquet scan can push down.  NaN compares greater than
    any number, so the upper bounds also drop NaN fares and distances.
    """
    fare, distance, passengers = F.col("fare_amount"), F.col("trip_distance"), F.col("passenger_count")
    return {
        "fare": (fare > 0) & (fare < 500),
        "distance": (distance > 0) & (distance < 100),
        "passengers": (passengers > 0) & (passengers <= 6),
        "time_order": F.col(PICKUP) < F.col(DROPOFF),
        "duration": trip_minutes().between(1, 240),
    }


def rules() -> dict[str, Column]:
    """The rules as flags that are never null: a null tested value fails."""
    return {name: F.coalesce(p, F.lit(False)) for name, p in predicates().items()}


def passes_all() -> Column:
    """Flag: the row passes every cleaning rule (never null)."""
    result = None
    for rule in rules().values():
        result = rule if result is None else result & rule
    return result


def _keep_all() -> Column:
    """Filter predicate for the cleaned layer (bare, so it pushes down)."""
    result = None
    for p in predicates().values():
        result = p if result is None else result & p
    return result


def keep_rule(bronze: DataFrame, name: str) -> DataFrame:
    """Raw-layer rows passing one named rule, all columns unchanged."""
    return bronze.where(predicates()[name]).select(*BRONZE_COLUMNS)


def with_time_features(df: DataFrame) -> DataFrame:
    """Add pickup_hour, pickup_day_of_week and trip_duration_minutes."""
    return df.withColumns(
        {
            "pickup_hour": pickup_hour(F.col(PICKUP)),
            "pickup_day_of_week": pickup_weekday(F.col(PICKUP)),
            "trip_duration_minutes": trip_minutes(),
        }
    )


def trip_time_features(bronze: DataFrame) -> DataFrame:
    """Pickup hour, weekday and minutes for every raw-layer row, valid or not."""
    return bronze.select(
        PICKUP,
        DROPOFF,
        pickup_hour(F.col(PICKUP)).alias("pickup_hour"),
        pickup_weekday(F.col(PICKUP)).alias("pickup_day_of_week"),
        trip_minutes().alias("trip_minutes"),
    )


def silver(bronze: DataFrame) -> DataFrame:
    """The cleaned layer: rows passing every rule, 17 columns plus 3 features."""
    return with_time_features(bronze.where(_keep_all()).select(*BUSINESS_COLUMNS)).select(
        *SILVER_COLUMNS
    )


def failed_rules_column(names: Sequence[str] = RULE_NAMES) -> Column:
    """Names of the rules a row fails, in report order."""
    all_rules = rules()
    return names_where([(n, ~all_rules[n]) for n in names])


def silver_rejects(bronze: DataFrame) -> DataFrame:
    """Raw-layer rows the cleaned layer drops, with every rule each one fails."""
    return bronze.where(~passes_all()).select(
        *BRONZE_COLUMNS, failed_rules_column().alias("failed_rules")
    )


def reject_rate(bronze: DataFrame) -> DataFrame:
    """One-row reconciliation of raw and cleaned row counts, in a single pass."""
    counts = bronze.agg(
        F.count(F.lit(1)).alias("bronze_rows"), F.count_if(passes_all()).alias("silver_rows")
    )
    return counts.select(
        "bronze_rows",
        "silver_rows",
        (F.col("bronze_rows") - F.col("silver_rows")).alias("rejected_rows"),
        F.try_divide(
            (F.col("bronze_rows") - F.col("silver_rows")).cast("double"), F.col("bronze_rows")
        ).alias("reject_rate"),
    )


def rule_failures(bronze: DataFrame) -> DataFrame:
    """Per rule: rows failing it, and rows failing it and nothing else.

    One pass computes all ten counts as conditional counts of a global
    aggregate, then a tiny ``stack`` turns the one row into five.
    """
    all_rules = rules()
    fails = {n: ~c for n, c in all_rules.items()}
    aggs = []
    for name in RULE_NAMES:
        others = [fails[o] for o in RULE_NAMES if o != name]
        only = fails[name]
        for other in others:
            only = only & ~other
        aggs.append(F.count_if(fails[name]).alias(f"{name}__failed"))
        aggs.append(F.count_if(only).alias(f"{name}__only"))
    wide = bronze.agg(*aggs)
    stack_args = ", ".join(f"'{n}', {n}__failed, {n}__only" for n in RULE_NAMES)
    return wide.selectExpr(
        f"stack({len(RULE_NAMES)}, {stack_args}) AS (rule, failed_rows, only_rule_rows)"
    ).select("rule", F.col("failed_rows").cast("bigint"), F.col("only_rule_rows").cast("bigint"))


# Reference SQL (DuckDB dialect) over a view ``bronze_trips``: the same rules
# written as plain SQL, used to check the DataFrame operators above.
_RAW_COLUMNS_SQL = (
    "vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, "
    "rate_code_id, store_and_fwd_flag, pu_location_id, do_location_id, payment_type, "
    "fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount"
)
_MINUTES_SQL = "date_diff('minute', tpep_pickup_datetime, tpep_dropoff_datetime)"
FARE_RULE_SQL = "coalesce(fare_amount > 0 AND fare_amount < 500, false)"
DISTANCE_RULE_SQL = "coalesce(trip_distance > 0 AND trip_distance < 100, false)"
PASSENGERS_RULE_SQL = "coalesce(passenger_count > 0 AND passenger_count <= 6, false)"
TIME_ORDER_RULE_SQL = "coalesce(tpep_pickup_datetime < tpep_dropoff_datetime, false)"
DURATION_RULE_SQL = f"coalesce({_MINUTES_SQL} BETWEEN 1 AND 240, false)"
ALL_RULES_SQL = " AND ".join(
    [FARE_RULE_SQL, DISTANCE_RULE_SQL, PASSENGERS_RULE_SQL, TIME_ORDER_RULE_SQL, DURATION_RULE_SQL]
)

CLEANED_TRIPS_SQL = f"""
SELECT {_RAW_COLUMNS_SQL},
       CAST(hour(tpep_pickup_datetime) AS BIGINT) AS pickup_hour,
       CAST(dayofweek(tpep_pickup_datetime) AS BIGINT) AS pickup_day_of_week,
       CAST({_MINUTES_SQL} AS BIGINT) AS trip_duration_minutes
FROM bronze_trips
WHERE {ALL_RULES_SQL}
"""

TRIP_TIME_FEATURES_SQL = f"""
SELECT tpep_pickup_datetime, tpep_dropoff_datetime,
       CAST(hour(tpep_pickup_datetime) AS BIGINT) AS pickup_hour,
       CAST(dayofweek(tpep_pickup_datetime) AS BIGINT) AS pickup_day_of_week,
       CAST({_MINUTES_SQL} AS BIGINT) AS trip_minutes
FROM bronze_trips
"""

FARE_FILTER_SQL = f"SELECT * FROM bronze_trips WHERE {FARE_RULE_SQL}"
DISTANCE_FILTER_SQL = f"SELECT * FROM bronze_trips WHERE {DISTANCE_RULE_SQL}"
PASSENGERS_FILTER_SQL = f"SELECT * FROM bronze_trips WHERE {PASSENGERS_RULE_SQL}"
TIME_ORDER_FILTER_SQL = f"SELECT * FROM bronze_trips WHERE {TIME_ORDER_RULE_SQL}"
DURATION_FILTER_SQL = f"SELECT * FROM bronze_trips WHERE {DURATION_RULE_SQL}"

REJECT_RATE_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS bronze_rows,
       CAST(count(*) FILTER (WHERE {ALL_RULES_SQL}) AS BIGINT) AS silver_rows,
       CAST(count(*) - count(*) FILTER (WHERE {ALL_RULES_SQL}) AS BIGINT) AS rejected_rows,
       CASE WHEN count(*) > 0
            THEN (count(*) - count(*) FILTER (WHERE {ALL_RULES_SQL}))::DOUBLE / count(*) END
         AS reject_rate
FROM bronze_trips
"""

_RULE_FLAGS_SQL = f"""
SELECT NOT {FARE_RULE_SQL} AS f_fare, NOT {DISTANCE_RULE_SQL} AS f_distance,
       NOT {PASSENGERS_RULE_SQL} AS f_passengers, NOT {TIME_ORDER_RULE_SQL} AS f_time_order,
       NOT {DURATION_RULE_SQL} AS f_duration
FROM bronze_trips
"""

RULE_FAILURES_SQL = f"""
WITH flags AS ({_RULE_FLAGS_SQL}),
n AS (
  SELECT *, f_fare::INT + f_distance::INT + f_passengers::INT + f_time_order::INT
            + f_duration::INT AS n_failed
  FROM flags
)
SELECT 'fare' AS rule, CAST(count(*) FILTER (WHERE f_fare) AS BIGINT) AS failed_rows,
       CAST(count(*) FILTER (WHERE f_fare AND n_failed = 1) AS BIGINT) AS only_rule_rows FROM n
UNION ALL
SELECT 'distance', CAST(count(*) FILTER (WHERE f_distance) AS BIGINT),
       CAST(count(*) FILTER (WHERE f_distance AND n_failed = 1) AS BIGINT) FROM n
UNION ALL
SELECT 'passengers', CAST(count(*) FILTER (WHERE f_passengers) AS BIGINT),
       CAST(count(*) FILTER (WHERE f_passengers AND n_failed = 1) AS BIGINT) FROM n
UNION ALL
SELECT 'time_order', CAST(count(*) FILTER (WHERE f_time_order) AS BIGINT),
       CAST(count(*) FILTER (WHERE f_time_order AND n_failed = 1) AS BIGINT) FROM n
UNION ALL
SELECT 'duration', CAST(count(*) FILTER (WHERE f_duration) AS BIGINT),
       CAST(count(*) FILTER (WHERE f_duration AND n_failed = 1) AS BIGINT) FROM n
"""

CLEANING_REJECTS_SQL = f"""
SELECT * FROM (
  SELECT *, list_filter([
      CASE WHEN NOT {FARE_RULE_SQL} THEN 'fare' END,
      CASE WHEN NOT {DISTANCE_RULE_SQL} THEN 'distance' END,
      CASE WHEN NOT {PASSENGERS_RULE_SQL} THEN 'passengers' END,
      CASE WHEN NOT {TIME_ORDER_RULE_SQL} THEN 'time_order' END,
      CASE WHEN NOT {DURATION_RULE_SQL} THEN 'duration' END], lambda x: x IS NOT NULL) AS failed_rules
  FROM bronze_trips
) WHERE len(failed_rules) > 0
"""
