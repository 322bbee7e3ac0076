"""Data-quality views of the raw trips and a per-zone demand table.

These explain what the cleaning rules do not look at: totals that do not add
up, exact repeated rows, rows filed under a partition month they do not
belong to, and how trips and revenue spread over pickup zones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.operators import metrics
from tripflow.operators.cleanse import (
    CLEANED_TRIPS_SQL,
    DISTANCE_RULE_SQL,
    DURATION_RULE_SQL,
    FARE_RULE_SQL,
    PASSENGERS_RULE_SQL,
    TIME_ORDER_RULE_SQL,
    failed_rules_column,
    passes_all,
)
from tripflow.schemas import BRONZE_COLUMNS
from tripflow.sources.records import month_of_path

# Fare components that make up the total, in raw-layer names.
COMPONENTS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
)
_EXACT = T.DecimalType(38, 9)


def zone_metrics(silver: DataFrame) -> DataFrame:
    """Per pickup zone of the cleaned trips: trips, average fare and distance, revenue.

    One zone may hold a large share of all trips; the partial aggregate folds
    it to one row per task before the shuffle, so the hot zone costs nothing
    extra.
    """
    cells = metrics.trip_cells(silver, ["pu_location_id"])
    return metrics.rollup(
        cells,
        ["pu_location_id"],
        {
            "total_trips": metrics.total_trips(),
            "avg_fare": metrics.avg_of("fare"),
            "avg_distance": metrics.avg_of("distance"),
            "total_revenue": metrics.revenue(),
        },
    ).orderBy(F.desc("total_trips"), F.asc_nulls_last("pu_location_id"))


def zone_hour_demand(silver: DataFrame) -> DataFrame:
    """Per pickup zone and hour of the cleaned trips: trips, average fare, revenue."""
    cells = metrics.trip_cells(silver, ["pu_location_id", "pickup_hour"])
    return metrics.rollup(
        cells,
        ["pu_location_id", "pickup_hour"],
        {
            "total_trips": metrics.total_trips(),
            "avg_fare": metrics.avg_of("fare"),
            "total_revenue": metrics.revenue(),
        },
    ).orderBy(F.asc_nulls_last("pu_location_id"), "pickup_hour")


def rejects_by_month(bronze: DataFrame) -> DataFrame:
    """Per pickup year and month and cleaning rule: raw-layer rows failing that rule.

    Only rows the cleaned layer drops are expanded (at most five rules each);
    a null pickup forms its own month.
    """
    dropped = bronze.where(~passes_all()).select(
        F.year("tpep_pickup_datetime").alias("pickup_year"),
        F.month("tpep_pickup_datetime").alias("pickup_month"),
        F.explode(failed_rules_column()).alias("rule"),
    )
    return (
        dropped.groupBy("pickup_year", "pickup_month", "rule")
        .agg(F.count(F.lit(1)).alias("failed_rows"))
        .orderBy(F.asc_nulls_first("pickup_year"), F.asc_nulls_first("pickup_month"), "rule")
    )


def total_mismatches(bronze: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Raw-layer rows whose total differs from the sum of its parts by more than a cent.

    Sums are exact decimals, so the test never trips on floating-point noise.
    Rows with a missing or non-finite amount are not judged.
    """
    parts = [F.col(c).try_cast(_EXACT) for c in (*COMPONENTS, "total_amount")]
    component_sum = parts[0]
    for part in parts[1:-1]:
        component_sum = component_sum + part
    difference = parts[-1] - component_sum
    return bronze.select(
        *BRONZE_COLUMNS,
        component_sum.cast("double").alias("component_sum"),
        difference.cast("double").alias("difference"),
    ).where(F.abs(difference) > F.lit(tolerance))


def repeated_rows(bronze: DataFrame) -> DataFrame:
    """Each distinct raw-layer row that occurs more than once, with its count."""
    return (
        bronze.groupBy(*BRONZE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def partition_timing(records: DataFrame) -> DataFrame:
    """Per source partition (year and month from the path): rows, late, future and undated.

    late: picked up before the partition's month; future: after it.
    """
    year = F.regexp_extract("source_file", r"puYear=([0-9]+)/", 1).try_cast("int")
    month = month_of_path(F.col("source_file")).cast("int")
    pickup = F.col("tpepPickupDateTime")
    # Months counted from year 0, compared instead of building timestamps.
    pickup_month = F.year(pickup) * 12 + F.month(pickup)
    return (
        records.select(
            year.alias("pu_year"),
            month.alias("pu_month"),
            (year * 12 + month).alias("_partition"),
            pickup_month.alias("_pickup"),
        )
        .groupBy("pu_year", "pu_month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("_pickup") < F.col("_partition")).alias("late_rows"),
            F.count_if(F.col("_pickup") > F.col("_partition")).alias("future_rows"),
            F.count_if(F.col("_pickup").isNull()).alias("undated_rows"),
        )
        .orderBy("pu_year", "pu_month")
    )


# Reference SQL (DuckDB dialect).
ZONE_METRICS_SQL = f"""
WITH silver AS ({CLEANED_TRIPS_SQL})
SELECT pu_location_id, CAST(count(*) AS BIGINT) AS total_trips,
       {metrics.avg_sql('fare_amount')} AS avg_fare,
       {metrics.avg_sql('trip_distance')} AS avg_distance,
       {metrics.sum_sql('total_amount')} AS total_revenue
FROM silver GROUP BY pu_location_id ORDER BY total_trips DESC, pu_location_id NULLS LAST
"""

_PARTS_SQL = " + ".join(f"TRY_CAST({c} AS DECIMAL(38,9))" for c in COMPONENTS)
TOTAL_MISMATCHES_SQL = f"""
SELECT * FROM (
  SELECT *, CAST({_PARTS_SQL} AS DOUBLE) AS component_sum,
         CAST(TRY_CAST(total_amount AS DECIMAL(38,9)) - ({_PARTS_SQL}) AS DOUBLE) AS difference
  FROM bronze_trips
) WHERE abs(difference) > 0.01
"""

REPEATED_ROWS_SQL = f"""
SELECT {", ".join(BRONZE_COLUMNS)}, CAST(count(*) AS BIGINT) AS copies
FROM bronze_trips GROUP BY ALL HAVING count(*) > 1
"""

PARTITION_TIMING_SQL = """
WITH r AS (
  SELECT CAST(regexp_extract(source_file, 'puYear=([0-9]+)/', 1) AS INTEGER) AS pu_year,
         CAST(regexp_extract(source_file, 'puMonth=([0-9]+)/', 1) AS INTEGER) AS pu_month,
         year(tpepPickupDateTime) * 12 + month(tpepPickupDateTime) AS pickup
  FROM trip_records
)
SELECT pu_year, pu_month, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE pickup < pu_year * 12 + pu_month) AS BIGINT) AS late_rows,
       CAST(count(*) FILTER (WHERE pickup > pu_year * 12 + pu_month) AS BIGINT) AS future_rows,
       CAST(count(*) FILTER (WHERE pickup IS NULL) AS BIGINT) AS undated_rows
FROM r GROUP BY 1, 2 ORDER BY 1, 2
"""

ZONE_HOUR_DEMAND_SQL = f"""
WITH silver AS ({CLEANED_TRIPS_SQL})
SELECT pu_location_id, pickup_hour, CAST(count(*) AS BIGINT) AS total_trips,
       {metrics.avg_sql('fare_amount')} AS avg_fare,
       {metrics.sum_sql('total_amount')} AS total_revenue
FROM silver GROUP BY pu_location_id, pickup_hour ORDER BY 1 NULLS LAST, 2
"""

_RULE_FAILS_SQL = " UNION ALL ".join(
    f"SELECT year(tpep_pickup_datetime) AS pickup_year, month(tpep_pickup_datetime) AS pickup_month, "
    f"'{name}' AS rule FROM bronze_trips WHERE NOT {rule}"
    for name, rule in (
        ("fare", FARE_RULE_SQL),
        ("distance", DISTANCE_RULE_SQL),
        ("passengers", PASSENGERS_RULE_SQL),
        ("time_order", TIME_ORDER_RULE_SQL),
        ("duration", DURATION_RULE_SQL),
    )
)
REJECTS_BY_MONTH_SQL = f"""
SELECT CAST(pickup_year AS INTEGER) AS pickup_year, CAST(pickup_month AS INTEGER) AS pickup_month,
       rule, CAST(count(*) AS BIGINT) AS failed_rows
FROM ({_RULE_FAILS_SQL}) GROUP BY 1, 2, 3 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST, 3
"""
