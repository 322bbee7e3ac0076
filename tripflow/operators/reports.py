"""Report datasets behind the dashboard tabs, read from the stored gold tables.

Each report is a small projection of a gold table with a full, explicit order
(stored tables promise none).  Row-capped views pick their rows by content
hash, so the same stored table always yields the same rows, and never merge
per-partition top-k lists in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.operators.cleanse import ALL_RULES_SQL
from tripflow.operators.metrics import (
    HOURLY_METRICS_SQL,
    PAYMENT_METRICS_SQL,
    WEEKDAY_METRICS_SQL,
    avg_sql,
    sum_sql,
)
from tripflow.operators.sampling import first_rows

SCATTER_ROWS = 5000
PREVIEW_ROWS = 100


def kpis(hourly: DataFrame, *keys: str) -> DataFrame:
    """Total trips, unweighted mean of the hourly average fares, total revenue; per ``keys`` if any."""
    return hourly.groupBy(*keys).agg(
        F.coalesce(F.sum("total_trips"), F.lit(0)).cast("bigint").alias("total_trips"),
        F.avg("avg_fare").alias("avg_fare"),
        F.coalesce(F.sum("total_revenue"), F.lit(0.0)).alias("total_revenue"),
    )


def hourly_volume(hourly: DataFrame) -> DataFrame:
    return hourly.select("pickup_hour", "total_trips").orderBy("pickup_hour")


def hourly_fare_tip(hourly: DataFrame) -> DataFrame:
    return hourly.select("pickup_hour", "avg_fare", "avg_tip").orderBy("pickup_hour")


def weekday_chart(daily: DataFrame) -> DataFrame:
    """Trips and average fare by day name, Sunday first."""
    return daily.orderBy("pickup_day_of_week").select("day_name", "total_trips", "avg_fare")


def payment_chart(payment: DataFrame) -> DataFrame:
    """Trips by payment name; most trips first, ties by code with null last."""
    return payment.orderBy(F.desc("total_trips"), F.asc_nulls_last("payment_type")).select(
        "payment_type_name", "total_trips"
    )


def model_card(metrics: DataFrame) -> DataFrame:
    """Model name, test MAE and R squared of the stored model; no row if none."""
    return metrics.select("model_name", "mae", "r2_score").limit(1)


def actual_vs_predicted(predictions: DataFrame, rows: int = SCATTER_ROWS) -> DataFrame:
    """Up to ``rows`` (actual, predicted) pairs of distinct stored rows."""
    return first_rows(predictions, rows, "scatter").select("actual_fare", "predicted_fare")


def prediction_preview(predictions: DataFrame, rows: int = PREVIEW_ROWS) -> DataFrame:
    """Up to ``rows`` full stored prediction rows."""
    return first_rows(predictions, rows, "preview")


def error_by_hour(predictions: DataFrame) -> DataFrame:
    """Per pickup hour: stored rows, mean absolute residual and mean residual."""
    return (
        predictions.groupBy("pickup_hour")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg(F.abs("residual")).alias("mae"),
            F.avg("residual").alias("mean_residual"),
        )
        .orderBy("pickup_hour")
    )


# Reference SQL (DuckDB dialect) over a view ``bronze_trips``.
KPIS_SQL = f"""
WITH hourly AS ({HOURLY_METRICS_SQL})
SELECT CAST(coalesce(sum(total_trips), 0) AS BIGINT) AS total_trips, avg(avg_fare) AS avg_fare,
       coalesce(sum(total_revenue), 0.0) AS total_revenue
FROM hourly
"""
KPIS_BY_LOAD_SQL = f"""
WITH loads AS (SELECT DISTINCT CAST(load_timestamp AS DATE) AS load_date FROM bronze_trips),
hourly AS (
  SELECT l.load_date, hour(tpep_pickup_datetime) AS pickup_hour, count(*) AS trips,
         {avg_sql('fare_amount')} AS fare, {sum_sql('total_amount')} AS revenue
  FROM loads l JOIN bronze_trips b ON CAST(b.load_timestamp AS DATE) <= l.load_date
  WHERE {ALL_RULES_SQL} GROUP BY 1, 2
)
SELECT load_date, CAST(coalesce(sum(trips), 0) AS BIGINT) AS total_trips, avg(fare) AS avg_fare,
       coalesce(sum(revenue), 0.0) AS total_revenue
FROM loads LEFT JOIN hourly USING (load_date) GROUP BY load_date
"""
HOURLY_VOLUME_SQL = f"SELECT pickup_hour, total_trips FROM ({HOURLY_METRICS_SQL}) ORDER BY 1"
HOURLY_FARE_TIP_SQL = f"SELECT pickup_hour, avg_fare, avg_tip FROM ({HOURLY_METRICS_SQL}) ORDER BY 1"
WEEKDAY_CHART_SQL = (
    f"SELECT day_name, total_trips, avg_fare FROM ({WEEKDAY_METRICS_SQL}) "
    "ORDER BY pickup_day_of_week"
)
PAYMENT_CHART_SQL = (
    f"SELECT payment_type_name, total_trips FROM ({PAYMENT_METRICS_SQL}) "
    "ORDER BY total_trips DESC, payment_type NULLS LAST"
)
