"""Aggregate metrics over the cleaned layer.

All metrics tables are built from *trip cells*: partial sums and counts per
group key, computed by one hash aggregate with map-side combine.  A cell grid
at (hour, weekday, payment) has at most a few thousand rows however large the
input is, so the hourly, weekday, payment and grid tables of one refresh are
all rolled up from a single scan of the cleaned layer, and key skew (one hour
or zone holding a large share of trips) never reaches the shuffle.

Averages are means over non-null values, sums skip nulls, and both are null
when a group has no non-null value.  Sums are kept as exact decimals, and the
mean or total is rounded to cents half away from zero with integer division,
so a value exactly on a half cent always rounds up in magnitude and the
result never depends on how rows were partitioned or summed.  A group holding
NaN, infinity or a value of 1e29 and more falls back to floating point, where such values propagate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions.codes import day_name, payment_name
from tripflow.operators.cleanse import ALL_RULES_SQL, CLEANED_TRIPS_SQL, passes_all, with_time_features

# Measures kept in trip cells: short name -> cleaned-layer column.
MEASURES = {
    "fare": "fare_amount",
    "distance": "trip_distance",
    "tip": "tip_amount",
    "total": "total_amount",
    "minutes": "trip_duration_minutes",
}

CELL_KEYS = ("pickup_hour", "pickup_day_of_week", "payment_type")


EXACT = T.DecimalType(38, 9)
# Largest exact sum whose cent count still fits a bigint.
_EXACT_LIMIT = 10**16


def trip_cells(silver: DataFrame, keys: Sequence[str] = CELL_KEYS) -> DataFrame:
    """Trip count, and per measure: exact sum, float sum, non-null and inexact counts."""
    aggs = [F.count(F.lit(1)).alias("trips")]
    for short, column in MEASURES.items():
        value = F.col(column).cast("double")
        aggs.append(F.sum(value.try_cast(EXACT)).alias(f"sum_{short}"))
        aggs.append(F.sum(value).alias(f"fsum_{short}"))
        aggs.append(F.count(value).alias(f"n_{short}"))
        aggs.append(
            F.count_if(value.isNotNull() & value.try_cast(EXACT).isNull()).alias(f"bad_{short}")
        )
    return silver.groupBy(*keys).agg(*aggs)


def _cents(short: str, divisor: str) -> Column:
    """sum_<short> / divisor rounded to cents half away from zero, exactly.

    The cent count is the integer quotient (200 |sum| + d) div 2d, computed on
    exact decimals; floating point is used only where a group holds NaN,
    infinity or a value too large for the decimals, or the sum is too large for a bigint count of cents.
    """
    total = F.col(f"sum_{short}")
    count = F.col(f"n_{short}")
    exact = (
        F.signum(total)
        * F.expr(f"(200 * abs(sum_{short}) + {divisor}) div (2 * {divisor})")
        / 100.0
    )
    floating = F.round(F.col(f"fsum_{short}") / F.expr(divisor), 2)
    return (
        F.when(count == 0, F.lit(None).cast("double"))
        .when((F.col(f"bad_{short}") > 0) | (F.abs(total) >= _EXACT_LIMIT), floating)
        .otherwise(exact)
    )


def mean_of(short: str) -> Column:
    """Mean of a measure over non-null values, rounded to cents."""
    return _cents(short, f"n_{short}")


def sum_of(short: str) -> Column:
    """Sum of a measure over non-null values, rounded to cents."""
    return _cents(short, "1")


def summarize(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add trip cells up to ``keys`` (sums of sums and counts: exact)."""
    parts = [c for c in cells.columns if c not in CELL_KEYS and c not in keys]
    return cells.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in parts])


def rollup(cells: DataFrame, keys: Sequence[str], outputs: dict[str, Column]) -> DataFrame:
    """Roll trip cells up to ``keys``; ``outputs`` are expressions over the sums."""
    return summarize(cells, keys).select(
        *keys, *[expr.alias(name) for name, expr in outputs.items()]
    )


def total_trips() -> Column:
    return F.col("trips").cast("bigint")


def avg_of(short: str) -> Column:
    """Rounded mean of a measure over non-null values."""
    return mean_of(short)


def revenue() -> Column:
    """Rounded sum of total_amount (never fare) over non-null values."""
    return sum_of("total")


def hourly(cells: DataFrame) -> DataFrame:
    """Hourly metrics: one row per pickup hour present, ordered by hour."""
    return rollup(
        cells,
        ["pickup_hour"],
        {
            "total_trips": total_trips(),
            "avg_fare": avg_of("fare"),
            "avg_distance": avg_of("distance"),
            "avg_tip": avg_of("tip"),
            "avg_duration_minutes": avg_of("minutes"),
            "total_revenue": revenue(),
        },
    ).orderBy("pickup_hour")


def load_cells(bronze: DataFrame) -> DataFrame:
    """Trip cells of the raw layer by load date and pickup hour.

    Rows that the cleaning rules drop have a null hour; they only show that the load exists.
    """
    dated = with_time_features(bronze).withColumn("load_date", F.to_date("load_timestamp"))
    return trip_cells(dated.withColumn("pickup_hour", F.when(passes_all(), F.col("pickup_hour"))), ["load_date", "pickup_hour"])


def hourly_by_load(cells: DataFrame) -> DataFrame:
    """The hourly trips, average fare and revenue as they stood after each load date.

    ``cells`` are those of ``load_cells``, possibly in several parts.  Every load date has
    24 rows; hours without trips so far hold nulls.
    """
    keys = ["load_date", "pickup_hour"]
    hours = F.explode(F.expr("sequence(0L, 23L)")).alias("pickup_hour")
    grid = cells.select("load_date").distinct().select("load_date", hours)
    so_far = Window.partitionBy("pickup_hour").orderBy("load_date")
    totals = grid.join(summarize(cells, keys), keys, "left").select(
        *keys, *[F.sum(c).over(so_far).alias(c) for c in cells.columns if c not in keys]
    )
    return totals.select(
        *keys, total_trips().alias("total_trips"), avg_of("fare").alias("avg_fare"), revenue().alias("total_revenue")
    )


def weekday(cells: DataFrame) -> DataFrame:
    """Weekday metrics: one row per pickup weekday present, Sunday (0) first."""
    out = rollup(
        cells,
        ["pickup_day_of_week"],
        {
            "total_trips": total_trips(),
            "avg_fare": avg_of("fare"),
            "avg_distance": avg_of("distance"),
            "avg_total_amount": avg_of("total"),
            "total_revenue": revenue(),
        },
    )
    return out.select(
        "pickup_day_of_week",
        day_name(F.col("pickup_day_of_week")).alias("day_name"),
        "total_trips",
        "avg_fare",
        "avg_distance",
        "avg_total_amount",
        "total_revenue",
    ).orderBy("pickup_day_of_week")


def payment(cells: DataFrame) -> DataFrame:
    """Payment metrics: one row per payment code (null is its own group)."""
    out = rollup(
        cells,
        ["payment_type"],
        {
            "total_trips": total_trips(),
            "avg_fare": avg_of("fare"),
            "avg_tip": avg_of("tip"),
            "total_revenue": revenue(),
        },
    )
    return out.select(
        "payment_type",
        payment_name(F.col("payment_type")).alias("payment_type_name"),
        "total_trips",
        "avg_fare",
        "avg_tip",
        "total_revenue",
    ).orderBy(F.desc("total_trips"), F.asc_nulls_last("payment_type"))


def grouping_sets(cells: DataFrame) -> DataFrame:
    """Hourly, weekday and payment metrics as one long (dimension, key) table."""
    outputs = {
        "total_trips": total_trips(),
        "avg_fare": avg_of("fare"),
        "avg_distance": avg_of("distance"),
        "avg_tip": avg_of("tip"),
        "avg_total_amount": avg_of("total"),
        "avg_duration_minutes": avg_of("minutes"),
        "total_revenue": revenue(),
    }
    parts = []
    for dimension, key in (
        ("hour", "pickup_hour"),
        ("weekday", "pickup_day_of_week"),
        ("payment", "payment_type"),
    ):
        part = rollup(cells, [key], outputs)
        parts.append(
            part.select(
                F.lit(dimension).alias("dimension"),
                F.col(key).cast("bigint").alias("key_value"),
                *outputs.keys(),
            )
        )
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def weekday_hour_grid(cells: DataFrame) -> DataFrame:
    """Weekday-by-hour grid: at most 168 rows."""
    return rollup(
        cells,
        ["pickup_day_of_week", "pickup_hour"],
        {
            "total_trips": total_trips(),
            "avg_fare": avg_of("fare"),
            "avg_duration_minutes": avg_of("minutes"),
            "total_revenue": revenue(),
        },
    ).orderBy("pickup_day_of_week", "pickup_hour")


def payment_hour_grid(cells: DataFrame) -> DataFrame:
    """Payment-type-by-hour grid; null payment forms its own groups."""
    out = rollup(
        cells,
        ["payment_type", "pickup_hour"],
        {
            "total_trips": total_trips(),
            "avg_fare": avg_of("fare"),
            "avg_tip": avg_of("tip"),
            "total_revenue": revenue(),
        },
    )
    return out.select(
        "payment_type",
        "pickup_hour",
        payment_name(F.col("payment_type")).alias("payment_type_name"),
        "total_trips",
        "avg_fare",
        "avg_tip",
        "total_revenue",
    ).orderBy(F.asc_nulls_last("payment_type"), "pickup_hour")


def pickup_year_profile(bronze: DataFrame) -> DataFrame:
    """Raw and cleaned rows per pickup year; null pickups form one row."""
    return (
        bronze.groupBy(F.year("tpep_pickup_datetime").cast("bigint").alias("pickup_year"))
        .agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.count_if(passes_all()).alias("cleaned_rows"),
        )
        .orderBy(F.asc_nulls_first("pickup_year"))
    )


# Reference SQL (DuckDB dialect) over a view ``bronze_trips``.  Means and sums
# round to cents half away from zero from exact decimal sums, as above.
def cents_sql(value: str, mean: bool) -> str:
    x = f"CAST({value} AS DOUBLE)"
    total = f"sum(TRY_CAST({x} AS DECIMAL(38,9)))"
    units = f"CAST(abs({total}) * 1000000000 AS HUGEINT)"
    d = f"count({value})" if mean else "1"
    exact = f"sign({total}) * ((200 * {units} + {d} * 1000000000) // (2 * {d} * 1000000000)) / 100.0"
    floating = f"round({'avg' if mean else 'sum'}({x}), 2)"
    return (
        f"CASE WHEN count({value}) = 0 THEN NULL "
        f"WHEN count(*) FILTER (WHERE isnan({x}) OR isinf({x})) > 0 THEN {floating} "
        f"ELSE {exact} END"
    )


def avg_sql(value: str) -> str:
    return cents_sql(value, True)


def sum_sql(value: str) -> str:
    return cents_sql(value, False)


_SILVER_CTE = f"WITH silver AS ({CLEANED_TRIPS_SQL})"
_DAY_NAME_SQL = (
    "CASE pickup_day_of_week WHEN 0 THEN 'Sunday' WHEN 1 THEN 'Monday' WHEN 2 THEN 'Tuesday' "
    "WHEN 3 THEN 'Wednesday' WHEN 4 THEN 'Thursday' WHEN 5 THEN 'Friday' "
    "WHEN 6 THEN 'Saturday' END"
)
_PAYMENT_NAME_SQL = (
    "CASE payment_type WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No Charge' "
    "WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided' END"
)

HOURLY_METRICS_SQL = f"""
{_SILVER_CTE}
SELECT pickup_hour, CAST(count(*) AS BIGINT) AS total_trips,
       {avg_sql('fare_amount')} AS avg_fare, {avg_sql('trip_distance')} AS avg_distance,
       {avg_sql('tip_amount')} AS avg_tip,
       {avg_sql('trip_duration_minutes')} AS avg_duration_minutes,
       {sum_sql('total_amount')} AS total_revenue
FROM silver GROUP BY pickup_hour ORDER BY pickup_hour
"""

WEEKDAY_METRICS_SQL = f"""
{_SILVER_CTE}
SELECT pickup_day_of_week, {_DAY_NAME_SQL} AS day_name, CAST(count(*) AS BIGINT) AS total_trips,
       {avg_sql('fare_amount')} AS avg_fare, {avg_sql('trip_distance')} AS avg_distance,
       {avg_sql('total_amount')} AS avg_total_amount,
       {sum_sql('total_amount')} AS total_revenue
FROM silver GROUP BY pickup_day_of_week ORDER BY pickup_day_of_week
"""

PAYMENT_METRICS_SQL = f"""
{_SILVER_CTE}
SELECT payment_type, {_PAYMENT_NAME_SQL} AS payment_type_name,
       CAST(count(*) AS BIGINT) AS total_trips,
       {avg_sql('fare_amount')} AS avg_fare, {avg_sql('tip_amount')} AS avg_tip,
       {sum_sql('total_amount')} AS total_revenue
FROM silver GROUP BY payment_type ORDER BY total_trips DESC, payment_type NULLS LAST
"""

GROUPED_METRICS_SQL = f"""
{_SILVER_CTE}
SELECT CASE WHEN grouping(pickup_hour) = 0 THEN 'hour'
            WHEN grouping(pickup_day_of_week) = 0 THEN 'weekday' ELSE 'payment' END AS dimension,
       CAST(coalesce(CASE WHEN grouping(pickup_hour) = 0 THEN pickup_hour END,
                     CASE WHEN grouping(pickup_day_of_week) = 0 THEN pickup_day_of_week END,
                     payment_type) AS BIGINT) AS key_value,
       CAST(count(*) AS BIGINT) AS total_trips,
       {avg_sql('fare_amount')} AS avg_fare, {avg_sql('trip_distance')} AS avg_distance,
       {avg_sql('tip_amount')} AS avg_tip, {avg_sql('total_amount')} AS avg_total_amount,
       {avg_sql('trip_duration_minutes')} AS avg_duration_minutes,
       {sum_sql('total_amount')} AS total_revenue
FROM silver
GROUP BY GROUPING SETS ((pickup_hour), (pickup_day_of_week), (payment_type))
"""

WEEKDAY_HOUR_GRID_SQL = f"""
{_SILVER_CTE}
SELECT pickup_day_of_week, pickup_hour, CAST(count(*) AS BIGINT) AS total_trips,
       {avg_sql('fare_amount')} AS avg_fare,
       {avg_sql('trip_duration_minutes')} AS avg_duration_minutes,
       {sum_sql('total_amount')} AS total_revenue
FROM silver GROUP BY pickup_day_of_week, pickup_hour ORDER BY 1, 2
"""

PAYMENT_HOUR_GRID_SQL = f"""
{_SILVER_CTE}
SELECT payment_type, pickup_hour, {_PAYMENT_NAME_SQL} AS payment_type_name,
       CAST(count(*) AS BIGINT) AS total_trips,
       {avg_sql('fare_amount')} AS avg_fare, {avg_sql('tip_amount')} AS avg_tip,
       {sum_sql('total_amount')} AS total_revenue
FROM silver GROUP BY payment_type, pickup_hour ORDER BY 1 NULLS LAST, 2
"""

PICKUP_YEAR_PROFILE_SQL = f"""
SELECT CAST(year(tpep_pickup_datetime) AS BIGINT) AS pickup_year,
       CAST(count(*) AS BIGINT) AS raw_rows,
       CAST(count(*) FILTER (WHERE {ALL_RULES_SQL}) AS BIGINT) AS cleaned_rows
FROM bronze_trips GROUP BY 1 ORDER BY 1 NULLS FIRST
"""
