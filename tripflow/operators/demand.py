"""Demand, travel times and prices per zone and hour of the cleaned trips.

Trips are folded to counts before they are shifted, ranked or accumulated, so
one busy zone or hour costs no more than its number of distinct values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.time import MICROS_PER_HOUR, clock_micros, hour_start
from tripflow.operators.cleanse import CLEANED_TRIPS_SQL, DROPOFF, PICKUP

_MICROS_PER_MINUTE = MICROS_PER_HOUR // 60
_HOURS_PER_WEEK = 7 * 24
# A forecast averages the same hour of this many earlier weeks.
FORECAST_WEEKS = 4


def fare_per_mile(silver: DataFrame, least_miles: float = 0.1) -> DataFrame:
    """Per pickup zone: trips of at least ``least_miles``, and all their fares over all their miles."""
    return (
        silver.where(F.col("trip_distance") >= least_miles)
        .groupBy("pu_location_id")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            (F.sum("fare_amount") / F.sum("trip_distance")).alias("fare_per_mile"),
        )
    )


def zone_pair_minutes(silver: DataFrame) -> DataFrame:
    """Per pickup and drop-off zone: trips, and their median and 90th percentile of minutes.

    Both are durations that occur: the smallest that a half, or nine tenths,
    of the trips don't exceed.  Integer counts decide, so no rounding can.
    """
    pair = ["pu_location_id", "do_location_id"]
    minutes = "trip_duration_minutes"
    counts = silver.groupBy(*pair, minutes).agg(F.count(F.lit(1)).alias("n"))
    ranked = counts.withColumns(
        {
            "up_to": F.sum("n").over(Window.partitionBy(*pair).orderBy(minutes)),
            "total": F.sum("n").over(Window.partitionBy(*pair)),
        }
    )
    return ranked.groupBy(*pair).agg(
        F.sum("n").alias("trips"),
        F.min(F.when(F.col("up_to") * 2 >= F.col("total"), F.col(minutes))).alias("median_minutes"),
        F.min(F.when(F.col("up_to") * 10 >= F.col("total") * 9, F.col(minutes))).alias("p90_minutes"),
    )


def trips_in_progress(silver: DataFrame) -> DataFrame:
    """Per clock hour: the most trips under way at one instant, and their average number.

    A trip counts from its pickup up to, but not at, its drop-off.  It is cut
    at the full hours; each piece adds one at its start and takes one away at
    its end.  Changes are added up per instant, then per minute, then per hour,
    so that no task has to order all changes of a busy hour.
    """
    hour = F.col("hour")
    start, end = clock_micros(F.col(PICKUP)), clock_micros(F.col(DROPOFF))
    pieces = (
        silver.select(start.alias("start"), end.alias("end"))
        .withColumn("hour", F.explode(F.expr(f"sequence(start div {MICROS_PER_HOUR}, (end - 1) div {MICROS_PER_HOUR})")))
        .select(
            "hour",
            F.greatest("start", hour * MICROS_PER_HOUR).alias("start"),
            F.least("end", (hour + 1) * MICROS_PER_HOUR).alias("end"),
        )
    )
    changes = pieces.select(
        "hour",
        F.inline(
            F.array(
                F.struct(F.col("start").alias("at"), F.lit(1).alias("change"), (F.col("end") - F.col("start")).alias("micros")),
                F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"), F.lit(0).cast("bigint").alias("micros")),
            )
        ),
    ).where(F.col("at") < (hour + 1) * MICROS_PER_HOUR)
    instants = changes.groupBy("hour", F.expr(f"at div {_MICROS_PER_MINUTE}").alias("minute"), "at").agg(
        F.sum("change").alias("change"), F.sum("micros").alias("micros")
    )
    within_minute = Window.partitionBy("hour", "minute").orderBy("at")
    minutes = (
        instants.withColumn("level", F.sum("change").over(within_minute))
        .groupBy("hour", "minute")
        .agg(F.max("level").alias("peak"), F.sum("change").alias("change"), F.sum("micros").alias("micros"))
    )
    before = F.sum("change").over(Window.partitionBy("hour").orderBy("minute")) - F.col("change")
    return (
        minutes.withColumn("peak", F.col("peak") + before)
        .groupBy("hour")
        .agg(F.max("peak").alias("peak_trips"), (F.sum("micros") / MICROS_PER_HOUR).alias("average_trips"))
        .select(hour_start(hour).alias("hour_start"), "peak_trips", "average_trips")
    )


def zone_forecast(silver: DataFrame, year: int = 2019) -> DataFrame:
    """Per pickup zone and hour: trips expected from the four weeks before, and actual trips.

    Covers the hours of ``year`` that have four weeks before them, and one
    week more, whose actual trips are null.  Hours without either have no row.
    """
    hour = F.expr(f"at div {MICROS_PER_HOUR}")
    trips = (
        silver.where(F.year(PICKUP) == year)
        .select("pu_location_id", clock_micros(F.col(PICKUP)).alias("at"))
        .groupBy("pu_location_id", hour.alias("hour"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    # Each count is the actual demand of its hour and part of four forecasts.
    weeks = F.explode(F.sequence(F.lit(0), F.lit(FORECAST_WEEKS))).alias("weeks")
    earlier = F.col("weeks") > 0
    shifted = (
        trips.select("*", weeks)
        .groupBy("pu_location_id", (F.col("hour") + F.col("weeks") * _HOURS_PER_WEEK).alias("hour"))
        .agg(
            F.sum(F.when(earlier, F.col("trips")).otherwise(0)).alias("before"),
            F.sum(F.when(earlier, 0).otherwise(F.col("trips"))).alias("actual"),
        )
        .withColumn("hour_start", hour_start(F.col("hour")))
    )
    day = F.to_date("hour_start")
    first = F.date_add(F.make_date(F.lit(year), F.lit(1), F.lit(1)), 7 * FORECAST_WEEKS)
    next_year = F.make_date(F.lit(year + 1), F.lit(1), F.lit(1))
    return shifted.where((day >= first) & (day < F.date_add(next_year, 7))).select(
        "pu_location_id",
        "hour_start",
        (F.col("before") / FORECAST_WEEKS).alias("forecast_trips"),
        F.when(day < next_year, F.col("actual")).alias("actual_trips"),
    )


def taxi_reserve(silver: DataFrame) -> DataFrame:
    """Per zone and day: pickups, drop-offs, and free taxis needed at midnight to serve every pickup.

    A taxi waits in the zone where it dropped off, and one that arrives at a
    pickup's instant can take it.  The need is the largest lead of pickups over
    drop-offs at any instant of the day.  Leads are taken within minutes first,
    so that no task has to order all trips of a busy zone.  Null is a zone of its own.
    """
    zone_day = ["zone_id", "day"]

    def ends(zone: str, time: str, pickups: int) -> Column:
        return F.struct(
            F.col(zone).alias("zone_id"),
            F.to_date(time).alias("day"),
            clock_micros(F.col(time)).alias("at"),
            F.lit(pickups).alias("pickups"),
            F.lit(1 - pickups).alias("dropoffs"),
        )

    trip_ends = silver.select(F.inline(F.array(ends("pu_location_id", PICKUP, 1), ends("do_location_id", DROPOFF, 0))))
    counts = [F.sum(c).alias(c) for c in ("pickups", "dropoffs")]
    instants = trip_ends.groupBy(*zone_day, F.expr(f"at div {_MICROS_PER_MINUTE}").alias("minute"), "at").agg(*counts)
    lead = F.col("pickups") - F.col("dropoffs")
    within_minute = Window.partitionBy(*zone_day, "minute").orderBy("at")
    minutes = (
        instants.withColumn("lead", F.sum(lead).over(within_minute))
        .groupBy(*zone_day, "minute")
        .agg(F.max("lead").alias("lead"), *counts)
    )
    before = F.sum(lead).over(Window.partitionBy(*zone_day).orderBy("minute")) - lead
    return (
        minutes.withColumn("lead", F.col("lead") + before)
        .groupBy(*zone_day)
        .agg(*counts, F.greatest(F.max("lead"), F.lit(0)).cast("bigint").alias("taxis_needed"))
    )


# Reference SQL (DuckDB dialect) over a view ``bronze_trips``.
FARE_PER_MILE_SQL = f"""
SELECT pu_location_id, CAST(count(*) AS BIGINT) AS trips,
       sum(fare_amount) / sum(trip_distance) AS fare_per_mile
FROM ({CLEANED_TRIPS_SQL}) WHERE trip_distance >= 0.1 GROUP BY pu_location_id
"""

ZONE_PAIR_MINUTES_SQL = f"""
SELECT pu_location_id, do_location_id, CAST(count(*) AS BIGINT) AS trips,
       list_sort(list(trip_duration_minutes))[(count(*) + 1) // 2] AS median_minutes,
       list_sort(list(trip_duration_minutes))[(count(*) * 9 + 9) // 10] AS p90_minutes
FROM ({CLEANED_TRIPS_SQL}) GROUP BY pu_location_id, do_location_id
"""

TRIPS_IN_PROGRESS_SQL = f"""
WITH trips AS (
  SELECT tpep_pickup_datetime AS s, tpep_dropoff_datetime AS e FROM ({CLEANED_TRIPS_SQL})
), pieces AS (
  SELECT h AS hour_start, greatest(s, h) AS s, least(e, h + INTERVAL 1 HOUR) AS e
  FROM (SELECT *, unnest(generate_series(date_trunc('hour', s), e, INTERVAL 1 HOUR)) AS h FROM trips)
  WHERE h < e
), levels AS (
  SELECT a.hour_start, a.s, count(*) AS n
  FROM (SELECT DISTINCT hour_start, s FROM pieces) a
  JOIN pieces b ON a.hour_start = b.hour_start AND b.s <= a.s AND a.s < b.e
  GROUP BY ALL
)
SELECT hour_start, CAST(max(n) AS BIGINT) AS peak_trips, any_value(average) AS average_trips
FROM levels JOIN (
  SELECT hour_start, sum(epoch_us(e) - epoch_us(s)) / 3600000000 AS average FROM pieces GROUP BY 1
) USING (hour_start) GROUP BY hour_start
"""

ZONE_FORECAST_SQL = f"""
WITH demand AS (
  SELECT pu_location_id AS zone, date_trunc('hour', tpep_pickup_datetime) AS h, count(*) AS n
  FROM ({CLEANED_TRIPS_SQL}) WHERE year(tpep_pickup_datetime) = 2019 GROUP BY ALL
), hours AS (
  SELECT DISTINCT zone, h + to_days(CAST(d AS INTEGER)) AS h FROM demand, unnest([0, 7, 14, 21, 28]) t(d)
)
SELECT zone AS pu_location_id, h AS hour_start,
       coalesce((SELECT sum(n) FROM demand d WHERE d.zone IS NOT DISTINCT FROM hours.zone AND
                 d.h IN (hours.h - INTERVAL 7 DAY, hours.h - INTERVAL 14 DAY,
                         hours.h - INTERVAL 21 DAY, hours.h - INTERVAL 28 DAY)), 0) / 4 AS forecast_trips,
       CASE WHEN h < '2020-01-01' THEN CAST(coalesce((SELECT sum(n) FROM demand d
            WHERE d.zone IS NOT DISTINCT FROM hours.zone AND d.h = hours.h), 0) AS BIGINT) END AS actual_trips
FROM hours WHERE h >= '2019-01-29' AND h < '2020-01-08'
"""

TAXI_RESERVE_SQL = f"""
WITH trips AS ({CLEANED_TRIPS_SQL}), ends AS (
  SELECT pu_location_id AS zone_id, tpep_pickup_datetime AS t, 1 AS pickup FROM trips
  UNION ALL SELECT do_location_id, tpep_dropoff_datetime, 0 FROM trips
), leads AS (
  SELECT *, CAST(t AS DATE) AS day,
         sum(2 * pickup - 1) OVER (PARTITION BY zone_id, CAST(t AS DATE) ORDER BY t) AS lead_now
  FROM ends
)
SELECT zone_id, day, CAST(sum(pickup) AS BIGINT) AS pickups, CAST(sum(1 - pickup) AS BIGINT) AS dropoffs,
       CAST(greatest(max(lead_now), 0) AS BIGINT) AS taxis_needed
FROM leads GROUP BY zone_id, day
"""
