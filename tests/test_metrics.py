"""Metrics tables, grids and report series."""

from __future__ import annotations

import datetime as dt

import pytest

from support import assert_matches_sql
from tripflow.operators import metrics, reports
from tripflow.plans import jobs
from tripflow.schemas import SILVER_SCHEMA


@pytest.mark.parametrize(
    "name, sql",
    [
        ("gold_hourly", metrics.HOURLY_METRICS_SQL),
        ("gold_weekday", metrics.WEEKDAY_METRICS_SQL),
        ("gold_payment", metrics.PAYMENT_METRICS_SQL),
        ("gold_grouping_sets", metrics.GROUPED_METRICS_SQL),
        ("hourly_weekday_metrics", metrics.WEEKDAY_HOUR_GRID_SQL),
        ("payment_hour_metrics", metrics.PAYMENT_HOUR_GRID_SQL),
        ("pickup_year_profile", metrics.PICKUP_YEAR_PROFILE_SQL),
        ("dashboard_kpis", reports.KPIS_SQL),
        ("report_hourly_volume", reports.HOURLY_VOLUME_SQL),
        ("report_hourly_fare_tip", reports.HOURLY_FARE_TIP_SQL),
        ("report_weekday_chart", reports.WEEKDAY_CHART_SQL),
        ("report_payment_chart", reports.PAYMENT_CHART_SQL),
    ],
)
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_metrics_match_sql(spark, request, name, sql, folder):
    path = request.getfixturevalue(folder)
    assert_matches_sql(getattr(jobs, name)(spark, path), path, sql)


def _silver_row(hour, payment, fare, total, tip=None):
    row = {f.name: None for f in SILVER_SCHEMA.fields}
    row.update(
        pickup_hour=hour, pickup_day_of_week=2, payment_type=payment, fare_amount=fare,
        trip_distance=1.0, total_amount=total, tip_amount=tip, trip_duration_minutes=5,
        tpep_pickup_datetime=dt.datetime(2019, 1, 1, hour),
    )
    return tuple(row[f.name] for f in SILVER_SCHEMA.fields)


def test_half_cent_means_round_away_from_zero(spark):
    # Made-up fares whose mean is exactly 4.265 and totals summing to -0.005.
    rows = [_silver_row(3, 1, 4.26, -0.005), _silver_row(3, 1, 4.27, None)]
    cells = metrics.trip_cells(spark.createDataFrame(rows, SILVER_SCHEMA))
    out = metrics.hourly(cells).first()
    assert out["avg_fare"] == 4.27
    assert out["total_revenue"] == -0.01
    assert out["avg_tip"] is None


def test_order_and_shapes(spark, odd):
    hourly = [r["pickup_hour"] for r in jobs.gold_hourly(spark, odd).collect()]
    assert hourly == sorted(hourly) and len(hourly) <= 24
    weekday = [r["pickup_day_of_week"] for r in jobs.gold_weekday(spark, odd).collect()]
    assert weekday == sorted(weekday)
    payment = jobs.gold_payment(spark, odd).collect()
    trips = [r["total_trips"] for r in payment]
    assert trips == sorted(trips, reverse=True)
    names = [r["day_name"] for r in reports.weekday_chart(jobs.gold_weekday(spark, odd)).collect()]
    assert names[0] == "Sunday" or "Sunday" not in names


def test_every_table_counts_every_cleaned_row(spark, odd):
    silver_rows = jobs._silver(spark, odd).count()
    for name in ("gold_hourly", "gold_weekday", "gold_payment", "hourly_weekday_metrics",
                 "payment_hour_metrics"):
        total = sum(r["total_trips"] for r in getattr(jobs, name)(spark, odd).collect())
        assert total == silver_rows, name
    kpis = jobs.dashboard_kpis(spark, odd).first()
    assert kpis["total_trips"] == silver_rows


def test_grouping_sets_agree_with_single_tables(spark, small):
    long = {(r["dimension"], r["key_value"]): r for r in jobs.gold_grouping_sets(spark, small).collect()}
    for r in jobs.gold_hourly(spark, small).collect():
        g = long[("hour", r["pickup_hour"])]
        assert (g["total_trips"], g["avg_fare"], g["total_revenue"]) == (
            r["total_trips"], r["avg_fare"], r["total_revenue"])
    for r in jobs.gold_payment(spark, small).collect():
        g = long[("payment", r["payment_type"])]
        assert (g["total_trips"], g["avg_tip"]) == (r["total_trips"], r["avg_tip"])


def test_kpis_of_empty_hourly_table(spark):
    empty = metrics.hourly(metrics.trip_cells(spark.createDataFrame([], SILVER_SCHEMA)))
    row = reports.kpis(empty).first()
    assert (row["total_trips"], row["avg_fare"], row["total_revenue"]) == (0, None, 0.0)


def test_payment_chart_ties_break_by_code_with_null_last(spark):
    rows = [_silver_row(1, code, 10.0, 12.0) for code in (None, 9, 2)]
    cells = metrics.trip_cells(spark.createDataFrame(rows, SILVER_SCHEMA))
    chart = reports.payment_chart(metrics.payment(cells)).collect()
    assert [r["payment_type_name"] for r in chart] == ["Cash", None, None]
    table = metrics.payment(cells).collect()
    assert [r["payment_type"] for r in table] == [2, 9, None]


def test_results_do_not_depend_on_partitioning(spark, small):
    silver = jobs._silver(spark, small)
    one = metrics.hourly(metrics.trip_cells(silver.repartition(1))).collect()
    many = metrics.hourly(metrics.trip_cells(silver.repartition(13, "fare_amount"))).collect()
    assert one == many


def test_very_large_values_stay_in_the_mean(spark):
    from tripflow.operators import metrics

    rows = [(1, 10.0), (1, 1e30)]
    df = spark.createDataFrame(rows, "pickup_hour int, fare_amount double")
    for column in metrics.MEASURES.values():
        if column not in df.columns:
            df = df.withColumn(column, df["fare_amount"])
    cells = metrics.trip_cells(df, ["pickup_hour"])
    assert cells.select(metrics.mean_of("fare")).first()[0] == 5e29
