"""Refresh jobs, stored tables and the report views over them."""

from __future__ import annotations

import pytest

from support import assert_matches_sql, rows_of
from tripflow.operators import reports
from tripflow.plans import jobs, refresh
from tripflow.plans import tables as t
from tripflow.plans.tables import Lakehouse


def test_transform_refresh_counts_and_rerun(spark, small, tmp_path):
    lakehouse = Lakehouse(str(tmp_path / "lake"))
    first = refresh.transform(spark, jobs._bronze(spark, small), lakehouse)
    assert_matches_sql(first.counts, small, refresh.TRANSFORM_COUNTS_SQL)
    counts = rows_of(first.counts)
    again = refresh.transform(spark, jobs._bronze(spark, small), lakehouse)
    assert rows_of(again.counts) == counts
    hourly = spark.table("gold.hourly_trip_metrics")
    assert hourly.count() == dict(counts)["gold.hourly_trip_metrics"]


def test_full_refresh_counts(spark, small, tmp_path):
    lakehouse = Lakehouse(str(tmp_path / "lake"))
    counts = refresh.full_refresh(
        spark,
        jobs.read_table(spark, small, "trip_records"),
        jobs.read_table(spark, small, "source_files"),
        lakehouse,
    )
    assert_matches_sql(counts, small, refresh.FULL_REFRESH_COUNTS_SQL)
    for table in (t.RAW_TRIPS, t.CLEAN_TRIPS, t.HOURLY, t.DAILY, t.PAYMENT, t.PREDICTIONS,
                  t.MODEL_METRICS):
        assert lakehouse.exists(spark, table)


def test_layer_counts(spark, small):
    assert_matches_sql(jobs.layer_row_counts(spark, small), small, refresh.LAYER_COUNTS_SQL)


def test_prediction_reports(spark, small, tmp_path):
    lakehouse = Lakehouse(str(tmp_path / "lake"))
    result = refresh.train_and_store(spark, jobs._silver(spark, small), lakehouse)
    stored = lakehouse.read(spark, t.PREDICTIONS)
    n = stored.count()
    scatter = reports.actual_vs_predicted(stored)
    assert scatter.count() == min(5000, n) and scatter.columns == ["actual_fare", "predicted_fare"]
    preview = reports.prediction_preview(stored, 100)
    assert preview.count() == min(100, n)
    assert rows_of(preview) == rows_of(reports.prediction_preview(stored.repartition(3), 100))
    small_scatter = reports.actual_vs_predicted(stored, 50)
    assert small_scatter.count() == 50
    by_hour = reports.error_by_hour(stored).collect()
    assert sum(r["rows"] for r in by_hour) == n == result.test_rows


@pytest.mark.parametrize("name", ["report_model_card"])
def test_model_card_report(spark, small, name):
    card = getattr(jobs, name)(spark, small).collect()
    assert len(card) == 1 and card[0]["model_name"] == "LinearRegression_FarePrediction"


def test_full_refresh_on_empty_training_set_keeps_model_tables(spark, small, tmp_path):
    from pyspark.sql import functions as F

    from tripflow.operators.model import EmptyTrainingSet

    lakehouse = Lakehouse(str(tmp_path / "lake"))
    records = jobs.read_table(spark, small, "trip_records")
    listing = jobs.read_table(spark, small, "source_files")
    refresh.full_refresh(spark, records, listing, lakehouse)
    card = rows_of(lakehouse.read(spark, t.MODEL_METRICS))
    predictions = lakehouse.read(spark, t.PREDICTIONS).count()
    # Made-up failure: every fare set to zero, so no trip survives cleaning.
    zero_fares = records.withColumn("fareAmount", F.lit(0.0))
    with pytest.raises(EmptyTrainingSet):
        refresh.full_refresh(spark, zero_fares, listing, lakehouse)
    assert rows_of(lakehouse.read(spark, t.MODEL_METRICS)) == card
    assert lakehouse.read(spark, t.PREDICTIONS).count() == predictions
    assert lakehouse.read(spark, t.CLEAN_TRIPS).count() == 0


def test_command_line_lists_and_runs_jobs(spark, small, capsys):
    from tripflow.__main__ import main

    main(["list"])
    listed = capsys.readouterr().out
    assert "gold_hourly" in listed and "full_refresh" in listed
    main(["job", "report_hourly_volume", small, "--show", "3"])
    shown = capsys.readouterr().out
    assert "pickup_hour" in shown and "total_trips" in shown


def test_command_line_refresh_skips_broken_files(spark, small, tmp_path, capsys):
    from tripflow.__main__ import main

    part = tmp_path / "yellow" / "puYear=2019" / "puMonth=1"
    source = jobs.read_table(spark, small, "trip_records").drop("source_file", "puYear", "puMonth")
    source.write.parquet(str(part))
    # A made-up object that is no Parquet file, and a note beside the folders.
    (part / "broken.parquet").write_bytes(b"no parquet file")
    (tmp_path / "yellow" / "README.TXT").write_text("about these files")
    main(["refresh", "--source", str(tmp_path / "yellow"), "--lakehouse", str(tmp_path / "lake"), "--database", "cli"])
    shown = capsys.readouterr().out
    assert "unreadable" in shown and "cli_gold.model_metrics" in shown
    stored = spark.table("cli_bronze.raw_yellow_tripdata").count()
    assert stored + spark.table("cli_bronze.raw_yellow_tripdata_rejects").count() == source.count()
