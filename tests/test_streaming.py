"""Streams over raw-layer files: equal to the batch result, exactly once across restarts."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from support import normalize, rows_of
from tripflow.operators import cleanse, metrics
from tripflow.plans import jobs
from tripflow.plans.tables import Lakehouse
from tripflow.streaming import live


def _arrive(spark, odd, folder, part):
    """Append one third of the raw layer to ``folder`` as new files."""
    bronze = jobs._bronze(spark, odd)
    slice_ = bronze.where(F.abs(F.xxhash64(*bronze.columns)) % 3 == part)
    slice_.write.mode("append").parquet(folder)


def _bag(df):
    return Counter(tuple(normalize(v) for v in r) for r in df.collect())


def test_clean_stream_equals_batch_across_restarts(spark, odd, tmp_path):
    source = str(tmp_path / "raw")
    lakehouse = Lakehouse(str(tmp_path / "lake"))
    _arrive(spark, odd, source, 0)
    live.clean_stream(spark, source, lakehouse)
    _arrive(spark, odd, source, 1)
    _arrive(spark, odd, source, 2)
    live.clean_stream(spark, source, lakehouse)
    out = live.clean_stream(spark, source, lakehouse)  # a rerun with nothing new
    assert _bag(out) == _bag(cleanse.silver(jobs._bronze(spark, odd)))


def test_hourly_stream_equals_batch(spark, odd, tmp_path):
    source = str(tmp_path / "raw")
    lakehouse = Lakehouse(str(tmp_path / "lake"))
    _arrive(spark, odd, source, 2)
    live.hourly_stream(spark, source, lakehouse)
    _arrive(spark, odd, source, 0)
    _arrive(spark, odd, source, 1)
    out = live.hourly_stream(spark, source, lakehouse)
    batch = metrics.hourly(metrics.trip_cells(cleanse.silver(jobs._bronze(spark, odd))))
    assert rows_of(out) == rows_of(batch)


def test_clean_stream_restarts_when_its_output_is_gone(spark, odd, tmp_path):
    source = str(tmp_path / "raw")
    _arrive(spark, odd, source, 0)
    first = Lakehouse(str(tmp_path / "lake-a"))
    live.clean_stream(spark, source, first)
    # A new, empty output location must not inherit the first one's progress.
    second = Lakehouse(str(tmp_path / "lake-b"))
    out = live.clean_stream(spark, source, second)
    bronze = jobs._bronze(spark, odd)
    third = bronze.where(F.abs(F.xxhash64(*bronze.columns)) % 3 == 0)
    assert _bag(out) == _bag(cleanse.silver(third))


def test_clean_stream_rebuilds_a_wiped_output(spark, odd, tmp_path):
    import shutil

    source = str(tmp_path / "raw")
    _arrive(spark, odd, source, 1)
    lake_root = tmp_path / "lake"
    lakehouse = Lakehouse(str(lake_root))
    live.clean_stream(spark, source, lakehouse)
    shutil.rmtree(lake_root)  # the test's own output folder, made above
    out = live.clean_stream(spark, source, lakehouse)
    bronze = jobs._bronze(spark, odd)
    part = bronze.where(F.abs(F.xxhash64(*bronze.columns)) % 3 == 1)
    assert _bag(out) == _bag(cleanse.silver(part))


def test_hourly_table_is_rebuilt_from_stored_totals(spark, odd, tmp_path):
    import shutil

    from tripflow.plans import tables as t

    source = str(tmp_path / "raw")
    lakehouse = Lakehouse(str(tmp_path / "lake"))
    _arrive(spark, odd, source, 0)
    first = rows_of(live.hourly_stream(spark, source, lakehouse))
    shutil.rmtree(lakehouse.path(t.HOURLY))  # the test's own output table, made above
    again = live.hourly_stream(spark, source, lakehouse)
    assert rows_of(again) == first


def test_stream_checkpoint_is_stable_across_applications(spark, tmp_path):
    from tripflow.plans.state import stream_checkpoint

    out = str(tmp_path / "out")
    first = stream_checkpoint(spark, "src", out, "silver")
    assert first == stream_checkpoint(spark, "src", out, "silver")
    current = spark.sparkContext.getCheckpointDir() or ""
    # Not inside this application's own checkpoint folder, which a later run won't see.
    assert not current or not first.startswith(current.rstrip("/") + "/")


def test_streams_read_a_folder_named_like_a_file_and_start_afresh(spark, odd, tmp_path):
    import shutil

    source = str(tmp_path / "bronze_trips.parquet")
    jobs._bronze(spark, odd).repartition(3).write.parquet(source)
    lakehouse = Lakehouse(str(tmp_path / "lake"))
    expected = rows_of(jobs.gold_hourly(spark, odd))
    assert _bag(live.clean_stream(spark, source, lakehouse)) == _bag(jobs._silver(spark, odd))
    assert rows_of(live.hourly_stream(spark, source, lakehouse)) == expected
    shutil.rmtree(tmp_path / "lake" / "gold")  # the test's own output tables, made above
    assert rows_of(live.hourly_stream(spark, source, lakehouse)) == expected
