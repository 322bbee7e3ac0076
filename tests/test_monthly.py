"""Month-wise refreshes: only touched months are written, and all tables equal a full build."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from support import rows_of

from tripflow.operators import cleanse, metrics
from tripflow.plans import tables as t
from tripflow.plans.monthly import MONTH, MonthlyTables
from tripflow.plans.tables import Lakehouse
from tripflow.schemas import SILVER_COLUMNS


@pytest.fixture
def source(spark, small):
    records = spark.read.parquet(os.path.join(small, "trip_records.parquet"))
    return records, spark.read.parquet(os.path.join(small, "source_files.parquet"))


def files_by_month(tables):
    found = tables.trips().select(MONTH, F.col("_metadata.file_path").alias("file")).distinct().collect()
    months = {}
    for month, file in found:
        months.setdefault(month, set()).add(file)
    return months


def assert_full_build(spark, tables):
    trips = cleanse.silver(tables.layer.rows())
    assert rows_of(tables.trips().select(SILVER_COLUMNS)) == rows_of(trips)
    cells = metrics.trip_cells(trips)
    for table, build in ((t.HOURLY, metrics.hourly), (t.DAILY, metrics.weekday), (t.PAYMENT, metrics.payment)):
        assert rows_of(tables.lakehouse.read(spark, table)) == rows_of(build(cells))


def test_redelivered_file_replaces_its_rows_and_only_its_months_are_written(spark, source, tmp_path):
    records, listing = source
    tables = MonthlyTables(spark, Lakehouse(str(tmp_path / "lake"), "monthly"))
    tables.layer.load_all(records, listing)
    assert tables.refresh() and tables.refresh() == []
    assert_full_build(spark, tables)
    before, rejects = files_by_month(tables), tables.layer.rejects().count()

    # Made-up change: one file comes again, its trips a month later and with a bad vendor code in one of three.
    path = records.where("puYear = 2019 AND puMonth = 10").first()["source_file"]
    own = F.col("source_file") == path
    later = {c: F.when(own, F.col(c) + F.expr("INTERVAL 31 DAYS")).otherwise(F.col(c)) for c in ("tpepPickupDateTime", "tpepDropoffDateTime")}
    bad = F.when(own & (F.xxhash64(*records.columns) % 3 == 0), "QXV").otherwise(F.col("vendorID"))
    again = records.withColumns({**later, "vendorID": bad})
    changed = listing.withColumn("md5", F.when(F.col("path") == path, "new").otherwise(F.col("md5")))
    tables.layer.load_due(again, changed, renew=True)

    months = tables.refresh()
    after = files_by_month(tables)
    assert months and {m for m in before | after if before.get(m) != after.get(m)} == set(months)
    assert set(months) < set(before)
    assert_full_build(spark, tables)
    whole = MonthlyTables(spark, Lakehouse(str(tmp_path / "whole"), "whole"))
    whole.layer.load_all(again, changed)
    assert rows_of(whole.layer.rows().drop("load_timestamp")) == rows_of(tables.layer.rows().drop("load_timestamp"))
    assert whole.layer.rejects().count() == tables.layer.rejects().count() == spark.table("monthly_bronze.raw_yellow_tripdata_rejects").count() > rejects
    assert spark.table("monthly_bronze.raw_yellow_tripdata").count() == tables.layer.rows().count() == tables.layer.row_count()
    assert tables.layer.load_due(again, changed, renew=True) is None and tables.refresh() == []

    tables.layer.load_all(records.where("puMonth = 10"), listing)
    assert len(tables.refresh()) < len(before)
    assert_full_build(spark, tables)


def test_stopped_refresh_is_made_up_for(spark, source, tmp_path, monkeypatch):
    records, listing = source
    tables = MonthlyTables(spark, Lakehouse(str(tmp_path / "lake"), "stopped"))
    first = F.regexp_extract("path", "puMonth=([0-9]+)", 1).isin("1", "2", "3")
    tables.layer.load_all(records.where("puMonth < 4"), listing.where(first))
    tables.refresh()
    tables.layer.load_due(records, listing)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(metrics, "hourly", stop)
        with pytest.raises(KeyboardInterrupt):
            tables.refresh()
    assert tables.refresh()
    assert_full_build(spark, tables)


def test_one_month_is_read_from_its_own_files(spark, source, tmp_path):
    tables = MonthlyTables(spark, Lakehouse(str(tmp_path / "lake"), "pruned"))
    tables.layer.load_all(*source)
    month = max(tables.refresh())
    plan = tables.trips().where(F.col(MONTH) == month)._jdf.queryExecution().executedPlan().toString()
    assert MONTH in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_sums_are_made_from_the_written_folders_and_not_in_one_task(spark, source, tmp_path, monkeypatch):
    plans, overwrite = {}, MonthlyTables._overwrite

    def noted(self, table, generation, rows):
        plans[table] = rows._jdf.queryExecution().executedPlan().toString()
        overwrite(self, table, generation, rows)

    monkeypatch.setattr(MonthlyTables, "_overwrite", noted)
    tables = MonthlyTables(spark, Lakehouse(str(tmp_path / "lake"), "sums"))
    tables.layer.load_all(*source)
    tables.refresh()
    plan = plans[t.MONTH_CELLS]
    assert not any(name in plan for name in ("Coalesce", "SinglePartition", "SortMergeJoin"))
    assert MONTH in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert_full_build(spark, tables)


def test_no_trips(spark, source, tmp_path):
    tables = MonthlyTables(spark, Lakehouse(str(tmp_path / "lake"), "none"))
    tables.layer.load_all(source[0].limit(0), source[1])
    assert tables.refresh() == [] and tables.lakehouse.read(spark, t.HOURLY).count() == 0
