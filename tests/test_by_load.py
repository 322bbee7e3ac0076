"""The hourly metrics by load: an update reads only new files and equals a full build."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from support import assert_matches_sql, rows_of

from tripflow.operators import metrics, reports
from tripflow.plans import by_load, jobs
from tripflow.plans.tables import Lakehouse


def test_figures_match_sql(spark, small, odd):
    for folder in (small, odd):
        assert_matches_sql(jobs.kpis_by_load(spark, folder), folder, reports.KPIS_BY_LOAD_SQL)


def test_new_loads_are_added_and_changed_files_read_again(spark, small, tmp_path, monkeypatch):
    rows = spark.read.parquet(os.path.join(small, "bronze_trips.parquet"))
    dates = [r[0] for r in rows.select(F.to_date("load_timestamp")).distinct().orderBy(F.col("to_date(load_timestamp)")).collect()]
    raw, lakehouse, read = str(tmp_path / "raw"), Lakehouse(str(tmp_path / "lake"), "by_load"), []
    cells_of = metrics.load_cells
    monkeypatch.setattr(metrics, "load_cells", lambda df: read.append(df.count()) or cells_of(df))

    def update():
        return rows_of(by_load.hourly_by_load(spark, raw, lakehouse))

    for date in dates:
        load = rows.where(F.to_date("load_timestamp") == date)
        load.write.mode("append").parquet(raw)
        found = update()
        assert read.pop() == load.count() and update() == found and not read
    assert found == rows_of(metrics.hourly_by_load(cells_of(rows)))

    rows.where(F.to_date("load_timestamp") == dates[0]).write.mode("overwrite").parquet(raw)
    assert len(update()) == 24 and len(read) == 1
