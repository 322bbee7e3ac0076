"""Following a location: every file counts once, across batches and restarts."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest
from tripflow.plans.tables import Lakehouse
from tripflow.streaming import arrivals
from tripflow.streaming.arrivals import follow_location


def test_batches_are_limited_by_the_size_of_their_files(spark, small, tmp_path, monkeypatch):
    source = pq.read_table(os.path.join(small, "trip_records.parquet")).drop_columns(["source_file", "puYear", "puMonth"])
    part = tmp_path / "yellow" / "puYear=2019" / "puMonth=1"
    part.mkdir(parents=True)
    for name in "abc":
        pq.write_table(source.slice(0, 50), part / f"{name}.parquet")
    monkeypatch.setattr(arrivals, "BYTES_PER_TRIGGER", 2 * (part / "a.parquet").stat().st_size)
    tables = follow_location(spark, str(tmp_path / "yellow"), Lakehouse(str(tmp_path / "lake"), "sizes"))
    assert sorted(tables.layer.entries([load]).count() for load in tables.layer.loads()) == [1, 2]
