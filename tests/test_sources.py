"""Source scope, typed raw layer, rejects, per-file outcomes and mixed-type files."""

from __future__ import annotations

import datetime as dt

import os

import pytest
from pyspark.sql import functions as F

from support import assert_matches_sql
from tripflow.plans import jobs, refresh
from tripflow.plans.tables import Lakehouse
from tripflow.sources import records


@pytest.mark.parametrize(
    "name, sql",
    [
        ("scan_year_partition", records.SCOPED_RECORDS_SQL),
        ("list_source_files", records.LISTED_OBJECTS_SQL),
        ("unreadable_source_files", records.UNREADABLE_OBJECTS_SQL),
    ],
)
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_sources_match_sql(spark, request, name, sql, folder):
    path = request.getfixturevalue(folder)
    assert_matches_sql(getattr(jobs, name)(spark, path), path, sql)


@pytest.mark.parametrize(
    "path, january",
    [
        ("yellow/puYear=2019/puMonth=1/part-0.parquet", True),
        ("yellow/puYear=2019/puMonth=10/part-0.parquet", False),
        ("yellow/puYear=2019/puMonth=12/part-0.parquet", False),
        ("yellow/puYear=2019/puMonth=1/_committed_123", False),
        ("yellow/puYear=2019/puMonth=1/part-0.PARQUET", False),
        ("yellow/puYear=2019/puMonth=1/part-0.parquet.tmp", False),
        ("yellow/_SUCCESS", False),
    ],
)
def test_listing_pattern_matches_whole_paths(spark, path, january):
    df = spark.createDataFrame([(path,)], "path string")
    hit = df.where(records.full_match(F.col("path"), records.LIST_PATTERN)).count()
    assert hit == (1 if january else 0)


def test_unreadable_magic_in_hex(spark):
    listing = spark.createDataFrame(
        [
            ("yellow/puYear=2019/puMonth=2/a.parquet", 10, "x", dt.datetime(2026, 1, 1), b"PAR1"),
            ("yellow/puYear=2019/puMonth=2/b.parquet", 3, "y", dt.datetime(2026, 1, 1), b""),
            ("yellow/puYear=2019/puMonth=2/c.parquet", 9, "z", dt.datetime(2026, 1, 1), b'{"ad'),
        ],
        "path string, size_bytes long, md5 string, last_modified timestamp_ntz, magic binary",
    )
    got = {r["path"][-9:]: r["magic_hex"] for r in records.unreadable_objects(listing).collect()}
    assert got == {"b.parquet": "", "c.parquet": "7b226164"}


def test_live_location_prunes_partitions(spark, tmp_path):
    # Made-up rows written as a Hive-partitioned location.
    root = str(tmp_path / "yellow")
    df = spark.createDataFrame(
        [("1", 2018, 12), ("2", 2019, 1), ("3", 2019, 10), ("4", 2020, 1)],
        "vendorID string, puYear int, puMonth int",
    )
    df.write.partitionBy("puYear", "puMonth").parquet(root)
    read = records.read_location(spark, root, years=[2019])
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "puYear" in plan.split("PartitionFilters")[1]
    got = sorted(r["source_file"].split("/")[1] for r in read.collect())
    assert got == ["puMonth=1", "puMonth=10"]
    scoped = read.where(records.full_match(F.col("source_file"), records.LIST_PATTERN))
    assert [r["vendorID"] for r in scoped.collect()] == ["2"]


def test_catalog_entry_follows_schema_changes(spark, tmp_path):
    lakehouse = Lakehouse(str(tmp_path / "lake"))
    lakehouse.replace(spark, ("gold", "shape_probe"), spark.createDataFrame([(1,)], "a long"))
    lakehouse.replace(spark, ("gold", "shape_probe"), spark.createDataFrame([("x", 2.0)], "b string, c double"))
    assert spark.table("gold.shape_probe").columns == ["b", "c"]


def test_live_listing_reads_magic_and_checksums(spark, tmp_path):
    import hashlib

    # Made-up objects: one Parquet file, one text file posing as Parquet, one marker.
    root = tmp_path / "yellow"
    spark.createDataFrame([(1,)], "a int").coalesce(1).write.parquet(str(root / "puYear=2019" / "puMonth=1"))
    bogus = root / "puYear=2019" / "puMonth=1" / "broken.parquet"
    bogus.write_bytes(b'{"ad": 1}')
    listing = records.list_location(spark, str(root), checksums=True)
    rows = {r["path"]: r for r in listing.collect()}
    broken = rows["puYear=2019/puMonth=1/broken.parquet"]
    assert bytes(broken["magic"]) == b'{"ad' and broken["size_bytes"] == 9
    assert broken["md5"] == hashlib.md5(b'{"ad": 1}').hexdigest()
    parquet = [p for p in rows if p.endswith(".parquet") and "part-" in p]
    assert parquet and bytes(rows[parquet[0]]["magic"]) == b"PAR1"
    unreadable = records.unreadable_objects(listing).collect()
    assert [r["path"] for r in unreadable] == ["puYear=2019/puMonth=1/broken.parquet"]


@pytest.mark.parametrize("pattern, partitions", [
    (r".*puYear=2019/.*\.parquet", {"puYear": "2019"}),
    (r"yellow/puYear=2019/puMonth=1/.*\.parquet", {"puYear": "2019", "puMonth": "1"}),
    (r".*puYear=(2018|2019)/.*", {}),
    (r".*\.parquet", {}),
])
def test_partition_values_of_a_pattern(pattern, partitions):
    assert records.pattern_partitions(pattern) == partitions


def test_scope_skips_other_years_in_the_scan(spark, small, tmp_path):
    rows = spark.read.parquet(os.path.join(small, "trip_records.parquet"))
    chosen = records.LoadScope().matching(rows)
    assert "EqualTo(puYear,2019)" in chosen._jdf.queryExecution().toString()
    assert chosen.count() == rows.where(records.full_match(rows["source_file"], records.LOAD_PATTERN)).count()
    rows.drop("source_file").write.partitionBy("puYear", "puMonth").parquet(str(tmp_path / "yellow"))
    live = records.LoadScope().matching(records.read_location(spark, str(tmp_path / "yellow")))
    scan = next(x for x in live._jdf.queryExecution().executedPlan().toString().split("\n") if "PartitionFilters" in x)
    assert "puYear" in scan.split("PartitionFilters: [")[1].split("]")[0]
    assert live.count() == rows.where("puYear = 2019").count()
