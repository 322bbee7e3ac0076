"""Exact, partition-independent sampling and splitting."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from tripflow.operators import sampling
from tripflow.plans import jobs


def _multiset(df):
    return Counter(tuple(r) for r in df.collect())


def test_sample_is_exact_size_and_a_sub_multiset(spark, small):
    silver = jobs._silver(spark, small)
    sample = sampling.sample_rows(silver, 300)
    assert sample.count() == 300
    everything = _multiset(silver)
    for row, n in _multiset(sample).items():
        assert everything[row] >= n


def test_sample_of_more_than_available_is_everything(spark, small):
    silver = jobs._silver(spark, small)
    assert _multiset(sampling.sample_rows(silver, 10**9)) == _multiset(silver)


def test_sample_does_not_depend_on_partitioning(spark, small):
    silver = jobs._silver(spark, small)
    a = sampling.sample_rows(silver.repartition(1), 250)
    b = sampling.sample_rows(silver.repartition(7, "fare_amount"), 250)
    assert _multiset(a) == _multiset(b)


def test_sample_hours_are_near_their_expected_counts(spark, small):
    silver = jobs._silver(spark, small)
    rows = silver.count()
    n = rows // 3
    sample, counted = sampling.sample_with_size(silver, n)
    assert counted == rows
    population = Counter(r["pickup_hour"] for r in silver.select("pickup_hour").collect())
    drawn = Counter(r["pickup_hour"] for r in sample.select("pickup_hour").collect())
    for hour, size in population.items():
        p = size / rows
        expected = n * p
        sd = math.sqrt(n * p * (1 - p) * (rows - n) / max(rows - 1, 1))
        assert abs(drawn[hour] - expected) <= 4 * sd + 1


def test_repeated_rows_are_separate_candidates(spark):
    # 50 copies of one made-up row and 50 distinct rows; any cut stays exact.
    rows = [(1, 1.0)] * 50 + [(i, float(i)) for i in range(2, 52)]
    df = spark.createDataFrame(rows, "a long, b double")
    for k in (1, 10, 49, 50, 51, 75, 99):
        sample = sampling.sample_rows(df, k)
        assert sample.count() == k
        got = _multiset(sample)
        assert got[(1, 1.0)] <= 50


def test_stored_copies_are_drawn_independently(spark, tmp_path):
    # 50 copies of one made-up row and 50 distinct rows.
    rows = [(1, 1.0)] * 50 + [(i, float(i)) for i in range(2, 52)]
    spark.createDataFrame(rows, "a long, b double").write.parquet(str(tmp_path / "rows"))
    stored = spark.read.parquet(str(tmp_path / "rows")).where("b > 0").select("a", "b")
    drawn = [sampling.sample_rows(stored, 50, seed).where("a = 1").count() for seed in range(8)]
    assert all(abs(n - 25) <= 10 for n in drawn)  # four standard deviations
    moved = sampling.sample_rows(stored.repartition(3), 50, 1)
    assert _multiset(moved) == _multiset(sampling.sample_rows(stored, 50, 1))


def test_narrowing_rounds_when_the_band_is_small(spark, monkeypatch):
    monkeypatch.setattr(sampling, "BAND_LIMIT", 1)
    monkeypatch.setattr(sampling, "_BUCKET_BITS", 2)
    df = spark.range(2000).selectExpr("id", "id * 2 AS twice")
    assert sampling.sample_rows(df, 777).count() == 777
    # A large group of identical rows across the cut still gives exact sizes.
    dup = spark.range(300).selectExpr("1 AS a").unionByName(spark.range(5).selectExpr("id + 2 AS a"))
    for k in (1, 150, 300, 302):
        assert sampling.sample_rows(dup, k).count() == k


@pytest.mark.parametrize("rows, test", [(11, 3), (10, 2), (1, 1), (2, 1), (100000, 20000)])
def test_test_size_is_ceiling_of_a_fifth(rows, test):
    assert sampling.test_size(rows, 0.2) == test


def test_split_is_exact_disjoint_and_complete(spark, small):
    inputs = jobs.model_inputs(spark, small)
    split = sampling.split_rows(inputs, 0.2)
    counts = Counter(r["split"] for r in split.select("split").collect())
    total = inputs.count()
    assert counts["test"] == sampling.test_size(total, 0.2)
    assert counts["train"] == total - counts["test"]
    assert _multiset(split.drop("split")) == _multiset(inputs)


def test_split_of_eleven_rows(spark):
    df = spark.createDataFrame([(i,) for i in range(11)], "a long")
    counts = Counter(r["split"] for r in sampling.split_rows(df).collect())
    assert counts == {"train": 8, "test": 3}


def test_threshold_split_is_near_a_fifth(spark, small):
    inputs = jobs.model_inputs(spark, small)
    split = sampling.split_by_threshold(inputs, 0.2)
    total = inputs.count()
    test = split.where("split = 'test'").count()
    assert abs(test / total - 0.2) <= 0.002 + 3 / math.sqrt(total)


def test_first_rows_are_stable_and_distinct(spark, small):
    inputs = jobs.model_inputs(spark, small)
    a = sampling.first_rows(inputs, 40, "preview")
    b = sampling.first_rows(inputs.repartition(5), 40, "preview")
    assert a.count() == 40 and _multiset(a) == _multiset(b)


def test_copies_at_the_cut_keep_timestamps(spark):
    import datetime as dt

    # Made-up trips: 40 copies of one row plus distinct rows, under a zone with DST.
    ts = dt.datetime(2019, 3, 10, 2, 30)
    rows = [(ts, 1.5)] * 40 + [(ts + dt.timedelta(minutes=i), float(i)) for i in range(1, 41)]
    df = spark.createDataFrame(rows, "t timestamp_ntz, v double")
    for k in (5, 30, 41, 60):
        sample = sampling.sample_rows(df, k)
        got = _multiset(sample)
        assert sum(got.values()) == k
        full = _multiset(df)
        for row, n in got.items():
            assert full[row] >= n
