"""Data-quality views and the per-zone table."""

from __future__ import annotations

import pytest

from support import assert_matches_sql
from tripflow.operators import quality
from tripflow.plans import jobs


@pytest.mark.parametrize(
    "name, sql",
    [
        ("pickup_zone_metrics", quality.ZONE_METRICS_SQL),
        ("total_amount_mismatches", quality.TOTAL_MISMATCHES_SQL),
        ("repeated_raw_rows", quality.REPEATED_ROWS_SQL),
        ("source_partition_timing", quality.PARTITION_TIMING_SQL),
        ("zone_hour_demand", quality.ZONE_HOUR_DEMAND_SQL),
        ("rejects_by_month", quality.REJECTS_BY_MONTH_SQL),
    ],
)
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_quality_matches_sql(spark, request, name, sql, folder):
    path = request.getfixturevalue(folder)
    assert_matches_sql(getattr(jobs, name)(spark, path), path, sql)


def test_zone_table_counts_every_cleaned_trip(spark, odd):
    zones = jobs.pickup_zone_metrics(spark, odd).collect()
    assert sum(r["total_trips"] for r in zones) == jobs._silver(spark, odd).count()
    trips = [r["total_trips"] for r in zones]
    assert trips == sorted(trips, reverse=True)


def test_repeated_rows_account_for_duplicates(spark, odd):
    bronze = jobs._bronze(spark, odd)
    copies = jobs.repeated_raw_rows(spark, odd).collect()
    extra = sum(r["copies"] - 1 for r in copies)
    assert bronze.count() - extra == bronze.distinct().count()


def test_rejects_by_month_add_up_to_rule_failures(spark, odd):
    per_rule = {r["rule"]: r["failed_rows"] for r in jobs.silver_rule_failures(spark, odd).collect()}
    by_month = jobs.rejects_by_month(spark, odd).collect()
    for rule, failed in per_rule.items():
        assert sum(r["failed_rows"] for r in by_month if r["rule"] == rule) == failed
