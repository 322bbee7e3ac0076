"""Table versions: readers keep their data, and half-written versions don't count."""

from __future__ import annotations

import os

from tripflow.plans import tables as t
from tripflow.plans.tables import Lakehouse


def test_a_frame_stays_readable_when_its_table_is_replaced(spark, tmp_path):
    lakehouse = Lakehouse(str(tmp_path), "versions")
    old = lakehouse.replace(spark, t.HOURLY, spark.range(3))
    new = lakehouse.replace(spark, t.HOURLY, spark.range(5))
    assert (old.count(), new.count(), lakehouse.read(spark, t.HOURLY).count()) == (3, 5, 5)
    assert spark.table(lakehouse.name(t.HOURLY)).count() == 5


def test_a_write_that_stops_halfway_leaves_the_table(spark, tmp_path):
    lakehouse = Lakehouse(str(tmp_path), "versions")
    assert not lakehouse.exists(spark, t.HOURLY)
    os.makedirs(f"{lakehouse.path(t.HOURLY)}/version-00000000000000000001-x/_temporary")
    assert not lakehouse.exists(spark, t.HOURLY)
    lakehouse.replace(spark, t.HOURLY, spark.range(3))
    os.makedirs(f"{lakehouse.path(t.HOURLY)}/version-99999999999999999999-x/_temporary")
    assert lakehouse.read(spark, t.HOURLY).count() == 3
