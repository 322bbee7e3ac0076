"""Cleaned trips and metrics kept by pickup month, rebuilt only where loads changed them.

The cleaned trips and their partial sums lie in one folder for each pickup month, and in
it one for each load.  A refresh takes the loads since the last one and writes the
folders of their trips.  If a load replaced rows of earlier ones, the folders that held
these are overwritten.  The metrics tables are then rolled up from the sums, which are few.

The loads taken are noted last.  A refresh that stops halfway is done again in full by
the next one, and overwriting a folder twice changes nothing.  A full load of the raw
layer starts new tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators import cleanse, metrics
from tripflow.plans import tables as t
from tripflow.plans.tables import Lakehouse
from tripflow.schemas import SILVER_COLUMNS, SILVER_SCHEMA
from tripflow.sources.raw_layer import LOAD, RawLayer

MONTH = "pickup_month"
PARTS = f"{MONTH} date, {LOAD} string"


def month_of(pickup: Column | str) -> Column:
    """First day of the month of a pickup."""
    return F.trunc(F.to_date(pickup), "month")


class MonthlyTables:
    """The cleaned layer by month, and the metrics tables that follow from it."""

    def __init__(self, spark: SparkSession, lakehouse: Lakehouse) -> None:
        self.spark, self.lakehouse, self.layer = spark, lakehouse, RawLayer(spark, lakehouse)

    def _applied(self, loads: list[str]) -> list[str]:
        """Those of ``loads`` that the tables hold; none after a full load."""
        if not self.lakehouse.exists(self.spark, t.APPLIED_LOADS):
            return []
        applied = {row[0] for row in self.lakehouse.read(self.spark, t.APPLIED_LOADS).collect()}
        return [x for x in loads if x in applied]

    def _read(self, table: tuple[str, str], schema: str, filled: str) -> DataFrame:
        """Rows of ``table`` that belong to the last full load, without the marks of empty folders."""
        loads = self.layer.loads()
        if not loads or not self.lakehouse.exists(self.spark, (table[0], f"{table[1]}/{loads[0]}")):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.lakehouse.path(table)}/{loads[0]}").where(f"{filled} IS NOT NULL")

    def trips(self) -> DataFrame:
        """The cleaned trips with their month and load; a filter on the month opens only its files."""
        return self._read(t.CLEAN_BY_MONTH, f"{SILVER_SCHEMA.toDDL()}, {PARTS}", "tpep_pickup_datetime")

    def _sums(self, trips: DataFrame) -> DataFrame:
        return metrics.trip_cells(trips, [*metrics.CELL_KEYS, MONTH, LOAD])

    def cells(self) -> DataFrame:
        """Partial sums of the cleaned trips by hour, weekday, payment type, month and load."""
        empty = self._sums(self.spark.createDataFrame([], f"{SILVER_SCHEMA.toDDL()}, {PARTS}"))
        return self._read(t.MONTH_CELLS, empty.schema.toDDL(), "pickup_hour")

    def totals(self) -> DataFrame:
        """Trip cells of all months, from which every metrics table can be made."""
        return metrics.summarize(self.cells().drop(MONTH, LOAD), metrics.CELL_KEYS)

    def refresh(self) -> list[dt.date]:
        """Bring all tables up to date with the raw layer; returns the months written."""
        loads = self.layer.loads()
        applied = self._applied(loads)
        if applied and loads == applied:
            return []
        parts = self._changed(loads, applied)
        if parts:
            self._write(parts, loads[0])
        self.lakehouse.create_namespaces(self.spark)
        totals = self.totals()
        for table, build in ((t.HOURLY, metrics.hourly), (t.DAILY, metrics.weekday), (t.PAYMENT, metrics.payment)):
            self.lakehouse.replace(self.spark, table, build(totals))
        self.lakehouse.replace(self.spark, t.APPLIED_LOADS, self.spark.createDataFrame([(x,) for x in loads], f"{LOAD} string").coalesce(1))
        return sorted({month for month, _ in parts})

    def _changed(self, loads: list[str], applied: list[str]) -> list[tuple]:
        """(month, load) of the cleaned trips that are new, or that a new load replaced."""
        new = [x for x in loads if x not in applied]
        changed = self.layer.stored_rows(new)
        if applied:
            changed = changed.unionByName(self.layer.replaced_rows(applied, new))
        found = changed.where(cleanse.passes_all()).select(month_of("tpep_pickup_datetime"), LOAD).distinct()
        return sorted(tuple(row) for row in found.collect())

    def _write(self, parts: list[tuple], generation: str) -> None:
        """Overwrite the cleaned trips, and their sums, of some months and loads."""
        # An empty row for each part, so that one whose trips have all gone is overwritten, too.
        marks = self.spark.createDataFrame(parts, PARTS)
        rows = self.layer.stored_rows(sorted({load for _, load in parts}), replaced=False)
        trips = rows.where(cleanse.passes_all()).withColumn(MONTH, month_of("tpep_pickup_datetime"))
        trips = cleanse.with_time_features(trips).join(F.broadcast(marks), [MONTH, LOAD], "left_semi")
        trips = trips.unionByName(marks, allowMissingColumns=True).select(*SILVER_COLUMNS, MONTH, LOAD)
        # Ranges of pickup times: a busy month is split over several tasks and files.
        ordered = [MONTH, LOAD, "tpep_pickup_datetime"]
        self._overwrite(t.CLEAN_BY_MONTH, generation, trips.repartitionByRange(*ordered).sortWithinPartitions(*ordered))
        # The filters on month and load choose the folders; the join is left with the few rows of other pairs.
        months, loads = (sorted(set(values)) for values in zip(*parts))
        written = self.trips().where(F.col(MONTH).isin(months) & F.col(LOAD).isin(loads))
        sums = self._sums(written.join(F.broadcast(marks), [MONTH, LOAD], "left_semi"))
        self._overwrite(t.MONTH_CELLS, generation, sums.unionByName(marks, allowMissingColumns=True).repartition(MONTH, LOAD))

    def _overwrite(self, table: tuple[str, str], generation: str, rows: DataFrame) -> None:
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(MONTH, LOAD)
        writer.parquet(f"{self.lakehouse.path(table)}/{generation}")
