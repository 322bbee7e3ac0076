"""Layered table storage: bronze, silver and gold namespaces over Parquet.

Tables are Parquet directories under one storage root, registered in the
session catalog as external tables of the layer namespaces
(``bronze.raw_yellow_tripdata``, ``gold.hourly_trip_metrics`` ...).  Writing by
path and registering by location keeps them readable from any later session,
whatever catalog it uses.

Replacing a table writes a new version folder beside the old ones.  The newest
completed version is the table, so frames that read an older one stay readable,
and a write that stops halfway changes nothing.  Old versions stay until the
storage's own lifecycle rules expire them.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LAYERS = ("bronze", "silver", "gold")

# Start of the names of version folders; what follows is the time of the write.
_VERSION = "version-"

# Table names of the raw, cleaned and gold layers.
RAW_TRIPS = ("bronze", "raw_yellow_tripdata")
RAW_REJECTS = ("bronze", "raw_yellow_tripdata_rejects")
UNREADABLE_FILES = ("bronze", "unreadable_source_files")
LOAD_LEDGER = ("bronze", "load_ledger")
CLEAN_TRIPS = ("silver", "cleaned_yellow_tripdata")
CLEAN_REJECTS = ("silver", "cleaned_yellow_tripdata_rejects")
CLEAN_BY_MONTH = ("silver", "cleaned_yellow_tripdata_by_month")
MONTH_CELLS = ("gold", "trip_cells_by_month")
APPLIED_LOADS = ("gold", "applied_loads")
HOURLY = ("gold", "hourly_trip_metrics")
HOURLY_BY_LOAD = ("gold", "hourly_trip_metrics_by_load")
LOAD_CELLS = ("gold", "trip_cells_by_load")
HOURLY_TOTALS = ("gold", "hourly_running_totals")
DAILY = ("gold", "daily_trip_metrics")
PAYMENT = ("gold", "payment_type_metrics")
PREDICTIONS = ("gold", "taxi_predictions")
MODEL_METRICS = ("gold", "model_metrics")


@dataclass(frozen=True)
class Lakehouse:
    """Where the layer tables live.

    ``root`` is a shared storage location (any Hadoop-compatible URI).
    ``database`` optionally prefixes the namespace names, standing in for a
    database level that the session catalog doesn't have.
    """

    root: str
    database: str | None = None

    def namespace(self, layer: str) -> str:
        return f"{self.database}_{layer}" if self.database else layer

    def name(self, table: tuple[str, str]) -> str:
        layer, name = table
        return f"{self.namespace(layer)}.{name}"

    def path(self, table: tuple[str, str]) -> str:
        layer, name = table
        return f"{self.root.rstrip('/')}/{layer}/{name}"

    def create_namespaces(self, spark: SparkSession) -> None:
        """Create the three layer namespaces if absent."""
        for layer in LAYERS:
            spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self.namespace(layer)}")

    def location(self, spark: SparkSession, table: tuple[str, str]) -> str | None:
        """Folder with the current data of ``table``; None if nothing was completed.

        That is the newest complete version, or the table's own folder if
        something else than ``replace`` wrote it (a stream, for instance).
        """
        jvm = spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path(table))
        fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return None
        names = sorted(status.getPath().getName() for status in fs.listStatus(root))
        for name in reversed([n for n in names if n.startswith(_VERSION)]):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{self.path(table)}/{name}/_SUCCESS")):
                return f"{self.path(table)}/{name}"
        written = any(n == "_SUCCESS" or not n.startswith((_VERSION, "_", ".")) for n in names)
        return self.path(table) if written else None

    def register(self, spark: SparkSession, table: tuple[str, str], schema: T.StructType) -> None:
        """Point the catalog entry of ``table`` at its current data."""
        name, path = self.name(table), self.location(spark, table) or self.path(table)
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self.namespace(table[0])}")
        if spark.catalog.tableExists(name):
            if spark.catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(f"{name} is a managed table; refusing to repoint it")
            if _shape(spark.table(name).schema) == _shape(schema):
                spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
                spark.sql(f"REFRESH TABLE {name}")
                return
            # Same name, new columns: drop the entry (external, so no data
            # is touched) and register the table afresh.
            spark.sql(f"DROP TABLE {name}")
        spark.catalog.createTable(name, path=path, source="parquet", schema=schema)

    def drop_entry(self, spark: SparkSession, table: tuple[str, str]) -> None:
        """Remove the catalog entry of ``table``; its data stays."""
        name = self.name(table)
        if spark.catalog.tableExists(name):
            kind = spark.catalog.getTable(name).tableType
            if kind == "MANAGED":
                raise ValueError(f"{name} is a managed table; refusing to drop it")
            spark.sql(f"DROP {'VIEW' if kind == 'VIEW' else 'TABLE'} {name}")

    def replace(
        self,
        spark: SparkSession,
        table: tuple[str, str],
        df: DataFrame,
        schema: T.StructType | None = None,
    ) -> DataFrame:
        """Replace ``table`` with the rows of ``df``; returns the stored table."""
        schema = schema or df.schema
        version = f"{_VERSION}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(f"{self.path(table)}/{version}")
        self.register(spark, table, schema)
        return self.read(spark, table, schema)

    def replace_counted(
        self,
        spark: SparkSession,
        table: tuple[str, str],
        df: DataFrame,
        schema: T.StructType | None = None,
    ) -> tuple[DataFrame, int]:
        """Like ``replace``, also returning the rows written, counted during the write."""
        observed = Observation(f"rows_{table[1]}")
        stored = self.replace(spark, table, df.observe(observed, F.count(F.lit(1)).alias("rows")), schema)
        return stored, int(observed.get["rows"])

    def read(self, spark: SparkSession, table: tuple[str, str], schema: T.StructType | None = None) -> DataFrame:
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(self.location(spark, table) or self.path(table))

    def exists(self, spark: SparkSession, table: tuple[str, str]) -> bool:
        """True when a completed write of the table is there."""
        return self.location(spark, table) is not None


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]
