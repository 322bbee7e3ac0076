"""Streams that keep the cleaned layer and the hourly metrics current.

Raw-layer files are read as a stream of appended files.  Cleaning is a
stateless filter, so the cleaned-layer stream writes through the file sink,
whose commit log makes every micro-batch land exactly once even when a batch
is retried after a stop.  The hourly metrics keep running totals (count, and
sum and non-null count per measure) per pickup hour in the state store; each
micro-batch stores the totals and rewrites the small metrics table from them,
so a replayed batch leaves the same tables.  There is no watermark: state is 24 keys and no
row is ever dropped for arriving late.  Restarts resume from the checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators import cleanse, metrics
from tripflow.plans import tables as t
from tripflow.plans.state import is_file, stream_checkpoint
from tripflow.plans.tables import Lakehouse
from tripflow.schemas import BRONZE_SCHEMA, SILVER_SCHEMA

# Files picked up per micro-batch unless the caller says otherwise.
FILES_PER_TRIGGER = 1_000


def raw_stream(spark: SparkSession, source: str, files: int = FILES_PER_TRIGGER) -> DataFrame:
    """Raw-layer rows of ``source`` (a folder of Parquet files, or one file) as a stream."""
    reader = spark.readStream.schema(BRONZE_SCHEMA).option("maxFilesPerTrigger", files)
    if is_file(spark, source):
        folder, name = os.path.split(source.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def clean_stream(spark: SparkSession, source: str, lakehouse: Lakehouse, name: str = "silver") -> DataFrame:
    """Append cleaned rows of every new raw-layer file to the cleaned table.

    Runs until all available input is processed, then returns the table.
    """
    lakehouse.create_namespaces(spark)
    target = lakehouse.path(t.CLEAN_TRIPS)
    query = (
        cleanse.silver(raw_stream(spark, source))
        .writeStream.format("parquet")
        .option("checkpointLocation", stream_checkpoint(spark, source, target, name))
        .outputMode("append")
        .trigger(availableNow=True)
        .start(target)
    )
    query.awaitTermination()
    lakehouse.register(spark, t.CLEAN_TRIPS, SILVER_SCHEMA)
    return spark.read.schema(SILVER_SCHEMA).parquet(target)


def running_totals(silver: DataFrame) -> DataFrame:
    """Per pickup hour: trips, and sum and non-null count of each measure."""
    return metrics.trip_cells(silver, ["pickup_hour"])


def hourly_stream(spark: SparkSession, source: str, lakehouse: Lakehouse, name: str = "hourly") -> DataFrame:
    """Maintain the hourly metrics table from a stream of raw-layer files."""
    lakehouse.create_namespaces(spark)

    def publish(totals: DataFrame, batch_id: int) -> None:
        # Totals first, then the rounded table derived from them, so the
        # table can always be rebuilt from the stored totals.
        stored = lakehouse.replace(spark, t.HOURLY_TOTALS, totals)
        lakehouse.replace(spark, t.HOURLY, metrics.hourly(stored))

    query = (
        running_totals(cleanse.silver(raw_stream(spark, source)))
        .writeStream.outputMode("complete")
        .option(
            "checkpointLocation",
            # Progress belongs to the stored totals: without them the stream starts afresh.
            stream_checkpoint(spark, source, lakehouse.path(t.HOURLY_TOTALS), name),
        )
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not lakehouse.exists(spark, t.HOURLY):
        if lakehouse.exists(spark, t.HOURLY_TOTALS):
            # Stopped between the two writes: rebuild from the stored totals.
            totals = lakehouse.read(spark, t.HOURLY_TOTALS)
        else:
            # No micro-batch has run (no input yet): publish an empty table.
            totals = running_totals(spark.createDataFrame([], SILVER_SCHEMA))
        lakehouse.replace(spark, t.HOURLY, metrics.hourly(totals))
    return lakehouse.read(spark, t.HOURLY).orderBy("pickup_hour")
