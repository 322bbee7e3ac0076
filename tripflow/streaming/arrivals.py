"""Keep the raw layer, the cleaned trips and the metrics current while files arrive.

Spark's file source finds new files below a location and notes in its checkpoint which
ones it has given out, so a restart doesn't open old ones again.  Each micro-batch is
one load into the raw layer, followed by a refresh of the months it touches.  Both can be
repeated without effect, so a batch that was stopped is simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.plans import tables as t
from tripflow.plans.monthly import MonthlyTables
from tripflow.plans.state import stream_checkpoint
from tripflow.plans.tables import Lakehouse
from tripflow.sources.location import load_arrivals
from tripflow.sources.records import path_below, qualified

# Size of the new files that one micro-batch takes.  A batch costs some seconds whatever it
# holds, so small files are taken by the thousands; large ones still come a few at a time.
BYTES_PER_TRIGGER = 1 << 30
# Columns of the file source; the content is never selected, so files aren't read by it.
_FILES = "path string, modificationTime timestamp, length long, content binary"


def follow_location(
    spark: SparkSession, root: str, lakehouse: Lakehouse, files: int | None = None, seconds: int | None = None
) -> MonthlyTables:
    """Take in all files that have arrived below ``root``; with ``seconds``, look again that often, for ever.

    A micro-batch takes about ``BYTES_PER_TRIGGER`` of them, or with ``files`` that many.
    A file counts once for each content; one whose size or time of change differs is a new one.
    Nothing is dropped for arriving late.
    """
    root = qualified(spark, root)
    tables = MonthlyTables(spark, lakehouse)
    batch_size = {"maxFilesPerTrigger": files} if files else {"maxBytesPerTrigger": BYTES_PER_TRIGGER}
    found = (
        spark.readStream.format("binaryFile").schema(_FILES).option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.parquet").options(**batch_size).load(root)
    )
    arrived = found.select(
        path_below(root, F.col("path")).alias("path"),
        F.concat_ws("-", "length", F.unix_micros("modificationTime")).alias("md5"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("last_modified"),
    )

    def take(batch: DataFrame, number: int) -> None:
        load_arrivals(spark, root, tables.layer, batch.checkpoint())
        tables.refresh()

    query = arrived.writeStream.foreachBatch(take).option(
        "checkpointLocation", stream_checkpoint(spark, root, lakehouse.path(t.LOAD_LEDGER), "arrivals")
    )
    trigger = {"processingTime": f"{seconds} seconds"} if seconds else {"availableNow": True}
    query.trigger(**trigger).start().awaitTermination()
    return tables
