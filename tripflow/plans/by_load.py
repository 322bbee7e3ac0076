"""The hourly metrics after each load, kept up to date from the files that loads add.

The raw layer grows by files.  The partial sums of those seen before are stored, so that an
update reads only new files and adds theirs.  If a file has gone or changed, all are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators import metrics
from tripflow.plans import tables as t
from tripflow.plans.state import input_files
from tripflow.plans.tables import Lakehouse
from tripflow.schemas import BRONZE_SCHEMA
from tripflow.session import checkpoint_root


def hourly_by_load(spark: SparkSession, raw_path: str, lakehouse: Lakehouse) -> DataFrame:
    """The stored hourly table by load date, first brought up to date with the raw files in ``raw_path``."""
    files, cells, seen = input_files(spark, raw_path), None, set()
    if lakehouse.exists(spark, t.LOAD_CELLS):
        cells = lakehouse.read(spark, t.LOAD_CELLS)
        # The files summed so far are a row of the same table, so that both change at once.
        seen = set(cells.where("files IS NOT NULL").first()["files"])
        cells = cells.where("files IS NULL").drop("files")
    if seen != set(files.values()) or cells is None:
        if not seen <= set(files.values()):
            cells, seen = None, set()
        new = [path for path, content in files.items() if content not in seen]
        rows = spark.read.schema(BRONZE_SCHEMA).parquet(*new) if new else spark.createDataFrame([], BRONZE_SCHEMA)
        checkpoint_root(spark)
        added = metrics.load_cells(rows).checkpoint()
        keys = ["load_date", "pickup_hour"]
        cells = metrics.summarize(cells.unionByName(added), keys) if cells is not None else added
        lakehouse.create_namespaces(spark)
        # The sums come last: an update that stops between the two is done again.
        lakehouse.replace(spark, t.HOURLY_BY_LOAD, metrics.hourly_by_load(cells))
        mark = spark.createDataFrame([(sorted(files.values()),)], "files array<string>")
        lakehouse.replace(spark, t.LOAD_CELLS, cells.unionByName(mark, allowMissingColumns=True))
    return lakehouse.read(spark, t.HOURLY_BY_LOAD)
