"""Session settings the jobs rely on: where checkpoints and tables live.

On a cluster both must be shared storage, never a machine-local folder.  The
session's own settings decide: ``spark.checkpoint.dir`` for checkpoints and
``spark.sql.warehouse.dir`` for tables.  A checkpoint folder is set only when
the session has none.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def warehouse_root(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set under the warehouse if unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or f"{warehouse_root(spark)}/_checkpoints"
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def checkpoint_base(spark: SparkSession) -> str:
    """The configured checkpoint folder itself, stable across applications.

    ``SparkContext.getCheckpointDir`` adds a fresh per-application folder, which
    suits lineage checkpoints but not state that a later run must find again
    (stream progress).  Falls back to the parent of that folder, then to the
    warehouse.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/").rsplit("/", 1)[0]
    return f"{warehouse_root(spark)}/_checkpoints"
