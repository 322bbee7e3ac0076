"""Intermediate results kept in the storage that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tripflow.session import checkpoint_root


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a new folder under the session's checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str = "rows") -> DataFrame:
    """``df`` written to shared storage and read back.

    Cuts the lineage, survives lost executors, and gives later joins the
    true size of the rows.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
