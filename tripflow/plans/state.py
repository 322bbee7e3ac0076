"""Locations of the lakehouse and stream checkpoints that belong to one input.

Derived state (tables, stream progress) is kept apart per source location so
that runs over different inputs never share it.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

from tripflow.plans.tables import Lakehouse
from tripflow.session import checkpoint_base, warehouse_root


# Version of the table layout; a new version starts every lakehouse afresh
# instead of reusing tables written in an older layout.
LAYOUT_VERSION = 4


def scope_id(source: str) -> str:
    """Short stable id of a source location, to keep its derived state apart."""
    return hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]


def lakehouse_for(spark: SparkSession, source: str, database: str | None = None) -> Lakehouse:
    """The lakehouse that holds the layer tables built from ``source``."""
    scope = scope_id(f"{source}@{LAYOUT_VERSION}")
    return Lakehouse(f"{warehouse_root(spark)}/tripflow/{scope}", database)


def stream_identity(spark: SparkSession, folder: str) -> str:
    """Id of the stream output kept in ``folder``, created on first use.

    Stored as ``folder/_stream_id`` (names starting with ``_`` are ignored by
    readers).  A wiped output folder gets a new id, and so a new checkpoint,
    instead of resuming from progress whose output no longer exists.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/_stream_id")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path):
        stream = fs.open(path)
        try:
            return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")).strip()
        finally:
            stream.close()
    identity = uuid.uuid4().hex
    out = fs.create(path, False)
    try:
        out.write(bytearray(identity.encode()))
    finally:
        out.close()
    return identity


def stream_checkpoint(spark: SparkSession, source: str, output: str, name: str) -> str:
    """Checkpoint location of a named stream from ``source`` into the ``output`` folder.

    Keyed by the source, the output folder and the output's identity: a
    stream that writes somewhere else, or into a wiped folder, starts afresh.
    """
    identity = stream_identity(spark, output)
    scope = scope_id(f"{source}->{output}#{identity}")
    return f"{checkpoint_base(spark)}/tripflow/streams/{scope}/{name}"


def input_state(spark: SparkSession, path: str) -> str:
    """Short id of what an input holds now: its files, bytes and last change."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    content, changed = fs.getContentSummary(root), fs.getFileStatus(root).getModificationTime()
    return scope_id(f"{content.getFileCount()}/{content.getLength()}/{changed}")


def input_files(spark: SparkSession, path: str) -> dict[str, str]:
    """Every Parquet file of an input and the id of its content: its bytes and last change."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    listed = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(root, True)
    found = {}
    while listed.hasNext():
        status = listed.next()
        if status.getLen() and not status.getPath().getName().startswith(("_", ".")):
            found[status.getPath().toString()] = scope_id(f"{status.getPath()}/{status.getLen()}/{status.getModificationTime()}")
    return found


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a single object and not a folder."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(root) and fs.getFileStatus(root).isFile())
