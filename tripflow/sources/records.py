"""Source records, the object listing, and the load scope.

Source rows arrive either as a table of records that carries each row's
``source_file`` path, or straight from a Hive-partitioned Parquet location
(``.../puYear=<y>/puMonth=<m>/*.parquet``).  The object listing (path, size,
checksum, modification time, first four bytes) tells which objects are real
Parquet files.  A load selects files *by path*, with a regular expression that
must match the whole path, and skips objects whose magic bytes are not PAR1.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.schemas import PARQUET_MAGIC, SOURCE_FILE
from tripflow.session import checkpoint_root


def year_pattern(year: int) -> str:
    """Path pattern of every Parquet file under ``puYear=<year>``."""
    return rf".*puYear={year}/.*\.parquet"


def month_pattern(year: int, month: int) -> str:
    """Path pattern of one month's files; the slash keeps month 1 from matching 10-12."""
    return rf".*puYear={year}/puMonth={month}/.*\.parquet"


# The load selects the 2019 folder; the connectivity check lists January 2019.
LOAD_PATTERN = year_pattern(2019)
LIST_PATTERN = month_pattern(2019, 1)


def full_match(col: Column, pattern: str) -> Column:
    """True when ``pattern`` matches the whole value (case-sensitive)."""
    return col.rlike(f"^(?:{pattern})\\z")


def is_parquet(magic: Column) -> Column:
    """True when the first four bytes are exactly PAR1."""
    return F.coalesce(magic == F.lit(bytearray(PARQUET_MAGIC)), F.lit(False))


def month_of_path(path: Column) -> Column:
    """Month from the ``puMonth=<m>/`` path segment."""
    return F.regexp_extract(path, r"puMonth=([0-9]+)/", 1).try_cast("bigint")


def pattern_partitions(pattern: str) -> dict[str, str]:
    """Partition values that every path matching ``pattern`` must have.

    They are the ``name=value`` folders of the pattern.  A pattern with anything but
    literal text and ``.*`` promises none.
    """
    if not re.fullmatch(r"(?:[\w=/ -]|\\\.|\.\*)*", pattern):
        return {}
    return dict(re.findall(r"(?:^|/|\.\*)([A-Za-z_]\w*)=(\w+)(?=/)", pattern))


@dataclass(frozen=True)
class LoadScope:
    """Which source files a load reads: a whole-path regular expression."""

    pattern: str = LOAD_PATTERN

    def objects(self, listing: DataFrame) -> DataFrame:
        """Listed objects whose path is in scope, readable or not."""
        return listing.where(full_match(F.col("path"), self.pattern))

    def unreadable(self, listing: DataFrame) -> DataFrame:
        """In-scope objects that are not Parquet files."""
        return self.objects(listing).where(~is_parquet(F.col("magic")))

    def matching(self, records: DataFrame) -> DataFrame:
        """Source rows of files in scope, whatever the listing says of them.

        A regular expression can't be pushed into a scan, but the partition values it
        implies can, so other years are skipped before they are read.
        """
        chosen = full_match(F.col(SOURCE_FILE), self.pattern)
        for name, value in pattern_partitions(self.pattern).items():
            if name in records.columns:
                column = F.col(name)
                chosen = (column.isNull() | (column == F.lit(value).cast(records.schema[name].dataType))) & chosen
        return records.where(chosen)

    def records(self, records: DataFrame, listing: DataFrame) -> DataFrame:
        """Source rows of in-scope files, minus those of listed non-Parquet objects.

        The bad objects are a small slice of the listing.  The planner
        broadcasts that side only when its measured size is under
        ``spark.sql.autoBroadcastJoinThreshold`` (adaptive execution checks
        again with the real size); otherwise it shuffles both sides by path.
        """
        bad = self.unreadable(listing).select(F.col("path").alias(SOURCE_FILE))
        return self.matching(records).join(bad, SOURCE_FILE, "left_anti")


def list_objects(listing: DataFrame, pattern: str = LIST_PATTERN) -> DataFrame:
    """Path, size, checksum and modification time of listed objects matching ``pattern``."""
    return (
        listing.where(full_match(F.col("path"), pattern))
        .select("path", "size_bytes", "md5", "last_modified")
        .orderBy("path")
    )


def unreadable_objects(listing: DataFrame, scope: LoadScope = LoadScope()) -> DataFrame:
    """In-scope objects that can't be read as Parquet, with their magic bytes in hex."""
    return (
        scope.unreadable(listing)
        .select(
            "path",
            "size_bytes",
            "last_modified",
            F.lower(F.hex(F.coalesce(F.col("magic"), F.lit(bytearray(b""))))).alias("magic_hex"),
        )
        .orderBy("path")
    )


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme, as Spark's own readers would resolve it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return str(found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(found)).rstrip("/")


def file_opener():
    """A function from an address to its Arrow file system and path, for use in tasks."""

    def open_uri(uri: str):
        import pyarrow.fs as pafs

        # Arrow knows Hadoop's names for S3 only as "s3".
        return pafs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", re.sub("^file:/+", "file:///", uri)))

    return open_uri


def list_location(
    spark: SparkSession, root: str, pattern: str = ".*", checksums: bool = False
) -> DataFrame:
    """List objects under a storage location in the listing's shape, hidden names included.

    Tasks list the folders and read the first four bytes of each matching object;
    the driver only gets the folders' names.  ``checksums`` reads every byte, in
    pieces; without it ``md5`` is null.  The result is checkpointed, so the
    location is read once.
    """
    root, open_uri = qualified(spark, root), file_opener()

    def children(batches):
        import pandas as pd
        import pyarrow.fs as pafs

        store, top = open_uri(root)
        for batch in batches:
            for folder in batch["folder"]:
                found = store.get_file_info(pafs.FileSelector(f"{top}/{folder}".rstrip("/")))
                yield pd.DataFrame(
                    {
                        "path": [f"{folder}/{x.base_name}".lstrip("/") for x in found],
                        "is_folder": [x.type == pafs.FileType.Directory for x in found],
                        "size_bytes": [x.size or 0 for x in found],
                        "modified": [(x.mtime_ns or 0) // 1000 for x in found],
                    }
                )

    def contents(batches):
        import hashlib

        store, top = open_uri(root)
        for batch in batches:
            magic, md5 = [], []
            for path in batch["path"]:
                with store.open_input_stream(f"{top}/{path}") as data:
                    magic.append(data.read(4))
                    digest = hashlib.md5(magic[-1])
                    while checksums and (piece := data.read(1 << 22)):
                        digest.update(piece)
                    md5.append(digest.hexdigest() if checksums else None)
            yield batch.assign(magic=magic, md5=md5)

    entry = "path string, is_folder boolean, size_bytes long, modified long"

    def inside(folders: list[str]) -> DataFrame:
        return spark.createDataFrame([(f,) for f in folders], "folder string").mapInPandas(children, entry)

    folders, level = [], [""]
    while level:
        folders += level
        level = [row["path"] for row in inside(level).where("is_folder").select("path").collect()]
    files = inside(folders).where(~F.col("is_folder") & full_match(F.col("path"), pattern)).repartition("path")
    read = files.mapInPandas(contents, f"{entry}, magic binary, md5 string")
    time = F.date_format(F.timestamp_micros("modified"), "yyyy-MM-dd HH:mm:ss.SSSSSS")
    checkpoint_root(spark)
    return read.select(
        "path", "size_bytes", "md5", F.to_timestamp_ntz(time).alias("last_modified"), "magic"
    ).checkpoint()


def read_location(spark: SparkSession, root: str, years: list[int] | None = None) -> DataFrame:
    """Read a Hive-partitioned Parquet location as source records.

    Partition discovery turns ``puYear``/``puMonth`` into columns, so a year
    list prunes whole directories before any file is opened (it shows up as
    ``PartitionFilters`` in the plan).  ``source_file`` is the path relative
    to ``root``, from the file metadata column.
    """
    root = root.rstrip("/")
    df = spark.read.option("basePath", root).option("pathGlobFilter", "*.parquet").parquet(root)
    if years:
        df = df.where(F.col("puYear").isin(years))
    return df.select(file_below(root).alias(SOURCE_FILE), *df.columns)


def file_below(root: str) -> Column:
    """Path of a row's file relative to ``root``."""
    return path_below(root, F.col("_metadata.file_path"))


def path_below(root: str, path: Column) -> Column:
    """``path`` relative to ``root``."""
    return F.regexp_replace(path, r"^.*?" + _escape(root.split(":", 1)[-1]) + "/", "")


def _escape(text: str) -> str:
    special = set(r"\.^$|?*+()[]{}")
    return "".join("\\" + ch if ch in special else ch for ch in text)


# Reference SQL (DuckDB dialect) over views ``trip_records`` and ``source_files``.
SCOPED_RECORDS_SQL = f"""
SELECT * FROM trip_records
WHERE regexp_full_match(source_file, '{LOAD_PATTERN}')
  AND source_file NOT IN (
    SELECT path FROM source_files
    WHERE regexp_full_match(path, '{LOAD_PATTERN}') AND magic <> 'PAR1'::BLOB)
"""

LISTED_OBJECTS_SQL = f"""
SELECT path, size_bytes, md5, last_modified FROM source_files
WHERE regexp_full_match(path, '{LIST_PATTERN}') ORDER BY path
"""

UNREADABLE_OBJECTS_SQL = f"""
SELECT path, size_bytes, last_modified, lower(hex(magic)) AS magic_hex FROM source_files
WHERE regexp_full_match(path, '{LOAD_PATTERN}') AND magic <> 'PAR1'::BLOB ORDER BY path
"""
