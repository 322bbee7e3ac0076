"""Write pages as WARC archives and find them again by URL.

The index has two levels.  Keys with the host reversed (``org,example,www)/a``)
are sorted and cut into compressed blocks; a sparse directory holds the first
key of each block.  A lookup searches the directory by bisection, opens the
few blocks that can hold the key, and gets the byte ranges to read.
"""

from __future__ import annotations

import hashlib
import json
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.storage import stored

# Equal payloads of at least this many bytes are stored once.
SHARED_BYTES = 1_000
# Captures in an index block, and blocks in the directory, about.  Blocks grow
# with the index, so that the directory always fits a worker's memory.
BLOCK_CAPTURES, MOST_BLOCKS = 3_000, 500_000
RECORDS_PER_FILE = 20_000

_URN = "urn:page:"
_CAPTURE = "key string, file string, offset long, length long"
_RECORD = (
    f"{_CAPTURE}, page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string"
)


def url_key(url: str | None) -> str:
    """Sort key of a URL: reversed host, then port, path and query; the fragment goes.

    What is no URL is its own key; null has the empty key.
    """
    url = (url or "").replace("\r", "%0D").replace("\n", "%0A").strip()
    try:
        parts = urlsplit(url)
        host, port = parts.hostname, parts.port
    except ValueError:
        return url
    if not host:
        return url
    port = f":{port}" if port and port not in (80, 443) else ""
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}{port}){parts.path or '/'}{query}"


def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> None:
    """Write one WARC record for each row of ``pages`` to files in ``folder``.

    Of equal payloads of at least 1,000 bytes the one with the largest id is a
    response and the others are revisits of it.  A null payload is empty.  A
    null id or URL leaves out its header.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    # Line ends inside a URL would break the header.
    url = F.replace(F.replace(url_col, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    rows = pages.select(
        F.col(id_col).cast("long").alias("id"), url.alias("url"), html.alias("html"), F.sha1(F.encode(html, "UTF-8")).alias("digest")
    )
    shared = rows.where(F.octet_length("html") >= SHARED_BYTES).groupBy(F.col("digest").alias("of"))
    # Stored first, so that the join knows its size and moves no pages for a short list.
    shared = stored(shared.agg(F.max("id").alias("kept"), F.count("*").alias("copies")).where("copies > 1"), "shared")
    rows = rows.join(shared.select("of", "kept"), F.col("digest") == F.col("of"), "left")

    again = F.col("kept").isNotNull() & ~F.col("id").eqNullSafe(F.col("kept"))
    size = F.octet_length("html").cast("string")
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size, F.lit("\r\n\r\n")
    )
    block = F.when(again, http).otherwise(F.concat(http, "html"))
    header = lambda name, *value: F.coalesce(F.concat(F.lit(f"{name}: "), *value, F.lit("\r\n")), F.lit(""))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        header("WARC-Type", F.when(again, "revisit").otherwise("response")),
        header("WARC-Record-ID", F.lit(f"<{_URN}"), F.col("id").cast("string"), F.lit(">")),
        header("WARC-Refers-To", F.lit(f"<{_URN}"), F.when(again, F.col("kept")).cast("string"), F.lit(">")),
        header("WARC-Target-URI", F.col("url")),
        header("WARC-Payload-Digest", F.lit("sha1:"), F.col("digest")),
        header("Content-Type", F.lit("application/http; msgtype=response")),
        header("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
        block,
    )
    writer = rows.select(record.alias("value")).write.option("maxRecordsPerFile", RECORDS_PER_FILE)
    writer.option("lineSep", "\r\n\r\n").text(folder)


def _fields(header: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:] if ": " in line)


def parse_record(data: bytes, start: int = 0) -> tuple[dict[str, str], bytes, bytes, int]:
    """WARC fields, HTTP header, payload and end of the record that begins at ``start``."""
    middle = data.index(b"\r\n\r\n", start) + 4
    fields = _fields(data[start : middle - 4])
    end = middle + int(fields["Content-Length"])
    body = data.index(b"\r\n\r\n", middle, end) + 4
    return fields, data[middle : body - 4], data[body:end], end + 4


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each record in the archives: where it is and what it holds.

    Size and digest are those of the full payload, for revisits too.
    """

    def number(urn: str | None) -> int | None:
        return int(urn.strip("<>").removeprefix(_URN)) if urn else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in _RECORD.split(", ")]
        for batch in batches:
            for file, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                data, at, rows = content.as_py(), 0, []
                while at < len(data):
                    fields, http, payload, end = parse_record(data, at)
                    revisit = fields["WARC-Type"] == "revisit"
                    size = int(_fields(http)["Content-Length"]) if revisit else len(payload)
                    digest = fields["WARC-Payload-Digest"][5:] if revisit else hashlib.sha1(payload).hexdigest()
                    ids = number(fields.get("WARC-Record-ID")), number(fields.get("WARC-Refers-To"))
                    key = url_key(fields.get("WARC-Target-URI"))
                    rows.append((key, file, at, end - at, ids[0], fields["WARC-Type"], ids[1], size, digest))
                    at = end
                if rows:
                    kinds = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
                    yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select("path", "content").mapInArrow(read, _RECORD)


def write_index(records: DataFrame, folder: str) -> None:
    """Sort the captures by key into compressed blocks, stored in ``folder``."""
    size = max(BLOCK_CAPTURES, records.count() // MOST_BLOCKS + 1)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, waiting = TaskContext.get().partitionId() << 32, []

        def block(rows: list[tuple]) -> pa.RecordBatch:
            data = zlib.compress("\n".join(map(json.dumps, rows)).encode())
            return pa.record_batch([[number], [rows[0][0]], [data]], ["block", "first_key", "captures"])

        for batch in batches:
            waiting += zip(*(c.to_pylist() for c in batch.columns))
            while len(waiting) >= size:
                yield block(waiting[:size])
                waiting, number = waiting[size:], number + 1
        if waiting:
            yield block(waiting)

    captures = records.select("key", "file", "offset", "length").orderBy("key", "file", "offset")
    captures.mapInArrow(cut, "block long, first_key string, captures binary").write.parquet(folder)


def find(urls: DataFrame, index: str, url_col: str = "url") -> DataFrame:
    """Every capture (key, file, offset, length) of the URLs, once each."""
    spark = urls.sparkSession
    blocks = spark.read.parquet(index)
    # The sparse directory: one short row for each block, bounded by MOST_BLOCKS.
    directory = blocks.select("first_key", "block").orderBy("block").toArrow()
    known = spark.sparkContext.broadcast((directory["first_key"].to_pylist(), directory["block"].to_pylist()))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array([url_key(u) for u in batch.column(0).to_pylist()], pa.string())], ["key"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_keys, numbers = known.value
        for batch in batches:
            rows = [
                (number, key)
                for key in batch.column(0).to_pylist()
                for number in numbers[max(bisect_left(first_keys, key) - 1, 0) : bisect_right(first_keys, key)]
            ]
            yield pa.record_batch(
                [pa.array([n for n, _ in rows], pa.int64()), pa.array([k for _, k in rows], pa.string())], ["block", "key"]
            )

    def open_block(wanted: pa.Table, block: pa.Table) -> pa.Table:
        found = []
        if wanted.num_rows and block.num_rows:
            captures = [json.loads(x) for x in zlib.decompress(block["captures"][0].as_py()).splitlines()]
            own = [c[0] for c in captures]
            for key in wanted["key"].to_pylist():
                found += captures[bisect_left(own, key) : bisect_right(own, key)]
        kinds = (pa.string(), pa.string(), pa.int64(), pa.int64())
        columns = zip(*found) if found else [[]] * 4
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], ["key", "file", "offset", "length"])

    wanted = urls.select(F.col(url_col).alias("url")).mapInArrow(keys, "key string").distinct()
    wanted = wanted.mapInArrow(choose, "block long, key string")
    return wanted.groupBy("block").cogroup(blocks.groupBy("block")).applyInArrow(open_block, _CAPTURE)


def read_capture(spark: SparkSession, file: str, offset: int, length: int) -> tuple[dict[str, str], bytes]:
    """WARC fields and payload of one capture, reading only its bytes."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(file)
    stream = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(path)
    try:
        stream.seek(offset)
        data = bytes(jvm.org.apache.commons.io.IOUtils.toByteArray(stream, length))
    finally:
        stream.close()
    fields, _, payload, _ = parse_record(data)
    return fields, payload
