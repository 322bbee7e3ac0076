"""Exact, reproducible sampling and splitting that scale out.

Rows carry no key, so each row gets a pseudo-random 64-bit *rank key*: an
``xxhash64`` of a salt and, for samples of a stored table, the row's file and
position in it.  Repeated rows are thus drawn independently, and no other
column is read to draw them.  Splits, previews and samples of rows that come
from no single file scan hash every column instead.  Neither key depends on how
the data is partitioned, so reruns and repartitioning give the same rows.

Taking the ``k`` rows with the smallest keys gives a uniform sample without
replacement of exactly ``k`` rows.  ``orderBy(key).limit(k)`` would merge every
partition's top ``k`` in one task; instead ``smallest`` makes two passes over
the input.  The first counts rows per log-scale bucket of the key (at most
1,025 counts reach the driver) and so learns the row count and the bucket
that holds the k-th key.  The second checkpoints the *candidates*, the rows in
buckets up to that one: about ``1.05 k`` rows.  The exact cut is then found on
the candidates with key-bit histograms, pulling only the keys near the cut to
the driver (a bounded, checked number), and rows are kept with a plain filter.  Identical rows share a key; when the cut falls inside such a
group, the missing copies are generated from one representative row, which is
exact because the copies are indistinguishable.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.session import checkpoint_root

KEY = "_rank_key"
_MIN_KEY = -(2**63)
_KEY_BITS = 64
# Histogram buckets per narrowing round (a power of two); the driver receives
# at most this many (bucket, count) pairs per round.
_BUCKET_BITS = 12
# Keys near the cut that may be pulled to the driver at once.
BAND_LIMIT = 50_000


def rank_key(columns: Sequence[str], salt: str) -> Column:
    """Content hash of ``columns`` salted with ``salt``; uniform over 64 bits."""
    return F.xxhash64(F.lit(salt), *[F.col(c) for c in columns])


def row_identity(df: DataFrame) -> list[str]:
    """Columns that tell rows apart: file and position where a file scan offers them, else all."""
    position = ["_metadata.file_path", "_metadata.row_index"]
    try:
        df.select(*position)
    except AnalysisException:
        return df.columns
    return position


def key_threshold(fraction: float) -> int:
    """Key below which a uniform key falls with probability ``fraction``."""
    fraction = min(max(fraction, 0.0), 1.0)
    return _MIN_KEY + int(fraction * (2**64))


def sample_size(rows: int, n: int | None) -> int:
    """Rows in a sample of at most ``n`` from ``rows`` (``None`` = all)."""
    return rows if n is None else min(n, rows)


def test_size(rows: int, fraction: float) -> int:
    """Test rows of an exact split: ceil(fraction x rows)."""
    return int(math.ceil(round(fraction * rows, 9)))


@dataclass(frozen=True)
class Cut:
    """Where the ``k`` smallest keys end.

    Rows with ``key < value`` are all taken, plus ``copies`` of the group of
    identical rows whose key equals ``value`` (``tie_rows`` of them exist).
    ``value`` is None when every row is taken.  ``rows`` is the input size.
    """

    value: int | None
    copies: int
    tie_rows: int
    rows: int


# Log-scale buckets per doubling of the distance from the smallest key.
_PER_OCTAVE = 16


def _log_bucket() -> Column:
    """Bucket of the key's distance from the smallest key, 16 per doubling (0-1024)."""
    distance = F.col(KEY).cast("double") + F.lit(float(2**63))
    return F.floor(F.log2(distance + F.lit(1.0)) * _PER_OCTAVE).cast("int")


def candidates(df: DataFrame, k: int | None) -> tuple[DataFrame | None, int, int, int]:
    """Rows that may be among the ``k`` smallest keys, and where the cut lies.

    Returns ``(pool, rows, last, below)``: the candidate rows (all rows in log
    buckets up to ``last``, the bucket holding the k-th key), the input row
    count, that bucket and the number of rows in earlier buckets.  The pool has about ``1.05 k`` rows for distinct keys, plus repeats of
    those rows; it is checkpointed, so that the cut search rereads a small set
    instead of the input.  ``pool`` is None when every row is taken.
    """
    counts = df.groupBy(_log_bucket().alias("b")).count().collect()
    rows = sum(int(r["count"]) for r in counts)
    if k is None or k >= rows:
        return None, rows, -1, 0
    below, last = 0, -1
    for row in sorted(counts, key=lambda r: r["b"]):
        count = int(row["count"])
        if below + count >= k:
            last = int(row["b"])
            break
        below += count
    checkpoint_root(df.sparkSession)
    pool = df.where(_log_bucket() <= F.lit(last)).checkpoint(eager=True)
    return pool, rows, last, below


def _histogram(df: DataFrame, shift: int, bracket: Column | None) -> list[tuple[int, int]]:
    """(bucket start, rows) of ``KEY >> shift`` buckets inside the bracket, in key order."""
    scoped = df if bracket is None else df.where(bracket)
    counts = scoped.groupBy(F.shiftright(F.col(KEY), shift).alias("b")).count().collect()
    return sorted((int(r["b"]) << shift, int(r["count"])) for r in counts)


def find_cut(df: DataFrame, k: int | None, below: int = 0, rows: int | None = None) -> Cut:
    """Locate the cut of the ``k`` smallest values of ``KEY`` in ``df``.

    Each round counts rows per bucket of the top key bits inside the current
    bracket (one small aggregate, at most 2^12 groups), then narrows the
    bracket to the bucket holding the k-th key.  The first round also counts
    all rows.  Once the bracket holds at most ``BAND_LIMIT`` rows, or a single
    key value, its (key, count) pairs are pulled and the cut is found exactly.
    Uniform keys need one round up to a few hundred million rows.  ``below``
    rows with smaller keys lie outside ``df`` (then ``rows`` is the full count).
    """
    lo, shift = _MIN_KEY, _KEY_BITS - _BUCKET_BITS
    bracket = None
    first_round = rows is None
    while True:
        buckets = _histogram(df, shift, bracket)
        if first_round:
            first_round = False
            rows = sum(c for _, c in buckets)
            if k is None or k >= rows:
                return Cut(None, 0, 0, rows)
            if k <= 0:
                return Cut(_MIN_KEY, 0, 0, rows)
        for start, count in buckets:
            if below + count > k:
                lo, size = start, count
                break
            below += count
        else:
            if below == k:
                return Cut(None, 0, 0, rows)  # the input ends exactly at the cut
            raise RuntimeError("rank keys changed between passes; the input is not deterministic")
        bracket = F.shiftright(F.col(KEY), shift) == F.lit(lo >> shift)
        if size <= BAND_LIMIT or shift == 0:
            break
        shift = max(shift - _BUCKET_BITS, 0)
    # At most BAND_LIMIT rows, or one bucket that is a single key value (a
    # group of identical rows): at most BAND_LIMIT (key, count) pairs.
    return _exact_cut(df.where(bracket), k, below, rows)


def _exact_cut(band: DataFrame, k: int, below: int, rows: int) -> Cut:
    """The cut, from the (key, count) pairs of ``band``; ``below`` rows precede it."""
    keys = band.groupBy(KEY).count().collect()
    taken = below
    for row in sorted(keys, key=lambda r: r[KEY]):
        value, count = int(row[KEY]), int(row["count"])
        if taken + count > k:
            return Cut(value, k - taken, count, rows)
        taken += count
    if taken == k:
        return Cut(None, 0, 0, rows)  # the band ends exactly at the cut
    raise RuntimeError("rank keys changed between passes; the input is not deterministic")


def _copies_of(df: DataFrame, cut: Cut, copies: int, columns: Sequence[str]) -> DataFrame:
    """``copies`` rows identical to the rows whose key equals the cut value.

    One representative row is repeated inside Spark (values never pass
    through Python); ``copies`` is at most the requested sample size.
    """
    template = df.where(F.col(KEY) == F.lit(cut.value)).select(*columns).limit(1)
    repeated = template.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), copies)))
    if copies > 1_000_000:
        repeated = repeated.repartition(max(1, copies // 1_000_000))
    return repeated.select(*columns)


def smallest(
    df: DataFrame, k: int | None, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame, int]:
    """Split ``df`` (carrying ``KEY``) into its ``k`` smallest-key rows and the rest.

    Returns ``(first, rest, rows)`` projected to ``columns``; ``first`` has
    exactly ``min(k, rows)`` rows (all rows when ``k`` is None).
    """
    pool, rows, last, below = candidates(df, k)
    if pool is None:
        return df.select(*columns), df.limit(0).select(*columns), rows
    outside = df.where(_log_bucket() > F.lit(last))
    band = pool.where(_log_bucket() == F.lit(last))
    cut = find_cut(band, k, below, rows)
    if cut.value is None:
        return pool.select(*columns), outside.select(*columns), rows
    first = pool.where(F.col(KEY) < F.lit(cut.value)).select(*columns)
    rest = pool.where(F.col(KEY) > F.lit(cut.value)).select(*columns).unionByName(
        outside.select(*columns)
    )
    if cut.copies > 0:
        first = first.unionByName(_copies_of(pool, cut, cut.copies, columns))
    if cut.tie_rows - cut.copies > 0:
        rest = rest.unionByName(_copies_of(pool, cut, cut.tie_rows - cut.copies, columns))
    return first, rest, rows


def sample_rows(df: DataFrame, n: int | None, seed: int = 42) -> DataFrame:
    """Uniform sample of ``min(n, rows)`` rows without replacement; all rows if fewer."""
    return sample_with_size(df, n, seed)[0]


def sample_with_size(df: DataFrame, n: int | None, seed: int = 42) -> tuple[DataFrame, int]:
    """The sample and the number of rows it was drawn from."""
    columns = df.columns
    keyed = df.withColumn(KEY, rank_key(row_identity(df), f"sample:{seed}"))
    first, _, rows = smallest(keyed, n, columns)
    return first, rows


def split_rows(df: DataFrame, test_fraction: float = 0.2, seed: int = 42, rows: int | None = None) -> DataFrame:
    """Add ``split``: exactly ceil(fraction x rows) rows are 'test', the rest 'train'."""
    columns = df.columns
    if rows is None:
        rows = df.count()
    keyed = df.withColumn(KEY, rank_key(columns, f"split:{seed}"))
    test, train, _ = smallest(keyed, test_size(rows, test_fraction), columns)
    return train.withColumn("split", F.lit("train")).unionByName(
        test.withColumn("split", F.lit("test"))
    )


def split_by_threshold(df: DataFrame, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``split`` with each row in 'test' with probability ``test_fraction``.

    A single narrow filter per side: no counting pass, no shuffle, usable on
    input of any size; the split is approximate, not exact.
    """
    key = rank_key(df.columns, f"split:{seed}")
    return df.withColumn(
        "split", F.when(key < F.lit(key_threshold(test_fraction)), "test").otherwise("train")
    )


def first_rows(df: DataFrame, k: int, salt: str = "preview") -> DataFrame:
    """Exactly ``min(k, rows)`` distinct rows of ``df``, the same on every call."""
    columns = df.columns
    keyed = df.withColumn(KEY, rank_key(columns, salt))
    return smallest(keyed, k, columns)[0]
