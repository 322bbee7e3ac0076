"""Tokenise documents and pack them into rows of equal length.

A document longer than a row is cut into whole rows; what is left of it, and
every shorter document, is packed by best-fit decreasing: the longest piece
first, into the row with the least free space that still holds it.  A segment
tree over the free spaces finds that row.
"""

from __future__ import annotations

import base64
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROW_TOKENS = 2_048
# Tokens that wait for their rows in a task; a larger pool packs a little tighter.
POOL_TOKENS = 8_000_000
# Split pattern of the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The pattern's look-ahead runs out of stack on about a million characters of white space.
# Longer runs than this are cut out first, at the places where the pattern would cut them.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
ONE_PIECE = "(?s:.+)"
SCHEMA = (
    "part int, row long, ids binary, cumulative_lengths array<int>, positions binary, "
    "doc_ids array<long>, doc_starts array<long>"
)


@lru_cache(maxsize=4)
def encoder(path: str, pattern: str = PATTERN) -> tiktoken.Encoding:
    """Byte-pair encoder of a rank file, for texts cut by ``pattern``."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def token_ids(path: str, text: str) -> list[int]:
    """Token ids of a text, however much white space it has."""
    ids, at = [], 0
    for run in LONG_SPACE.finditer(text):
        # The last character before a word belongs to what follows.
        end = run.end() - (run.end() < len(text))
        ids += encoder(path).encode_ordinary(text[at : run.start()])
        ids += encoder(path, ONE_PIECE).encode_ordinary(text[run.start() : end])
        at = end
    return ids + encoder(path).encode_ordinary(text[at:])


class FreeSpace:
    """Rows by free space, with a segment tree to find the tightest fit."""

    def __init__(self, capacity: int) -> None:
        self.size = 1 << capacity.bit_length()
        self.filled = bytearray(2 * self.size)
        self.rows: dict[int, list[int]] = defaultdict(list)

    def add(self, row: int, free: int) -> None:
        self.rows[free].append(row)
        node = free + self.size
        while node and not self.filled[node]:
            self.filled[node] = 1
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (row, free space) of the row with the least space that is enough."""
        filled, node = self.filled, length + self.size
        while not filled[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.size:
            node *= 2
            node += not filled[node]
        free = node - self.size
        row = self.rows[free].pop()
        if not self.rows[free]:
            filled[node] = 0
            while node > 1 and not (filled[node] or filled[node ^ 1]):
                node >>= 1
                filled[node] = 0
        return row, free


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Indexes of the pieces in each row; every length is at most ``capacity``."""
    space, rows = FreeSpace(capacity), []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        fit = space.take(lengths[i])
        row, free = fit or (len(rows), capacity)
        if fit is None:
            rows.append([])
        rows[row].append(i)
        space.add(row, free - lengths[i])
    return rows


def pack(
    docs: DataFrame,
    tokenizer: str | None = None,
    row_tokens: int = ROW_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Rows of exactly ``row_tokens`` token ids, ready for training.

    ``tokenizer`` is the path of a rank file on every worker; by default
    ``byte_bpe_50k.tiktoken`` in the folder named by ``TOKENIZER_DIR``.  Each
    document ends with the id after the last rank, which also fills up rows.

    ``ids`` and ``positions`` are little-endian unsigned integers, two bytes
    each (``ids``: four if the vocabulary needs it).  Positions restart at each
    segment.  ``cumulative_lengths`` starts at 0 and ends at the tokens in use.
    ``doc_ids`` and ``doc_starts`` name the document of each segment and the
    segment's first token in it, so documents can be put together again.
    (``part``, ``row``) names a row.  Null and empty texts are a single end
    token; repeated rows are documents of their own.
    """
    if not 1 < row_tokens <= 1 << 16:
        raise ValueError("row_tokens must be between 2 and 65,536")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        number, part = 0, TaskContext.get().partitionId()
        end = encoder(path).max_token_value + 1
        kind = np.dtype("<u2" if end < 1 << 16 else "<u4")
        counter = np.arange(row_tokens, dtype="<u2")
        pool: list[tuple[int | None, int, np.ndarray]] = []
        waiting = 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal number
            filled = best_fit([len(p[2]) for p in pool], row_tokens)
            for first in range(0, len(filled), 1_000):
                out = []
                for members in filled[first : first + 1_000]:
                    own = [pool[i] for i in members]
                    lengths = [len(p[2]) for p in own]
                    used = sum(lengths)
                    rest = np.full(row_tokens - used, end, kind)
                    ids = np.concatenate([*(p[2] for p in own), rest]).tobytes()
                    positions = np.concatenate([counter[:n] for n in [*lengths, row_tokens - used]]).tobytes()
                    ends = [0, *np.cumsum(lengths).tolist()]
                    out.append((part, number, ids, ends, positions, [p[0] for p in own], [p[1] for p in own]))
                    number += 1
                columns = zip(*out)
                kinds = (pa.int32(), pa.int64(), pa.binary(), pa.list_(pa.int32()), pa.binary(), *[pa.list_(pa.int64())] * 2)
                names = [x.split()[0] for x in SCHEMA.split(", ")]
                yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)
            pool.clear()

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array([*token_ids(path, text.as_py() or ""), end], kind)
                pool += [(doc, at, ids[at : at + row_tokens]) for at in range(0, len(ids), row_tokens)]
                waiting += len(ids)
                if waiting >= POOL_TOKENS:
                    yield from packed()
                    waiting = 0
        yield from packed()

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(rows, SCHEMA)
