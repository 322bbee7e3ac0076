"""Score texts with a bigram model whose counts lie in a log-frequency Bloom filter.

The filter holds (n-gram, level) for each level up to the logarithm of the
n-gram's count.  Probing level after level until one is missing gives the
quantised count.  The filter holds every n-gram: the number of its segments
grows with the text, and each is as large as its entries need.  Executors get it
as files; a task gathers many tokens, then passes over the segments one by one,
so memory stays bounded at any size of the filter.

Beside it, the add-one unigram score of each text is exact: the most frequent
words are scored on the spot, and the rare rest is joined with its counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.arrays import as_array, lower_ascii, mix, pieces, span_hashes, text_bytes, words
from tripflow.llm.storage import stored

# Words whose exact counts every worker gets, at most.
FREQUENT_WORDS = 250_000
# The filter: its segments, at least; tokens counted in each, at most; bits set for each entry.
SEGMENTS, SEGMENT_TOKENS, PROBES = 256, 1 << 21, 5
# Tokens that a task gathers for one pass over the filter, about.
PASS_TOKENS = 1 << 22
# Counts are rounded down to powers of this; weight of the bigram estimate.
LEVEL_BASE, BIGRAM_WEIGHT = 1.5, 0.3

END = np.uint64(0x5EED)


def tokens(column) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Pieces of the texts: number of the first text, token hashes, each text's first token.

    A text is its words in lower case (A-Z), then one end token.
    """
    data, offsets = text_bytes(column)
    for first, last in pieces(offsets):
        own = lower_ascii(data[offsets[first] : offsets[last]])
        starts, ends, firsts = words(own, offsets[first : last + 1] - offsets[first])
        out = np.full(len(starts) + last - first, END)
        text = np.repeat(np.arange(last - first), np.diff(firsts))
        out[np.arange(len(starts)) + text] = span_hashes(own, starts, ends)
        yield first, out, firsts + np.arange(len(firsts))


def bigrams(hashes: np.ndarray) -> np.ndarray:
    """A key for each token with the one before; a text's first word follows an end."""
    before = np.concatenate([[END], hashes[:-1]]) if len(hashes) else hashes
    return mix(mix(before) + hashes)


def unigrams(hashes: np.ndarray) -> np.ndarray:
    """The keys of single tokens in the filter."""
    return mix(hashes ^ np.uint64(0xA5A5A5A5A5A5A5A5))


def levels(counts: np.ndarray) -> np.ndarray:
    return 1 + np.floor(np.log(counts) / np.log(LEVEL_BASE) + 1e-9).astype(np.int64)


def _bits(keys: np.ndarray, level: int, probe: int, size: int) -> np.ndarray:
    """Bit, of the ``size`` in its segment, that an entry sets or asks for with one probe."""
    salt = np.uint64((level * PROBES + probe) * 0x9E3779B97F4A7C15 % (1 << 64))
    return (mix(keys + salt) % np.uint64(size)).astype(np.int64)


def fill_segment(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Bits of one segment with all its n-grams, which fill half of them."""
    level = levels(counts)
    size = 8 * (int(level.sum() * PROBES / np.log(2)) // 8 + 1)
    bits = np.zeros(size, bool)
    for step in range(1, level.max(initial=0) + 1):
        own = keys[level >= step]
        for probe in range(PROBES):
            bits[_bits(own, step, probe, size)] = True
    return np.packbits(bits, bitorder="little")


def probe_segment(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Level of each key in its segment; 0: not held."""
    found, left, level = np.zeros(len(keys), np.int64), np.arange(len(keys)), 0
    while len(left):
        level += 1
        for probe in range(PROBES):
            bit = _bits(keys[left], level, probe, 8 * len(bits))
            left = left[(bits[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 > 0]
        found[left] = level
    return found


def _starts(segments: int) -> np.ndarray:
    """First key of each segment but the first; ``segments`` is a power of two."""
    return np.arange(1, segments, dtype=np.uint64) << np.uint64(65 - segments.bit_length())


@dataclass
class SegmentFiles:
    """The filter's segments (number, bits), read from an executor's copies of the files."""

    names: list[str]

    def __iter__(self) -> Iterator[tuple[int, np.ndarray]]:
        for name in self.names:
            with pq.ParquetFile(SparkFiles.get(name), memory_map=True) as file:
                for batch in file.iter_batches(8, columns=["segment", "bits"]):
                    for segment, bits in zip(batch.column(0).to_pylist(), batch.column(1)):
                        yield segment, np.frombuffer(bits.as_buffer(), np.uint8)


@dataclass
class Model:
    """What scoring needs: exact counts of frequent words, the filter, and the totals."""

    frequent: np.ndarray
    frequent_counts: np.ndarray
    filter: Iterable[tuple[int, np.ndarray]]
    segments: int
    n_tokens: int
    n_words: int

    def probe(self, keys: np.ndarray) -> np.ndarray:
        """Quantised counts, never above the true ones but for false positives; 0: not held."""
        found, order = np.zeros(len(keys)), np.argsort(keys)
        keys = keys[order]
        cuts = [0, *np.searchsorted(keys, _starts(self.segments)).tolist(), len(keys)]
        for segment, bits in self.filter:
            own = slice(cuts[segment], cuts[segment + 1])
            level = probe_segment(bits, keys[own])
            found[order[own]] = np.where(level > 0, np.ceil(LEVEL_BASE ** (level - 1.0)), 0)
        return found

    def known(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each word is a frequent one, and its exact count (else 0)."""
        if not len(self.frequent):
            return np.zeros(len(hashes), bool), np.zeros(len(hashes))
        at = np.minimum(np.searchsorted(self.frequent, hashes), len(self.frequent) - 1)
        known = self.frequent[at] == hashes
        return known, np.where(known, self.frequent_counts[at], 0)

    def log_probabilities(self, hashes: np.ndarray, known: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """log10 probability of each token after the one before it."""
        counts = counts.astype(float)
        rare = np.flatnonzero(~known)
        found = self.probe(np.concatenate([unigrams(hashes[rare]), bigrams(hashes)]))
        counts[rare], pairs = found[: len(rare)], found[len(rare) :]
        alone = (counts + 1) / (self.n_tokens + self.n_words + 1)
        ends = self.known(np.array([END]))[1]
        before = np.concatenate([ends, counts[:-1]]) if len(counts) else counts
        pair = np.minimum(pairs / np.maximum(before, 1), 1)
        weight = np.where(before > 0, BIGRAM_WEIGHT, 0)
        return np.log10(weight * pair + (1 - weight) * alone)


def _split(keys: np.ndarray, counts: np.ndarray, segments: int) -> pa.RecordBatch:
    """Sorted keys and their counts, a row for each segment that has some."""
    cuts = np.searchsorted(keys, _starts(segments))
    sizes = np.diff([0, *cuts, len(keys)])
    split = lambda x: pa.array([p.tobytes() for p in np.split(x, cuts) if len(p)], pa.binary())
    counts = np.minimum(counts, 2**32 - 1).astype(np.uint32)
    return pa.record_batch([np.flatnonzero(sizes).astype(np.int32), split(keys), split(counts)], ["segment", "keys", "counts"])


def _count_words(texts: DataFrame) -> DataFrame:
    """The exact count of every word (token, n)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, counts = _unique([h for _, h, _ in tokens(batch.column(0))])
            yield pa.record_batch([as_array(keys), pa.array(counts)], ["token", "n"])

    counts = texts.mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    return stored(counts, "word-counts")


def _unique(found: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)


def _filter(texts: DataFrame, rare: DataFrame, segments: int) -> SegmentFiles:
    """The filter with all bigrams of ``texts`` and the words of ``rare`` (token, n)."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _split(*_unique([bigrams(h) for _, h, _ in tokens(batch.column(0))]), segments)

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = unigrams(batch.column(0).to_numpy().view(np.uint64))
            order = np.argsort(keys)
            yield _split(keys[order], batch.column(1).to_numpy()[order], segments)

    def fill(table: pa.Table) -> pa.Table:
        """Counts from all tasks added up, and the segment's bits."""
        found = [np.frombuffer(x.as_py(), np.uint64) for x in table["keys"]]
        number = [np.frombuffer(x.as_py(), np.uint32) for x in table["counts"]]
        keys, where = np.unique(np.concatenate(found), return_inverse=True)
        bits = fill_segment(keys, np.bincount(where, np.concatenate(number), len(keys)))
        return pa.table({"segment": table["segment"][:1], "bits": pa.array([bits.tobytes()], pa.binary())})

    schema = "segment int, keys binary, counts binary"
    counted = texts.mapInArrow(pairs, schema).unionByName(rare.mapInArrow(single, schema))
    files = stored(counted.groupBy("segment").applyInArrow(fill, "segment int, bits binary"), "filter").inputFiles()
    for file in files:
        texts.sparkSession.sparkContext.addFile(file)
    return SegmentFiles([file.rpartition("/")[2] for file in files])


def train(docs: DataFrame, text_col: str = "text") -> tuple[Model, DataFrame]:
    """The model learnt from all texts, and the exact count of every word (token, n)."""
    texts = docs.select(F.col(text_col).alias("text"))
    counts = _count_words(texts)
    n_tokens, n_words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()

    # The lowest frequency class with which the frequent words still fit.
    classes = counts.groupBy(F.floor(F.log2("n") * 8).alias("c")).agg(F.count("*").alias("words"), F.min("n").alias("n"))
    least, total = 1 << 62, 0
    for row in classes.orderBy(F.desc("c")).collect():
        total += row["words"]
        if total > FREQUENT_WORDS:
            break
        least = row["n"]
    frequent = counts.where(F.col("n") >= least).toArrow()
    keys = frequent["token"].to_numpy().view(np.uint64)
    order = np.argsort(keys)

    segments = max(SEGMENTS, 1 << (n_tokens // SEGMENT_TOKENS).bit_length())
    held = _filter(texts, counts.where(F.col("n") < least), segments)
    return Model(keys[order], frequent["n"].to_numpy()[order], held, segments, n_tokens, n_words), counts


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Ids, token hashes and each text's first token, for many texts (id, text) at a time."""
    ids, found, sizes, total = [], [], [], 0
    for batch in batches:
        for first, hashes, firsts in tokens(batch.column(1)):
            ids.append(batch.column(0).slice(first, len(firsts) - 1))
            found.append(hashes)
            sizes.append(np.diff(firsts))
            total += len(hashes)
            if total >= PASS_TOKENS:
                yield pa.concat_arrays(ids), np.concatenate(found), np.cumsum([0, *np.concatenate(sizes)])
                ids, found, sizes, total = [], [], [], 0
    if ids:
        yield pa.concat_arrays(ids), np.concatenate(found), np.cumsum([0, *np.concatenate(sizes)])


def score(docs: DataFrame, learn_from: Column | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id, n_tokens, n_known, train_tokens, base_score, score), one for each document.

    The model learns from the rows of ``docs`` where ``learn_from`` holds (all by
    default).  ``base_score`` is the sum of ``log10((c + 1) / (N + V + 1))`` over the
    tokens, with exact counts; ``n_known`` counts tokens seen in training.
    ``score`` is the model's log10 probability of the text.  Null and empty texts
    are one end token; repeated rows are scored each.
    """
    model, counts = train(docs if learn_from is None else docs.where(learn_from), text_col)
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)
    schema = "row long, n_tokens long, n_frequent long, frequent_logs double, score double, rare array<long>"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, row = shared.value, TaskContext.get().partitionId() << 40
        for ids, hashes, firsts in _gathered(batches):
            known, number = own.known(hashes)
            total = lambda x: np.add.reduceat(x, firsts[:-1])
            cuts = np.searchsorted(np.flatnonzero(~known), firsts)
            n = len(ids)
            yield pa.record_batch(
                [
                    ids,
                    pa.array(np.arange(row, row + n)),
                    pa.array(np.diff(firsts)),
                    pa.array(total(known.astype(np.int64))),
                    pa.array(total(np.log10(number + 1))),
                    pa.array(total(own.log_probabilities(hashes, known, number))),
                    pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), as_array(hashes[~known])),
                ],
                ["id", *(x.split()[0] for x in schema.split(", "))],
            )
            row += n

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    scored = texts.mapInArrow(read, f"id {texts.schema['id'].dataType.simpleString()}, {schema}")
    scored = stored(scored, "scores")
    rare = scored.select("row", F.explode("rare").alias("token")).join(counts, "token")
    rare = rare.groupBy("row").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_logs"))
    zero = lambda name: F.coalesce(name, F.lit(0))
    norm = float(np.log10(model.n_tokens + model.n_words + 1))
    return scored.drop("rare").join(rare, "row", "left").select(
        "id",
        "n_tokens",
        (F.col("n_frequent") + zero("n_rare")).alias("n_known"),
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        (F.col("frequent_logs") + zero("rare_logs") - F.col("n_tokens") * norm).alias("base_score"),
        "score",
    )
