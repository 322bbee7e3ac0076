"""Find benchmark items in documents, edited ones included.

Items and document windows of an item's length are sequences of words.  A
random walk (the CGK embedding) copies words from a sequence, staying or moving
on by a random bit for each step and word, so that few edits lead to few
differing positions.  Sampled positions of repeated walks are the hash keys: a
window and an item that agree in one of them are compared by edit distance.

Only windows around a run of words shared with an item are embedded.  Among
``n`` words with ``e`` edits some run of ``(n - e) / (e + 1)`` words is intact, so
this leaves out no match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.arrays import PIECE_BYTES, mix, pieces, span_hashes, text_bytes, words

SIMILARITY = 0.8
# Random walks, keys sampled from each, and positions in a key.
WALKS, KEYS, POSITIONS = 12, 12, 2
# Items searched together; their tables are what the workers receive.
ITEMS_AT_ONCE, CELLS_AT_ONCE = 20_000, 1 << 19

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[[b for b in range(33, 128) if not chr(b).isalnum()]] = 32


def word_sequences(column) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Pieces of the texts: number of the first text, word hashes, each text's first word.

    ASCII punctuation separates words.
    """
    data, offsets = text_bytes(column)
    for first, last in pieces(offsets, 4 * PIECE_BYTES):
        own = _PLAIN[data[offsets[first] : offsets[last]]]
        starts, ends, firsts = words(own, offsets[first : last + 1] - offsets[first])
        yield first, span_hashes(own, starts, ends), firsts


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` words."""
    total = np.zeros(max(len(hashes) - length + 1, 0), np.uint64)
    for k in range(length):
        total = mix(total + hashes[k : len(total) + k])
    return total


def embed(sequences: np.ndarray, walk: int) -> np.ndarray:
    """CGK embedding of each row (zeros after its end), three steps a word."""
    rows, n = sequences.shape
    flat, start = sequences.ravel(), np.arange(rows) * n
    at, out = np.zeros(rows, np.int64), np.empty((3 * n, rows), np.uint64)
    for step in range(3 * n):
        out[step] = np.where(at < n, flat[start + np.minimum(at, n - 1)], np.uint64(0))
        key = np.uint64((walk * 3 * (1 << 20) + step + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
        at += (mix(out[step] ^ key) >> np.uint64(63)).astype(np.int64)
    return out


def sampled_keys(sequences: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The hash keys of each row, a row of the result for each key.

    Positions come from the first two steps a word, where the walk is still
    inside the sequence.
    """
    keys, every = np.empty((WALKS * KEYS, len(lengths)), np.uint64), np.arange(len(lengths))
    for walk in range(WALKS):
        out = embed(sequences, walk)
        for k, picks in enumerate(np.random.default_rng(walk).random((KEYS, POSITIONS)), walk * KEYS):
            keys[k] = mix(lengths.astype(np.uint64) + np.uint64(k << 32))
            for pick in picks:
                keys[k] = mix(keys[k] + out[(pick * 2 * lengths).astype(np.int64), every])
    return keys


def edit_distances(items: np.ndarray, lengths: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Word edit distance of each item to the best beginning of its window."""
    steps = np.arange(windows.shape[1] + 1)
    row = np.broadcast_to(steps, (len(items), len(steps))).copy()
    for i in range(items.shape[1]):
        new = row + 1
        new[:, 1:] = np.minimum(new[:, 1:], row[:, :-1] + (items[:, i, None] != windows))
        new = np.minimum.accumulate(new - steps, axis=1) + steps
        row = np.where((i < lengths)[:, None], new, row)
    return row.min(axis=1)


def _spread(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each number of the ranges [low, high), after the number of its range."""
    count = high - low
    of = np.repeat(np.arange(len(low)), count)
    return of, np.arange(len(of)) + (low - np.cumsum(count) + count)[of]


class Items:
    """Benchmark items with the tables that find them."""

    def __init__(self, table: pa.Table, similarity: float) -> None:
        self.similarity, found = similarity, []
        for first, hashes, firsts in word_sequences(table["text"]):
            found += [(first + i, hashes[a:b]) for i, (a, b) in enumerate(zip(firsts, firsts[1:])) if b > a]
        found.sort(key=lambda item: len(item[1]))
        names = table["item"].to_pylist()
        self.names, self.lengths = [names[i] for i, _ in found], np.array([len(h) for _, h in found], np.int64)
        self.sequences = np.zeros((len(found), self.lengths.max(initial=1)), np.uint64)
        seeds: dict[int, list[np.ndarray]] = {}
        for row, (_, hashes) in zip(self.sequences, found):
            n = len(hashes)
            row[:n] = hashes
            edits = int(self.edits(n))
            run = max(-(-(n - edits) // (edits + 1)), 1)
            grams = runs(hashes, run)
            where = np.stack([grams, np.full(len(grams), n, np.uint64), np.arange(len(grams), dtype=np.uint64)])
            seeds.setdefault(run, []).append(where)
        self.seeds = {}
        for run, grams in seeds.items():
            grams = np.unique(np.concatenate(grams, axis=1), axis=1)
            marked = np.zeros(1 << 20, bool)
            marked[grams[0] >> np.uint64(44)] = True
            self.seeds[run] = (grams[0], *grams[1:].astype(np.int64), marked)
        keys = np.empty((WALKS * KEYS, len(found)), np.uint64)
        for part in self._parts(self.lengths):
            keys[:, part] = sampled_keys(self.sequences[part, : self.lengths[part].max()], self.lengths[part])
        self.order = np.argsort(keys, axis=1, kind="stable")
        self.keys = np.take_along_axis(keys, self.order, axis=1)

    def edits(self, lengths):
        """Edits allowed in a match of so many words."""
        return np.floor((1 - self.similarity) * lengths + 1e-9).astype(np.int64)

    @staticmethod
    def _parts(lengths: np.ndarray) -> Iterator[slice]:
        """Slices of rows in order of length that have about ``CELLS_AT_ONCE`` words each."""
        first = 0
        while first < len(lengths):
            last = first + int(np.searchsorted(np.cumsum(lengths[first:]), CELLS_AT_ONCE)) + 1
            yield slice(first, last)
            first = last

    def windows(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lengths and starts of the windows around runs shared with an item."""
        found = [np.zeros((0, 2), np.int64)]
        for run, (grams, lengths, offsets, marked) in self.seeds.items():
            own = runs(hashes, run)
            at = np.flatnonzero(marked[own >> np.uint64(44)])
            of, pick = _spread(*(np.searchsorted(grams, own[at], side) for side in ("left", "right")))
            near = np.unique(np.stack([lengths[pick], at[of] - offsets[pick]], axis=1), axis=0)
            edits = self.edits(near[:, 0])
            of, shift = _spread(-edits, edits + 1)
            found.append(np.stack([near[of, 0], near[of, 1] + shift], axis=1))
        return tuple(np.unique(np.concatenate(found), axis=0).T)

    def matches(self, hashes: np.ndarray, firsts: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Arrays (text, item, start word, distance) of the matches in some texts."""
        lengths, starts = self.windows(hashes)
        # A window may stick out of its text by the edits allowed; words outside are blanks.
        middle = np.clip(starts + lengths // 2, 0, max(len(hashes) - 1, 0))
        texts = np.searchsorted(firsts, middle, "right") - 1
        for part in self._parts(lengths):
            n, start, text = lengths[part], starts[part], texts[part]
            # Some words beyond the window, for items with words added.
            at = start[:, None] + np.arange(n.max() + int(self.edits(n.max())))
            inside = (at >= firsts[text][:, None]) & (at < firsts[text + 1][:, None])
            beyond = np.where(inside, hashes[np.clip(at, 0, len(hashes) - 1)], np.uint64(0))
            window = np.where(np.arange(n.max()) < n[:, None], beyond[:, : n.max()], np.uint64(0))
            pairs = []
            for own, keys, order in zip(sampled_keys(window, n), self.keys, self.order):
                of, pick = _spread(*(np.searchsorted(keys, own, side) for side in ("left", "right")))
                pairs.append(of * len(self.names) + order[pick])
            w, i = np.divmod(np.unique(np.concatenate(pairs)), len(self.names))
            for pair in self._parts(self.lengths[i]):
                a, b = w[pair], i[pair]
                items = self.sequences[b, : self.lengths[b].max()]
                distance = edit_distances(items, self.lengths[b], beyond[a])
                good = (distance <= self.edits(n[a])) & (self.lengths[b] == n[a])
                yield text[a][good], b[good], (start - firsts[text])[a][good], distance[good]


def find_items(
    docs: DataFrame,
    benchmark: DataFrame,
    similarity: float = SIMILARITY,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Rows (id, item, start_word, distance): the best match of each item in each document.

    A match is a run of words that the item turns into with at most
    ``1 - similarity`` edits for each of its words, whatever their case.
    So items of fewer than five words match exactly.  Null texts and those without words match nothing.
    Rows of ``docs`` are searched one by one, so repeated rows give repeated
    matches.  ``benchmark`` is searched in blocks of bounded size.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.lower(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).alias("item"), F.lower(item_text_col).alias("text")).where("text IS NOT NULL")
    schema = f"id {texts.schema['id'].dataType.simpleString()}, item {items.schema['item'].dataType.simpleString()}"
    blocks = items.count() // ITEMS_AT_ONCE + 1

    def search(block: int) -> DataFrame:
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toArrow()
        known = spark.sparkContext.broadcast(Items(own, similarity))

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                best: dict[tuple[int, int], tuple[int, int]] = {}
                for first, hashes, firsts in word_sequences(batch.column(1)):
                    for found in known.value.matches(hashes, firsts):
                        for text, item, start, distance in zip(*(x.tolist() for x in found)):
                            key, value = (first + text, item), (distance, start)
                            best[key] = min(best.get(key, value), value)
                rows = sorted(best)
                yield pa.record_batch(
                    [
                        batch.column(0).take(pa.array([t for t, _ in rows], pa.int64())),
                        pa.array([known.value.names[i] for _, i in rows], own.schema.field("item").type),
                        pa.array([best[r][1] for r in rows], pa.int32()),
                        pa.array([best[r][0] for r in rows], pa.int32()),
                    ],
                    ["id", "item", "start_word", "distance"],
                )

        return texts.mapInArrow(read, f"{schema}, start_word int, distance int")

    found = search(0)
    for block in range(1, blocks):
        found = found.unionByName(search(block))
    return found
