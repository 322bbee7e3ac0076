"""Quality classifier: a generalised additive model with pairwise interactions.

Shallow trees are boosted in turn, one feature (then one pair of features) at a
time, on binned values.  What they add up to is a lookup table for each feature
and pair, so scoring a text is a few table lookups and additions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.arrays import lower_ascii, pieces, span_hashes, text_bytes, words

# Labelled rows that the fit reads at most; they are the ones with the lowest hash.
TRAINING_ROWS = 20_000
BINS, PAIR_BINS, PAIRS = 32, 8, 6
ROUNDS, RATE, LEAST_ROWS = 200, 0.1, 20

FEATURES = (
    "words", "word_length", "distinct_words", "same_as_last", "capitals", "symbols", "bars",
    "exclamations", "stops", "digits", "lines", "wide_characters",
)


def _marks() -> np.ndarray:
    """For each byte the kinds of character it counts for."""
    kinds = np.zeros((7, 256), bool)
    for row, members in enumerate((range(65, 91), b"#*$%&<>@^~", b"|", b"!", b".,;:?", range(48, 58), b"\n")):
        kinds[row, list(members)] = True
    return kinds


_MARKS = _marks()


def features(column) -> np.ndarray:
    """One row of ``FEATURES`` for each text of an Arrow column, all computed on whole texts."""
    data, offsets = text_bytes(column)
    out = np.zeros((len(offsets) - 1, len(FEATURES)))
    for first, last in pieces(offsets):
        own = data[offsets[first] : offsets[last]]
        cuts = offsets[first : last + 1] - offsets[first]
        n_bytes = np.maximum(np.diff(cuts), 1)
        starts, ends, firsts = words(own, cuts)
        n = np.maximum(np.diff(firsts), 1)
        hashes = span_hashes(lower_ascii(own), starts, ends)
        doc = np.repeat(np.arange(last - first), np.diff(firsts))
        order = np.lexsort((hashes, doc))
        new = np.ones(len(doc), bool)
        new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (doc[order][1:] != doc[order][:-1])
        same = np.zeros(len(doc), bool)
        same[1:] = (hashes[1:] == hashes[:-1]) & (doc[1:] == doc[:-1])
        per_doc = lambda at: np.bincount(doc[at], minlength=last - first)
        counts = []
        for mark in [*_MARKS]:
            upto = np.searchsorted(np.flatnonzero(mark[own]), cuts)
            counts.append(np.diff(upto))
        wide = np.diff(np.searchsorted(np.flatnonzero(own >= 128), cuts))
        capitals, symbols, bars, shouts, stops, digits, lines = counts
        part = out[first:last]
        part[:, 0] = np.log1p(np.diff(firsts))
        part[:, 1] = np.bincount(doc, ends - starts, last - first) / n
        part[:, 2] = per_doc(order[new]) / n**0.9
        part[:, 3] = per_doc(same) / n
        part[:, 4] = capitals / n_bytes
        for k, count in enumerate((symbols, bars, shouts, stops, digits, lines), 5):
            part[:, k] = count / n
        part[:, 11] = wide / n_bytes
    return out


@dataclass
class AdditiveModel:
    """Lookup tables in log-odds: one for each feature, and one for each chosen pair."""

    edges: list[np.ndarray]
    pair_edges: list[np.ndarray]
    base: float
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total = np.full(len(x), self.base)
        for k, edges in enumerate(self.edges):
            total += self.tables[k][np.searchsorted(edges, x[:, k], "right")]
        coarse = [np.searchsorted(edges, x[:, k], "right") for k, edges in enumerate(self.pair_edges)]
        for table, (a, b) in zip(self.pair_tables, self.pairs):
            total += table[coarse[a], coarse[b]]
        return 1 / (1 + np.exp(-total))


def _edges(column: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) if len(column) else np.zeros(0)


def _value(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient / (weight + 1.0)


def _two_cuts(gradient: np.ndarray, weight: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """A tree of at most two cuts over the bins of one feature: its value in each bin."""
    step, ranges = np.zeros(len(gradient)), [(0, len(gradient))]
    for _ in range(2):
        best = (1e-9, None)
        for lo, hi in ranges:
            g, w, n = (np.cumsum(x[lo:hi]) for x in (gradient, weight, rows))
            gain = g[:-1] ** 2 / (w[:-1] + 1) + (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + 1) - g[-1] ** 2 / (w[-1] + 1)
            gain[(n[:-1] < LEAST_ROWS) | (n[-1] - n[:-1] < LEAST_ROWS)] = 0
            if len(gain) and gain.max() > best[0]:
                best = (gain.max(), (lo, lo + int(gain.argmax()) + 1, hi))
        if best[1] is None:
            break
        lo, cut, hi = best[1]
        ranges = [r for r in ranges if r != (lo, hi)] + [(lo, cut), (cut, hi)]
    for lo, hi in ranges:
        step[lo:hi] = _value(gradient[lo:hi].sum(), weight[lo:hi].sum())
    return step


def _four_corners(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and values of the best tree that cuts both features of a pair once."""
    g, w = (np.cumsum(np.cumsum(x, 0), 1) for x in (gradient, weight))
    corners = lambda x: (x[:-1, :-1], x[:-1, -1:] - x[:-1, :-1], x[-1:, :-1] - x[:-1, :-1],
                         x[-1, -1] - x[:-1, -1:] - x[-1:, :-1] + x[:-1, :-1])
    gain = sum(a**2 / (b + 1) for a, b in zip(corners(g), corners(w)))
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    step = np.zeros_like(gradient)
    for rows in (slice(None, i + 1), slice(i + 1, None)):
        for columns in (slice(None, j + 1), slice(j + 1, None)):
            step[rows, columns] = _value(gradient[rows, columns].sum(), weight[rows, columns].sum())
    return float(gain.max()), step


def fit(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Boost the tables on features ``x`` and labels ``y`` (0 or 1).

    Without rows, or with one label only, every text gets the label's rate.
    """
    n, rate = x.shape[1], (y.sum() + 1) / (len(y) + 2)
    edges, pair_edges = ([_edges(x[:, k], bins) for k in range(n)] for bins in (BINS, PAIR_BINS))
    model = AdditiveModel(
        edges, pair_edges, float(np.log(rate / (1 - rate))), np.zeros((n, BINS)), [], np.zeros((0, PAIR_BINS, PAIR_BINS))
    )
    if len(np.unique(y)) < 2:
        return model
    bins = [np.searchsorted(edges[k], x[:, k], "right") for k in range(n)]
    total = np.full(len(y), model.base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(ROUNDS):
        for k in range(n):
            gradient, weight = slopes()
            step = RATE * _two_cuts(
                np.bincount(bins[k], gradient, BINS), np.bincount(bins[k], weight, BINS), np.bincount(bins[k], minlength=BINS)
            )
            model.tables[k] += step
            total += step[bins[k]]

    coarse = [np.searchsorted(pair_edges[k], x[:, k], "right") for k in range(n)]

    def corner(a: int, b: int) -> tuple[float, np.ndarray]:
        cell = coarse[a] * PAIR_BINS + coarse[b]
        shape, size = (PAIR_BINS, PAIR_BINS), PAIR_BINS**2
        return _four_corners(*(np.bincount(cell, v, size).reshape(shape) for v in slopes()))

    model.pairs = sorted(combinations(range(n), 2), key=lambda pair: -corner(*pair)[0])[:PAIRS]
    model.pair_tables = np.zeros((len(model.pairs), PAIR_BINS, PAIR_BINS))
    for _ in range(ROUNDS // 4):
        for table, (a, b) in zip(model.pair_tables, model.pairs):
            step = RATE * corner(a, b)[1]
            table += step
            total += step[coarse[a], coarse[b]]
    return model


def train(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    learn_from: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    rows: int = TRAINING_ROWS,
) -> AdditiveModel:
    """Fit the model on at most ``rows`` labelled texts.

    ``learn_from`` limits the labels to those rows where it holds.  Labels
    other than 0 and 1, labels without id and texts without label are left out.
    """
    chosen = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    if learn_from is not None:
        chosen = chosen.where(learn_from)
    chosen = chosen.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("id"), "id", "label").limit(rows)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = features(batch.column(1))
            yield pa.record_batch([*(pa.array(c) for c in found.T), batch.column(0)], [*FEATURES, "label"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    labelled = texts.join(F.broadcast(chosen), "id").select("label", "text")
    schema = ", ".join(f"{name} double" for name in FEATURES) + ", label int"
    table = labelled.mapInArrow(read, schema).toArrow().sort_by([(name, "ascending") for name in [*FEATURES, "label"]])
    x = np.column_stack([table[name].to_numpy() for name in FEATURES])
    return fit(x, table["label"].to_numpy().astype(float))


def score(docs: DataFrame, model: AdditiveModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id, score) for every document; null and empty texts are scored as empty ones."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array(model.score(features(batch.column(1))))], ["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(read, f"id {rows.schema['id'].dataType.simpleString()}, score double")


def keep_good(docs: DataFrame, model: AdditiveModel, least: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, whose text scores at least ``least``."""
    place = docs.columns.index(text_col)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.score(features(batch.column(place))) >= least))

    return docs.mapInArrow(choose, docs.schema)
