"""Near-duplicate search over 64-bit SimHash fingerprints with vantage-point trees.

Fingerprints that differ in at most ``distance`` bits agree, in one of their
four 16-bit quarters, up to a quarter of that.  Each quarter has a
vantage-point tree: a node splits its values by Hamming distance to a vantage
value, and the triangle inequality tells which side a query can skip.  The top
of a tree is built from the counts of the 65,536 possible values, so it is
bounded at any corpus size; its leaves are the shards.  A fingerprint lives in
one shard and also visits the later shards whose boundary lies within reach.  Inside
a shard a tree over its fingerprints finds the candidates, which are then
compared on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.arrays import as_array, mix
from tripflow.llm.components import components
from tripflow.llm.storage import stored

QUARTERS, QUARTER_BITS = 4, 16
# Fingerprints that share a shard, about.
SHARD_SIZE = 50_000
# Fingerprints in a leaf of a shard's own tree, and queries searched at once.
LEAF_SIZE, QUERIES_AT_ONCE = 16, 2_048


def fingerprint(text: bytes | None, shingle_words: int = 4) -> int:
    """SimHash of the word shingles of ``text``, A-Z in lower case.

    Repeated shingles count each time.  A text of fewer words is one shingle;
    one without words has fingerprint 0.
    """
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts, ends = [0, *(gaps + 1).tolist()], [*gaps.tolist(), len(joined)]
    digest, ends = xxhash.xxh64_intdigest, ends[shingle_words - 1 :] or ends[-1:]
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, ends)], np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 15):
        part = hashes[i : i + (1 << 15)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4) -> DataFrame:
    """Rows (id, fingerprint): the fingerprint's 64 bits as a signed long."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
            yield pa.record_batch([batch.column(0), as_array(found)], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(read, "id long, fingerprint long")


class VantageTree:
    """Vantage-point tree over values under Hamming distance."""

    def __init__(self, points: np.ndarray, weights: np.ndarray, leaf_weight: float) -> None:
        self.vantage, self.bound, self.inner, self.outer, self.leaves = [], [], [], [], []
        open_nodes = [(np.arange(len(points)), None, 0)]
        while open_nodes:
            members, parent, side = open_nodes.pop()
            split = self._split(points[members], weights[members], leaf_weight)
            if split is None:
                child = ~len(self.leaves)
                self.leaves.append(members)
            else:
                child = len(self.vantage)
                vantage, bound, inside = split
                self.vantage.append(vantage)
                self.bound.append(bound)
                self.inner.append(0)
                self.outer.append(0)
                open_nodes += [(members[inside], child, 0), (members[~inside], child, 1)]
            if parent is None:
                self.root = child
            else:
                (self.outer if side else self.inner)[parent] = child
        self.vantage = np.array(self.vantage, points.dtype)
        self.bound, self.inner, self.outer = (np.array(x, np.int64) for x in (self.bound, self.inner, self.outer))

    @staticmethod
    def _split(points: np.ndarray, weights: np.ndarray, leaf_weight: float):
        if len(points) < 2 or weights.sum() <= leaf_weight:
            return None
        vantage = points[np.argmin(mix(points.astype(np.uint64) + np.uint64(len(points))))]
        far = np.bitwise_count(points ^ vantage).astype(np.int64)
        if far.max() == 0:
            return None
        mass = np.cumsum(np.bincount(far, weights))
        bound = min(int(np.searchsorted(mass, mass[-1] / 2)), int(far.max()) - 1)
        return vantage, bound, far <= bound

    def visit(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, leaf) that a search within ``radius`` can't rule out."""
        query, node = np.arange(len(queries)), np.full(len(queries), self.root)
        found = [(query[:0], node[:0])]
        while len(query):
            done = node < 0
            found.append((query[done], ~node[done]))
            query, node = query[~done], node[~done]
            far = np.bitwise_count(queries[query] ^ self.vantage[node]).astype(np.int64)
            near, out = far <= self.bound[node] + radius, far > self.bound[node] - radius
            query, node = (
                np.concatenate([query[near], query[out]]),
                np.concatenate([self.inner[node[near]], self.outer[node[out]]]),
            )
        return np.concatenate([q for q, _ in found]), np.concatenate([x for _, x in found])


def union(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index linked to each of ``n`` items by the pairs (a, b)."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        while (new[new] != new).any():
            new = new[new]
        if (new == label).all():
            return label
        label = new


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each range, one after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _quarter(values: np.ndarray, k: int) -> np.ndarray:
    return ((values >> np.uint64(k * QUARTER_BITS)) & np.uint64(0xFFFF)).astype(np.uint16)


def shard_links(prints: np.ndarray, home: np.ndarray, quarter: int, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the fingerprints of one shard into their groups.

    ``home`` marks those that live in the shard; the others only query it.
    Returns index pairs (item, first of its group), one at most per item.
    """
    at_home = np.flatnonzero(home)
    codes = _quarter(prints, quarter)
    tree = VantageTree(codes[at_home], np.ones(len(at_home)), LEAF_SIZE)
    order = at_home[np.concatenate(tree.leaves)]
    sizes = np.array([len(x) for x in tree.leaves])
    starts = np.cumsum(sizes) - sizes
    label = np.arange(len(prints))
    for first in range(0, len(prints), QUERIES_AT_ONCE):
        query, leaf = tree.visit(codes[first : first + QUERIES_AT_ONCE], distance // QUARTERS)
        query += first
        # Large leaves are compared in slices, so memory stays bounded.
        cuts = np.searchsorted(np.cumsum(sizes[leaf]), np.arange(0, sizes[leaf].sum(), 1 << 22))
        for i, j in zip(cuts, [*cuts[1:], len(leaf)]):
            a = np.repeat(query[i:j], sizes[leaf[i:j]])
            b = order[_ranges(starts[leaf[i:j]], sizes[leaf[i:j]])]
            near = (np.bitwise_count(prints[a] ^ prints[b]) <= distance) & (label[a] != label[b])
            if near.any():
                label = label[union(len(label), label[a[near]], label[b[near]])]
    linked = np.flatnonzero(label != np.arange(len(label)))
    return linked, label[linked]


def _shards(nodes: DataFrame, distance: int, shard_size: int):
    """For each quarter and value: its home shard, and all shards it must visit."""
    values = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(k).alias("quarter"),
                    F.shiftrightunsigned("fingerprint", k * QUARTER_BITS).bitwiseAND(0xFFFF).alias("value"),
                )
                for k in range(QUARTERS)
            ]
        )
    )
    # At most 4 x 65,536 rows, however many fingerprints there are.
    counts = nodes.select(values.alias("v")).groupBy("v.quarter", "v.value").count().toPandas()
    tables = []
    for k in range(QUARTERS):
        own = counts[counts["quarter"] == k]
        points, weights = own["value"].to_numpy().astype(np.uint16), own["count"].to_numpy()
        tree = VantageTree(points, weights, shard_size)
        home = np.full(1 << QUARTER_BITS, -1, np.int32)
        for leaf, members in enumerate(tree.leaves):
            home[points[members]] = leaf
        query, leaf = tree.visit(points, distance // QUARTERS)
        # Of two shards within reach, only the earlier one's fingerprints visit.
        ahead = leaf >= home[points[query]]
        query, leaf = query[ahead], leaf[ahead]
        order = np.argsort(points[query], kind="stable")
        first = np.searchsorted(points[query][order], np.arange((1 << QUARTER_BITS) + 1))
        tables.append((home, first, leaf[order].astype(np.int32)))
    return tables


def near_duplicates(prints: DataFrame, distance: int = 4, shard_size: int = SHARD_SIZE) -> DataFrame:
    """Rows (id, fingerprint, component) for each row of ``prints`` (id, fingerprint).

    ``component`` is the smallest id reachable over links of at most
    ``distance`` differing bits (below 8), itself included.  Equal
    fingerprints are one node of the graph, so copies cost one search.  A row
    without id keeps its fingerprint and takes the component of its links, null
    if they have no id either.  Repeated ids are separate rows.
    """
    spark = prints.sparkSession
    prints = stored(prints, "fingerprints")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("id")).where("id IS NOT NULL"), "nodes")
    tables = spark.sparkContext.broadcast(_shards(nodes, distance, shard_size))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for k, (home, first, leaves) in enumerate(tables.value):
                code = _quarter(own, k).astype(np.int64)
                sizes = first[code + 1] - first[code]
                row, shard = np.repeat(np.arange(len(own)), sizes), leaves[_ranges(first[code], sizes)]
                yield pa.record_batch(
                    {
                        "quarter": np.full(len(row), k, np.int32),
                        "shard": shard,
                        "fingerprint": batch.column(0).take(pa.array(row)),
                        "id": batch.column(1).take(pa.array(row)),
                        "home": home[code[row]] == shard,
                    }
                )

    def search(table: pa.Table) -> pa.Table:
        own = table.sort_by("id")
        values = own["fingerprint"].to_numpy().view(np.uint64)
        item, first = shard_links(values, own["home"].to_numpy(), own["quarter"][0].as_py(), distance)
        ids = own["id"].to_numpy()
        return pa.table({"a": ids[item], "b": ids[first]})

    dealt = nodes.select("fingerprint", "id").mapInArrow(
        deal, "quarter int, shard int, fingerprint long, id long, home boolean"
    )
    groups = components(dealt.groupBy("quarter", "shard").applyInArrow(search, "a long, b long"))
    named = nodes.join(groups, nodes["id"] == groups["node"], "left").select(
        nodes["fingerprint"], F.coalesce("component", nodes["id"]).alias("component")
    )
    return prints.join(named, "fingerprint", "left").select("id", "fingerprint", "component")
