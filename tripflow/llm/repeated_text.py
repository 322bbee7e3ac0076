"""Remove text that an earlier document already holds, by exact suffix sorting.

A string of ``LENGTH`` bytes is filed under the smallest hash among its short
grams.  Neighbouring strings mostly share that gram, so a text falls into runs
of strings with one key, and equal strings always have equal keys.

1. Groups of documents report their keys; a bucket of keys answers which occur
   in more than one document.
2. The groups send the text of the runs with such keys.  The bucket sorts the
   suffixes (strings) of all runs deep-shallow and finds for each the smallest
   id that holds it.
3. The groups remove every string that a smaller id holds.

A group sends equal runs once.  The runs of a very frequent key are sent as
single strings, each to the bucket of its own hash, so no bucket collects them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.arrays import byte_values, mix, pieces, span_hashes, squeeze, stretch, text_bytes

LENGTH = 50
# Text in a group of documents, about, and documents that make a key frequent.
GROUP_BYTES, FREQUENT = 6 << 20, 1_000
# Bytes that the first sort looks at, and window starts hashed at once.
SHALLOW_WORDS, STARTS_AT_ONCE = 2, 1 << 16
_STEP = 0x9E3779B97F4A7C15
_LAST = np.iinfo(np.int64).max


def string_keys(data: np.ndarray, length: int) -> np.ndarray:
    """For each string of ``length`` bytes the smallest hash of its grams."""
    gram = length // 2 + 1
    out = np.empty(max(len(data) - length + 1, 0), np.uint64)
    for first in range(0, len(out), STARTS_AT_ONCE):
        own = byte_values(data[first : first + STARTS_AT_ONCE + length - 1])
        hashes, covered, span = None, 0, 1
        while span <= gram:
            power = np.uint64(pow(_STEP, span, 1 << 64))
            if gram & span:
                hashes = own if hashes is None else hashes[: len(own) - covered] * power + own[covered:]
                covered += span
            own = own[:-span] * power + own[span:] if len(own) > span else own[:0]
            span *= 2
        width, seen = length - gram + 1, 1
        while seen < width:
            step = min(seen, width - seen)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            seen += step
        out[first : first + STARTS_AT_ONCE] = hashes
    return out


def runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Arrays (key, first start, end of starts, text) of the runs in each text."""
    keys = string_keys(data, length)
    inside = np.ones(len(keys), bool)
    beyond = (offsets[1:, None] + np.arange(1 - length, 0)).ravel()
    inside[beyond[(beyond >= 0) & (beyond < len(keys))]] = False
    change = np.ones(len(keys) + 1, bool)
    change[1:-1] = (keys[1:] != keys[:-1]) | (inside[1:] != inside[:-1])
    # A text that ends just before the next one's first string also ends a run.
    change[offsets[(offsets < len(change))]] = True
    edges = np.flatnonzero(change) if len(keys) else np.zeros(1, np.int64)
    first, end = edges[:-1], edges[1:]
    good = inside[first]
    first, end = first[good], end[good]
    # Six bytes are enough: keys that meet by chance only cost a comparison.
    return mix(keys[first]) >> np.uint64(16), first, end, np.searchsorted(offsets, first, "right") - 1


def equal_strings(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the strings at ``starts``, and a number for each that equal strings share.

    Deep-shallow sorting on characters of eight bytes.  The shallow part sorts by
    the first two.  In each group that is still tied, a blind trie orders the
    rest: strings are told apart only by where they leave the group's first
    string, and with which character.
    """
    words = data.astype(np.uint64)
    for width in (1, 2, 4):
        words = (words[:-width] << np.uint64(8 * width)) | words[width:]
    depths = [*range(0, length - 8, 8), length - 8]
    character = lambda at, k: words[starts[at] + depths[k]]
    order = np.lexsort([character(slice(None), k) for k in reversed(range(SHALLOW_WORDS))])
    new = np.ones(len(order), bool)
    new[1:] = np.any([character(order[1:], k) != character(order[:-1], k) for k in range(SHALLOW_WORDS)], axis=0)

    done = np.zeros(len(order), bool)
    while True:
        heads = np.flatnonzero(new)
        sizes = np.diff(np.append(heads, len(order)))
        open_groups = (sizes > 1) & ~done[heads]
        if not open_groups.any():
            break
        at = np.flatnonzero(np.repeat(open_groups, sizes))
        group = np.repeat(np.flatnonzero(open_groups), sizes[open_groups])
        first = order[heads[group]]
        # Where each string leaves the first one of its group, and with what.
        leaves, branch, less = np.full(len(at), len(depths)), np.zeros(len(at), np.uint64), np.zeros(len(at), bool)
        for k in reversed(range(SHALLOW_WORDS, len(depths))):
            own, other = character(order[at], k), character(first, k)
            differs = own != other
            leaves[differs], branch[differs], less[differs] = k, own[differs], (own < other)[differs]
        side = np.where(leaves == len(depths), 1, np.where(less, 0, 2))
        near = np.where(less, leaves, -leaves)
        rank = np.lexsort([branch, near, side, group])
        order[at] = order[at][rank]
        side, near, branch, group = side[rank], near[rank], branch[rank], group[rank]
        split = (np.diff(side) != 0) | (np.diff(near) != 0) | (np.diff(branch) != 0) | (np.diff(group) != 0)
        new[at[1:][split]] = True
        done[at] = side == 1
    number = np.empty(len(order), np.int64)
    number[order] = np.cumsum(new) - 1
    return order, number


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class _Texts:
    """The documents of a group, and the different runs of repeated keys in them."""

    def __init__(self, table: pa.Table, length: int, buckets: int) -> None:
        self.ids = table["id"].fill_null(_LAST).to_numpy()
        self.data, self.offsets = text_bytes(table["text"])
        self.length, self.buckets = length, buckets

    def runs(self) -> Iterator[tuple[np.ndarray, ...]]:
        for first, last in pieces(self.offsets):
            base = self.offsets[first]
            cuts = self.offsets[first : last + 1] - base
            key, start, end, text = runs(self.data[base : self.offsets[last]], cuts, self.length)
            yield key, start + base, end + base, text + first

    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Keys in the group, and the number of its documents with each (255: or more)."""
        found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        for key, _, _, text in self.runs():
            order = np.lexsort((text, key))
            key, text = key[order], text[order]
            new = np.ones(len(key), bool)
            new[1:] = (key[1:] != key[:-1]) | (text[1:] != text[:-1])
            keys, counts = np.unique(key[new], return_counts=True)
            found.append((keys, counts))
        keys, where = np.unique(np.concatenate([k for k, _ in found]), return_inverse=True)
        counts = np.bincount(where, np.concatenate([c for _, c in found]), len(keys))
        return keys, np.minimum(counts, 255).astype(np.uint8)

    def repeated(self, keys: np.ndarray, frequent: np.ndarray) -> "_Repeated":
        """The runs with one of the (sorted) ``keys``."""
        found = _Repeated()
        for key, start, end, text in self.runs():
            at = np.searchsorted(keys, key)
            known = np.flatnonzero(keys[np.minimum(at, len(keys) - 1)] == key) if len(keys) else at[:0]
            if not len(known):
                continue
            often = frequent[at[known]]
            key, start, end, text = key[known], start[known], end[known], text[known]
            # Frequent keys: each string on its own, filed under its own hash.
            sizes = np.where(often, end - start, 1)
            start, end = _spread(start, sizes), np.repeat(end, sizes)
            key, text, often = np.repeat(key, sizes), np.repeat(text, sizes), np.repeat(often, sizes)
            end[often] = start[often] + 1
            route = key.copy()
            base = start[0]
            whole = self.data[base : end[-1] + self.length - 1]
            if often.any():
                first = start[often] - base
                route[often] = span_hashes(whole, first, first + self.length)
            bucket = (route % np.uint64(self.buckets)).astype(np.int64)
            found.add(whole.tobytes(), start - base, end - base + self.length - 1, bucket, key, often)
            found.documents.append(text)
            found.starts.append(start)
        return found


class _Repeated:
    """Runs found in a group, equal ones held once."""

    def __init__(self) -> None:
        self.different: dict[bytes, int] = {}
        none = np.zeros(0, np.int64)
        self.number, self.documents, self.starts = [none], [none], [none]
        self.filed: list[tuple[int, int, bool]] = []

    def add(self, data: bytes, start: np.ndarray, end: np.ndarray, bucket: np.ndarray, key: np.ndarray, often: np.ndarray) -> None:
        known, before = self.different, len(self.different)
        number = np.array([known.setdefault(data[a:b], len(known)) for a, b in zip(start.tolist(), end.tolist())], np.int64)
        _, first = np.unique(number, return_index=True)
        first = first[number[first] >= before]
        self.filed += zip(bucket[first].tolist(), key[first].tolist(), often[first].tolist())
        self.number.append(number)

    def in_order(self) -> tuple[np.ndarray, list[bytes], np.ndarray, np.ndarray, np.ndarray]:
        """Order of the different runs by bucket and text, then texts, buckets, keys and marks in it."""
        texts = list(self.different)
        order = np.array(sorted(range(len(texts)), key=texts.__getitem__), np.int64)
        buckets, keys, often = (np.array(x, k) for x, k in zip(zip(*self.filed), (np.int64, np.uint64, bool))) if texts else [order] * 3
        order = order[np.argsort(buckets[order], kind="stable")]
        return order, [texts[i] for i in order], buckets[order], keys[order], often[order]


def _blobs(table: pa.Table, name: str, kind) -> list[np.ndarray]:
    return [stretch(x.as_py(), kind) for x in table[name]]


def remove_repeats(
    docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text", group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Rows (id, n_bytes, removed, kept), one for each document.

    A byte goes if a string of ``length`` bytes (16 at least) covers it that also
    starts in a document with a smaller id.  Strings are judged on the input, not on what is
    left.  ``removed`` lists the byte ranges, ``kept`` is the rest; a cut may split
    a character, so it is binary.  A null text is empty.  Rows without id come
    last; rows of one id never remove each other's text.
    """
    if length < 16:
        raise ValueError("length must be at least 16")
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    groups = total // group_bytes + 1
    # Spread by text too, so that many rows without id don't share a group.
    group = F.pmod(F.xxhash64(id_col, F.coalesce(F.substring(text_col, 1, 32), F.lit(""))), F.lit(groups)).cast("int")
    texts = docs.select(group.alias("g"), F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def report(table: pa.Table) -> pa.Table:
        keys, counts = _Texts(table, length, groups).keys()
        bucket = (keys % np.uint64(groups)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        buckets, first = np.unique(bucket[order], return_index=True)
        split = lambda x: [squeeze(p) for p in np.split(x[order], first[1:])] if len(buckets) else []
        return pa.table(
            {"bucket": buckets, "g": np.full(len(buckets), table["g"][0].as_py(), np.int32),
             "keys": pa.array(split(keys), pa.binary()), "counts": pa.array(split(counts), pa.binary())}
        )

    def tally(table: pa.Table) -> pa.Table:
        own, counts = _blobs(table, "keys", np.uint64), _blobs(table, "counts", np.uint8)
        keys, where = np.unique(np.concatenate(own), return_inverse=True)
        documents = np.bincount(where, np.concatenate(counts), len(keys))[where]
        parts = np.split(documents, np.cumsum([len(k) for k in own])[:-1])
        return pa.table(
            {"g": table["g"],
             "keys": pa.array([squeeze(k[n > 1]) for k, n in zip(own, parts)], pa.binary()),
             "frequent": pa.array([squeeze(n[n > 1] >= FREQUENT) for n in parts], pa.binary())}
        )

    def known(answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        keys = np.concatenate([np.zeros(0, np.uint64), *_blobs(answers, "keys", np.uint64)])
        frequent = np.concatenate([np.zeros(0, bool), *_blobs(answers, "frequent", bool)])
        keys, first = np.unique(keys, return_index=True)
        return keys, frequent[first]

    ask = "bucket int, g int, keys binary, frequent binary, lengths binary, ids binary, data binary"

    def send(table: pa.Table, answers: pa.Table) -> pa.Table:
        rows = []
        if table.num_rows:
            texts = _Texts(table, length, groups)
            found = texts.repeated(*known(answers))
            least = np.full(len(found.different), _LAST)
            np.minimum.at(least, np.concatenate(found.number), texts.ids[np.concatenate(found.documents)])
            order, own, buckets, keys, frequent = found.in_order()
            lengths, g = np.array([len(x) for x in own], np.int32), table["g"][0].as_py()
            bucket, first = np.unique(buckets, return_index=True)
            for b, i, j in zip(bucket.tolist(), first, [*first[1:], len(own)]):
                columns = (keys[i:j], frequent[i:j], lengths[i:j], least[order[i:j]], np.frombuffer(b"".join(own[i:j]), np.uint8))
                rows.append((b, g, *map(squeeze, columns)))
        columns = zip(*rows) if rows else [[]] * 7
        kinds = [pa.int32()] * 2 + [pa.binary()] * 5
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], [x.split()[0] for x in ask.split(", ")])

    def sort(table: pa.Table) -> pa.Table:
        lengths = _blobs(table, "lengths", np.int32)
        ends = np.cumsum(np.concatenate(lengths), dtype=np.int64)
        data = np.concatenate(_blobs(table, "data", np.uint8)).tobytes()
        # Runs that several groups sent are sorted once.
        different: dict[bytes, int] = {}
        run = [different.setdefault(data[a:b], len(different)) for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]
        first_ids = np.full(len(different), _LAST)
        np.minimum.at(first_ids, run, np.concatenate(_blobs(table, "ids", np.int64)))
        sizes = np.array([len(x) for x in different])
        strings = sizes - length + 1
        _, number = equal_strings(
            np.frombuffer(b"".join(different), np.uint8), _spread(np.cumsum(sizes) - sizes, strings), length
        )
        least = np.full(number.max() + 1, _LAST)
        np.minimum.at(least, number, np.repeat(first_ids, strings))
        answer = least[number][_spread((np.cumsum(strings) - strings)[run], strings[run])]
        each = np.cumsum([int((n.astype(np.int64) - length + 1).sum()) for n in lengths])[:-1]
        return pa.table(
            {"g": table["g"], "bucket": table["bucket"], "keys": table["keys"], "frequent": table["frequent"],
             "least": pa.array([squeeze(x) for x in np.split(answer, each)], pa.binary())}
        )

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        texts = _Texts(table, length, groups)
        found = texts.repeated(*known(answers))
        order, own, buckets, _, _ = found.in_order()
        least = dict(zip(answers["bucket"].to_pylist(), _blobs(answers, "least", np.int64)))
        answer = np.concatenate([np.zeros(0, np.int64), *(least[b] for b in np.unique(buckets).tolist())])
        # Where the strings of each different run begin in the answers, and how many they are.
        strings = np.array([len(x) - length + 1 for x in own], np.int64)
        first, size = np.empty_like(strings), np.empty_like(strings)
        first[order], size[order] = np.cumsum(strings) - strings, strings
        number, documents = np.concatenate(found.number), np.concatenate(found.documents)
        first, size = first[number], size[number]
        earlier = answer[_spread(first, size)] < np.repeat(texts.ids[documents], size)
        hit = _spread(np.concatenate(found.starts), size)[earlier]

        data, offsets = texts.data, texts.offsets
        depth = np.zeros(len(data) + 1, np.int8)
        # A string starts once at each place.
        depth[hit] += 1
        depth[hit + length] -= 1
        gone = np.cumsum(depth[:-1], dtype=np.int32) > 0
        edge = np.zeros(len(data) + 1, bool)
        edge[1:-1] = gone[1:] != gone[:-1]
        edge[offsets] = True
        edges = np.flatnonzero(edge)
        first, end = edges[:-1], edges[1:]
        first, end = first[gone[first]], end[gone[first]]
        text = np.searchsorted(offsets, first, "right") - 1
        cuts = pa.array(np.searchsorted(text, np.arange(len(offsets))), pa.int32())
        spans = pa.StructArray.from_arrays([pa.array(first - offsets[text]), pa.array(end - offsets[text])], ["start", "end"])
        left = np.concatenate([[0], np.cumsum(~gone)])[offsets]
        kept = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(left) - 1, [None, pa.py_buffer(left.astype(np.int64)), pa.py_buffer(data[~gone])]
        )
        return pa.table(
            {"id": table["id"], "n_bytes": np.diff(offsets), "removed": pa.ListArray.from_arrays(cuts, spans), "kept": kept.cast(pa.binary())}
        )

    reports = texts.groupBy("g").applyInArrow(report, "bucket int, g int, keys binary, counts binary")
    tallies = reports.groupBy("bucket").applyInArrow(tally, "g int, keys binary, frequent binary")
    sent = texts.groupBy("g").cogroup(tallies.groupBy("g")).applyInArrow(send, ask)
    answers = sent.groupBy("bucket").applyInArrow(sort, "g int, bucket int, keys binary, frequent binary, least binary")
    return texts.groupBy("g").cogroup(answers.groupBy("g")).applyInArrow(
        remove, "id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    )
