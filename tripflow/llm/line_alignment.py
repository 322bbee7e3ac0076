"""Delete lines that a later document shares with an earlier one, block by block.

Documents that share a short run of lines, rare ones with enough words to delete, are
aligned by patience diff: lines that occur once in both are anchors, their longest
common order is kept, and equal lines around them are added.  Between anchors, where no line is unique, the longest
common subsequence counts.  Aligned blocks go from the later document, and what is
left of it is compared again, so that further copies go too.

A run leads from each holder to its first one.  A block worth deleting is covered by
such runs, so this misses none, and a run gives no more than one pair a holder.  Pairs
carry only the runs they share.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Container, Iterator, Sequence
from itertools import accumulate, islice
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.line_quality import let
from tripflow.llm.storage import stored

# Words in a block that is deleted, at least.
BLOCK_WORDS = 10
# Tasks that the holders of a frequent run are spread over, and runs sent on together.
SALTS, RUNS_AT_ONCE = 32, 10_000


def _in_order(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest part of ``pairs`` (by first number) whose second numbers rise."""
    tops, piles, back = [], [], []
    for i, (_, b) in enumerate(pairs):
        at = bisect_left(tops, b)
        back.append(piles[at - 1] if at else None)
        tops[at : at + 1], piles[at : at + 1] = [b], [i]
    out, i = [], piles[-1] if piles else None
    while i is not None:
        out.append(pairs[i])
        i = back[i]
    return out[::-1]


def _common(a: Sequence[int], b: Sequence[int]) -> list[tuple[int, int]]:
    """Index pairs of a longest common subsequence.

    Row i has a bit for each line of ``b``, 0 where that line makes the
    subsequence with ``a[:i]`` longer.  Only some rows are kept and the others
    computed again on the way back, so long documents fit in memory.
    """
    places: dict[int, int] = {}
    for j, line in enumerate(b):
        places[line] = places.get(line, 0) | 1 << j
    full, step = (1 << len(b)) - 1, isqrt(len(a)) + 1

    def rows(row: int, lines: Sequence[int]) -> Iterator[int]:
        yield row
        for line in lines:
            both = row & places.get(line, 0)
            row = (row + both | row - both) & full
            yield row

    kept = list(islice(rows(full, a), 0, None, step))
    found, i, j = [], len(a), len(b)
    for k in reversed(range(len(kept))):
        if not j:
            break
        own = list(rows(kept[k], a[k * step : i]))
        while i > k * step and j:
            if own[i - k * step] >> j - 1 & 1:
                j -= 1
            else:
                i -= 1
                if own[i - k * step] >> j - 1 & 1:
                    j -= 1
                    found.append((i, j))
    return found[::-1]


def align(a: Sequence[int], b: Sequence[int]) -> list[tuple[int, int]]:
    """Index pairs of equal lines in a patience diff of ``a`` and ``b``."""
    found, gaps = [], [(0, len(a), 0, len(b))]
    while gaps:
        i, i_end, j, j_end = gaps.pop()
        while i < i_end and j < j_end and a[i] == b[j]:
            found.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and a[i_end - 1] == b[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            found.append((i_end, j_end))
        in_a, in_b = Counter(a[i:i_end]), Counter(b[j:j_end])
        place = {line: k for k, line in enumerate(b[j:j_end], j) if in_b[line] == 1}
        anchors = _in_order([(k, place[line]) for k, line in enumerate(a[i:i_end], i) if in_a[line] == 1 and line in place])
        if anchors:
            edges = [(i - 1, j - 1), *anchors, (i_end, j_end)]
            found += anchors
            gaps += [(p + 1, r, q + 1, s) for (p, q), (r, s) in zip(edges, edges[1:]) if r > p + 1 and s > q + 1]
        elif in_a.keys() & in_b.keys():
            found += [(i + p, j + q) for p, q in _common(a[i:i_end], b[j:j_end])]
    return sorted(found)


def _blocks(pairs: list[tuple[int, int]], words: Sequence[int], least: int) -> list[int]:
    """First numbers of the pairs in unbroken runs of at least ``least`` words."""
    out, block, last = [], [], None
    for pair in [*pairs, None]:
        if block and (pair is None or pair != (last[0] + 1, last[1] + 1)):
            if sum(words[i] for i in block) >= least:
                out += block
            block = []
        if pair:
            block.append(pair[0])
            last = pair
    return out


def common_blocks(later: Sequence[int], earlier: Sequence[int], words: Sequence[int], least: int = BLOCK_WORDS) -> list[int]:
    """Lines of ``later`` in aligned blocks of at least ``least`` words, further copies included."""
    own, other = dict(enumerate(later)), dict(enumerate(earlier))
    return _common_places(own, other, dict(enumerate(words)), least)


def _common_places(later: dict[int, int], earlier: dict[int, int], words: dict[int, int], least: int) -> list[int]:
    """``common_blocks`` of lines given by their places; a missing place ends a block."""
    shared = set(later.values()) & set(earlier.values())
    left = sorted(i for i, line in later.items() if line in shared)
    there = sorted(j for j, line in earlier.items() if line in shared)
    out, copies = [], 1
    while sum(words[i] for i in left) >= least:
        # Several copies of the earlier lines at once, a gap between them, save turns.
        places = [j + k * (there[-1] + 2) for k in range(copies) for j in there]
        pairs = align([later[i] for i in left], [earlier[j] for j in there] * copies)
        found = _blocks([(left[i], places[j]) for i, j in pairs], words, least)
        if not found:
            # The longest common order can split a block in pieces that are too short.
            found = _first_block(left, later, earlier, words, least)
        if not found:
            break
        out += found
        gone = set(found)
        left = [i for i in left if i not in gone]
        copies = min(2 * copies, len(left) // len(there) + 1)
    return sorted(out)


def _first_block(left: list[int], later: dict[int, int], earlier: dict[int, int], words: dict[int, int], least: int) -> list[int]:
    """Lines among ``left`` of the first block that both sides hold, wherever it stands."""
    free, size = set(left), {line: words[i] for i, line in later.items()}

    def run(i: int, lines: dict[int, int], inside: Container[int]) -> tuple[int, ...]:
        found, total = [], 0
        while total < least:
            if i not in inside or lines[i] not in size:
                return ()
            found.append(lines[i])
            total, i = total + size[lines[i]], i + 1
        return tuple(found)

    starts = {run(j, earlier, earlier): j for j in earlier}
    for i in left:
        own = run(i, later, free)
        if own and own in starts:
            j, n = starts[own], len(own)
            while i + n in free and earlier.get(j + n) == later[i + n]:
                n += 1
            return list(range(i, i + n))
    return []


def shared_runs(lines: Sequence[int], words: Sequence[int], least: int = BLOCK_WORDS) -> dict[tuple[int, ...], list[int]]:
    """The shortest runs of lines with at least ``least`` words, and where each starts.

    Every line begins one and ends one, if there are enough words.  Whatever
    block of that many words two documents share, such runs cover it.
    """
    sums = [0, *accumulate(words)]
    spans = set()
    for i in range(len(lines)):
        end = bisect_left(sums, sums[i] + least)
        start = bisect_right(sums, sums[i + 1] - least) - 1
        spans |= {(i, end)} if end < len(sums) else set()
        spans |= {(start, i + 1)} if start >= 0 else set()
    found: dict[tuple[int, ...], list[int]] = {}
    for start, end in sorted(spans):
        found.setdefault(tuple(lines[start:end]), []).append(start)
    return found


def remove_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id, n_lines, removed, cleaned), one for each document.

    ``removed`` are the numbers of the deleted lines, from 0; ``cleaned`` joins
    the others.  Lines are compared without outer white space and case; lines
    without words are passed over, and go with the block around them.  Null
    texts stay null; rows without id are left whole; repeated rows don't
    shorten each other.
    """
    key: Column = F.xxhash64(id_col, text_col)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), key.alias("key"), F.col(text_col).alias("text"))
    plain = F.transform(F.split("text", "\n"), lambda x: F.lower(F.btrim(x, F.lit(" \t\x0B\f\r"))))
    lines = rows.where("id IS NOT NULL AND text IS NOT NULL").select(
        F.struct("id", "key").alias("doc"),
        F.transform(plain, lambda x: F.xxhash64(x)).alias("lines"),
        F.transform(plain, lambda x: F.when(x == "", 0).otherwise(F.regexp_count(x, F.lit(r"\s+")) + 1)).alias("words"),
    )
    lines = stored(lines.dropDuplicates(["doc"]), "lines")
    doc_type = lines.schema["doc"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                own, words = batch.column(1)[k].as_py(), batch.column(2)[k].as_py()
                worded = [i for i, n in enumerate(words) if n]
                found = shared_runs([own[i] for i in worded], [words[i] for i in worded])
                runs, starts = list(found), list(found.values())
                for at in range(0, len(runs), RUNS_AT_ONCE):
                    part = runs[at : at + RUNS_AT_ONCE]
                    columns = [
                        pa.array([run[0] if len(run) == 1 else hash(run) for run in part], pa.int64()),
                        pa.array(starts[at : at + RUNS_AT_ONCE], pa.list_(pa.int32())),
                        pa.array(part, pa.list_(pa.int64())),
                        pa.array([[words[worded[s[0] + i]] for i in range(len(run))] for run, s in zip(part, starts[at:])], pa.list_(pa.int32())),
                    ]
                    doc = batch.column(0).take(pa.array([k] * len(part), pa.int64()))
                    yield pa.record_batch([doc, *columns], ["doc", "run", "starts", "lines", "words"])

    held = lines.mapInArrow(cut, f"doc {doc_type}, run long, starts array<int>, lines array<long>, words array<int>")
    # Holders of a frequent run are spread over tasks; its first holder goes to each that has some.
    held = held.withColumn("salt", F.pmod(F.col("doc.key"), F.lit(SALTS)).cast("int"))
    first = held.groupBy("run").agg(
        F.min(F.struct("doc", "starts")).alias("first"), F.collect_set("salt").alias("salts"), F.count(F.lit(1)).alias("holders")
    )
    first = first.where("holders > 1").select("run", "first", F.explode("salts").alias("salt"))
    links = held.join(first, ["run", "salt"]).where(F.col("doc") != F.col("first.doc"))
    run = F.struct("starts", F.col("first.starts").alias("there"), "lines", "words")
    pairs = links.groupBy("doc.key", F.col("first.doc").alias("other")).agg(F.collect_list(run).alias("runs")).select("key", "runs")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for k in range(batch.num_rows):
                own, other, words = {}, {}, {}
                for run in batch.column(1)[k].as_py():
                    for i, (line, n) in enumerate(zip(run["lines"], run["words"])):
                        own.update((s + i, line) for s in run["starts"])
                        words.update((s + i, n) for s in run["starts"])
                        other.update((s + i, line) for s in run["there"])
                found.append(_common_places(own, other, words, BLOCK_WORDS))
            yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(pa.int32()))], ["key", "places"])

    gone = pairs.mapInArrow(compare, "key long, places array<int>").where(F.size("places") > 0)
    gone = gone.groupBy("key").agg(F.sort_array(F.array_distinct(F.flatten(F.collect_list("places")))).alias("places"))
    gone = stored(gone, "removed-lines")

    def without(text: Column) -> Column:
        """Numbers of the removed lines, those without words in between included, and the text of the others."""

        def numbers(worded: Column) -> Column:
            next_goes = lambda p, k: F.coalesce(F.get("places", k + 1) == p + 1, F.lit(False))
            last = lambda p, k: F.when(next_goes(p, k), F.get(worded, p + 1) - 1).otherwise(F.get(worded, p))
            return F.flatten(F.transform("places", lambda p, k: F.sequence(F.get(worded, p), last(p, k))))

        def rest(edges: Column) -> Column:
            kept = lambda i, k: F.slice(text, i + 2, F.coalesce(F.get(edges, k + 1) - i - 1, F.lit(0)))
            return F.array_join(F.flatten(F.transform(edges, kept)), "\n")

        worded = F.array_compact(F.transform(text, lambda x, i: F.when(x.rlike(r"\S"), i)))
        result = lambda gone: F.struct(
            gone.alias("removed"), let(F.concat(F.array(F.lit(-1)), gone, F.array(F.size(text))), rest).alias("cleaned")
        )
        return let(let(worded, numbers), result)

    split = F.split("text", "\n")
    # The list grows with the documents, so it is never sent to every task.
    left = rows.join(gone.hint("merge"), "key", "left").withColumn("left", F.when(F.col("places").isNotNull(), let(split, without)))
    return left.select(
        "id",
        F.when(F.col("text").isNotNull(), F.size(split)).otherwise(0).alias("n_lines"),
        F.coalesce("left.removed", F.array().cast("array<int>")).alias("removed"),
        F.when(F.col("places").isNull(), F.col("text")).otherwise(F.col("left.cleaned")).alias("cleaned"),
    )
