"""Find secrets in texts: by the marks that give them away, and by their randomness.

Keys behind names such as "password", access ids and long hexadecimal numbers have a
fixed shape.  Other keys only look random, so every long run of key characters takes
a battery of tests, each against the smallest alphabet that could have written it:

* chi-squared: are all characters of the alphabet about equally frequent?
* runs: do low and high characters alternate as often as chance has it?
* serial correlation: does a character tell nothing about the next?

The squared deviations add up to a score, low for random strings.  How low is low
enough depends on the length: short words can look random, too.  The corpus itself
tells how often.  All its other text, cut into strings of each length and written in
each alphabet, gives the scores of strings that aren't secrets, and so the share of
them below any score.  Benjamini and Hochberg's rule over all strings of the corpus
then sets the scores up to which at most a given part of the finds is expected to be
ordinary text.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tripflow.llm import arrays
from tripflow.llm.storage import stored

# What to look for: name, pattern, and what a match needs to count.
MARKED = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
RANDOM = re.compile(r"[A-Za-z0-9+/_-]{20,}")
KINDS = ("assign", "access", "hex", "random")
SHORTEST_VALUE = 6

# Alphabets from the smallest to the largest; the last one is written in two ways.
ALPHABETS = (
    "0123456789abcdef",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "0123456789abcdefghijklmnopqrstuvwxyz",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
)
SIZES = [len(x) for x in ALPHABETS]
# Strings are compared with ordinary ones of the next smaller of these lengths.
LENGTHS = (20, 24, 32, 40, 64)
# Scores are counted in steps; those beyond the last step count as that one.
STEP, STEPS = 0.25, 400
FALSE_SHARE = 0.01
# What the search returns: the spans of a text, or how ordinary strings scored in a task.
_INT = pa.int32()
FOUND = pa.schema(
    {
        "id": pa.int64(),
        "spans": pa.list_(pa.struct(dict.fromkeys(("kind", "start", "end", "alphabet", "length", "score"), _INT))),
        "bins": pa.list_(pa.struct({"alphabet": _INT, "length": _INT, "score": _INT, "ordinary": pa.int64()})),
    }
)


def _codes() -> np.ndarray:
    """Place of each byte in each alphabet; -1 if it isn't there."""
    codes = np.full((len(ALPHABETS), 256), -1, np.int64)
    for i, alphabet in enumerate(ALPHABETS):
        codes[i, np.frombuffer(alphabet.encode(), np.uint8)] = np.arange(len(alphabet))
    codes[0, 65:71] = codes[0, 97:103]  # Hexadecimal in upper case.
    codes[3, [45, 95]] = codes[3, [43, 47]]  # "-" and "_" for "+" and "/".
    return codes


CODES = _codes()


def scores(codes: np.ndarray, size: int) -> np.ndarray:
    """Steps of the battery's score for each row of ``codes``, all of one alphabet and length."""
    rows, n = codes.shape
    counts = np.bincount((codes + np.arange(rows)[:, None] * size).ravel(), minlength=rows * size).reshape(rows, size)
    chi = (counts.astype(float) ** 2).sum(1) * size / n - n
    uniform = np.maximum(chi - (size - 1), 0) / np.sqrt(2 * (size - 1) * (n - 1) / n)

    high = codes >= size // 2
    share = (size - size // 2) / size
    change = 2 * share * (1 - share)
    # Neighbouring changes are independent only if both halves are equally likely.
    spread = (n - 1) * change * (1 - change) + 2 * (n - 2) * (share * (1 - share) - change**2)
    runs = ((high[:, 1:] != high[:, :-1]).sum(1) - (n - 1) * change) / np.sqrt(spread)

    centred = codes - (size - 1) / 2
    serial = (centred[:, 1:] * centred[:, :-1]).sum(1) / ((size**2 - 1) / 12) / np.sqrt(n - 1)
    return np.minimum((uniform**2 + runs**2 + serial**2) / STEP, STEPS - 1).astype(int)


def judge(text: str) -> tuple[int, int, int]:
    """Alphabet, comparable length and score of a string of key characters."""
    data = np.frombuffer(text.encode(), np.uint8)
    codes = CODES[:, data]
    alphabet = int(np.argmax((codes >= 0).all(1)))
    length = max(x for x in LENGTHS if x <= len(text))
    return alphabet, length, int(scores(codes[alphabet][None], SIZES[alphabet])[0])


def ordinary_scores(data: np.ndarray) -> np.ndarray:
    """Strings by (alphabet, length, score) when ordinary text is cut up and written in each alphabet.

    Letters are taken as they come, in the case that the alphabet has; hexadecimal
    digits are those of its ASCII characters.  Strings that are judged themselves are left out.
    """
    found = np.zeros((len(ALPHABETS), len(LENGTHS), STEPS), np.int64)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], CODES[3][data] >= 0, [False]])))
    starts, ends = edges[::2], edges[1::2]
    judged = ends - starts >= LENGTHS[0]
    if judged.any():
        plain = np.ones(len(data), bool)
        for start, end in zip(starts[judged], ends[judged]):
            plain[start:end] = False
        data = data[plain]
    small = data | np.uint8(32)
    letters = data[(small >= 97) & (small <= 122)]
    plain = data[data < 128]
    digits = np.stack([plain >> np.uint8(4), plain & np.uint8(15)], 1).ravel().astype(np.int64)
    upper, lower = letters & np.uint8(0xDF), letters | np.uint8(32)
    written = [digits, CODES[1][upper], CODES[2][lower], CODES[3][letters]]
    for i, codes in enumerate(written):
        # Each length gets a part of the text, so that every letter counts once for each alphabet.
        at = 0
        for j, length in enumerate(LENGTHS):
            rows = (len(codes) * (j + 1) // len(LENGTHS) - at) // length
            if rows:
                own = scores(codes[at : at + rows * length].reshape(rows, length), SIZES[i])
                found[i, j] += np.bincount(own, minlength=STEPS)
            at = len(codes) * (j + 1) // len(LENGTHS)
    return found


def marked_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of everything with the shape of a secret."""
    found = [(m.start(), 0, m.end()) for m in MARKED.finditer(text) if m.end(1) - m.start(1) >= SHORTEST_VALUE]
    found += [(m.start(), kind, m.end()) for kind, p in ((1, ACCESS), (2, HEX)) for m in p.finditer(text)]
    return sorted(found)


def _spans(text: str) -> list[dict]:
    """Marked spans, then the long runs outside them with their scores."""
    marked = marked_spans(text)
    found = [{"kind": kind, "start": start, "end": end} for start, kind, end in marked]
    reach = list(accumulate((end for _, _, end in marked), max))
    for m in RANDOM.finditer(text):
        before = bisect_left(marked, (m.end(),))
        if not before or reach[before - 1] <= m.start():
            alphabet, length, score = judge(m[0])
            found.append({"kind": 3, "start": m.start(), "end": m.end(), "alphabet": alphabet, "length": length, "score": score})
    return found


def cut_scores(bins: list, false_share: float = FALSE_SHARE) -> dict[tuple[int, int], int]:
    """Highest score of a random string by (alphabet, length).

    ``bins`` counts the strings to judge and the ordinary ones by alphabet, length
    and score.  A string's p-value is the share of ordinary strings of its alphabet and
    length that score no higher.
    """
    ordinary, strings = {}, {}
    for alphabet, length, score, found, plain in bins:
        ordinary.setdefault((alphabet, length), np.zeros(STEPS))[score] += plain
        strings.setdefault((alphabet, length), np.zeros(STEPS))[score] += found
    values = {k: (np.cumsum(x) + 1) / (x.sum() + 1) for k, x in ordinary.items()}
    p = np.concatenate([np.zeros(0), *values.values()])
    n = np.concatenate([np.zeros(0), *(strings[k] for k in values)])
    order = np.argsort(p, kind="stable")
    passed = p[order] <= false_share * np.cumsum(n[order]) / max(n.sum(), 1)
    limit = p[order][passed].max(initial=-1)
    return {k: int((x <= limit).sum()) - 1 for k, x in values.items()}


def find_secrets(
    docs: DataFrame, false_share: float = FALSE_SHARE, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Rows (id, spans): the secrets of every text in order of their start, then of ``KINDS``.

    A span has a ``kind``, and a ``start`` and ``end`` in code points, end exclusive.
    Spans of kind 'random' lie outside the others; at most about ``false_share``
    of them are expected to be ordinary text.

    Null, empty and blank texts have no spans.  Repeated rows have their own rows, and
    other columns play no part.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(ALPHABETS), len(LENGTHS), STEPS), np.int64)
        for batch in batches:
            data, offsets = arrays.text_bytes(batch.column(1))
            for first, last in arrays.pieces(offsets):
                totals += ordinary_scores(data[offsets[first] : offsets[last]])
            spans = pa.array([_spans(text.as_py() or "") for text in batch.column(1)], FOUND.field("spans").type)
            yield pa.record_batch([batch.column(0), spans, pa.nulls(len(spans), FOUND.field("bins").type)], FOUND)
        bins = [
            {"alphabet": i, "length": LENGTHS[j], "score": k, "ordinary": int(totals[i, j, k])}
            for i, j, k in np.argwhere(totals).tolist()
        ]
        yield pa.record_batch([pa.array(x, kind) for x, kind in zip(([None], [None], [bins]), FOUND.types)], FOUND)

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = stored(texts.mapInArrow(search, from_arrow_schema(FOUND)), "secrets")

    # At most one row for each alphabet, length and score.
    where = ["alphabet", "length", "score"]
    ordinary = found.select(F.inline("bins")).select(*where, F.lit(0).alias("strings"), "ordinary")
    strings = found.select(F.inline("spans")).where(F.col("kind") == KINDS.index("random"))
    bins = ordinary.unionByName(strings.select(*where, F.lit(1).alias("strings"), F.lit(0).alias("ordinary")))
    bins = bins.groupBy(*where).agg(F.sum("strings"), F.sum("ordinary"))
    cuts = cut_scores([tuple(row) for row in bins.collect()], false_share)

    def secret(span: Column) -> Column:
        is_one = span["kind"] != KINDS.index("random")
        for (alphabet, length), cut in sorted(cuts.items()):
            is_one |= (span["alphabet"] == alphabet) & (span["length"] == length) & (span["score"] <= cut)
        return is_one

    names = F.array(*map(F.lit, KINDS))
    placed = F.transform(F.filter("spans", secret), lambda x: F.struct(x["start"], x["kind"], x["end"]))
    named = F.transform(
        F.array_sort(placed),
        lambda x: F.struct(F.get(names, x["kind"]).alias("kind"), x["start"].alias("start"), x["end"].alias("end")),
    )
    return found.where("spans IS NOT NULL").select("id", named.alias("spans"))
