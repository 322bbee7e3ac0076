import random

import numpy as np
import pytest

from tripflow.llm import repeated_text

from .rows import documents, odd_texts, prose


def plain_removal(texts, length):
    """Look up every string among those of the smaller ids."""
    seen, out = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        own = {data[p : p + length] for p in range(len(data) - length + 1)}
        gone = np.zeros(len(data) + 1, bool)
        for p in range(len(data) - length + 1):
            if data[p : p + length] in seen:
                gone[p : p + length] = True
        spans = int((gone[:-1] & ~np.roll(gone, 1)[:-1]).sum())
        out[i] = (len(data), spans, bytes(b for b, g in zip(data, gone) if not g))
        seen |= own
    return out


@pytest.mark.parametrize("frequent", [3, 1_000])
def test_every_repeated_string_goes(spark, monkeypatch, frequent):
    monkeypatch.setattr(repeated_text, "FREQUENT", frequent)
    rng = random.Random(4)
    passages = [prose(rng, rng.randint(8, 60)) for _ in range(6)]
    texts = odd_texts(rng)
    for _ in range(80):
        parts = [prose(rng, rng.randint(1, 60)) for _ in range(3)]
        parts.insert(rng.randint(0, 3), rng.choice(passages)[rng.randint(0, 40) :])
        texts.append(rng.choice(["", " ", "\n"]).join(parts))
    texts += [texts[-1], texts[-1][:49], texts[-1][:50], texts[-2][7:57], "a" * 300, "a" * 120, texts[8][:40_000]]
    rows = repeated_text.remove_repeats(documents(spark, texts), 50, group_bytes=60_000).collect()
    found = {r["id"]: (r["n_bytes"], len(r["removed"]), bytes(r["kept"])) for r in rows}
    assert found == plain_removal(texts, 50)
    for r in rows:
        data = (texts[r["id"]] or "").encode()
        ends = [0, *(x for s in r["removed"] for x in (s["start"], s["end"])), len(data)]
        assert b"".join(data[a:b] for a, b in zip(ends[::2], ends[1::2])) == bytes(r["kept"])


def test_rows_without_id_repeated_rows_and_no_rows(spark):
    text = "x" * 10 + prose(random.Random(1), 30)
    df = spark.createDataFrame([(None, text), (5, text), (5, text), (None, text)], "doc_id long, text string")
    rows = repeated_text.remove_repeats(df).collect()
    assert sorted((r["id"] or 0, len(r["kept"])) for r in rows) == [(0, 0), (0, 0), (5, len(text.encode())), (5, len(text.encode()))]
    assert repeated_text.remove_repeats(df.limit(0)).count() == 0


def test_order_of_strings():
    rng = np.random.default_rng(2)
    data = rng.integers(0, 2, 4_000).astype(np.uint8)
    data[1000:1900] = data[2000:2900]
    starts = np.arange(len(data) - 49)
    order, number = repeated_text.equal_strings(data, starts, 50)
    strings = [data[s : s + 50].tobytes() for s in starts]
    assert [strings[i] for i in order] == sorted(strings)
    ranks = {s: i for i, s in enumerate(sorted(set(strings)))}
    assert number.tolist() == [ranks[s] for s in strings]
