import os
import random

import numpy as np

from tripflow.llm import packing

from .rows import documents, odd_texts, prose


def test_documents_come_back_whole(spark):
    rng = random.Random(7)
    texts = odd_texts(rng) + [prose(rng, rng.choice([5, 80, 700])) for _ in range(150)] + ["<|endoftext|> don't  stop 日本語 😀"]
    rows = packing.pack(documents(spark, texts).repartition(2), row_tokens=512).collect()
    pieces, used = {}, 0
    for r in rows:
        ids, positions, ends = np.frombuffer(r["ids"], "<u2"), np.frombuffer(r["positions"], "<u2"), r["cumulative_lengths"]
        assert len(ids) == len(positions) == 512 and ends[0] == 0 and ends[-1] <= 512
        used += ends[-1]
        for doc, start, a, b in zip(r["doc_ids"], r["doc_starts"], ends, ends[1:]):
            assert positions[a:b].tolist() == list(range(b - a))
            pieces.setdefault(doc, {})[start] = ids[a:b].tolist()
    encode = packing.encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    for i, text in enumerate(texts):
        ids = [x for start in sorted(pieces[i]) for x in pieces[i][start]]
        assert ids[-1] == 50256 and encode.decode(ids[:-1]) == (text or "")
    assert len({(r["part"], r["row"]) for r in rows}) == len(rows)
    assert used > 0.97 * 512 * (len(rows) - 2)


def test_best_fit_matches_plain_search():
    rng = random.Random(8)
    for capacity in (10, 64, 100):
        lengths = [rng.randint(1, capacity) for _ in range(300)]
        free, expected = [], []
        for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
            fits = [f for f in free if f >= lengths[i]]
            if fits:
                free.remove(min(fits))
            free.append((min(fits) if fits else capacity) - lengths[i])
        rows = packing.best_fit(lengths, capacity)
        assert sorted(i for r in rows for i in r) == list(range(len(lengths)))
        assert sorted(capacity - sum(lengths[i] for i in r) for r in rows) == sorted(free)


def test_long_white_space_comes_back_whole(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    for text in (" " * 12_000, "a" + "\n " * 9_000 + "b  c", "x" + "\t" * 20_000 + " y", "\u3000" * 15_000 + "é"):
        assert packing.token_ids(path, text) == packing.encoder(path).encode_ordinary(text)
    texts = [" " * 3_000_000, "Title" + "\n" * 3_000_000 + " end"]
    found = {}
    for r in packing.pack(documents(spark, texts)).collect():
        ids = np.frombuffer(r["ids"], "<u2")
        for doc, start, a, b in zip(r["doc_ids"], r["doc_starts"], r["cumulative_lengths"], r["cumulative_lengths"][1:]):
            found.setdefault(doc, {})[start] = ids[a:b].tolist()
    for i, text in enumerate(texts):
        ids = [x for start in sorted(found[i]) for x in found[i][start]]
        assert packing.encoder(path).decode(ids[:-1]) == text


def test_no_rows(spark):
    assert packing.pack(documents(spark, [])).count() == 0
