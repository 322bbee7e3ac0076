import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripflow.llm import language_model

from .rows import documents, odd_texts, prose


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


@pytest.mark.parametrize("frequent", [20, 250_000])
def test_exact_base_score_and_better_held_out_score(spark, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", frequent)
    rng = random.Random(9)
    phrases = [prose(rng, 8) for _ in range(40)]
    texts = odd_texts(rng) + [" ".join(rng.choices(phrases, k=rng.randint(1, 30))) for _ in range(150)] + [prose(rng, 60) for _ in range(20)]
    texts += texts[-2:]
    rows = language_model.score(documents(spark, texts), learn_from=F.col("doc_id") % 3 != 0).collect()
    counts = Counter(t for i, x in enumerate(texts) if i % 3 for t in tokens(x))
    total = sum(counts.values())
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens(texts[r["id"]])
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert r["base_score"] == pytest.approx(base)
        assert r["score"] < 0
    held_out = [r for r in rows if r["id"] % 3 == 0]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)


def test_filter_returns_quantised_counts():
    rng = np.random.default_rng(3)
    keys = rng.integers(0, 1 << 63, 40_000).astype(np.uint64) % np.uint64(1 << 56)
    counts = (rng.pareto(1, len(keys)) + 1).astype(np.int64)
    bits = language_model.fill_segment(keys, counts)
    found = language_model.Model(keys[:0], counts[:0], [(0, bits)], language_model.SEGMENTS, 1, 1).probe(keys)
    assert (found[found <= counts] * 1.5 + 1 >= counts[found <= counts]).all()
    assert (found > counts).mean() < 0.05


def test_filter_holds_every_ngram_of_a_large_corpus():
    keys = np.random.default_rng(4).integers(0, 1 << 56, 400_000).astype(np.uint64)
    bits = language_model.fill_segment(keys, np.ones(len(keys), np.int64))
    assert (language_model.probe_segment(bits, keys) > 0).all()
    others = np.random.default_rng(5).integers(0, 1 << 56, 100_000).astype(np.uint64)
    assert (language_model.probe_segment(bits, others) > 0).mean() < 0.05


def test_score_does_not_depend_on_segments_and_passes(spark, monkeypatch):
    rng = random.Random(12)
    docs = documents(spark, [prose(rng, 300) for _ in range(60)])
    scores = lambda: {r["id"]: r["score"] for r in language_model.score(docs).collect()}
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 20)
    expected = scores()
    monkeypatch.setattr(language_model, "SEGMENT_TOKENS", 20)
    monkeypatch.setattr(language_model, "PASS_TOKENS", 500)
    assert scores() == pytest.approx(expected, rel=0.02)


def test_no_rows(spark):
    assert language_model.score(documents(spark, [])).count() == 0
    assert language_model.score(documents(spark, ["a b"]), learn_from=F.lit(False)).first()["n_known"] == 0
