import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tripflow.llm import quality_model

from .rows import documents, odd_texts, prose


def spoil(rng, text):
    return rng.choice(
        [lambda t: " ".join(w.upper() + "!!" for w in t.split()), lambda t: " | ".join(t.split()), lambda t: " ".join([t.split()[0]] * 90)]
    )(text)


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(8)
    quality = [rng.random() < 0.7 for _ in range(600)]
    texts = [prose(rng, rng.randint(30, 200)) if q else spoil(rng, prose(rng, rng.randint(30, 200))) for q in quality]
    odd = odd_texts(rng)
    docs = documents(spark, texts + odd)
    labels = spark.createDataFrame(
        [(i, int(q)) for i, q in enumerate(quality)] + [(None, 1), (1, None), (2, 9)], "doc_id long, quality int"
    )
    model = quality_model.train(docs, labels, learn_from=F.col("doc_id") % 2 == 0)
    scores = {r["id"]: r["score"] for r in quality_model.score(docs, model).collect()}
    assert len(scores) == len(texts) + len(odd)
    assert all(0 <= s <= 1 for s in scores.values())
    right = [(scores[i] >= 0.5) == q for i, q in enumerate(quality) if i % 2]
    assert np.mean(right) > 0.97


def test_interactions_are_learnt():
    rng = np.random.default_rng(0)
    x = rng.random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality_model.fit(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.9
    assert (0, 1) in model.pairs


def test_one_label_or_no_rows(spark):
    docs = documents(spark, ["some text", None])
    no_labels = spark.createDataFrame([], "doc_id long, quality int")
    model = quality_model.train(docs, no_labels)
    assert {r["score"] for r in quality_model.score(docs, model).collect()} == {0.5}
    assert quality_model.score(docs.limit(0), model).count() == 0


def test_features_of_a_text_do_not_depend_on_its_neighbours():
    rng = random.Random(9)
    texts = odd_texts(rng) + [prose(rng, 50) for _ in range(20)]
    together = quality_model.features(pa.array(texts))
    alone = np.vstack([quality_model.features(pa.array([t], pa.string())) for t in texts])
    np.testing.assert_allclose(together, alone)
