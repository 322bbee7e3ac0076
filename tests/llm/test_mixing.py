import random
from collections import defaultdict

from pyspark.sql import functions as F

from tripflow.llm import mixing


def plain_targets(sizes, weights, repeats):
    """Share all words by weight; hand on what is above the limit until nothing is."""
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, (s or "").encode())))}
    target, fixed = {}, set()
    while True:
        left = sum(sizes.values()) - sum(repeats * sizes[s] for s in fixed)
        open_weight = sum(w for s, w in weight.items() if s not in fixed)
        target = {s: repeats * sizes[s] if s in fixed else left * w / open_weight for s, w in weight.items()}
        over = {s for s in sizes if s not in fixed and target[s] > repeats * sizes[s]}
        if not over:
            return target
        fixed |= over


def plain_seats(targets, seats):
    """One seat at a time to the highest quotient."""
    won = defaultdict(int)
    for _ in range(seats):
        best = max(range(len(targets)), key=lambda i: (targets[i] / (2 * won[i] + 1), -i))
        won[best] += 1
    return [won[i] for i in range(len(targets))]


def corpus(spark, n=400):
    rng = random.Random(2)
    sources = ["hot"] * 6 + ["a", "b", "ä", "z", None, "tiny"]
    rows = []
    for i in range(n):
        source = "tiny" if i == 0 else rng.choice(sources[:-1])
        words = 2 if i == 0 else rng.choice([0, 1, 7, 60, 300])
        rows.append((i, "w " * words if words else rng.choice([None, "", " \n"]), source, "x"))
    return spark.createDataFrame(rows, "doc_id long, text string, source string, target string")


def test_mix_meets_targets(spark):
    docs = corpus(spark)
    rows = mixing.mix(docs, shard_docs=40).collect()
    source = {r["doc_id"]: r["source"] for r in docs.collect()}
    assert sorted(r["id"] for r in rows) == sorted(source)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        sizes[source[r["id"]]] += r["size"]
        taken[source[r["id"]]] += r["taken"]
        assert 0 <= r["taken"] <= 3 * r["size"]
    targets = plain_targets(sizes, (5, 2, 1), 3)
    for r in rows:
        assert r["source_size"] == sizes[source[r["id"]]]
        assert abs(r["target"] - targets[source[r["id"]]]) < 1e-6
    for s, words in taken.items():
        assert abs(words - targets[s]) <= mixing.BLOCK_WORDS
    again = mixing.mix(docs.repartition(7), shard_docs=40).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))


def test_apportion_gives_seats_to_highest_quotients(spark):
    rng = random.Random(4)
    for n in (1, 3, 40):
        targets = [rng.choice([0.0, 5.0, 5.0, 50.0, 333.0, 9000.0]) + 10 for _ in range(n)]
        df = spark.createDataFrame(list(enumerate(targets)), "number long, target double")
        found = [r["blocks"] for r in mixing.apportion(df, 64).orderBy("number").collect()]
        assert found == plain_seats(targets, int(sum(targets) // 64))


def test_no_rows_no_words_and_repeated_rows(spark):
    docs = corpus(spark, 3)
    assert mixing.mix(docs.limit(0)).count() == 0
    empty = mixing.mix(docs.withColumn("text", F.lit(None).cast("string"))).collect()
    assert [(r["size"], r["taken"], r["target"]) for r in empty] == [(0, 0, 0.0)] * 3
    assert mixing.mix(docs.union(docs)).count() == 6


def test_documents_are_repeated_as_planned(spark):
    docs = corpus(spark).withColumns({name: F.lit("x") for name in ("of", "part", "first", "times", "key", "shard")})
    plan = {r["id"]: r for r in mixing.mix(docs, shard_docs=40).collect()}
    rows = mixing.mixed(docs, shard_docs=40).groupBy("doc_id").count().collect()
    found = {r["doc_id"]: r["count"] for r in rows}
    for i, r in plan.items():
        if r["size"]:
            assert found.get(i, 0) == int(r["taken"] / r["size"] + 0.5)
    assert mixing.mixed(docs).columns == docs.columns
    assert mixing.mixed(docs.limit(0)).count() == 0
