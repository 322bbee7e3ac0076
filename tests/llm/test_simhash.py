import random

import numpy as np
import pytest
import xxhash

from tripflow.llm import simhash
from tripflow.llm.components import components

from .rows import documents, odd_texts, prose


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, distance):
    """Smallest id reachable, by comparing all pairs."""
    group = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for a, x in prints:
            for b, y in prints:
                if (x ^ y).bit_count() <= distance and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def test_fingerprints_and_groups_match_plain_search(spark):
    rng = random.Random(3)
    texts = odd_texts(rng)
    for _ in range(12):
        base = prose(rng, rng.randint(100, 300))
        texts += [base, base.upper() if base.isascii() else base, base.replace("a", "o", 1), base + " End."]
    texts += [prose(rng, 60) for _ in range(60)]
    rows = simhash.near_duplicates(simhash.fingerprints(documents(spark, texts)), 4).collect()
    expected = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {r["id"]: r["fingerprint"] % 2**64 for r in rows} == expected
    assert {r["id"]: r["component"] for r in rows} == plain_groups(list(expected.items()), 4)


@pytest.mark.parametrize("shard_size", [10, 10_000])
def test_groups_of_dense_fingerprints(spark, shard_size):
    """Chains of small steps, so groups reach across shards and quarters."""
    rng = random.Random(5)
    prints = []
    for _ in range(25):
        value = rng.getrandbits(64)
        for _ in range(rng.randint(1, 12)):
            prints.append((len(prints), value))
            for bit in rng.sample(range(64), rng.randint(0, 7)):
                value ^= 1 << bit
    signed = [(i, v - 2**64 if v >= 2**63 else v) for i, v in prints]
    df = spark.createDataFrame(signed, "id long, fingerprint long")
    found = {r["id"]: r["component"] for r in simhash.near_duplicates(df, 4, shard_size).collect()}
    assert found == plain_groups(prints, 4)


def test_rows_without_id_repeated_rows_and_no_rows(spark):
    df = spark.createDataFrame([(None, 1), (7, 1), (7, 1), (None, -1)], "id long, fingerprint long")
    rows = sorted(map(tuple, simhash.near_duplicates(df).collect()), key=str)
    assert rows == sorted([(7, 1, 7), (7, 1, 7), (None, 1, 7), (None, -1, None)], key=str)
    assert simhash.near_duplicates(df.limit(0)).count() == 0
    assert simhash.near_duplicates(simhash.fingerprints(documents(spark, []))).count() == 0


def test_tree_search_misses_nothing():
    rng = np.random.default_rng(1)
    points = rng.integers(0, 1 << 16, 3_000).astype(np.uint16)
    tree = simhash.VantageTree(points, np.ones(len(points)), 8)
    assert sorted(np.concatenate(tree.leaves)) == list(range(len(points)))
    query, leaf = tree.visit(points[:200], 1)
    seen = {(q, int(m)) for q, x in zip(query.tolist(), leaf) for m in tree.leaves[x]}
    far = np.bitwise_count(points[:200, None] ^ points[None, :])
    assert {(int(a), int(b)) for a, b in zip(*np.nonzero(far <= 1))} <= seen


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 101), (None, 3)]
    found = dict(map(tuple, components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {**{i: 0 for i in range(1, 41)}, 101: 100}
