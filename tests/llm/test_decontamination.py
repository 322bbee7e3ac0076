import random

import numpy as np

from tripflow.llm import decontamination

from .rows import documents, odd_texts, prose


def edited(rng, text, edits):
    words = text.split()
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at : at + rng.randint(0, 1)] = rng.choice([[], ["zzz"], ["qqq"]])
    return " ".join(words)


def test_exact_and_edited_items_are_found_and_clean_texts_are_not(spark):
    rng = random.Random(5)
    items = [prose(rng, rng.randint(12, 60)) for _ in range(60)] + [None, "", "too short", prose(rng, 300)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts, expected = odd_texts(rng), set()
    for i, item in enumerate(items):
        if item and len(item) > 20:
            for edits in (0, len(item.split()) // 10, len(item.split()) // 6):
                expected.add((len(texts), i))
                texts.append(prose(rng, 30) + " " + edited(rng, item, edits).upper() + "\n" + prose(rng, 30))
            expected.add((len(texts), i))
            texts.append(item)
    texts += [prose(rng, 150) for _ in range(200)]
    found = decontamination.find_items(documents(spark, texts), benchmark).collect()
    pairs = {(r["id"], r["item"]) for r in found}
    assert len(pairs) == len(found)
    assert pairs <= expected
    assert len(pairs) >= 0.98 * len(expected)
    assert {(r["id"], r["item"]) for r in found if r["distance"] == 0} >= {p for p in expected if texts[p[0]] == items[p[1]]}


def test_blocks_of_items_give_the_same_matches(spark, monkeypatch):
    rng = random.Random(6)
    items = [prose(rng, 20) for _ in range(12)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = documents(spark, [prose(rng, 20) + i for i in items])
    whole = decontamination.find_items(docs, benchmark).collect()
    monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", 5)
    assert sorted(decontamination.find_items(docs, benchmark).collect()) == sorted(whole)
    assert decontamination.find_items(docs, benchmark.limit(0)).count() == 0
    assert decontamination.find_items(docs.limit(0), benchmark).count() == 0


def test_items_of_few_words_match_exactly(spark):
    rng = random.Random(7)
    items = ["one", "one two", "the quick fox", "three dogs bark loudly", "", "...", None]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = [prose(rng, 40) + " The quick, fox " + prose(rng, 40), "the quick brown fox", "One two", "three dogs bark", None, ""]
    found = decontamination.find_items(documents(spark, texts), benchmark).collect()
    assert sorted(map(tuple, found)) == [(0, 2, 40, 0), (2, 0, 0, 0), (2, 1, 0, 0)]


def test_edit_distance():
    a, b = np.array([[1, 2, 3, 0]], np.uint64), np.array([[1, 9, 2, 3, 7]], np.uint64)
    assert decontamination.edit_distances(a, np.array([3]), b).tolist() == [1]
