import random

import pytest

from tripflow.llm import line_alignment
from tripflow.llm.line_alignment import align, common_blocks

from .rows import documents, odd_texts, prose, sentence


def test_alignment():
    assert align("abcdef", "xbcdyf") == [(1, 1), (2, 2), (3, 3), (5, 5)]
    assert align("aab", "ab") == [(0, 0), (2, 1)] or align("aab", "ab") == [(1, 0), (2, 1)]
    assert align("", "abc") == [] and align("abc", "abc") == [(0, 0), (1, 1), (2, 2)]
    rng = random.Random(1)
    for _ in range(200):
        a, b = (rng.choices("abcdefgh", k=rng.randint(0, 12)) for _ in range(2))
        pairs = align(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(pairs, pairs[1:]))
    assert common_blocks("abcde", "xabyde", [6, 6, 6, 2, 2]) == [0, 1]


def test_every_copy_of_a_passage_goes():
    words = [6] * 40
    assert common_blocks("xabcyabcz", "pabcq", words) == [1, 2, 3, 5, 6, 7]
    assert common_blocks("xabcyabcz", "pabcqabcr", words) == [1, 2, 3, 5, 6, 7]
    assert common_blocks("xabcz", "pabcqabcr", words) == [1, 2, 3]
    assert common_blocks("x" + "a" * 30_000 + "y", "paaq", [12] * 30_002) == [*range(1, 30_001)]


def test_lines_without_unique_ones_align_in_longest_common_order():
    rng = random.Random(2)
    for _ in range(300):
        a, b = (rng.choices("abc", k=rng.randint(0, 14)) for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        pairs = line_alignment._common(a, b)
        assert len(pairs) == best[-1][-1] and all(a[i] == b[j] for i, j in pairs)
        assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(pairs, pairs[1:]))


def test_shared_blocks_go_from_the_later_document(spark):
    rng = random.Random(10)
    passage = [x for x in prose(rng, 80).split("\n")]
    texts = odd_texts(rng)
    copies = []
    for _ in range(150):
        own = [[sentence(rng, 12) for _ in range(3)] for _ in range(2)]
        copies.append((len(texts), own))
        texts.append("\n".join([*own[0], *passage, "Menu", *own[1]]))
    original = prose(rng, 100)
    texts += [original, "  " + original.upper() if original.isascii() else original, prose(rng, 50)]
    rows = {r["id"]: r for r in line_alignment.remove_shared_lines(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    first, *later = copies
    assert rows[first[0]]["cleaned"] == texts[first[0]]
    for i, own in later:
        assert [x for x in rows[i]["cleaned"].split("\n") if x != "Menu"] == [*own[0], *own[1]]
    assert rows[len(texts) - 3]["cleaned"] == original
    assert rows[len(texts) - 2]["cleaned"] == "" and rows[len(texts) - 1]["removed"] == []
    assert rows[0]["cleaned"] is None and rows[1]["cleaned"] == ""


@pytest.mark.parametrize("salts", [1, 32])
def test_blocks_of_frequent_lines_that_first_occur_apart(spark, monkeypatch, salts):
    monkeypatch.setattr(line_alignment, "SALTS", salts)
    rng = random.Random(11)
    menu = [sentence(rng, 3) for _ in range(6)]
    own = [[sentence(rng, 12) for _ in range(2)] for _ in range(130)]
    texts = ["\n".join([x[0], *([menu[i]] if i < 6 else menu), x[1]]) for i, x in enumerate(own)]
    rows = {r["id"]: r["cleaned"] for r in line_alignment.remove_shared_lines(documents(spark, texts)).collect()}
    assert [rows[i] for i in range(7)] == texts[:7]
    assert [rows[i] for i in range(7, 130)] == ["\n".join(x) for x in own[7:]]


def test_a_block_whose_lines_also_occur_alone_before_and_between(spark):
    rng = random.Random(12)
    block = [sentence(rng, 3) for _ in range(6)]
    alone = lambda: ["\n".join([sentence(rng, 12), line, sentence(rng, 12)]) for line in block]
    own = [sentence(rng, 12) for _ in range(4)]
    whole = ["\n".join([own[0], *block, own[1]]), "\n".join([own[2], *block, own[3]])]
    texts = [*alone(), whole[0], *alone(), whole[1]]
    rows = [r["cleaned"] for r in line_alignment.remove_shared_lines(documents(spark, texts)).orderBy("id").collect()]
    assert rows == [*texts[:-1], "\n".join(own[2:])]


def test_outer_white_space_and_lines_without_words_make_no_difference(spark):
    lines = prose(random.Random(13), 90).split("\n")
    texts = ["\n".join(lines), "\r\n".join(lines), "\n".join("\t" + x for x in lines), "\n \n".join(lines), "a" + " " * 1_000_000 + "b"]
    rows = [r["cleaned"] for r in line_alignment.remove_shared_lines(documents(spark, texts)).orderBy("id").collect()]
    assert rows == [texts[0], "", "", "", texts[-1]]


def test_exactly_the_lines_in_shared_blocks_go(spark):
    """Against a comparison of every pair of documents."""
    rng = random.Random(14)
    lines = [sentence(rng, rng.choice([1, 3, 5, 12])) for _ in range(12)]
    texts = [[rng.choice(lines) for _ in range(rng.randint(1, 9))] for _ in range(60)]

    def blocks(text):
        spans = [(i, j) for i in range(len(text)) for j in range(i + 1, len(text) + 1)]
        return {(i, j): tuple(text[i:j]) for i, j in spans if len(" ".join(text[i:j]).split()) >= 10}

    earlier, expected = set(), []
    for text in texts:
        own = blocks(text)
        gone = {k for (i, j), block in own.items() if block in earlier for k in range(i, j)}
        expected.append(gone)
        earlier |= set(own.values())
    docs = documents(spark, ["\n".join(x) for x in texts])
    rows = line_alignment.remove_shared_lines(docs).orderBy("id").collect()
    for text, gone, row in zip(texts, expected, rows):
        removed = set(row["removed"])
        # Of overlapping blocks one may go first and leave too little of the other.
        assert removed <= gone
        left = [line if k not in removed else None for k, line in enumerate(text)]
        assert row["cleaned"] == "\n".join(x for x in left if x)
    assert sum(len(r["removed"]) for r in rows) >= 0.95 * sum(map(len, expected))


def test_no_rows_repeated_rows_and_rows_without_id(spark):
    text = prose(random.Random(2), 90)
    df = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], "doc_id long, text string")
    rows = [(r["id"], r["cleaned"]) for r in line_alignment.remove_shared_lines(df).collect()]
    assert sorted(rows, key=str) == sorted([(1, text), (1, text), (None, text), (2, "")], key=str)
    assert line_alignment.remove_shared_lines(df.limit(0)).count() == 0
