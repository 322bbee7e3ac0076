import random
import re
from collections import Counter, defaultdict

from tripflow.llm import spelling

from .rows import documents, odd_texts, prose


def plain_variants(texts, ratio=5):
    """Every pair of words compared."""
    words = Counter()
    for text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            words["".join(x.lower() if x.isascii() else x for x in run)] += 1
    words = {w: n for w, n in words.items() if len(w) >= 6 and n >= 5}

    def near(a, b):
        if len(a) > len(b):
            a, b = b, a
        i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
        return a != b and (a[i:] == b[i + 1 :] or a[i + 1 :] == b[i + 1 :] and len(a) == len(b))

    alike = defaultdict(list)
    for a in words:
        alike[a] = [b for b in words if near(a, b)]
    forms = {}
    for word, found in alike.items():
        best = min(found, key=lambda x: (-words[x], x), default=None)
        if best and words[best] >= ratio * words[word]:
            forms[word] = best
    rows = set()
    for word, n in words.items():
        root = word
        while root in forms:
            root = forms[root]
        rows.add((word, forms.get(word), root, n, len(alike[word]), words.get(forms.get(word))))
    return rows


def test_variants_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    stems = ["".join(rng.choices("abcé", k=rng.randint(6, 9))) for _ in range(150)]
    texts = odd_texts(rng)
    for stem in stems:
        texts.append(" ".join([stem] * rng.choice([5, 30, 200])))
        for _ in range(6):
            at, new = rng.randrange(len(stem)), rng.choice(["", "a", "b", "ü"])
            texts.append("7".join([stem[:at] + new + stem[at + rng.randint(0, 1) :]] * rng.randint(4, 8)).title())
    texts += ["separate " * 700, "seperate " * 130, "seperatte " * 25, "sepperatte " * 5, "ÉCOLES écoles × " * 9]
    found = spelling.variants(documents(spark, texts))
    rows = {tuple(r) for r in found.collect()}
    assert rows == plain_variants(texts) and found.count() == len(rows)
    assert {r[2] for r in rows if r[0] in ("seperate", "seperatte", "sepperatte")} == {"separate"}


def test_texts_are_cut_from_each_other_and_counted_again_when_repeated(spark):
    docs = documents(spark, ["walk", "ing walking", "walking", None, "Walking, WALKING! walking"] * 3)
    assert {tuple(r)[:4] for r in spelling.variants(docs).collect()} == {("walking", None, "walking", 15)}


def test_no_words(spark):
    assert spelling.variants(documents(spark, [])).count() == 0
    assert spelling.variants(documents(spark, [None, "", prose(random.Random(1), 3)])).count() == 0
