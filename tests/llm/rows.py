"""Made-up documents for the tests, odd ones included."""

from __future__ import annotations

import random

SYLLABLES = "ba ce di fo gu ha ki lo mu ne pa re si to vu wa ya zé".split()


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)).capitalize() + "."


def prose(rng: random.Random, words: int) -> str:
    lines = []
    while words > 0:
        n = min(words, rng.randint(6, 14))
        lines.append(sentence(rng, n))
        words -= n
    return "\n".join(lines)


def odd_texts(rng: random.Random) -> list[str | None]:
    """Null, empty, blank, tiny, repeated, symbol-only and very long texts."""
    return [None, "", " \t\n ", "x", "a b c", "é" * 60, "No.\nNo.\nNo.", "### $$$ %%%", prose(rng, 30_000), "ab " * 5_000]


def documents(spark, texts: list[str | None], extra: bool = True):
    """A table of (doc_id, text), with columns named like the operators' own."""
    rows = [(i, t, -i, f"x{i}", float(i)) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, id long, fingerprint string, score double")
    return df if extra else df.select("doc_id", "text")
