"""Group the spelling variants of a corpus's words.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  Near words are found with an index of variable-length grams:

* A gram dictionary holds every pair of letters, and longer grams only where
  the shorter one is frequent, so that no gram stands for too many words.
* At each letter a word has the longest gram of the dictionary that begins
  there.  A gram depends only on the letters that the search for it reads, so an
  edit elsewhere leaves it alone.
* The most grams that one edit can affect, plus one, are enough lists to
  merge: of that many rarest grams of a word, an edit spares at least one, and
  near words meet in its list.  The edit lies before or after the spared gram,
  so the letters on its other side are the same and belong to the list's key.

Words that meet are verified by their edit distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm import arrays
from tripflow.llm.storage import stored

# A gram is extended if it makes up more than one in so many letters of the vocabulary.
# No more than that many grams of a length are, so the dictionary has at most
# 2 x FREQUENT x (letters in use) entries besides the pairs.
FREQUENT = 5_000
SHORTEST_GRAM, LONGEST_GRAM = 2, 4
# Letters whose words a task counts at a time.
COUNT_BYTES = 64 << 20


def letter_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of letters (A-Z, a-z, U+00C0 to U+00FF) in UTF-8 texts.

    Returns which bytes are letters, and the start and end of each run.
    """
    small = data | np.uint8(32)
    letter = (small >= 97) & (small <= 122)
    lead = np.flatnonzero(data[:-1] == 0xC3)
    letter[lead] = letter[lead + 1] = True
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = letter[:-1], letter[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before[edges], after[edges - 1] = False, False
    return letter, np.flatnonzero(letter & ~before), np.flatnonzero(letter & ~after) + 1


def _word_arrays(texts, least_length: int) -> Iterator[pa.Array]:
    """Words of at least ``least_length`` letters, A-Z in lower case."""
    data, offsets = arrays.text_bytes(texts)
    for first, last in arrays.pieces(offsets):
        own = arrays.lower_ascii(data[offsets[first] : offsets[last]])
        if not len(own):
            continue
        letter, starts, ends = letter_runs(own, offsets[first : last + 1] - offsets[first])
        ends = np.concatenate([[0], np.cumsum(ends - starts)])
        letters = np.ascontiguousarray(own[letter])
        found = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(letters))
        wide = np.concatenate([[0], np.cumsum(letters == 0xC3)])
        lengths = np.diff(ends - wide[ends])
        yield found.filter(pa.array(lengths >= least_length))


def word_counts(docs: DataFrame, least_length: int = 6, text_col: str = "text") -> DataFrame:
    """Rows (word, n): every word of at least ``least_length`` letters in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.Array] = []
        size = 0

        def counted() -> pa.RecordBatch:
            found = pc.value_counts(pa.chunked_array(waiting, pa.large_string()))
            return pa.record_batch([found.field("values").cast(pa.string()), found.field("counts")], ["word", "n"])

        for batch in batches:
            for words in _word_arrays(batch.column(0), least_length):
                waiting.append(words)
                size += words.nbytes
                if size >= COUNT_BYTES:
                    yield counted()
                    waiting, size = [], 0
        yield counted()

    found = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def gram_dictionary(words: DataFrame) -> dict[str, int]:
    """Rank of each gram of the dictionary, the rarest first."""
    length = F.char_length("word")
    letters = words.agg(F.sum(length)).first()[0] or 0

    def of_size(size: int):
        return F.transform(F.sequence(F.lit(1), length - size + 1), lambda at: F.substring("word", at, F.lit(size)))

    grams = words.select(F.explode(F.concat(*map(of_size, range(SHORTEST_GRAM, LONGEST_GRAM + 1)))).alias("gram"))
    grams = stored(grams.groupBy("gram").agg(F.count("gram").alias("n")), "grams")
    frequent = grams.where((F.col("n") > letters / FREQUENT) & (F.char_length("gram") < LONGEST_GRAM))
    frequent = frequent.select(F.col("gram").alias("prefix"))
    longer = F.char_length("gram") > SHORTEST_GRAM
    prefix = F.col("gram").substr(F.lit(1), F.char_length("gram") - 1)
    kept = grams.where(longer).join(frequent, prefix == F.col("prefix"), "left_semi").unionByName(grams.where(~longer))
    return {gram: rank for rank, (n, gram) in enumerate(sorted((r["n"], r["gram"]) for r in kept.collect()))}


def index_keys(word: str, ranks: dict[str, int]) -> list[str]:
    """Keys of the lists in which ``word`` is sure to meet every near word."""
    n, grams, affected = len(word), [], [0] * len(word)
    for at in range(n - SHORTEST_GRAM + 1):
        end = at + SHORTEST_GRAM
        while end < n and end - at < LONGEST_GRAM and word[at : end + 1] in ranks:
            end += 1
        grams.append((ranks[word[at:end]], at, end))
        # The search also reads the letter that ends it.
        for i in range(at, min(end + (end - at < LONGEST_GRAM), n)):
            affected[i] += 1
    grams.sort()
    return [key for _, at, end in grams[: max(affected) + 1] for key in (f"<{word[:end]}", f">{word[at:]}")]


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (a, b), a < b, of words at an edit distance of exactly one, with their counts.

    ``words`` has distinct words of at least four letters and their counts ``n``.
    """
    ranks = gram_dictionary(words)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column(0).to_pylist()
            found = [index_keys(word, ranks) for word in words]
            letters = pa.array([sum({1 << ord(x) % 62 for x in word}) for word in words], pa.int64())
            at = pa.array(np.repeat(np.arange(len(found)), [len(x) for x in found]))
            texts = pa.array([key for x in found for key in x], pa.string())
            columns = [c.take(at) for c in (*batch.columns, letters)]
            yield pa.record_batch([*columns, texts], ["word", "n", "letters", "key"])

    keyed = words.select("word", "n").mapInArrow(keys, "word string, n long, letters long, key string")
    keyed = keyed.select(F.xxhash64("key").alias("key"), "word", "n", "letters")
    one, other = (keyed.select("key", *[F.col(c).alias(f"{c}_{side}") for c in keyed.columns[1:]]) for side in "ab")
    # One edit changes at most two of the letters present.
    alike = F.bit_count(F.col("letters_a").bitwiseXOR(F.col("letters_b"))) <= 2
    met = one.join(other, "key").where((F.col("word_a") < F.col("word_b")) & alike)
    near = met.where(F.levenshtein("word_a", "word_b", 1) == 1)
    return near.select(F.col("word_a").alias("a"), F.col("n_a"), F.col("word_b").alias("b"), F.col("n_b")).distinct()


def variants(
    docs: DataFrame, least_length: int = 6, least_count: int = 5, ratio: int = 5, text_col: str = "text"
) -> DataFrame:
    """The form and root of every word with enough letters and occurrences.

    A word's ``form`` is its most frequent near word, the first in code-point order
    of equals, if that occurs at least ``ratio`` times as often; else null.
    ``root`` is where following the forms ends, the word itself if it has none.
    ``n`` counts the word, ``n_near`` its near words, ``form_n`` the form.

    Words are runs of Latin letters up to U+00FF; only A-Z are put in lower case.
    Null, empty and blank texts have no words, repeated rows count again, and
    other columns play no part.  ``least_length`` is at least 4, ``ratio`` at least 2.
    """
    if least_length < LONGEST_GRAM or ratio < 2:
        raise ValueError(f"least_length must be {LONGEST_GRAM} or more and ratio 2 or more")
    words = stored(word_counts(docs, least_length, text_col).where(F.col("n") >= least_count), "words")
    pairs = stored(near_words(words), "near")
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("near_n")).unionByName(
        pairs.select(F.col("b").alias("word"), F.col("a").alias("near"), F.col("n_a").alias("near_n"))
    )
    best = both.groupBy("word").agg(F.count("near").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    found = words.join(best, "word", "left").select("word", "n", "n_near", F.col("best.near"), (-F.col("best.col1")).alias("near_n"))
    formed = F.col("near_n") >= ratio * F.col("n")
    found = stored(
        found.select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(formed, F.col("near")).alias("form"), F.when(formed, F.col("near_n")).alias("form_n"),
        ),
        "forms",
    )

    # Each form is ``ratio`` times as frequent, so chains are short; each turn doubles the steps followed.
    links = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    most = found.agg(F.max("n")).first()[0] or 1
    for _ in range(math.ceil(math.log2(max(math.log(most, ratio), 1))) + 1):
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stored(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return found.join(links, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
