"""Line-first cleaning with column functions only.

Lines are judged for navigation, symbols, shouting, missing punctuation and
boilerplate phrases, which count where they make up most of a line.  Lines of a few
words without end punctuation are headings when they stand alone and navigation when
several follow each other, unless they begin like verse or a list of quantities.  Failing lines are
removed, and a document that loses too much of its text that way is rejected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
BOILERPLATE = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "terms of use",
    "terms of service",
)
# Punctuation of sentences; some scripts of Asia write them without any.
MARK = r"[.!?,;:…。．！？，、；：।॥؟،؛۔።፣\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}]"
END_MARK = MARK + r"[\p{Pe}\p{Pf}\"'\x20\x09-\x0D]*$"
# A line of so many words needs punctuation, and one of the second number even inside wrapped prose.
LINE_WORDS, LONG_LINE_WORDS = 10, 40
# Wrapped prose has so many words a line, at least; entries of a menu have fewer.
WRAPPED_WORDS = 5
# Lower case or a number at the start, or a long piece of text without spaces.
NO_ENTRY = r"^[\x20\x09-\x0D]*[\p{Ll}\p{N}]|\p{Lo}{16}"
# In a string with a letter for each line: a short open line (s) among four or more, up to three blank ones (b) between.
IN_RUN = "|".join(f"(?<={'sb{0,3}' * k})s(?={'b{0,3}s' * (3 - k)})" for k in range(4))
# A removed share above this rejects a document.
MOST_REMOVED = 0.3
FEWEST_WORDS, MOST_REPEATED = 50, 0.5


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def repeated_words(words: Column) -> Column:
    """Words covered by three-word windows that the text holds twice or more."""

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda at, k: F.least(F.lit(3), F.coalesce(F.get(starts, k + 1) - at, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def again(windows: Column) -> Column:
        same = lambda x, k: F.coalesce(F.get(windows, k)["h"] == x["h"], F.lit(False))
        found = F.filter(windows, lambda x, k: same(x, k + 1) | same(x, k - 1))
        return let(F.sort_array(F.transform(found, lambda x: x["i"])), covered)

    def windows(w: Column) -> Column:
        hashed = F.transform(
            w, lambda x, i: F.struct(F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("i"))
        )
        return F.slice(hashed, F.lit(1), F.greatest(F.size(w) - 2, F.lit(0)))

    return let(F.sort_array(windows(words)), again)


def line_kind(line: Column, before: Column, after: Column) -> Column:
    """n: a line to remove; s: short and without end punctuation; b: blank; x: any other.

    A line without punctuation is wrapped prose if a sentence runs on from the
    line before or into the one after, which has some.
    """
    lower = lambda x: x.rlike(r"^[\x20\x09-\x0D]*[\p{Ll}\p{Lo}]")
    runs_on = lambda x, y, marked: F.coalesce(marked.rlike(MARK) & ~x.rlike(END_MARK) & lower(y), F.lit(False))

    def judge(n: Column) -> Column:
        symbols = _matches(line, r"[#*$%&<>]{2,}")
        shouts = _matches(line, r"!!")
        bars = _matches(line, r"\|")
        others = F.regexp_replace(F.lower(line), "|".join(BOILERPLATE), "")
        boilerplate = F.length(others) * 2 < F.length(line)
        wrapped = (n >= WRAPPED_WORDS) & (runs_on(before, line, before) | runs_on(line, after, after))
        listing = (n >= LINE_WORDS) & ~line.rlike(MARK) & ((n >= LONG_LINE_WORDS) | ~wrapped)
        bad = (bars * 6 > n) & (bars >= 2) | (symbols * 5 > n) | (shouts * 5 > n) | boilerplate | listing
        # Without spaces between words, a line of one word can be long.
        short = (n < WRAPPED_WORDS) & ~line.rlike(END_MARK) & ~line.rlike(NO_ENTRY)
        blank = ~line.rlike(r"[^\x20\x09-\x0D]")
        return F.when(bad, "n").when(blank, "b").when(short, "s").otherwise("x")

    return let(_matches(F.trim(line), SPACE) + 1, judge)


def bad_lines(lines: Column) -> Column:
    """For each line whether it is navigation, symbols, shouting, boilerplate or an unpunctuated list."""
    kinds = F.transform(lines, lambda x, i: line_kind(x, F.get(lines, i - 1), F.get(lines, i + 1)))
    kinds = F.split(F.regexp_replace(F.array_join(kinds, ""), IN_RUN, "n"), "")
    return F.transform(kinds, lambda x: x == "n")


def clean_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document: its cleaned text, counts and verdict.

    ``cleaned`` holds the lines that pass.  ``base_failed`` marks texts of
    fewer than 50 words or with over half of their words in repeated
    three-word windows; ``kept`` also needs that lines with at most 30% of the
    text's characters were removed.  A null text counts as empty, and so
    fails.  Repeated rows are judged each.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))

    def words_and_repeats(w: Column) -> Column:
        return F.struct(F.size(w).cast("long").alias("n"), repeated_words(w).cast("long").alias("repeated"))

    def lines_judged(lines: Column) -> Column:
        worded = F.filter(lines, lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
        good = let(bad_lines(lines), lambda bad: F.filter(lines, lambda x, i: ~F.get(bad, i)))
        return F.struct(
            let(worded, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("dup"),
            F.array_join(good, "\n").alias("cleaned"),
        )

    judged = rows.select(
        "id",
        let(F.array_remove(F.split("text", SPACE), ""), words_and_repeats).alias("w"),
        F.length(F.regexp_replace("text", SPACE, "")).cast("long").alias("word_chars"),
        _matches(F.col("text"), SYMBOLS).cast("long").alias("n_symbols"),
        F.length("text").alias("length"),
        let(F.split("text", "\n"), lines_judged).alias("l"),
    )
    failed = (F.col("w.n") < FEWEST_WORDS) | (F.col("w.repeated") > MOST_REPEATED * F.col("w.n"))
    lost = F.col("length") - F.length("l.cleaned") > MOST_REMOVED * F.col("length")
    return judged.select(
        "id",
        F.col("l.cleaned").alias("cleaned"),
        F.col("w.n").alias("n_words"),
        "word_chars",
        "n_symbols",
        F.col("l.dup").alias("n_dup_lines"),
        F.col("w.repeated").alias("n_repeat_words"),
        failed.alias("base_failed"),
        (~failed & ~lost).alias("kept"),
    )
