"""All keys and passwords in these texts are made up for the tests."""

import random
import re
import string

from tripflow.llm import secrets

from .rows import documents, odd_texts

ASSIGN = re.compile(
    r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|"""
    r"""[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)

# Letters as frequent as in a language; the made-up prose of the other tests spreads them evenly.
WORDS = """the of and to in that it was for on with his they at be this from have or had by not word but what some we can out
other were all there when up use your how said each she which their time will way about many then them write would like
these her long make thing see him two has look more day could go come did number sound no most people over know water than
call first who may down side been now find head stand own page should country found answer school grow study still learn
plant cover food sun four between state keep eye never last let thought city tree cross farm hard start might story""".split()


def text_of(rng, words):
    return " ".join(rng.choices(WORDS, k=words)).capitalize() + "."


def marked(text):
    """The marked kinds as their rules say it, one after the other."""
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(secrets.KINDS[kind], start, end) for start, kind, end in sorted(found)]


def spans(df):
    return {r["id"]: [tuple(x) for x in r["spans"]] for r in df.collect()}


def test_marked_secrets_match_plain_rules(spark):
    rng = random.Random(2)
    pieces = ["token", "PassWord", "api_key", "apikey", "toKen", "ſecret", "=", ": ", " = '", '"', "é", "AKIA", "\n"]
    pieces += ["abcdef0123456789", "ABCDEFGH23", "x.y=z", "0f", " "]
    texts = odd_texts(rng) + ["".join(rng.choices(pieces, k=30)) for _ in range(300)]
    found = spans(secrets.find_secrets(documents(spark, texts)))
    assert {i: [x for x in own if x[0] != "random"] for i, own in found.items()} == {i: marked(t) for i, t in enumerate(texts)}
    assert sum(map(len, found.values())) > 100


def test_random_strings_are_found_and_words_are_left_alone(spark):
    rng = random.Random(3)
    alphabets = [string.ascii_letters + string.digits, string.ascii_lowercase + string.digits, string.ascii_uppercase + "234567"]
    keys = ["".join(rng.choices(rng.choice(alphabets), k=rng.randint(32, 60))) for _ in range(100)]
    joined = ["_".join(rng.choices(WORDS, k=9)) for _ in range(200)]
    texts = [f"{text_of(rng, 300)} é {x} {text_of(rng, 20)}" for x in keys + joined] + ["z" * 50, "-" * 40, "2024" * 8]
    found = spans(secrets.find_secrets(documents(spark, texts)))
    whole = [("random", texts[i].index(key), texts[i].index(key) + len(key)) for i, key in enumerate(keys)]
    assert sum(found[i] == [span] for i, span in enumerate(whole)) >= 80
    assert sum(len(found[i]) for i in range(len(keys), len(texts)) if i < 300) <= 4
    assert not found[300] and not found[301]


def test_repeated_rows_and_no_rows(spark):
    docs = documents(spark, ["secret=abcdefg"])
    assert secrets.find_secrets(docs.unionByName(docs)).count() == 2
    assert secrets.find_secrets(documents(spark, [])).count() == 0
