import random
import re
import textwrap
from collections import Counter

from tripflow.llm import line_quality

from .rows import documents, odd_texts, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered),
        len(words) < 50 or 100 * len(covered) > 50 * len(words),
    )


def test_counts_match_plain_ones(spark):
    rng = random.Random(1)
    texts = odd_texts(rng) + [prose(rng, 80) for _ in range(5)]
    texts += [texts[-1] + "\n" + texts[-1], "a b c d a b c " * 9 + prose(rng, 200), "\n".join(["Same line here."] * 3) + prose(rng, 70)]
    rows = line_quality.clean_lines(documents(spark, texts)).collect()
    found = {r["id"]: tuple(r)[2:8] for r in rows}
    assert found == {i: plain_counts(t) for i, t in enumerate(texts)}


def test_bad_lines_go_and_documents_of_bad_lines_are_rejected(spark):
    rng = random.Random(6)
    good = prose(rng, 200)
    menu = "Home | News | Sport | Weather | Video | Contact"
    shouts = " ".join(w.upper() + "!!" for w in prose(rng, 60).split())
    symbols = " ".join(w + "***" for w in prose(rng, 60).split())
    texts = [good, good + "\n" + menu, good + "\nAll rights reserved by the owner.", shouts, symbols, "\n".join([menu + f" {i}" for i in range(20)])]
    rows = {r["id"]: r for r in line_quality.clean_lines(documents(spark, texts)).collect()}
    assert [rows[i]["kept"] for i in range(len(texts))] == [True, True, True, False, False, False]
    assert rows[0]["cleaned"] == rows[1]["cleaned"] == rows[2]["cleaned"] == good


def test_menus_and_lists_of_lines_go_and_wrapped_prose_stays(spark):
    rng = random.Random(8)
    good = prose(rng, 200)
    menu = "\n".join(["Home", "News", "Sport - live", "Today's weather", "", "Video", "Contact us"] * 12)
    lists = "\n".join(prose(rng, 20).replace(".", "").replace("\n", " ") + " e-mail" for _ in range(8))
    wrapped = textwrap.fill(
        "When the boat came in, the men who had waited all night on the cold stone of the harbour wall got up and went "
        "down to the water. Nobody spoke, and for a while there was only the sound of the ropes against the wood. "
        "Then the oldest of them, who had lost a son in these waters, took off his hat and held out a hand to the boy.",
        50,
    )
    texts = [menu, lists, good + "\nHome\nNews\nSport\nVideo", "A heading\n\n" + good, wrapped]
    rows = {r["id"]: r for r in line_quality.clean_lines(documents(spark, texts)).collect()}
    assert not rows[0]["kept"] and not rows[1]["kept"] and rows[1]["cleaned"] == ""
    assert rows[2]["cleaned"] == good and rows[2]["kept"]
    assert rows[3]["cleaned"] == texts[3] and rows[4]["cleaned"] == wrapped and rows[4]["kept"]


def test_prose_about_policies_verse_and_recipes_stay_and_footers_go(spark):
    # Made-up texts.
    news = (
        "The company said on Monday that its new privacy policy will apply to every customer from March.\n"
        "Critics called the terms of service agreement unfair, and asked for more time to read it.\n"
    ) + prose(random.Random(9), 60)
    poem = "\n".join([
        "The river carries all the names", "We gave it when the ice was thin", "And every stone it leaves behind",
        "Remembers where the boats came in", "", "No lantern waits along the shore", "No voice is calling from the hill",
        "But still the water knows the way", "And still the winter wind is still", "The night goes under with the moon",
    ])
    recipe = "\n".join([
        "Bread for two days", "", "500 g flour", "2 tsp salt", "1 packet dry yeast", "350 ml water", "3 tbsp olive oil", "",
        "Mix the flour with the salt and the yeast, then add the water and the oil.",
        "Knead for ten minutes, cover the bowl and let the dough rise until it is twice as large.",
        "Shape a loaf, let it rest for half an hour and bake it at 220 degrees until it sounds hollow.",
    ])
    footer = "\n© 2020 Acme Inc. All rights reserved.\nPrivacy policy - Terms of use"
    texts = [news, poem, recipe, news + footer]
    rows = line_quality.clean_lines(documents(spark, texts)).orderBy("id").collect()
    assert [r["cleaned"] for r in rows] == [news, poem, recipe, news]
    assert all(r["kept"] for r in rows)


def test_no_rows(spark):
    assert line_quality.clean_lines(documents(spark, [])).count() == 0
