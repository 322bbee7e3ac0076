"""All turns are made up for the tests."""

import hashlib
import random
import re

import pytest

from tripflow.llm import conversation_repair as repairs

TURNS = "conv_id long, turn long, role string, text string, id string, fault string"
SHAPE, BEGINNING = re.compile("(s?(ua)+)?"), re.compile("s?(ua)*u?")


def cheapest(turns):
    """(cost, edits, lines) of the best of all edits of a short conversation, found by trying them."""
    faults, seen = [], set()
    for role, text in turns:
        solid = text.rstrip(" \t\n\v\f\r")
        faults.append(1 if not solid else 2 if (role, text) in seen else 3 if solid[-1] not in ".!?" else 0)
        seen.add((role, text))
    best = None

    def step(i, cost, edits, roles, lines, inserted):
        nonlocal best
        if (best and cost > best[0]) or not BEGINNING.fullmatch(roles):
            return
        if i == len(turns) and SHAPE.fullmatch(roles):
            best = min(best or (cost, edits, lines), (cost, edits, lines))
        if i < len(turns):
            step(i + 1, cost + 4, edits + "D", roles, lines, 0)
            if faults[i] in (0, 3):
                role, text = turns[i]
                if role[:1] and role[:1] in "sua":
                    step(i + 1, cost + faults[i], edits + "K", roles + role[0], lines + [f"{role}:{text}"], 0)
                for name in ("user", "assistant"):
                    step(i + 1, cost + faults[i] + 3, edits + "R", roles + name[0], lines + [f"{name}:{text}"], 0)
        if inserted < 2:
            for name in ("user", "assistant"):
                step(i, cost + 3, edits + "I", roles + name[0], lines + [name + ":"], inserted + 1)

    step(0, 0, "", "", [], 0)
    return faults, best


def conversations(rng, count):
    texts = ["Yes.", "No!", "Why?", "and then", " \n", "", "Ok. \t", None, "é."]
    roles = ["user", "assistant"] * 4 + ["system", "tool", "", None]
    for number in range(count):
        turns = sorted(rng.choices(range(9), k=rng.randint(0, 5)))
        yield number, [(turn, rng.choice(roles), rng.choice(texts) if rng.random() < 0.4 else f"Turn {rng.random()}.") for turn in turns]


def repaired(spark, made):
    rows = [(number, *turn, "x", "y") for number, turns in made for turn in turns]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(number,) for number, _ in made], "conv_id long")
    return repairs.repair(spark.createDataFrame(rows, TURNS), ids).collect()


def ordered(turns):
    filled = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in turns]
    return [turn[1:] for turn in sorted(filled, key=lambda x: (x[0], x[1], x[2].encode()))]


def test_repairs_match_trying_all_edits(spark):
    made = list(conversations(random.Random(5), 250))
    rows = {r["id"]: r for r in repaired(spark, made)}
    assert len(rows) == len(made)
    for number, turns in made:
        own, plain = rows[number], ordered(turns)
        faults, (cost, edits, lines) = cheapest(plain)
        assert (own["cost"], own["edits"], own["text"]) == (cost, edits, "\n".join(lines)), plain
        assert own["digest"] == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert [own["blank"], own["duplicate"], own["truncated"]] == [faults.count(i) for i in (1, 2, 3)]
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(plain, plain[1:])]
        assert own["illegal"] == sum(p not in ("su", "ua", "au") for p in pairs)
        places = {t for t, _, _ in turns}
        assert own["gaps"] == (max(places) - min(places) + 1 - len(places) if places else 0)


@pytest.mark.parametrize("size", [1, 2, 3])
def test_parts_give_the_same_repair(monkeypatch, size):
    """A long conversation is solved in parts; their size makes no difference."""
    rng = random.Random(size)

    def solved(turns):
        conversation, lines = repairs.Conversation(1), []
        for i, (role, fault) in enumerate(turns):
            conversation.add(i, role, f"{i}.", fault)
            if len(conversation.turns) == repairs.PART_TURNS:
                lines += [x["text"] for x in conversation.solve(is_end=False)]
        last = conversation.end()
        return last[-1]["cost"], last[-1]["edits"], last[-1]["digest"], "\n".join(filter(None, lines + [x["text"] for x in last]))

    made = [[(rng.choice(["user", "assistant", "system", "x"]), rng.choice([0, 0, 1, 3])) for _ in range(40)] for _ in range(60)]
    whole = [solved(turns) for turns in made]
    monkeypatch.setattr(repairs, "PART_TURNS", size)
    assert [solved(turns) for turns in made] == whole


def test_null_places_and_ids(spark):
    turns = [(None, None, "user", "Hi."), (None, 3, "assistant", "Hello."), (7, None, "user", "Hi."), (7, None, "assistant", "Yes.")]
    rows = spark.createDataFrame([(*t, "", "") for t in turns], TURNS)
    found = {r["id"]: (r["gaps"], r["cost"], r["edits"]) for r in repairs.repair(rows).collect()}
    assert found == {None: (0, 0, "KK"), 7: (0, 6, "IKKI")}
    assert repairs.repair(rows.limit(0)).count() == 0
