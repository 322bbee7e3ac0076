"""Repair the turns of conversations at the least cost.

A repaired conversation is empty, or an optional system turn followed by pairs of a
user's and an assistant's turn.  Turns may be kept, given another role or deleted,
and empty ones inserted.

The search is a weighted deduction.  An item says that the first turns are done and
which role came last; each edit of the next turn deduces an item from another.  An
item's weight is its cost and then the edits' initials, so that ties have one answer.
A deduction never yields less than what it starts from and keeps the order of weights,
so the lightest open item is final when it is popped, and the search ends when the
goal is.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3
# Initial of the last role; nothing at the start.  What may follow it, and how it may end.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
CLOSING = {"": "", "s": "ua", "u": "a", "a": ""}
GOAL = "end"
ROLES = {"u": "user", "a": "assistant"}
# No end is ever more than this dearer than from another item of the same turn: delete a
# system turn and insert one turn.
WORST_DETOUR = DELETE_COST + INSERT_COST
# Turns solved together; longer conversations go on from the items at the end of a part.
PART_TURNS = 1_000
BLANK, DUPLICATE, TRUNCATED = 1, 2, 3

_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
COLUMNS = pa.schema(
    {"id": pa.int64(), "text": pa.large_string(), "last": pa.bool_()}
    | dict.fromkeys(_COUNTS, pa.int64())
    | {"edits": pa.large_string(), "digest": pa.string()}
)


def following(last: str) -> str:
    """The role, of user and assistant, that may come after ``last``."""
    return NEXT[last][-1]


def deductions(last: str, initial: str, fault: int) -> Iterator[tuple[int, str, str]]:
    """(cost, edits, last role) of every useful way to deal with the next turn.

    A turn is inserted only right before one that stays: after a deletion it costs the
    same and its initials come first.
    """
    yield DELETE_COST, DELETE, last
    if fault in (BLANK, DUPLICATE):
        return
    stays = TRUNCATED_COST if fault == TRUNCATED else 0
    between = following(last)
    for before, cost, edits in ((last, 0, ""), (between, INSERT_COST, INSERT)):
        if initial and initial in NEXT[before]:
            yield cost + stays, edits + KEEP, initial
        yield cost + stays + REROLE_COST, edits + REROLE, following(before)


def lightest(turns: list[tuple[str, int]], starts: dict[str, tuple[int, str]], is_end: bool) -> dict[str, tuple]:
    """Lightest derivations over ``turns`` (initial, fault) from the items ``starts``.

    ``starts`` maps the last role to its cost and edits so far, none of which begin others.
    Returns {last role: (cost, first role, edits)}; only ``GOAL`` if the
    conversation ends here.
    """
    order = sorted(starts, key=lambda role: starts[role][1])
    agenda = [(starts[role][0], rank, "", 0, role) for rank, role in enumerate(order)]
    heapq.heapify(agenda)
    done, found, least = set(), {}, None
    while agenda:
        cost, rank, edits, at, last = heapq.heappop(agenda)
        if (at, last) in done:
            continue
        done.add((at, last))
        if last == GOAL:
            return {GOAL: (cost, order[rank], edits)}
        if at < len(turns):
            for more, edit, role in deductions(last, *turns[at]):
                if (at + 1, role) not in done:
                    heapq.heappush(agenda, (cost + more, rank, edits + edit, at + 1, role))
        elif is_end:
            closing = CLOSING[last]
            heapq.heappush(agenda, (cost + INSERT_COST * len(closing), rank, edits + INSERT * len(closing), at, GOAL))
        else:
            least = cost if least is None else least
            if cost > least + WORST_DETOUR:
                break
            found[last] = (cost, order[rank], edits)
    return found


def edited(turns: list[tuple[str, str]], last: str, edits: str) -> list[str]:
    """The turns (role, text) after ``edits``, as lines ``role:text``; ``last`` is the role before them."""
    lines, rest = [], iter(turns)
    for edit in edits:
        role, text = ("", "") if edit == INSERT else next(rest)
        if edit != DELETE:
            last = role[0] if edit == KEEP else following(last)
            lines.append(f"{role if edit == KEEP else ROLES[last]}:{text}")
    return lines


class Conversation:
    """Turns taken in order; what can't change any more is given out."""

    def __init__(self, number: int | None) -> None:
        self.id, self.counts, self.digest, self.any_line = number, dict.fromkeys(_COUNTS, 0), hashlib.sha256(), False
        self.first_turn = self.last_turn = self.last_role = None
        self.starts: dict[str, tuple[int, str]] = {"": (0, "")}
        # Turns of the part at hand, and parts with more than one possible derivation.
        self.turns: list[tuple[str, str]] = []
        self.faults: list[int] = []
        self.open: list[tuple[list, dict]] = []

    def add(self, turn: int | None, role: str, text: str, fault: int) -> None:
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.last_turn is None else self.first_turn
            self.counts["gaps"] += 0 if self.last_turn is None else turn - self.last_turn - 1
            self.last_turn = turn
        if fault:
            self.counts[_COUNTS[fault]] += 1
        if self.last_role is not None:
            self.counts["illegal"] += self.last_role[:1] + role[:1] not in ("su", "ua", "au")
        self.last_role = role
        self.turns.append((role, text))
        self.faults.append(fault)

    def solve(self, is_end: bool) -> Iterator[dict]:
        """Finish the part at hand; returns rows for all that is decided."""
        found = lightest([(role[:1], fault) for (role, _), fault in zip(self.turns, self.faults)], self.starts, is_end)
        self.open.append((self.turns, {last: (first, edits) for last, (_, first, edits) in found.items()}))
        self.starts = {last: (cost, self.starts[first][1] + edits) for last, (cost, first, edits) in found.items()}
        self.turns, self.faults = [], []

        roles = set(self.starts)
        for number in reversed(range(len(self.open))):
            if len(roles) == 1:
                decided, self.open, role = self.open[: number + 1], self.open[number + 1 :], roles.pop()
                texts = []
                for turns, derived in reversed(decided):
                    role, edits = derived[role]
                    texts.append("\n".join(edited(turns, role, edits)))
                for text in reversed(texts):
                    self.digest.update(("\n" * (self.any_line and text != "") + text).encode())
                    self.any_line |= text != ""
                    yield {"id": self.id, "text": text, "last": False}
                break
            roles = {self.open[number][1][role][0] for role in roles}

    def end(self) -> list[dict]:
        rows = list(self.solve(is_end=True))
        self.counts["cost"], edits = self.starts[GOAL]
        rows[-1] |= {**self.counts, "last": True, "edits": edits, "digest": self.digest.hexdigest()}
        return rows


def repair(
    turns: DataFrame, ids: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn",
    role_col: str = "role", text_col: str = "text",
) -> DataFrame:
    """The repaired conversations, with the faults found and the edits made.

    ``text`` holds the repaired turns as lines ``role:text``.  A conversation of more than
    ``PART_TURNS`` turns may have several rows, in order; the one marked ``last`` has the
    other columns.  Edits are the initials of delete, insert, keep and rerole, and ``digest``
    is the SHA-256 of the whole repaired text.

    A turn's first fault counts: blank, the same role and text as an earlier one, or
    truncated, which is not to end in ".", "!" or "?".  The first two must go.  ``gaps``
    counts missing turn numbers, ``illegal`` pairs of neighbours whose roles don't follow each other.

    Turns are taken in order of their number, nulls first, then of role and text.
    Null roles and texts are a space; rows with a null id are one conversation.
    ``ids`` names more conversations; those without turns come out empty, at no cost.
    Other columns play no part.

    All of a conversation passes through one task, since its digest can't be split, but
    only a part of it is held at a time.
    """
    space = F.lit(" ")
    rows = turns.select(
        F.col(id_col).cast("long").alias("id"), F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(role_col, space).alias("role"), F.coalesce(text_col, space).alias("text"),
    )
    if ids is not None:
        rows = rows.unionByName(ids.select(F.col(id_col).cast("long").alias("id")), allowMissingColumns=True)
    solid = F.rtrim("text", F.lit(" \t\n\x0b\f\r"))
    same = Window.partitionBy("id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    fault = (
        F.when(solid == "", BLANK)
        .when(F.row_number().over(same) > 1, DUPLICATE)
        .when(~F.right(solid, F.lit(1)).isin(".", "!", "?"), TRUNCATED)
        .otherwise(0)
    )
    # The window needs no further shuffle.
    rows = rows.repartition("id").withColumn("fault", fault)
    rows = rows.sortWithinPartitions("id", F.asc_nulls_first("turn"), "role", "text")

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in batches:
            out = []
            for number, turn, role, text, fault in zip(*(c.to_pylist() for c in batch.columns)):
                if now is None or number != now.id:
                    out += now.end() if now else []
                    now = Conversation(number)
                if role is not None:
                    now.add(turn, role, text, fault)
                    if len(now.turns) == PART_TURNS:
                        out += now.solve(is_end=False)
            yield pa.RecordBatch.from_pylist(out, COLUMNS)
        if now:
            yield pa.RecordBatch.from_pylist(now.end(), COLUMNS)

    return rows.mapInArrow(solve, from_arrow_schema(COLUMNS))
