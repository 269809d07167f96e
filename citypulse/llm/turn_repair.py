"""Cheapest repair of a chat whose turns are missing, repeated, cut off or out of order.

A well-formed chat is empty, or an optional system turn and then user and assistant
in turn. Each turn may be kept, given the other speaker's role or deleted, and empty
turns may be inserted; the cheapest edits are found from the end of the chat backwards, with
one cost for each of the four places in the grammar.

The cost vectors differ from each other by little, so after their smallest entry is taken
off only a few dozen remain. As in the Four-Russians method, a table therefore holds for every
block of ``BLOCK`` turn kinds and every such vector what lies before the block. A chat is solved
by one lookup a block. The edits are then read from the front: a block's inner vectors
are expanded backwards from the vector behind it, which shows every edit that is part of a
cheapest repair, so ties are settled by a fixed rule.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, RENAME, CUT_OFF = 2, 5, 1, 5  # costs; keeping a turn is free
BLOCK = 4
# Places in the grammar: nothing yet, after a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
DUE = (USER, USER, ASSISTANT, USER)  # whose turn may follow each place
ROLES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
# Kinds of turns: the role (0 for an unknown one), plus 4 if cut off; or one that must go; or none.
MUST_GO, NONE, KINDS = 8, 9, 10
SPACE = " \t\n\v\f\r"
ORDERLY = {"su", "ua", "au"}


def _keeps(kind: int, place: int) -> bool:
    role = kind % 4
    return kind < MUST_GO and (role == DUE[place] or (role == SYSTEM and place == START))


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    for _ in range(3):
        costs = [min(c, INSERT + costs[DUE[place]]) for place, c in enumerate(costs)]
    return tuple(costs)


END = _with_inserts([0, 100, 100, 0])


def _before(kind: int, after: Sequence[int]) -> tuple[int, ...]:
    """Costs to finish from each place before a turn, from those behind it."""
    if kind == NONE:
        return tuple(after)
    costs = [DELETE + c for c in after]
    if kind != MUST_GO:
        extra = CUT_OFF if kind >= 4 else 0
        for place in range(4):
            costs[place] = min(costs[place], extra + RENAME + after[DUE[place]])
            if _keeps(kind, place):
                costs[place] = min(costs[place], extra + after[kind % 4])
    return _with_inserts(costs)


@cache
def tables() -> tuple[list[tuple[int, ...]], list, list, list, list]:
    """All cost vectors less their minimum, and what lies before each kind of turn and each block of kinds.

    Two tables each: the number of the vector before, and the cost taken off it.
    """
    vectors, number = [END], {END: 0}
    step, cost = [], []
    for vector in vectors:  # grows while it is read
        step.append([])
        cost.append([])
        for kind in range(KINDS):
            before = _before(kind, vector)
            low = min(before)
            before = tuple(c - low for c in before)
            if before not in number:
                number[before] = len(vectors)
                vectors.append(before)
            step[-1].append(number[before])
            cost[-1].append(low)
    one, one_cost = np.array(step).T, np.array(cost).T
    many, many_cost = one, one_cost
    for _ in range(BLOCK - 1):
        many_cost = (many_cost + one_cost[:, many]).reshape(-1, len(vectors))
        many = one[:, many].reshape(-1, len(vectors))
    return vectors, step, cost, many.tolist(), many_cost.tolist()


def cheapest(kinds: Sequence[int]) -> tuple[int, str]:
    """Cost and edits of the cheapest repair: D, I, K or R each; of equally cheap ones the first in ASCII order."""
    vectors, step, cost, many, many_cost = tables()
    kinds = [*kinds, *[NONE] * (-len(kinds) % BLOCK)]
    behind, v, total = [], 0, 0
    for i in range(len(kinds) - BLOCK, -1, -BLOCK):
        behind.append(v)
        code = 0
        for kind in kinds[i : i + BLOCK]:
            code = KINDS * code + kind
        total += many_cost[code][v]
        v = many[code][v]
    total += vectors[v][START]
    place, edits = START, []
    for i in range(0, len(kinds), BLOCK):
        inner = [behind.pop()]
        for kind in reversed(kinds[i : i + BLOCK]):
            inner.append(step[inner[-1]][kind])
        for kind in kinds[i : i + BLOCK]:
            before = inner.pop()
            if kind != NONE:
                place = _edit(kind, place, vectors[before], vectors[inner[-1]], cost[inner[-1]][kind], edits)
    while END[place]:
        edits.append("I")
        place = DUE[place]
    return total, "".join(edits)


def _edit(kind: int, place: int, before: tuple[int, ...], after: tuple[int, ...], off: int, edits: list[str]) -> int:
    """Add the edits up to and including this turn; returns the place behind it."""
    extra = CUT_OFF if 4 <= kind < MUST_GO else 0
    while True:
        best = before[place] + off
        if best == DELETE + after[place]:
            edits.append("D")
            return place
        if best == INSERT + before[DUE[place]] + off:
            edits.append("I")
            place = DUE[place]
        elif _keeps(kind, place) and best == extra + after[kind % 4]:
            edits.append("K")
            return kind % 4
        else:
            edits.append("R")
            return DUE[place]


def examine(turns: Sequence[tuple[int | None, str, str]]) -> dict:
    """Faults of one chat, given as (number, role, text) in order, and its cheapest repair."""
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    kinds, seen = [], set()
    for _, role, text in turns:
        bare = text.rstrip(SPACE)
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else None if bare[-1] in ".!?" else "truncated"
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        kinds.append(MUST_GO if fault in ("blank", "duplicate") else INITIALS.get(role[:1], 0) + (4 if fault else 0))
    initials = [role[:1] for _, role, _ in turns]
    numbers = {n for n, _, _ in turns if n is not None}
    cost, audit = cheapest(kinds)
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, **faults,
        "illegal": sum(a + b not in ORDERLY for a, b in zip(initials, initials[1:])),
        "cost": cost, "audit": audit, "repaired": apply(turns, audit),
    }


def apply(turns: Sequence[tuple[int | None, str, str]], audit: str) -> list[dict[str, str]]:
    """The turns of a chat after the edits of ``cheapest``."""
    place, rest, repaired = START, iter(turns), []
    for edit in audit:
        _, role, text = (None, "", "") if edit == "I" else next(rest)
        if edit != "D":
            place = INITIALS[role[:1]] if edit == "K" else DUE[place]
            repaired.append({"role": role if edit == "K" else ROLES[place], "text": text})
    return repaired


def repair_chats(chats: DataFrame, key: str = "conv_id", turns: str = "turns") -> DataFrame:
    """Examine and repair every chat; each row holds one.

    ``turns`` is an array of (turn, role, text) structs in order; a null role or text counts as
    one space. A turn is blank without a character other than ASCII white space, duplicate if role and
    text occurred before, else truncated if it does not end in ``.``, ``!`` or ``?``. Blank and duplicate
    turns must be deleted, and truncated ones cost ``CUT_OFF`` more unless deleted. Roles are told by
    their first letter.

    Returns key, gaps (missing turn numbers), blank, duplicate, truncated and illegal (neighbours
    out of order) as counts, cost, audit (one letter per edit: Delete, Insert, Keep, Rename) and
    repaired (array of role and text). A null or empty array gives zeros and nothing to repair. Other columns
    are not read, and rows that repeat a key have rows of their own.
    """
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def repaired(batches):
        for batch in batches:
            found = [
                examine([(t["turn"], t["role"] if t["role"] is not None else " ", t["text"] if t["text"] is not None else " ") for t in listed or []])
                for listed in batch.column(1).to_pylist()
            ]
            columns = [pa.array([f[c] for f in found], pa.int64()) for c in counts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *columns, pa.array([f["audit"] for f in found], pa.string()), pa.array([f["repaired"] for f in found], kind)],
                ["id", *counts, "audit", "repaired"],
            )

    part = lambda t: F.struct(*[t[name].alias(name) for name in ("turn", "role", "text")])
    rows = chats.select(F.col(key).alias("id"), F.transform(turns, part).alias("turns"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, {', '.join(f'{c} long' for c in counts)}, audit string, repaired array<struct<role: string, text: string>>"
    return rows.mapInArrow(repaired, schema).withColumnRenamed("id", key)
