"""Repair the structure of conversations with the fewest, cheapest edits.

A sound conversation is empty or has an optional system turn, then user and
assistant turns in alternation, the last one the assistant's. Turns are kept,
deleted, given the other role, or inserted without text. Blank and repeated
turns must go; a turn that stops in the middle of a sentence costs extra to keep.

Edits are steps through a lattice whose nodes are (turns done, state of the
grammar). The cheapest way through comes from Bertsekas's auction algorithm:
every node has a price, a lower bound of what is left to pay. A path grows from
its last node along the step that keeps cost and price even, and where there is
none, that node's price rises and the path shrinks. Starting from the last turn,
each path soon meets a node whose price is final, so the work grows with the
conversation. In the end the prices show every cheapest way at once: its steps
are tight, costing exactly the difference of two prices. Of these ways the one
whose edits come first in alphabetical order is taken.

Prices depend only on roles and faults, so conversations of one shape are
solved once. A conversation is one training example and one row of the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3

#: States of the grammar, and the state that each role's initial leads to. A conversation may end at its start or behind an assistant turn.
AT_START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
NEXT = ({"s": AFTER_SYSTEM, "u": AFTER_USER}, {"u": AFTER_USER}, {"a": AFTER_ASSISTANT}, {"u": AFTER_USER})
ENDS = (AT_START, AFTER_ASSISTANT)
#: Faults, the first of which counts.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)

CACHED_TURNS = 64


def faults(turns: list[tuple[str, str]]) -> list[int]:
    """The first fault of each ``(role, text)``: blank, seen before, or not ended by ``.``, ``!`` or ``?``."""
    seen, found = set(), []
    for turn in turns:
        text = turn[1].rstrip(" \t\n\v\f\r")
        found.append(BLANK if not text else DUPLICATE if turn in seen else SOUND if text[-1] in ".!?" else TRUNCATED)
        seen.add(turn)
    return found


def _steps(turn: tuple[str, int] | None, state: int) -> Iterator[tuple[str, int, int, int]]:
    """Edits possible before ``turn`` (role initial and fault; none at the end): name, cost, turns done by it, next state."""
    if turn is not None:
        initial, fault = turn
        yield DELETE, DELETE_COST, 1, state
        if fault in (SOUND, TRUNCATED):
            extra = TRUNCATED_COST if fault == TRUNCATED else 0
            if initial in NEXT[state]:
                yield KEEP, extra, 1, NEXT[state][initial]
            yield REROLE, REROLE_COST + extra, 1, _after_new_turn(state)
    yield INSERT, INSERT_COST, 0, _after_new_turn(state)


def _after_new_turn(state: int) -> int:
    return AFTER_ASSISTANT if state == AFTER_USER else AFTER_USER


def prices(turns: tuple[tuple[str, int], ...]) -> list[list[int]]:
    """What is left to pay, at least, with ``i`` turns done and in each state."""
    n = len(turns)
    price = [[0] * len(NEXT) for _ in range(n + 1)]
    final = {(n, state) for state in ENDS}
    for i in range(n, -1, -1):
        turn = turns[i] if i < n else None
        if i < n:
            # No way from here is cheaper than the cheapest from one turn later.
            price[i] = [min(price[i + 1])] * len(NEXT)
        for state in range(len(NEXT)):
            path = [(i, state)]
            while path[-1] not in final:
                # Paths stay among nodes with i turns done: all that have more are final.
                at = path[-1][1]
                cost, done, to = min((c + price[i + d][s], d, s) for _, c, d, s in _steps(turn, at))
                if price[i][at] == cost:
                    path.append((i + done, to))
                else:
                    price[i][at] = cost
                    if len(path) > 1:
                        path.pop()
            final.update(path)
    return price


def _edits(turns: tuple[tuple[str, int], ...]) -> tuple[int, str]:
    price, i, state, edits = prices(turns), 0, AT_START, []
    while i < len(turns) or state not in ENDS:
        turn = turns[i] if i < len(turns) else None
        edit, _, done, to = min(s for s in _steps(turn, state) if s[1] + price[i + s[2]][s[3]] == price[i][state])
        edits.append(edit)
        i, state = i + done, to
    return price[0][AT_START], "".join(edits)


_edits_of_shape = lru_cache(maxsize=1 << 14)(_edits)


def cheapest_edits(turns: tuple[tuple[str, int], ...]) -> tuple[int, str]:
    """The least cost of repairing turns (role initial, fault) and the edits, one letter each, first in the alphabet."""
    return _edits_of_shape(turns) if len(turns) <= CACHED_TURNS else _edits(turns)


def apply_edits(turns: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The repaired turns."""
    rest, state, repaired = iter(turns), AT_START, []
    for edit in edits:
        role, text = ("", "") if edit == INSERT else next(rest)
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = "assistant" if state == AFTER_USER else "user"
        repaired.append((role, text))
        state = NEXT[state][role[0]]
    return repaired


_RESULT = pa.schema({
    "id": pa.int64(), "gaps": pa.int64(), "blank": pa.int64(), "duplicate": pa.int64(), "truncated": pa.int64(), "illegal": pa.int64(),
    "cost": pa.int64(), "edits": pa.string(), "repaired": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})),
})


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for number, turns in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            said = [(t["role"], t["text"]) for t in turns]
            found = faults(said)
            places = {t["turn"] for t in turns if t["turn"] is not None}
            initials = [role[:1] for role, _ in said]
            cost, edits = cheapest_edits(tuple(zip(initials, found)))
            rows.append({
                "id": number, "gaps": max(places) - min(places) + 1 - len(places) if places else 0,
                "blank": found.count(BLANK), "duplicate": found.count(DUPLICATE), "truncated": found.count(TRUNCATED),
                "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
                "cost": cost, "edits": edits, "repaired": [{"role": r, "text": t} for r, t in apply_edits(said, edits)],
            })
        yield pa.RecordBatch.from_pylist(rows, schema=_RESULT)


def repair_conversations(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """Faults and the cheapest repair of every conversation.

    Returns ``id_col``, ``gaps`` (turn numbers missing between the first and the
    last), the number of ``blank``, ``duplicate``, ``truncated`` turns and of
    ``illegal`` neighbours, ``cost``, ``edits`` (one letter each) and
    ``repaired``, an array of ``(role, text)``. Turns are ordered by number,
    null first, then role and text. Null roles and texts count as one blank
    character; a role is known by its first letter. A null id is a conversation.
    An empty table has no conversations.
    """
    blank = F.lit(" ")
    turn = F.struct(
        F.col(turn_col).cast("long").alias("turn"), F.coalesce(F.col(role_col), blank).alias("role"), F.coalesce(F.col(text_col), blank).alias("text")
    )
    collected = turns.groupBy(F.col(id_col).cast("long").alias("id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    result = (
        "id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, edits string, "
        "repaired array<struct<role:string,text:string>>"
    )
    return collected.mapInArrow(_repair, result).withColumnRenamed("id", id_col)
