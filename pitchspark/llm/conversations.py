"""Repair of conversations whose turns are missing, repeated, cut off or out of turn.

A good conversation is an optional system turn and then pairs of a user and an assistant
turn.  Ways to make one are paths through a lattice: a node is a number of turns dealt
with and what the last turn left was, and an arc is one edit with its whole-number cost.

The cheapest path is found with an auction.  Every node has a price, never above the
cost of any of its arcs plus the price behind it.  A path grows along the arc that holds
its last node's price; where none does, the price goes up and the path draws back.
Origins are taken from the end of the conversation to its start, so each search meets
prices that have settled.  A node's settled price is its distance to the end; the arcs
that hold it are those of cheapest paths, and the first in letter order is followed.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
# What a turn that was cut off costs unless it is deleted.
CUT_OFF = 3

# What the last turn left was.  A conversation may end where nothing or an assistant was last.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
_ENDS = (_NOTHING, _ASSISTANT)

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
_SPACES = " \t\n\v\f\r"
_GOOD_PAIRS = ("su", "ua", "au")

RESULT = (
    "conv_id {conv_id}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long,"
    " audit string, repaired array<struct<role:string,text:string>>"
)


def _next_turn(state: int) -> int:
    return _ASSISTANT if state == _USER else _USER


def _arcs(turns: str, at: int, state: int) -> list[tuple[str, int, tuple[int, int]]]:
    """(edit, cost, next node) of the edits that are open, in letter order.

    ``turns`` has two characters for each turn: its role's initial, and ``x`` if it must
    go, ``t`` if it was cut off or ``-``.
    """
    arcs = []
    role, fault = turns[2 * at : 2 * at + 2] or "  "
    if 2 * at < len(turns):
        arcs.append((DELETE, COSTS[DELETE], (at + 1, state)))
    arcs.append((INSERT, COSTS[INSERT], (at, _next_turn(state))))
    if 2 * at < len(turns) and fault != "x":
        more = CUT_OFF * (fault == "t")
        if role == "ua"[state == _USER]:
            arcs.append((KEEP, COSTS[KEEP] + more, (at + 1, _next_turn(state))))
        elif role == "s" and state == _NOTHING:
            arcs.append((KEEP, COSTS[KEEP] + more, (at + 1, _SYSTEM)))
        arcs.append((REROLE, COSTS[REROLE] + more, (at + 1, _next_turn(state))))
    return arcs


@lru_cache(maxsize=20_000)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """Least cost of a repair and its edits' initials; among equally cheap ones the first in letter order."""
    n = len(turns) // 2
    price: dict[tuple[int, int], int] = {}
    settled = {(n, state) for state in _ENDS}
    for at, state in ((at, state) for at in range(n, -1, -1) for state in range(4)):
        if state == 0 and at < n:
            # No node is nearer to the end than the nearest one behind it.
            price.update({(at, s): min(price.get((at + 1, t), 0) for t in range(4)) for s in range(4)})
        path = [(at, state)]
        while path[-1] not in settled:
            node = path[-1]
            best, onward = min((cost + price.get(after, 0), after) for _, cost, after in _arcs(turns, *node))
            if price.get(node, 0) < best:
                price[node] = best
                if len(path) > 1:
                    path.pop()
            else:
                path.append(onward)
        # The path is a cheapest one from each node on it.
        settled.update(path)
    node, edits = (0, _NOTHING), []
    while node != (n, _NOTHING) and node != (n, _ASSISTANT):
        edit, node = next(
            (edit, after) for edit, cost, after in _arcs(turns, *node) if cost + price.get(after, 0) == price.get(node, 0)
        )
        edits.append(edit)
    return price.get((0, _NOTHING), 0), "".join(edits)


def turn_faults(turns: list[tuple[str, str]]) -> list[str | None]:
    """The first fault of each (role, text), in order."""
    seen, faults = set(), []
    for turn in turns:
        last = turn[1].rstrip(_SPACES)[-1:]
        if not last:
            faults.append(BLANK)
        elif turn in seen:
            faults.append(DUPLICATE)
        else:
            faults.append(None if last in ".!?" else TRUNCATED)
        seen.add(turn)
    return faults


def apply_edits(turns: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The turns after ``edits``; new and renamed turns take the role that is due."""
    left, at = [], 0
    for edit in edits:
        due = "assistant" if left and left[-1][0][:1] == "u" else "user"
        if edit == INSERT:
            left.append((due, ""))
            continue
        if edit == KEEP:
            left.append(turns[at])
        elif edit == REROLE:
            left.append((due, turns[at][1]))
        at += 1
    return left


def repair(rows: list[dict]) -> dict:
    """What is wrong with one conversation's rows (turn, role, text), and its cheapest repair."""
    rows = sorted((r["turn"] is not None, r["turn"] or 0, r["role"], r["text"]) for r in rows)
    turns = [r[2:] for r in rows]
    numbers = {r[1] for r in rows if r[0]}
    faults = turn_faults(turns)
    initials = [role[:1] for role, _ in turns]
    marks = {BLANK: "x", DUPLICATE: "x", TRUNCATED: "t", None: "-"}
    cost, edits = cheapest_edits("".join((i or " ") + marks[f] for i, f in zip(initials, faults, strict=True)))
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{kind: faults.count(kind) for kind in (BLANK, DUPLICATE, TRUNCATED)},
        "illegal": sum(a + b not in _GOOD_PAIRS for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": edits,
        "repaired": [{"role": role, "text": text} for role, text in apply_edits(turns, edits)],
    }


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conv_id of ``turns`` (conv_id, turn, role, text): faults and cheapest repair.

    A conversation's rows are taken by turn, null turns first and equal turns by role and
    text.  ``gaps`` counts the numbers missing between its turns.  A row is blank, or a
    duplicate of an earlier one, or truncated, when it doesn't end in a full stop,
    exclamation or question mark; the first of these counts.  ``illegal`` counts
    neighbours that may not follow each other.  ``audit`` has the edits' initials (delete,
    insert, keep, rerole) and ``repaired`` the turns after them.  A null role or text
    counts as one space; rows without a conv_id are one conversation.

    A conversation is repaired in one task, since its turns are one value of the result.
    """
    schema = turns.schema["conv_id"].dataType.simpleString()

    def run(batches):
        for batch in batches:
            found = [repair(rows) for rows in batch.column("rows").to_pylist()]
            columns = {name: [r[name] for r in found] for name in names[1:]}
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), *[pa.array(columns[f.name], f.type) for f in fields]], names
            )

    fields = [pa.field(c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    fields += [
        pa.field("audit", pa.string()),
        pa.field("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
    ]
    names = ["conv_id", *[f.name for f in fields]]
    filled = [F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]
    grouped = (
        turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *filled)
        .groupBy("conv_id")
        .agg(F.collect_list(F.struct("turn", "role", "text")).alias("rows"))
    )
    return grouped.mapInArrow(run, RESULT.format(conv_id=schema))
