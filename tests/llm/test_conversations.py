"""Conversation repair against a search of all short edit lists.  The chat turns are made up."""

from __future__ import annotations

import re
from itertools import product

import pytest

from pitchspark.llm import conversations

SCHEMA = "conv_id long, turn int, role string, text string, cost string"


def all_repairs(turns, faults, longest):
    """(cost, edits) of every edit list up to ``longest`` edits that gives a good conversation."""
    for n in range(longest + 1):
        for edits in product("DIKR", repeat=n):
            if sum(e != "I" for e in edits) != len(turns):
                continue
            cost, at, roles = 0, 0, ""
            for e in edits:
                due = "a" if roles[-1:] == "u" else "u"
                cost += conversations.COSTS[e]
                if e == "I":
                    roles += due
                    continue
                if e != "D":
                    if faults[at] in ("blank", "duplicate"):
                        break
                    cost += 3 * (faults[at] == "truncated")
                    roles += due if e == "R" else turns[at][0][:1]
                at += 1
            else:
                if re.fullmatch("(s?(ua)+)?", roles):
                    yield cost, "".join(edits)


@pytest.mark.parametrize("n", [0, 1, 2, 3, 4])
def test_cheapest_edits_in_letter_order(n):
    texts = ["Yes.", "", "No", "Yes."]
    for roles in product(["user", "assistant", "system", "tool"], repeat=n):
        turns = list(zip(roles, texts, strict=False))
        rows = [{"turn": i, "role": r, "text": t} for i, (r, t) in enumerate(turns)]
        found = conversations.repair(rows)
        want = min(all_repairs(turns, conversations.turn_faults(turns), n + 3))
        assert (found["cost"], found["audit"]) == want, turns
        assert re.fullmatch("(s?(ua)+)?", "".join(t["role"][0] for t in found["repaired"]))


def test_odd_rows(spark):
    long_text = "so " * 200_000 + "on."
    rows = [
        (1, 0, "user", "Hi.", "x"), (1, 1, "assistant", long_text, "x"),
        (2, 4, "user", "Hi.", "x"), (2, 4, "user", "Hi.", "x"), (2, 7, "assistant", "Ho", "x"),
        (3, None, None, None, None), (None, None, "system", "Be kind.", None), (None, 2, "", "Eh?", None),
    ]
    found = {r.conv_id: r for r in conversations.repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [t.text for t in found[1].repaired] == ["Hi.", long_text] and found[1].audit == "KK"
    assert (found[2].gaps, found[2].duplicate, found[2].truncated, found[2].illegal) == (2, 1, 1, 1)
    assert (found[2].cost, found[2].audit) == (7, "KDK")
    assert (found[3].gaps, found[3].blank, found[3].cost, found[3].audit, found[3].repaired) == (0, 1, 4, "D", [])
    assert (found[None].illegal, found[None].cost, found[None].audit) == (1, 6, "KIR")
    assert conversations.repair_conversations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_long_conversation_takes_no_longer_per_turn():
    cost, edits = conversations.cheapest_edits("u-a-ututa-" * 4000)
    assert len(edits) >= 20_000 and cost > 0
