"""Repairs against a search through all edits. All turns are made up."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from portolan.llm.conversation_repair import cheapest_edits, repaired_conversations


def best_by_trying(turns: str) -> tuple[int, str]:
    """The least (cost, edits) over all lists of edits with few inserted turns."""
    found = []

    def go_on(at: int, roles: str, cost: int, edits: str, inserted: int) -> None:
        if found and cost > min(found)[0]:
            return
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            found.append((cost, edits))
        if inserted < len(turns) + 2:
            for role in "ua":
                go_on(at, roles + role, cost + 3, edits + "I", inserted + 1)
        if at < len(turns):
            go_on(at + 1, roles, cost + 4, edits + "D", inserted)
            if turns[at] != "-":
                more = 3 if turns[at] in "SUA!" else 0
                go_on(at + 1, roles + turns[at].lower(), cost + more, edits + "K", inserted)
                for role in "ua":
                    go_on(at + 1, roles + role, cost + 3 + more, edits + "R", inserted)

    go_on(0, "", 0, "", 0)
    return min(found)


@settings(max_examples=150, deadline=None)
@given(st.text("suaSUA?!-", max_size=3))
def test_edits_are_the_cheapest(turns):
    assert cheapest_edits(turns) == best_by_trying(turns)


def by_state(turns: str) -> tuple[int, str]:
    """The same by a table over turns and roles, with whole texts of edits; for long conversations."""
    after = {"": "u", "s": "u", "u": "a", "a": "u"}

    def with_inserts(best: dict) -> dict:
        for _ in range(4):
            for last, (cost, edits) in list(best.items()):
                best[after[last]] = min(best.get(after[last], (cost + 4, "")), (cost + 3, edits + "I"))
        return best

    best = with_inserts({"": (0, "")})
    for turn in turns:
        new: dict = {}

        def offer(last: str, cost: int, edits: str) -> None:
            new[last] = min(new.get(last, (cost, edits)), (cost, edits))

        for last, (cost, edits) in best.items():
            offer(last, cost + 4, edits + "D")
            if turn != "-":
                more = 3 if turn in "SUA!" else 0
                if turn.lower() == after[last] or (turn.lower() == "s" and last == ""):
                    offer(turn.lower(), cost + more, edits + "K")
                offer(after[last], cost + 3 + more, edits + "R")
        best = with_inserts(new)
    return min(best[last] for last in ("", "a") if last in best)


@settings(max_examples=60, deadline=None)
@given(st.text("suauauaSUA?!-", max_size=300))
def test_edits_of_long_conversations(turns):
    assert cheapest_edits(turns) == by_state(turns)


def test_conversations(spark):
    rows = [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Good day!"),  # nothing to do
        (2, 0, "system", "Be kind."), (2, 3, "user", "Why?"), (2, 3, "user", "Why?"), (2, 4, "assistant", " \n"),
        (3, None, "user", "first."), (3, 7, "user", "cut sho"), (3, 8, None, None),
        (None, 1, "tool", "x."),
        (4, 2, "assistant", "last."), (4, 1, "user", "before."),
    ]
    turns = spark.createDataFrame([(*row, 0, "y") for row in rows],
                                  "conv_id long, turn long, role string, text string, cost int, audit string")
    ids = spark.createDataFrame([(1,), (9,), (9,)], "conv_id long")
    found = {r.conv_id: r for r in repaired_conversations(turns, ids).collect()}
    told = {key: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit,
                  [tuple(turn) for turn in r.repaired]) for key, r in found.items()}
    assert told == {
        1: (0, 0, 0, 0, 0, 0, "KK", [("user", "Hello."), ("assistant", "Good day!")]),
        2: (2, 1, 1, 0, 1, 11, "KKDDI", [("system", "Be kind."), ("user", "Why?"), ("assistant", "")]),
        3: (0, 1, 0, 1, 2, 10, "KRD", [("user", "first."), ("assistant", "cut sho")]),
        None: (0, 0, 0, 0, 0, 4, "D", []),
        4: (0, 0, 0, 0, 0, 0, "KK", [("user", "before."), ("assistant", "last.")]),
        9: (0, 0, 0, 0, 0, 0, "", []),
    }


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id string, turn int, role string, text string")
    assert repaired_conversations(turns).collect() == []
