"""Repair of damaged conversations at the least cost.

A good conversation may open with a system turn and then alternates user and
assistant turns, ending with the assistant. Turns are kept, given the other
role, deleted or inserted. An item of the search says how many turns are dealt
with and which role came last; an edit deduces one item from another. Knuth's
agenda pops the items by cost, then by the text of their edits. Since an edit
only ever makes both larger, the first popped item that closes the conversation
holds its best repair.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from portolan.arrow_rows import batches_of, rows_of
from portolan.llm.conversations import turns_in_order

RESULT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired array<struct<role: string, text: string>>")

KEEP, REROLE, DELETE, INSERT = "KRDI"
#: What an edit costs; a truncated turn that stays costs as much as ``CUT_SHORT`` more.
COSTS, CUT_SHORT = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}, 3

#: The role that follows each last role; "" is the beginning.
FOLLOWING = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
LEGAL_PAIRS = {"su", "ua", "au"}
BLANKS = " \t\n\x0b\x0c\r"


class Edits:
    """A list of edits that shares its beginning with others, ordered like their text.

    ``jump`` leads further back, so where two lists part is found in few steps.
    """

    __slots__ = ("before", "edit", "length", "jump")

    def __init__(self, before: Edits | None, edit: str) -> None:
        self.before, self.edit = before, edit
        if before is None:
            self.length, self.jump = 0, self
        else:
            far = before.jump
            self.length = before.length + 1
            self.jump = far.jump if before.length - far.length == far.length - far.jump.length else before

    def first(self, length: int) -> Edits:
        edits = self
        while edits.length > length:
            edits = edits.jump if edits.jump.length >= length else edits.before
        return edits

    def __lt__(self, other: Edits) -> bool:
        shared = min(self.length, other.length)
        one, two = self.first(shared), other.first(shared)
        if one is two:
            return self.length < other.length
        while one.before is not two.before:
            one, two = (one.before, two.before) if one.jump is two.jump else (one.jump, two.jump)
        return one.edit < two.edit

    def __str__(self) -> str:
        letters, edits = [], self
        while edits.length:
            letters.append(edits.edit)
            edits = edits.before
        return "".join(reversed(letters))


@lru_cache(100_000)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and edits of the best repair of ``turns``, one letter for each.

    A letter is the role's initial, or "?" for another role, in upper case (or
    "!") if the turn is truncated; "-" is a turn that has to go.
    """
    agenda, done = [(0, Edits(None, ""), 0, "")], set()
    while True:
        cost, edits, at, last = heapq.heappop(agenda)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(turns) and last in ("", "a"):
            return cost, str(edits)

        def deduce(edit: str, then: int, role: str, more: int = 0) -> None:
            if (then, role) not in done:
                heapq.heappush(agenda, (cost + COSTS[edit] + more, Edits(edits, edit), then, role))

        following = FOLLOWING[last]
        deduce(INSERT, at, following)
        if at < len(turns):
            deduce(DELETE, at + 1, last)
            if turns[at] != "-":
                role, more = turns[at].lower(), CUT_SHORT if turns[at] in "SUA!" else 0
                if role == following or (role == "s" and last == ""):
                    deduce(KEEP, at + 1, role, more)
                deduce(REROLE, at + 1, following, more)


def _letter(role: str, fault: str) -> str:
    if fault in ("blank", "duplicate"):
        return "-"
    known = role[:1] in ("s", "u", "a")
    if fault:
        return role[0].upper() if known else "!"
    return role[0] if known else "?"


def repaired(turns: list[tuple[str, str]], audit: str) -> list[dict]:
    """The conversation after its edits."""
    out, last, left = [], "", iter(turns)
    for edit in audit:
        role, text = (None, "") if edit == INSERT else next(left)
        if edit != DELETE:
            last = role[0] if edit == KEEP else FOLLOWING[last]
            out.append({"role": role if edit == KEEP else ROLES[last], "text": text})
    return out


def repair(rows: Iterable[tuple]) -> tuple:
    """The columns of ``RESULT`` for the ordered rows (said, turn, role, text) of a conversation."""
    numbers, turns, seen = set(), [], set()
    found = {"blank": 0, "duplicate": 0, "truncated": 0, "": 0}
    letters, illegal = [], 0
    for said, number, role, text in rows:
        if not said:
            continue
        ending = text.rstrip(BLANKS)[-1:]
        fault = "blank" if not ending else "duplicate" if (role, text) in seen else "truncated" if ending not in ".!?" else ""
        found[fault] += 1
        letters.append(_letter(role, fault))
        illegal += bool(turns) and turns[-1][0][:1] + role[:1] not in LEGAL_PAIRS
        seen.add((role, text))
        turns.append((role, text))
        numbers.add(number)
    numbers.discard(None)
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    cost, audit = cheapest_edits("".join(letters))
    return gaps, found["blank"], found["duplicate"], found["truncated"], illegal, cost, audit, repaired(turns, audit)


def repaired_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): its faults, its best repair and the repaired turns.

    ``gaps`` counts missing turn numbers and ``illegal`` neighbours whose roles
    may not follow each other. Each turn counts under its first fault: ``blank``
    (nothing but white space), ``duplicate`` (role and text came before) or
    ``truncated`` (no mark at its end). ``audit`` has the initial of every edit:
    keep, rerole, delete, insert; of repairs that cost the same, the first by text.

    A null role or text counts as empty and a null turn comes first. Turns with
    the same number are ordered by role and text. Turns without conv_id form one
    conversation. ``conversations`` may name more conversations, which have no
    turns: they get zeros, an empty audit and no turns. Other columns are ignored.
    """
    rows = turns_in_order(turns, conversations, role=F.coalesce("role", F.lit("")), text=F.coalesce("text", F.lit("")))
    kind = rows.schema["conv_id"].dataType
    message = pa.struct([("role", pa.string()), ("text", pa.string())])
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = pa.schema([("conv_id", to_arrow_type(kind)), *[(name, pa.int64()) for name in counts],
                        ("audit", pa.string()), ("repaired", pa.list_(message))])

    def repair_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(rows_of(batches), itemgetter(0))
        yield from batches_of(((conv_id, *repair(row[1:] for row in own)) for conv_id, own in conversations), schema)

    return rows.mapInArrow(repair_all, f"conv_id {kind.simpleString()}, {RESULT}")
