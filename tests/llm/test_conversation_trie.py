"""The tree against one that is built node by node. All turns are made up."""

from __future__ import annotations

import hashlib
import random

import pytest

from portolan.llm import conversation_trie
from portolan.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, key string, depth string"


def node_by_node(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    beginnings = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            beginnings.setdefault(tuple(turns[:depth]), []).append(conv_id)

    def below(node: tuple) -> list[tuple]:
        return [other for other in beginnings if other[: len(node)] == node]

    rows = set()
    for node, members in beginnings.items():
        children = [other for other in below(node) if len(other) == len(node) + 1]
        leaves = [other for other in below(node) if not any(len(o) > len(other) for o in below(other))]
        saved = sum((len(beginnings[other]) - 1) * len(other[-1][1]) for other in below(node) if other)
        ends = ",".join(str(c) for c in sorted(members) if len(conversations[c]) == len(node))
        rows.add((min(members), len(node), min(beginnings[node[:-1]]) if node else None, len(members), len(children),
                  len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("seed", range(4))
def test_every_node(spark, seed, monkeypatch):
    monkeypatch.setattr(conversation_trie, "LIST_PART", 40)  # end lists of several parts
    monkeypatch.setattr(conversation_trie, "HOT_SHARES", (3, 1000)[seed % 2])
    draw = random.Random(seed)
    conversations = {draw.randrange(10**6): [(draw.choice(["user", "assistant"]), draw.choice(["", "a", "bß", "long text"]))
                                             for _ in range(draw.choice([0, 1, 2, 3, 6]))] for _ in range(150)}
    conversations |= {n: [("user", "same"), ("assistant", "answer")] for n in range(10**7, 10**7 + 60)}
    rows = [(c, n if n else None, role, text, "x", "y") for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = [tuple(row) for row in prefix_trie(spark.createDataFrame(rows, SCHEMA), ids).collect()]
    assert len(found) == len(set(found)) and set(found) == node_by_node(conversations)


def test_odd_turns(spark):
    """Null role and text count as empty, repeated turns are turns, and turns of no conversation are left out."""
    rows = [(1, None, None, None), (2, 5, "", ""), (2, 5, "", ""), (None, 1, "user", "lost")]
    turns = spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA)
    assert {tuple(r)[:7] for r in prefix_trie(turns).collect()} == {
        (1, 0, None, 2, 1, 1, 0), (1, 1, 1, 2, 1, 1, 0), (2, 2, 1, 1, 0, 1, 0)}


def test_no_turns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(empty).collect() == []
    alone = [tuple(row) for row in prefix_trie(empty, spark.createDataFrame([(3,)], "conv_id long")).collect()]
    assert alone == [(3, 0, None, 1, 0, 1, 0, hashlib.sha256(b"3").hexdigest())]
