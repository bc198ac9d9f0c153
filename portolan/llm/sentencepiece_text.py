"""Sampled SentencePiece segmentations that can be reproduced, and their decoding.

A text is cut into pieces at random, each way of cutting as likely as the
product of its pieces' probabilities. Forward filtering sums the ways to reach
each place; backward sampling then draws the pieces from the end. No piece goes
on past a space or a line break, so the lattice falls apart into words, each
distinct word is filtered once, and all words of a batch are drawn together.
Every draw depends only on the row's key and the word's place in the text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.llm.shared import text_rows

SPACE = "▁"
#: Characters that are drawn together, which bounds memory for long texts and many texts.
BLOCK = 250_000
#: Letters of new words whose lattices are filtered together, and nodes of lattices that a task remembers.
PORTION, REMEMBERED = 100_000, 2_000_000
_WORDS = re.compile(r"\n| +[^ \n]*|[^ \n]+")
_BYTE = re.compile(r"<0x([0-9A-F]{2})>")


class Pieces:
    """The pieces of a model as bytes, with their probabilities."""

    def __init__(self, model: bytes) -> None:
        own = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes: list[bytes] = []
        normal, self.byte_ids = {}, {}
        for number in range(len(own)):
            piece = own.id_to_piece(number)
            if match := _BYTE.fullmatch(piece):
                self.byte_ids[int(match[1], 16)] = number
                self.bytes.append(bytes([int(match[1], 16)]))
            elif own.is_control(number) or own.is_unknown(number) or own.is_unused(number):
                self.bytes.append(b"")
            else:
                self.bytes.append(piece.replace(SPACE, " ").encode())
                normal[self.bytes[-1]] = (number, own.get_score(number))
        if len(self.byte_ids) < 256:
            raise ValueError("the model has no byte pieces, so it can't encode every text without loss")
        # Merge models score pieces by rank, unigram models by log-probability.
        ranked = min((s for _, s in normal.values()), default=0) < -1000
        self.known = {b: (number, 1 / (2 - score) if ranked else math.exp(score)) for b, (number, score) in normal.items()}
        self.rare = min((p for _, p in self.known.values()), default=1.0) / 10
        self._grow_tree()

    def _grow_tree(self) -> None:
        """The prefix tree of all pieces as a table; nodes that have children come first, the root first of all."""
        beginnings = {b[:n] for b in self.known for n in range(1, len(b) + 1)}
        inner = {b""} | {b[:-1] for b in beginnings}
        nodes = sorted(inner) + sorted(beginnings - inner)
        place = {b: n for n, b in enumerate(nodes)}
        self.inner = len(inner)
        self.child = np.zeros((self.inner, 256), np.int32)
        for b in beginnings:
            self.child[place[b[:-1]], b[-1]] = place[b]
        found = [self.known.get(b, (-1, 1.0)) for b in nodes]
        self.piece_at = np.array([number for number, _ in found], np.int32)
        self.chance_at = np.log([chance for _, chance in found])

    def decode(self, ids) -> str:
        """The text that was encoded; a space before it marks its first word and is dropped."""
        return b"".join(map(self.bytes.__getitem__, ids))[1:].decode("utf-8", "surrogatepass")


class Lattices:
    """Edges of the filtered lattices of distinct words, sorted by the node where their piece ends.

    ``first`` is each node's first edge, or -1 where a word begins. ``upto``
    adds up the chances of a node's edges, so a number below 1 draws a piece.
    """

    def __init__(self, pieces: Pieces) -> None:
        self.pieces = pieces
        self.upto, self.ids, self.back, self.first = (np.empty(REMEMBERED, t) for t in (np.float64, np.int32, np.int32, np.int64))
        self.forget()

    def forget(self) -> None:
        self.ends: dict[str, int] = {}
        self.nodes = self.edges = 0

    def add(self, words: set[str]) -> None:
        """Filter the lattices of new words, a portion at a time."""
        portion, letters = [], 0
        for word in words:
            portion.append(word)
            letters += len(word)
            if letters >= PORTION:
                self._filter(portion)
                portion, letters = [], 0
        if portion:
            self._filter(portion)

    def _keep(self, name: str, at: int, values: np.ndarray) -> None:
        """Write ``values`` behind the first ``at``, in a longer array where they don't fit."""
        held = getattr(self, name)
        if at + len(values) > len(held):
            longer = np.empty(max(at + len(values), len(held) * 3 // 2), held.dtype)
            longer[:at] = held[:at]
            setattr(self, name, longer)
        getattr(self, name)[at : at + len(values)] = values

    def _filter(self, words: list[str]) -> None:
        """Filter the lattices of all words together, one place after the other."""
        encoded = [w.encode("utf-8", "surrogatepass") for w in words]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        begin, start, length, ids, chance = self._matches(np.frombuffer(b"".join(encoded), np.uint8), sizes)
        place = start - begin[start] + length  # where in its word a piece ends
        nodes = int(sizes.sum()) + len(sizes)
        owner = np.repeat(np.arange(len(sizes)), sizes)[start]  # each word has a node more than bytes
        order = np.argsort(place * nodes + start + owner + length, kind="stable")
        place, length, ids, chance = place[order], length[order], ids[order], chance[order]
        source = (start + owner)[order]
        target = source + length
        heads = np.flatnonzero(np.concatenate(([True], target[1:] != target[:-1])))
        counts = np.diff(heads, append=len(target))

        mass, upto = np.full(nodes, -np.inf), np.empty(len(target))
        mass[np.cumsum(sizes + 1) - sizes - 1] = 0.0
        steps = np.flatnonzero(np.concatenate(([True], place[heads[1:]] != place[heads[:-1]], [True])))
        with np.errstate(divide="ignore", invalid="ignore"):  # no way leads to the inside of some characters
            for a, b in zip(steps[:-1].tolist(), steps[1:].tolist()):
                low, high = heads[a], heads[b] if b < len(heads) else len(target)
                ways, own = mass[source[low:high]] + chance[low:high], heads[a:b] - low
                most = np.maximum.reduceat(ways, own)
                most[most == -np.inf] = 0.0
                upto[low:high] = np.exp(ways - np.repeat(most, counts[a:b]))
                mass[target[heads[a:b]]] = most + np.log(np.add.reduceat(upto[low:high], own))
            for rank in range(1, int(counts.max())):
                edge = heads[counts > rank] + rank
                upto[edge] += upto[edge - 1]
            upto /= np.repeat(upto[heads + counts - 1], counts)

        first = np.full(nodes, -1, np.int64)
        first[target[heads]] = heads + self.edges
        self.ends.update(zip(words, (self.nodes + np.cumsum(sizes + 1) - 1).tolist()))
        self._keep("first", self.nodes, first)
        for name, values in (("upto", upto), ("ids", ids), ("back", length)):
            self._keep(name, self.edges, values)
        self.nodes += nodes
        self.edges += len(ids)

    def _matches(self, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Where each byte's word begins; and of all pieces found in words: start, length, id, log-chance."""
        pieces, ends = self.pieces, np.cumsum(sizes)
        begin, end = np.repeat(ends - sizes, sizes), np.repeat(ends, sizes)
        width = 1 + (data >= 0xC0) + (data >= 0xE0) + (data >= 0xF0)  # bytes of the character that begins here
        single = np.zeros(len(data), bool)
        at, node, length, found = np.arange(len(data)), np.zeros(len(data), np.int32), 0, []
        while len(at):
            node = pieces.child[node, data[at + length]]
            length += 1
            whole = pieces.piece_at[node] >= 0
            start, own = at[whole], node[whole]
            single[start[width[start] == length]] = True
            found.append((start, np.full(len(start), length), pieces.piece_at[own], pieces.chance_at[own]))
            onward = (node > 0) & (node < pieces.inner) & (end[at] > at + length)
            at, node = at[onward], node[onward]
        # A character without a piece of its own, or the inside of one: a piece for its byte.
        start = np.flatnonzero(~single)
        of_byte = np.array([pieces.byte_ids[b] for b in range(256)], np.int32)
        found.append((start, np.ones(len(start), np.int64), of_byte[data[start]], np.full(len(start), math.log(pieces.rare))))
        return begin, *map(np.concatenate, zip(*found))

    def draw(self, words: list[str], seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all words in order, and how many each word has."""
        if self.nodes > REMEMBERED:
            self.forget()
        self.add(set(words).difference(self.ends))
        node = np.fromiter(map(self.ends.__getitem__, words), np.int64, len(words))
        left, steps, drawn = np.arange(len(words)), np.zeros(len(words), np.int64), []
        while len(left):
            edge, number = self.first[node[left]], _uniform(seeds[left], len(drawn))
            past = np.flatnonzero(number >= self.upto[edge])
            while len(past):
                edge[past] += 1
                past = past[number[past] >= self.upto[edge[past]]]
            drawn.append((left, self.ids[edge]))
            steps[left] += 1
            node[left] -= self.back[edge]
            left = left[self.first[node[left]] >= 0]
        out, last = np.empty(int(steps.sum()), np.int32), np.cumsum(steps) - 1
        for step, (which, ids) in enumerate(drawn):
            out[last[which] - step] = ids
        return out, steps


def _uniform(seeds: np.ndarray, step: int) -> np.ndarray:
    """Numbers in [0, 1) that depend on the seed and the step only."""
    z = seeds + np.uint64((step + 1) * 0x9E3779B97F4A7C15 & (2**64 - 1))
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (z ^ (z >> np.uint64(31))) // np.uint64(2**11) * 2.0**-53


def _blocks(text: str) -> Iterator[str]:
    """The text in blocks that end where a word ends."""
    at = 0
    while len(text) - at > BLOCK:
        cut = min((c for c in (text.find(" ", at + BLOCK), text.find("\n", at + BLOCK)) if c > 0), default=len(text))
        while cut < len(text) and text[cut] == " " and text[cut - 1] == " ":  # spaces in a row stay together
            cut += 1
        if cut < len(text) and text[cut] not in " \n":
            cut = next((m.end() for m in _WORDS.finditer(text, cut)), len(text))
        yield text[at:cut]
        at = cut
    yield text[at:]


def sample_pieces(lattices: Lattices, texts: list[str], keys: np.ndarray) -> list[np.ndarray]:
    """Piece ids for each text; ``keys`` are unsigned 64-bit numbers of the rows."""
    out: list[list[np.ndarray]] = [[np.empty(0, np.int32)] for _ in texts]
    words, owners, seeds, held = [], [], [], 0

    def flush() -> None:
        nonlocal words, owners, seeds, held
        if words:
            ids, steps = lattices.draw(words, np.concatenate(seeds))
            ends = np.cumsum(steps)
            at = 0
            for owner, count in owners:
                first = ends[at - 1] if at else 0
                out[owner].append(ids[first : ends[at + count - 1]])
                at += count
        words, owners, seeds, held = [], [], [], 0

    for row, text in enumerate(texts):
        place = 0
        for block in _blocks(" " + text):
            own = _WORDS.findall(block)
            number = np.arange(place, place + len(own), dtype=np.uint64)
            seeds.append(keys[row] ^ (number * np.uint64(0xD1342543DE82EF95)))
            words += own
            owners.append((row, len(own)))
            place, held = place + len(own), held + len(block)
            if held >= BLOCK:
                flush()
    flush()
    return [np.concatenate(parts) for parts in out]


def sampled_pieces(spark: SparkSession, docs: DataFrame, model_path: str, seed: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, piece_ids, n_pieces, lossless.

    The same id, text and ``seed`` always give the same pieces, whatever the
    other rows are. ``lossless`` says that decoding gave the text back. A null
    text counts as empty and has the one piece of the space put before every text.
    The model file is read on the driver and sent to the tasks. Other columns
    are ignored.
    """
    with open(model_path, "rb") as file:
        shared = spark.sparkContext.broadcast(file.read())
    rows = text_rows(docs, id_col, text_col).withColumn("key", F.xxhash64("doc_id", F.lit(seed)))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = Pieces(shared.value)
        lattices = Lattices(pieces)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                texts = part["text"].tolist()
                ids = sample_pieces(lattices, texts, part["key"].to_numpy(np.int64).view(np.uint64))
                yield pd.DataFrame({"doc_id": part["doc_id"].array, "piece_ids": ids, "n_pieces": [len(i) for i in ids],
                                    "lossless": [pieces.decode(i.tolist()) == t for i, t in zip(ids, texts)]})

    return rows.mapInPandas(encode, f"doc_id {kind}, piece_ids array<int>, n_pieces long, lossless boolean")


def decoded(spark: SparkSession, encoded: DataFrame, model_path: str) -> DataFrame:
    """doc_id and text of rows (doc_id, piece_ids)."""
    with open(model_path, "rb") as file:
        shared = spark.sparkContext.broadcast(file.read())
    held: list[Pieces] = []

    @F.pandas_udf("string")
    def text(ids: pd.Series) -> pd.Series:
        if not held:
            held.append(Pieces(shared.value))
        return pd.Series([None if i is None else held[0].decode(i.tolist()) for i in ids], dtype=object)

    return encoded.select("doc_id", text("piece_ids").alias("text"))
