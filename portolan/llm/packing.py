"""Best-fit packing of documents into training sequences of one length.

Every document is encoded, closed with an end token and cut only if it is longer
than a sequence. The pieces then go into sequences by best-fit decreasing: the
longest first, each into the sequence with the least room that still holds it.

Pieces of one length are alike, and so are sequences with the same room left.
So the plan is made on the number of pieces of each length, a table no longer
than a sequence, and moves whole groups of sequences at a time. A segment tree
over the rooms finds the tightest open sequence in logarithmic time. Each piece
then finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import json
import struct
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from portolan.llm.shared import checkpointed, text_rows

#: Distinct words that a task remembers before it starts anew.
REMEMBERED = 400_000
#: Texts of these characters are in composed form already and are lower-cased letter by letter.
_PLAIN = regex.compile("[!-~¡-ÿ]*")


class _Known(dict):
    """What ``find`` gives for each key, found once."""

    def __init__(self, find: Callable[[str], bytes]) -> None:
        super().__init__()
        self.find = find

    def __missing__(self, key: str) -> bytes:
        self[key] = found = self.find(key)
        return found


class WordEncoder:
    """Token ids, as little-endian bytes, under a vocabulary that encodes every word on its own.

    White space only separates words there, so each distinct word is encoded
    once. Words of plain Latin letters and signs go to the merge model directly,
    all others and those that may hold a special token through the whole tokenizer.
    """

    def __init__(self, definition: str) -> None:
        self.whole = Tokenizer.from_str(definition)
        self.whole.no_truncation()
        self.whole.no_padding()
        split, *_ = json.loads(definition)["pre_tokenizer"]["pretokenizers"]
        self.parts = regex.compile(split["pattern"]["Regex"]).findall
        # Byte-level vocabularies write each byte as a printable character.
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
        hidden = [b for b in range(256) if b not in shown]
        self.letters = {b: chr(b) for b in shown} | {b: chr(256 + n) for n, b in enumerate(hidden)}
        self._forget()

    def _forget(self) -> None:
        self.words, self.known_parts = _Known(self._word), _Known(self._part)

    def encode(self, text: str) -> bytes:
        if len(self.words) > REMEMBERED:
            self._forget()
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))

    def _word(self, word: str) -> bytes:
        plain = word.isprintable() if word.isascii() else _PLAIN.fullmatch(word)  # the first is the same, but faster
        if not plain or "<|" in word:
            return _packed(self.whole.encode(word, add_special_tokens=False).ids)
        return b"".join(map(self.known_parts.__getitem__, self.parts(word.lower())))

    def _part(self, part: str) -> bytes:
        written = part if part.isascii() else part.encode().decode("latin-1").translate(self.letters)
        return _packed([token.id for token in self.whole.model.tokenize(written)])


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class Rooms:
    """A segment tree over the rooms 0 to ``size``: which of them some open sequence has."""

    def __init__(self, size: int) -> None:
        self.leaves = 1 << size.bit_length()
        self.any = [False] * (2 * self.leaves)

    def mark(self, room: int, present: bool) -> None:
        node = self.leaves + room
        self.any[node] = present
        while node > 1:
            node //= 2
            self.any[node] = self.any[2 * node] or self.any[2 * node + 1]

    def tightest(self, length: int) -> int | None:
        """The least room present that is at least ``length``."""
        node = self.leaves + length
        while not self.any[node]:
            while node & 1:  # a right child: nothing more under its parent
                node //= 2
            if node == 0:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.any[2 * node] else 2 * node + 1
        return node - self.leaves


def best_fit(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing for ``counts`` pieces of each length, as placements in order of (-length, first rank).

    A placement (length, first rank, first sequence, pieces in each sequence,
    offset) puts the pieces of a length from that rank on into consecutive
    sequences. There are at most a few for each length and group of like
    sequences, whatever the number of pieces.
    """
    rooms, groups, made, placements = Rooms(size), defaultdict(list), 0, []

    def put(room: int, first: int, number: int) -> None:
        if room and number:
            groups[room].append((first, number))
            rooms.mark(room, True)

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = rooms.tightest(length)
            if room is None:
                needed = -(-left // (size // length))
                put(size, made, needed)
                made, room = made + needed, size
            first, number = groups[room].pop()
            if not groups[room]:
                rooms.mark(room, False)
            each = room // length
            filled, rest = min(number, left // each), 0
            if filled < number:
                rest = left - filled * each
                put(room - rest * length, first + filled, min(rest, 1))
            put(room - each * length, first, filled)
            opened = filled + (rest > 0)
            put(room, first + opened, number - opened)
            placements.append((length, rank, first, each, size - room))
            rank, left = rank + filled * each + rest, left - filled * each - rest
    return placements


def encoded_pieces(spark: SparkSession, docs: DataFrame, tokenizer_path: str, size: int, end_id: int, keep_ids: bool = False,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, piece, start, length and ids_crc32 of the pieces of every document, and their ``ids`` if asked for."""
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())
    end, step = _packed([end_id]), 4 * size
    names = ["piece", "start", "length", "ids_crc32"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(shared.value)
        for batch in batches:
            rows, pieces, ids = [], [], []
            for row, text in enumerate(batch.column("text")):
                whole = encoder.encode(text.as_py()) + end
                for number, at in enumerate(range(0, len(whole), step)):
                    part = whole[at : at + step]
                    rows.append(row)
                    pieces.append((number, number * size, len(part) // 4, zlib.crc32(part)))
                    if keep_ids:
                        ids.append(part)
            numbers = np.array(pieces, np.int64).reshape(-1, 4)
            columns = {"doc_id": batch.column("doc_id").take(pa.array(rows, pa.int64()))}
            columns |= {name: pa.array(numbers[:, n]) for n, name in enumerate(names)}
            columns["piece"] = columns["piece"].cast(pa.int32())
            if keep_ids:
                columns["ids"] = pa.array(ids, pa.binary())
            yield pa.RecordBatch.from_pydict(columns)

    rows = text_rows(docs, id_col, text_col)
    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + (", ids binary" if keep_ids else "")
    return rows.mapInArrow(encode, schema)


def packed_documents(spark: SparkSession, docs: DataFrame, tokenizer_path: str, size: int = 2048, end_id: int = 0,
                     keep_ids: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    ``start`` counts the document's ids before the piece and ``offset`` is its
    place in the sequence; pieces of a sequence follow one another from 0 without
    a gap. ``ids_crc32`` is the checksum of the piece's ids as little-endian
    32-bit numbers; with ``keep_ids`` they come along as ``ids``, for
    ``filled_sequences``. A null text counts as empty and has the end token only.
    Rows with null or repeated ids are documents of their own, an empty table
    gives no rows, and other columns are ignored.
    """
    pieces = checkpointed(encoded_pieces(spark, docs, tokenizer_path, size, end_id, keep_ids, id_col, text_col))
    # Pieces are ranked within a length and a partition of the written table, so no length gathers in one task.
    ranked = pieces.withColumn("part", F.spark_partition_id())
    counted = checkpointed(ranked.groupBy("length", "part").agg(F.count("*").alias("number")))
    counts = {r.length: r.number for r in counted.groupBy("length").agg(F.sum("number").alias("number")).collect()}
    before = F.sum("number").over(Window.partitionBy("length").orderBy("part")) - F.col("number")
    ranked = ranked.withColumn("place", F.row_number().over(
        Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")) - 1)
    ranked = ranked.join(counted.select("length", "part", before.alias("before")), ["length", "part"])

    plan = spark.sparkContext.broadcast(np.array(best_fit(counts, size), np.int64).reshape(-1, 5))

    @F.pandas_udf("sequence_id long, offset long")
    def placed(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        lengths, ranks, first, each, offset = plan.value.T
        most = np.int64(2**50)  # ranks stay below
        at = np.searchsorted((size - lengths) * most + ranks, (size - length.to_numpy()) * most + rank.to_numpy(), "right") - 1
        past = rank.to_numpy() - ranks[at]
        return pd.DataFrame({"sequence_id": first[at] + past // each[at], "offset": offset[at] + past % each[at] * lengths[at]})

    place = placed("length", F.col("before") + F.col("place"))
    return ranked.select(*pieces.columns, place.alias("at")).select(*pieces.columns, "at.sequence_id", "at.offset")


def filled_sequences(packed: DataFrame) -> DataFrame:
    """sequence_id, length and ids (little-endian 32-bit numbers) of every sequence, from pieces packed with their ids.

    A sequence is never longer than the length packed for, which bounds each group."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), parts.alias("parts")).select(
        "sequence_id", "length", F.aggregate("parts", F.lit(b""), lambda whole, part: F.concat(whole, part["ids"])).alias("ids"))
