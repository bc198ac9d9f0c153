"""Benchmark questions inside documents, also when their numbers or names were changed.

Texts become templates: numbers, units after a number and capitalised names get
typed placeholders. The template windows of the benchmark are hashed, and the
windows of every document are looked up among them. A document holds a question
if it has enough of its windows in one place and the placeholders agree: the
same value in the question is always the same value in the document.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.llm.shared import text_rows

#: Words that are a unit when they follow a number.
UNITS = frozenset("""
    mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres kilometer kilometers
    g kg mg lb lbs oz ton tons gram grams kilogram kilograms pound pounds ounce ounces l ml liter liters litre litres
    gallon gallons s sec min h hr second seconds minute minutes hour hours day days week weeks month months year years
    percent cent cents dollar dollars euro euros usd eur gbp mph kmh celsius fahrenheit degrees watt watts volt volts
""".split())
TOKEN = re.compile(r"[.!?:]|\n|\d+(?:[.,]\d+)*|[^\W\d_]+")
MARK, NUMBER, UNIT, NAME, FIRST_WORD = 1, 2, 3, 4, 16
CAPITAL = 1 << 40
#: Benchmark items that are looked for in one pass over the documents.
ITEMS_PER_PASS = 20_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Codes(dict):
    """Codes of tokens: placeholders, known words, and 0 for words that no question has."""

    def __init__(self, words: dict[str, int], most: int = 1_000_000) -> None:
        super().__init__()
        self.words, self.most = words, most

    def __missing__(self, token: str) -> int:
        first = token[0]
        if first in ".!?:\n":
            code = MARK
        elif first.isdigit():
            code = NUMBER
        else:
            code = self.words.get(token.lower(), 0) | (CAPITAL if first.isupper() and token[1:].islower() else 0)
        if len(self) < self.most:
            self[token] = code
        return code


def template(text: str, codes: Codes, units: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Template codes of the words, the index of each in the tokens, and the tokens."""
    tokens = TOKEN.findall(text)
    raw = np.fromiter(map(codes.__getitem__, tokens), np.int64, len(tokens))
    before = np.concatenate(([MARK], raw[:-1]))
    word = raw & (CAPITAL - 1)
    word[(raw >= CAPITAL) & (before != MARK)] = NAME
    word[np.isin(word, units) & (before == NUMBER)] = UNIT
    at = np.flatnonzero(raw != MARK)
    return word[at].astype(np.uint64), at, tokens


def window_hashes(word: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where windows of ``size`` known template words start, and their hashes."""
    if len(word) < size:
        return np.array([], np.int64), np.array([], np.uint64)
    known = np.concatenate(([0], np.cumsum(word != 0)))
    at = np.flatnonzero(known[size:] - known[:-size] == size)
    hashes = np.zeros(len(at), np.uint64)
    for k in range(size):
        hashes = (hashes ^ word[at + k]) * _FACTOR
        hashes ^= hashes >> np.uint64(29)
    return at, hashes


def alignments(hits: list[tuple[int, int, int]]) -> Iterator[list[tuple[int, int, int]]]:
    """Ways to lay a question over one place of a document, as windows (place in the question, in the document, size) in order.

    Where a template repeats itself, a window is found several times, but each
    way has it once. First come those without a shift, then the one that joins
    most windows across shifts, each of which must gain more than a window.
    """
    straight: dict[int, list] = defaultdict(list)
    for hit in sorted(set(hits)):
        straight[hit[1] - hit[0]].append(hit)
    yield from straight.values()
    if len(straight) == 1:
        return
    ends: dict[int, tuple] = {}  # by shift: windows less shifts, last window, what came before it
    for _, same in groupby(sorted(set(hits)), key=lambda hit: hit[0]):
        longer = {}
        for hit in same:
            shift = hit[1] - hit[0]
            before = [(end[0] - (other != shift), end) for other, end in ends.items() if end[1][1] < hit[1]]
            score, end = max(before, key=lambda b: b[0], default=(0, None))
            longer[shift] = (score + 1, hit, end)
        ends.update(longer)
    end, found = max(ends.values(), key=lambda e: e[0]), []
    while end:
        found.append(end[1])
        end = end[2]
    yield found[::-1]


def matched_words(found: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Each word of the question in ``found`` with one word of the document, in order."""
    pairs, last = [], (-1, -1)
    for ours, theirs, size in found:
        for k in range(size):
            if ours + k > last[0] and theirs + k > last[1]:
                last = (ours + k, theirs + k)
                pairs.append(last)
    return pairs


class Questions:
    """Template windows of some benchmark items, sorted by hash."""

    def __init__(self, items: list[tuple], window: int) -> None:
        vocabulary = sorted({t.lower() for _, text in items for t in TOKEN.findall(text) if t[0].isalpha()} | UNITS)
        self.words = {w: FIRST_WORD + n for n, w in enumerate(vocabulary)}
        self.units = np.array([self.words[u] for u in UNITS], np.int64)
        self.ids, self.slots, self.windows, tables = [], [], [], defaultdict(list)
        codes = Codes(self.words)
        for item_id, text in items:
            word, at, tokens = template(text, codes, self.units)
            if not len(word):
                continue
            size = min(window, len(word))  # a question shorter than a window is one window
            starts, hashes = window_hashes(word, size)
            tables[size].append(np.stack([hashes, np.full(len(starts), len(self.ids), np.uint64), starts.astype(np.uint64)]))
            self.ids.append(item_id)
            self.windows.append(len(starts))
            self.slots.append({n: tokens[at[n]].lower() for n in np.flatnonzero((word >= NUMBER) & (word <= NAME)).tolist()})
        self.tables = {}
        for size, parts in tables.items():
            joined = np.concatenate(parts, axis=1)
            joined = joined[:, np.argsort(joined[0], kind="stable")]
            self.tables[size] = (joined[0], joined[1].astype(np.int64), joined[2].astype(np.int64))

    def hits(self, word: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(item, place in the item, place in the document, window size) of equal windows."""
        for size, (hashes, item, place) in self.tables.items():
            at, own = window_hashes(word, size)
            left, right = np.searchsorted(hashes, own, "left"), np.searchsorted(hashes, own, "right")
            for n in np.flatnonzero(right > left):
                for k in range(left[n], right[n]):
                    yield int(item[k]), int(place[k]), int(at[n]), size

    def consistent(self, item: int, pairs: list[tuple[int, int]], at: np.ndarray, tokens: list[str]) -> tuple[bool, bool]:
        """Whether slot values map one to one, and whether all of them are unchanged."""
        forward: dict[str, str] = {}
        backward: dict[str, str] = {}
        for ours, theirs in pairs:
            if ours in self.slots[item]:
                a, b = self.slots[item][ours], tokens[at[theirs]].lower()
                if forward.setdefault(a, b) != b or backward.setdefault(b, a) != a:
                    return False, False
        return True, all(a == b for a, b in forward.items())

    def found_in(self, text: str, codes: Codes, share: float) -> list[dict]:
        word, at, tokens = template(text, codes, self.units)
        places: dict[tuple[int, int], list] = defaultdict(list)
        for item, ours, theirs, size in self.hits(word):
            # A name of one word more or less shifts the places, so neighbouring shifts count together.
            shift = (theirs - ours) // 8
            places[item, shift].append((ours, theirs, size))
            places[item, shift + 1].append((ours, theirs, size))
        best: dict[int, dict] = {}
        for (item, _), hits in places.items():
            if len({ours for ours, _, _ in hits}) < share * self.windows[item]:
                continue
            for found in alignments(hits):
                covered = len(found) / self.windows[item]
                if covered < share or (item in best and (best[item]["share"], not best[item]["changed"]) >= (covered, True)):
                    continue
                agree, same = self.consistent(item, matched_words(found), at, tokens)
                if agree and (item not in best or (covered, same) > (best[item]["share"], not best[item]["changed"])):
                    best[item] = {"item_id": self.ids[item], "share": covered, "changed": not same, "first_word": found[0][1]}
        return [best[i] for i in sorted(best)]


def _passes(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple]]:
    """The benchmark in lists of about ITEMS_PER_PASS items, so that what is broadcast stays bounded."""
    items = benchmark.select(F.col(id_col).cast("long").alias("i"), F.col(text_col).alias("t")).filter("t is not null").distinct()
    count = -(-items.count() // ITEMS_PER_PASS)
    for n in range(count):
        part = items.filter(F.pmod(F.xxhash64("t"), F.lit(count)) == n) if count > 1 else items
        yield [tuple(r) for r in part.orderBy("i", "t").collect()]


def leak_columns(spark: SparkSession, text: Column, benchmark: DataFrame, window: int = 5, share: float = 0.8,
                 id_col: str = "item_id", text_col: str = "text") -> list[Column]:
    """Columns, one for each pass, with the benchmark items found in ``text``.

    Each is an array of (item_id, share of the item's windows found, changed:
    whether numbers, units or names differ, first_word: where it begins). Null
    and empty texts hold none; an empty benchmark gives no column.
    """

    def column(items: list[tuple]) -> Column:
        shared = spark.sparkContext.broadcast(Questions(items, window))
        held: list[Codes] = []

        @F.pandas_udf("array<struct<item_id long, share double, changed boolean, first_word long>>")
        def found(texts: pd.Series) -> pd.Series:
            if not held:
                held.append(Codes(shared.value.words))
            return pd.Series([shared.value.found_in(t, held[0], share) if t else [] for t in texts], dtype=object)

        return found(text)

    return [column(items) for items in _passes(benchmark, id_col, text_col)]


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 5, share: float = 0.8) -> DataFrame:
    """One row for each document and benchmark item found in it: doc_id, item_id, share, changed, first_word."""
    rows = text_rows(docs)
    found = leak_columns(docs.sparkSession, F.col("text"), benchmark, window, share)
    if not found:
        return rows.select("doc_id", *[F.lit(None).cast(t).alias(n) for n, t in (
            ("item_id", "long"), ("share", "double"), ("changed", "boolean"), ("first_word", "long"))]).limit(0)
    parts = [rows.select("doc_id", F.inline(column)) for column in found]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def without_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 5, share: float = 0.8) -> DataFrame:
    """The rows of ``docs``, unchanged, that hold no benchmark item."""
    for column in leak_columns(docs.sparkSession, F.col("text"), benchmark, window, share):
        docs = docs.filter(F.size(column) == 0)
    return docs
