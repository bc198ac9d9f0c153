"""Toxicity scores on text that is first restored from its disguises.

Insults are often written as ``1d10t``, ``i d i o t`` or ``idiiiot``. A token
that looks disguised, or a run of letters written apart, becomes a lattice of
the letters each character may stand for and of the gaps that may end a word.
The likeliest path under a character language model is read instead. The
restored words are then scored by how strongly their stems go with the toxic
label in the training rows.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.llm.shared import checkpointed, sized

#: Letters that digits and signs stand for in disguised words.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l",
}
#: Log-probabilities of the channel: a letter as it is, a lookalike, a sign put in between, a letter repeated.
PLAIN, SWAPPED, INSERTED, REPEATED = 0.0, -1.0, -2.0, -0.5
#: The language model reads a letter after up to so many others; each letter it must forget to know the next costs BACKOFF.
CONTEXT, BACKOFF, UNSEEN = 4, math.log(0.4), -12.0
#: Stems are the beginnings of a word of these lengths.
STEMS = (4, 5, 6, 8)
#: Least log-ratio of a stem's frequencies in toxic and other rows.
LEAST_WEIGHT = math.log(5)
#: Size bounds of the model: most stems it keeps, the strongest first, and letter groups, the most frequent first.
#: Letters of a group left out are read after fewer others.
MOST_STEMS, MOST_GROUPS = 50_000, 400_000
#: The language model learns from words of up to so many letters; tokens of any length are restored.
LONGEST_LEARNED = 40
#: Distinct tokens whose weights a worker remembers.
REMEMBERED = 1_000_000

_SPACED = re.compile(r"(?<![^\s])[^\W_](?:[ .\-_*][^\W_](?![^\W_])){3,}")
_GAP, _LETTER = re.compile(r"[ .\-_*]"), re.compile(r"[^\W\d_]")
_EDGES = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum()) + "«»“”„’‘…–—¿¡"
_OPENING = "".join(c for c in _EDGES if c not in LOOKALIKES)
_TRIPLED = re.compile(r"(.)\1\1")
_DISGUISED = re.compile(r"[^\W\d_][^\w\s'’\-][^\W_]|[^\W\d_]\d|\d[^\W\d_]|[@$!|][^\W\d_]|([^\W\d_])\1\1")


@dataclass
class ToxicityModel:
    """What is learned: the language model's letter groups, weights of word stems, and the curve from summed weights to a score."""

    letters: dict[str, float] = field(default_factory=dict)
    weights: dict[str, float] = field(default_factory=dict)
    curve: list[float] = field(default_factory=lambda: [0.0] * 4)


def _chance(letters: dict[str, float], before: str, char: str) -> float:
    """Log-probability of a letter, or of ``$`` for the word's end, after the letters before it."""
    for forgotten in range(len(before) + 1):
        found = letters.get(before[forgotten:] + char)
        if found is not None:
            return found + forgotten * BACKOFF
    return UNSEEN


def restore(token: str, letters: dict[str, float]) -> list[str]:
    """The likeliest plain words behind a disguised token (Viterbi over its lattice).

    A sign between letters may stand inside a word or end it. In a run of
    letters written apart (with spaces) every letter is followed by a gap, so
    a gap inside a word costs nothing there.
    """
    inside = 0.0 if " " in token else INSERTED
    paths: dict[str, tuple[float, tuple | None]] = {"^": (0.0, None)}  # by the last letters: score and way back
    for char in token:
        choices = [(char, PLAIN)] if char.isalpha() else []
        choices += [(c, SWAPPED) for c in LOOKALIKES.get(char, "")]
        after: dict[str, tuple[float, tuple | None]] = {}
        for last, (score, way) in paths.items():
            options = [(score + cost + _chance(letters, last, c), (last + c)[-CONTEXT:], (way, c)) for c, cost in choices]
            if not char.isalnum():
                options.append((score + inside, last, way))
                if last != "^":
                    options.append((score + _chance(letters, last, "$"), "^", (way, " ")))
            elif any(c == last[-1] for c, _ in choices):
                options.append((score + REPEATED, last, way))
            elif not choices:
                options.append((score + UNSEEN, last, way))
            for value, state, longer in options:
                if state not in after or value > after[state][0]:
                    after[state] = (value, longer)
        paths = after
    ends = {last: score + (0.0 if last == "^" else _chance(letters, last, "$")) for last, (score, _) in paths.items()}
    way, found = paths[max(ends, key=lambda last: (ends[last], last))][1], []
    while way:
        way, char = way
        found.append(char)
    return "".join(reversed(found)).split()


def plain_words(token: str, letters: dict[str, float]) -> list[str]:
    """The words of a lower-case token without signs around it, restored if it looks disguised."""
    if " " in token:
        return restore(token, letters)
    word = token.strip(_EDGES)
    if word.isalpha() and not _TRIPLED.search(word) and token[0] not in LOOKALIKES:
        return [word]
    token = token.rstrip(_EDGES).lstrip(_OPENING)
    return restore(token, letters) if _DISGUISED.search(token) else [word]


def tokens(text: str) -> set[str]:
    """The distinct lower-case tokens of a text, and its runs of letters written apart, with one space at each gap."""
    text = text.lower()
    apart = {_GAP.sub(" ", m.group()) for m in _SPACED.finditer(text)}
    return set(text.split()) | {run for run in apart if _LETTER.search(run)}


def stems(word: str) -> list[str]:
    return list(dict.fromkeys(word[:n] for n in STEMS))


def _counted(rows: DataFrame, features) -> DataFrame:
    """For each feature the training rows it occurs in and how often, by label: docs_0, docs_1, times_0, times_1."""

    def frames(counts: dict[int, tuple[Counter, Counter]]) -> Iterator[pd.DataFrame]:
        for toxic, (docs, times) in counts.items():
            yield pd.DataFrame({"toxic": toxic, "feature": np.array([*docs], object), "docs": [*docs.values()],
                                "times": [times[f] for f in docs]})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        empty = lambda: {0: (Counter(), Counter()), 1: (Counter(), Counter())}
        counts = empty()
        for batch in batches:
            for toxic, text in zip(batch["toxic"].tolist(), batch["text"]):
                found = features(text)
                docs, times = counts[toxic]
                docs.update(set(found))
                times.update(found)
                if len(docs) > REMEMBERED:
                    yield from frames(counts)
                    counts = empty()
        yield from frames(counts)

    return rows.mapInPandas(count, "toxic int, feature string, docs long, times long").groupBy("feature").agg(
        *[F.sum(F.when(F.col("toxic") == t, F.col(c)).otherwise(0)).alias(f"{c}_{t}") for c in ("docs", "times") for t in (0, 1)])


def _whole_words(text: str) -> list[str]:
    words = (token.strip(_EDGES) for token in tokens(text))
    return [word for word in words if word.isalpha() and len(word) <= LONGEST_LEARNED]


def _letter_groups(word: Column) -> Column:
    """Each letter of a word, and its end, with none to CONTEXT of the letters before it."""
    whole = F.concat(F.lit("^"), word, F.lit("$"))
    return F.flatten(F.transform(F.sequence(F.lit(2), F.length(whole)), lambda at: F.transform(
        F.sequence(F.greatest(F.lit(1), at - CONTEXT), at), lambda start: F.substr(whole, start, at - start + 1))))


def _language_model(rows: DataFrame, clean: int, toxic: int) -> dict[str, float]:
    """Log-probabilities of letters after those before them; the words of toxic rows weigh as much as those of all others."""
    words = _counted(rows, _whole_words).select("feature", (F.col("times_0") / clean + F.col("times_1") / toxic).alias("share"))
    groups = words.select(F.explode(_letter_groups(F.col("feature"))).alias("letters"), "share").groupBy("letters").agg(
        F.sum("share").alias("share"))
    shares = {r["letters"]: r["share"] for r in groups.orderBy(F.desc("share"), "letters").limit(MOST_GROUPS).collect()}
    contexts: Counter = Counter()
    for group, share in shares.items():
        contexts[group[:-1]] += share
    return {group: math.log(share / contexts[group[:-1]]) for group, share in shares.items()}


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the rows of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) marks 0 or 1.

    Every labelled row counts. Only the finished model, of bounded size, reaches
    the driver. Rows without a label or a text are left out. Without rows of
    both labels the model finds nothing toxic.
    """
    marks = checkpointed(labels.filter("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic")))
    rows = docs.select("doc_id", "text").filter("text is not null").join(sized(marks), "doc_id").select("toxic", "text")
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    if not clean or not toxic:
        return ToxicityModel()
    letters = _language_model(rows, clean, toxic)
    known: dict[str, list[str]] = {}

    def stems_of(text: str) -> list[str]:
        own = tokens(text)
        if len(known) > REMEMBERED:
            known.clear()
        for token in own.difference(known):
            known[token] = ["", *(s for word in plain_words(token, letters) if word for s in stems(word))]  # the empty stem counts all tokens
        return list(chain.from_iterable(map(known.__getitem__, own)))

    # A stem counts if chance can't explain how many of its rows are toxic, given how many stems there are.
    found = checkpointed(_counted(rows, stems_of))
    total = found.filter("feature = ''").first() or {"times_0": 1, "times_1": 1}
    base = toxic / (clean + toxic)
    n, k = F.col("docs_0") + F.col("docs_1"), F.col("docs_1")
    surprise = k * F.log(k / n / base) + F.when(k < n, (n - k) * F.log((n - k) / n / (1 - base))).otherwise(0)
    weight = F.log((F.col("times_1") + 0.5) / total["times_1"]) - F.log((F.col("times_0") + 0.5) / total["times_0"])
    strong = (found.filter((k > 0) & (F.col("feature") != "")).select("feature", weight.alias("weight"), surprise.alias("surprise"))
              .filter((F.col("surprise") > math.log(max(2, found.count()))) & (F.col("weight") > LEAST_WEIGHT))
              .orderBy(F.desc("surprise"), "feature").limit(MOST_STEMS).collect())
    model = ToxicityModel(letters, {r["feature"]: r["weight"] for r in strong})
    measured = rows.select("toxic", _evidence(docs.sparkSession, F.col("text"), model).alias("e"))
    bins = measured.groupBy("toxic", F.round("e.weight").alias("weight"), F.round("e.size", 1).alias("size")).count().collect()
    model.curve = _fit_curve([(r["weight"], r["size"], r["toxic"], r["count"]) for r in bins])
    return model


def _features(weight: np.ndarray, size: np.ndarray) -> np.ndarray:
    return np.stack([np.ones_like(weight), np.log1p(weight), size, (weight > 0) * size], axis=-1)


def _fit_curve(bins: list[tuple]) -> list[float]:
    """Logistic regression of the label on evidence and text size, over counted bins (Newton's method)."""
    weight, size, label, count = np.array(bins, float).T
    x, curve = _features(weight, size), np.zeros(4)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        slope = x.T @ (count * (label - chance)) - 0.1 * curve
        curve = curve + np.linalg.solve((x.T * (count * chance * (1 - chance))) @ x + 0.1 * np.eye(4), slope)
    return curve.tolist()


def _evidence(spark: SparkSession, text: Column, model: ToxicityModel) -> Column:
    """The summed weights of a text's distinct words, and the logarithm of their number."""
    shared = spark.sparkContext.broadcast(model)
    remembered: dict[str, float] = {}

    @F.pandas_udf("struct<weight double, size double>")
    def evidence(texts: pd.Series) -> pd.DataFrame:
        weights, letters = shared.value.weights, shared.value.letters

        def measure(text: str | None) -> tuple[float, float]:
            own = tokens(text) if text else set()
            if len(remembered) > REMEMBERED:
                remembered.clear()
            for token in own.difference(remembered):
                remembered[token] = max(
                    (weights.get(s, 0.0) for word in plain_words(token, letters) for s in stems(word)), default=0.0)
            return math.fsum(map(remembered.__getitem__, own)), math.log1p(len(own))

        return pd.DataFrame([measure(t) for t in texts], columns=["weight", "size"])

    return evidence(text)


def toxicity_score(spark: SparkSession, text: Column, model: ToxicityModel) -> Column:
    """A score from 0 to 1 for each whole text; a text without toxic words, also a null or empty one, scores low."""
    if not model.weights:
        return F.lit(0.0)
    found = _evidence(spark, text, model)
    weight, size = found["weight"], found["size"]
    terms = [F.lit(1.0), F.log1p(weight), size, F.when(weight > 0, size).otherwise(0.0)]
    return 1 / (1 + F.exp(-sum(t * c for t, c in zip(terms, model.curve))))
