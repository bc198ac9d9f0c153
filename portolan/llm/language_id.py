"""Language identification from averaged embeddings of hashed letter groups.

A text is the mean of the embeddings of its groups of one to four letters, and a
linear softmax reads the language from it. Both are trained together by
stochastic gradient descent. Since the mean and the softmax's input are linear,
the trained model folds into one table of scores per letter group if there are
few languages; with many, the embeddings and the softmax stay apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.llm.shared import text_rows

BUCKETS, WIDTH, GROUPS = 1 << 15, 16, (1, 2, 3, 4)
#: Letters whose groups are hashed at a time.
BLOCK = 1 << 18
#: The training sample, in which every language is learned: rows a language gives on average at most, rows of all
#: languages together (but LEAST_ROWS of each), and letter groups that a row is learned by, its most frequent ones.
ROWS_PER_LANGUAGE, SAMPLE_ROWS, LEAST_ROWS, GROUPS_PER_ROW = 1_500, 30_000, 20, 4_096
UNKNOWN = "und"
_NO_LETTERS = regex.compile(r"\P{L}+")
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)


@dataclass
class LanguageModel:
    languages: list[str]
    table: np.ndarray  # scores of each letter group for each language, or its embedding if there is a ``head``
    bias: np.ndarray
    head: np.ndarray | None = None  # from the mean embedding to scores
    temperature: float = 1.0
    reject_below: float = 0.0


def letter_groups(text: str) -> Iterator[np.ndarray]:
    """Buckets of all letter groups of a text, in blocks; nothing if it has no letter."""
    plain = _NO_LETTERS.sub(" ", text.lower()).strip()
    if not plain:
        return
    letters = np.frombuffer(f" {plain} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    for at in range(0, len(letters), BLOCK):
        block = letters[at : at + BLOCK + max(GROUPS) - 1]
        mixed = np.zeros(len(block), np.uint32)
        for size in range(1, max(GROUPS) + 1):
            mixed = mixed[: len(block) - size + 1] * np.uint32(31) + block[size - 1 :] * _FACTORS[size - 1]
            if size in GROUPS:
                yield ((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(17))[:BLOCK]


def predict(model: LanguageModel, text: str | None) -> tuple[str, float]:
    total, count = np.zeros(model.table.shape[1]), 0
    for groups in letter_groups(text or ""):
        total = total + np.bincount(groups, minlength=BUCKETS) @ model.table if len(groups) > BUCKETS else \
            total + model.table[groups].sum(axis=0)
        count += len(groups)
    if not count or not model.languages:
        return UNKNOWN, 0.0
    mean = total / count
    logits = ((mean if model.head is None else mean @ model.head) + model.bias) / model.temperature
    chances = np.exp(logits - logits.max())
    best = int(chances.argmax())
    return model.languages[best], float(chances[best] / chances.sum())


def _train(rows: list[tuple[int, np.ndarray, np.ndarray]], classes: int, epochs: int = 6, rate: float = 0.5,
           seed: int = 7) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Embeddings of letter groups, the softmax's weights and its bias."""
    draw = np.random.default_rng(seed)
    embeddings = draw.uniform(-1 / WIDTH, 1 / WIDTH, (BUCKETS, WIDTH))
    weights, bias = np.zeros((WIDTH, classes)), np.zeros(classes)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for n in draw.permutation(len(rows)):
            label, groups, share = rows[n]
            mean = share @ embeddings[groups]
            logits = mean @ weights + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[label] -= 1
            back = weights @ error
            weights -= step * np.outer(mean, error)
            bias -= 0.1 * step * error
            embeddings[groups] -= step * 20 * np.outer(share, back)
    return embeddings, weights, bias


def fit_language_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                       accuracy: float = 0.99) -> LanguageModel:
    """Learn every language from a bounded sample of its rows: about ROWS_PER_LANGUAGE of each, picked by hash.

    A fifth of the sample sets the temperature, so that scores are chances, and
    ``reject_below``, the least score from which on the model is right in
    ``accuracy`` of its answers. Without labelled text no language is learned.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = rows.filter("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    languages = sorted(sizes)
    # A row is in the sample if its hash, as a number from 0 to 1, is below its language's share.
    wanted = min(ROWS_PER_LANGUAGE, max(LEAST_ROWS, SAMPLE_ROWS / len(sizes)))
    shares = docs.sparkSession.createDataFrame([(name, wanted / size) for name, size in sizes.items()], "lang string, share double")
    place = F.xxhash64("doc_id", "text")
    picked = rows.withColumn("place", place).join(F.broadcast(shares), "lang").filter(F.col("place") / 2.0**64 + 0.5 < F.col("share"))

    @F.pandas_udf("struct<groups binary, shares binary>")
    def counted(texts: pd.Series) -> pd.DataFrame:
        found = []
        for text in texts:
            counts = sum((np.bincount(g, minlength=BUCKETS) for g in letter_groups(text)), np.zeros(BUCKETS, np.int64))
            groups = np.flatnonzero(counts)
            if len(groups) > GROUPS_PER_ROW:
                groups = np.sort(np.argsort(-counts, kind="stable")[:GROUPS_PER_ROW])
            shares = counts[groups] / max(1, counts[groups].sum())
            found.append((groups.astype("<u2").tobytes(), shares.astype("<f4").tobytes()))
        return pd.DataFrame(found, columns=["groups", "shares"])

    # Packed numbers keep the sample small on the driver.
    sample = picked.select("lang", "place", counted("text").alias("c")).select("lang", "place", "c.*").collect()
    sample.sort(key=lambda r: (r.lang, r.place, r.groups, r.shares))
    number = {name: n for n, name in enumerate(languages)}
    examples = [(number[r.lang], np.frombuffer(r.groups, "<u2"), np.frombuffer(r.shares, "<f4")) for r in sample if r.groups]
    if not examples:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    held = examples[::5] if len(examples) >= 50 else []
    train = [e for n, e in enumerate(examples) if n % 5] if held else examples
    embeddings, weights, bias = _train(train, len(languages))
    model = LanguageModel(languages, embeddings.astype(np.float32), bias, weights)
    if len(languages) <= WIDTH:
        model.table, model.head = (embeddings @ weights).astype(np.float32), None
    if held:
        logits = np.array([share @ embeddings[groups] @ weights + bias for _, groups, share in held])
        truth = np.array([label for label, _, _ in held])

        def chances(temperature: float) -> np.ndarray:
            own = np.exp((logits - logits.max(axis=1, keepdims=True)) / temperature)
            return own / own.sum(axis=1, keepdims=True)

        def loss(temperature: float) -> float:
            return -np.log(chances(temperature)[np.arange(len(truth)), truth] + 1e-12).sum()

        model.temperature = min(np.geomspace(0.1, 10, 41), key=loss)
        best = chances(model.temperature)
        order = np.argsort(-best.max(axis=1))
        right = np.cumsum((best.argmax(axis=1) == truth)[order]) / np.arange(1, len(truth) + 1)
        good = np.flatnonzero(right >= accuracy)
        model.reject_below = float(best.max(axis=1)[order][good[-1]]) if len(good) else 1.0
        if right[-1] >= accuracy:  # right often enough without rejecting anything
            model.reject_below = 0.0
    return model


def languages(spark: SparkSession, docs: DataFrame, model: LanguageModel,
              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, lang_pred, score, rejected.

    ``lang_pred`` is ``und``, with score 0, for a text that is null or has no
    letter. ``rejected`` marks those and answers below the calibrated score.
    Columns other than the id and the text are ignored.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("struct<lang_pred string, score double>")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([predict(shared.value, t) for t in texts], columns=["lang_pred", "score"])

    found: Column = F.col("found")
    return (text_rows(docs, id_col, text_col).select("doc_id", predicted("text").alias("found"))
            .select("doc_id", found["lang_pred"].alias("lang_pred"), found["score"].alias("score"))
            .withColumn("rejected", (F.col("lang_pred") == UNKNOWN) | (F.col("score") < model.reject_below)))
