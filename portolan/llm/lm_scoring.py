"""Language-model scores by deleted interpolation.

A word's chance mixes the maximum-likelihood estimates from the word before it,
from its own frequency, and a uniform share for words never seen. How much the
word before counts depends on how often that context was seen: contexts are put
in buckets by frequency, and each bucket's weight is learned by
expectation-maximisation on the counts of training rows that were set apart.

Every pair of words that training rows hold counts. The most frequent pairs are
sent to every task; texts meet all others in groups dealt by the pair's hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.llm.shared import checkpointed, text_rows

#: The token after a text's last word, also the context of its first: a byte that UTF-8 never has.
END = b"\xff"
#: Relative frequencies from which on counts are sent to every task: at most 2**23 words (far fewer in natural text),
#: 2**14 of them as contexts, and 2**20 pairs of contexts, whatever the size of the corpus. Rarer words and pairs are
#: looked up by shuffles.
WORD_SHARE, CONTEXT_SHARE, PAIR_SHARE = 2.0**-23, 2.0**-14, 2.0**-20
#: One in this many training rows is set apart to learn the mixture weights.
APART = 10
ROUNDS = 50
#: Words or pairs a task holds before it passes their counts on.
HELD = 4_000_000
#: Letters of text whose pairs make up one group, and texts that are read at a time.
GROUP_LETTERS, READ = 12_000_000, 500
#: Steps for each factor of e in which ratios of chances are told apart to learn the weights.
STEPS = 64
#: Bytes of a pair's hash that are sent to its group, which is chosen by the others.
PAIR_BYTES = 6


def tokens(text: str) -> list[bytes]:
    """Words between ASCII white space, with only A-Z lower-cased, and one end."""
    return [*text.encode("utf-8", "surrogatepass").lower().split(), END]


def _mixed(z: np.ndarray) -> np.ndarray:
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


_BLANK = np.isin(np.arange(256), list(b" \t\n\r\v\f"))
_VALUES = np.where(_BLANK, np.uint64(0), _mixed(np.arange(1, 257, dtype=np.uint64)))
_BASE = 0x9E3779B97F4A7C15


@lru_cache(1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of the base, and those of its inverse, modulo 2**64."""
    own, inverse = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    own[0] = inverse[0] = 1
    return np.cumprod(own), np.cumprod(inverse)


def word_keys(line: bytes) -> np.ndarray:
    """A 64-bit hash of each word in ``line``: a polynomial in its bytes, taken from where the word starts."""
    letters = np.frombuffer(line, np.uint8)
    blank = _BLANK[letters]
    starts = np.flatnonzero(~blank & np.concatenate(([True], blank[:-1])))
    if not len(starts):
        return np.empty(0, np.int64)
    powers, inverse = _powers(1 << max(16, len(line).bit_length()))
    return _mixed(np.add.reduceat(_VALUES[letters] * powers[: len(letters)], starts) * inverse[starts]).view(np.int64)


def word_key(word: bytes) -> int:
    return int(word_keys(word)[0])


END_KEY = word_key(END)


def token_keys(*texts: str) -> np.ndarray:
    """The keys of all ``tokens`` of the texts, one text after the other."""
    return word_keys(b"".join(part for text in texts for part in (text.encode("utf-8", "surrogatepass").lower(), b" ", END, b" ")))


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Some rows at a time: the sorted keys of their distinct words; for each token its text, the place of the word before it and its own."""
    for batch in batches:
        for at in range(0, len(batch), READ):
            rows = batch.iloc[at : at + READ]
            keys = token_keys(*rows["text"])
            ends = keys == END_KEY
            words, after = np.unique(keys, return_inverse=True)
            yield rows, words, np.cumsum(ends) - ends, np.roll(after, 1), after  # an end stands before each text, for the first the last one


@dataclass
class Interpolation:
    """Finished log10 values of the model.

    ``unseen_pair`` has for each context what its weight takes from words that
    don't follow it in ``pairs`` (first context times their number plus second).
    ``pair_gains`` is what a pair's score has over that of its words apart, and
    ``weights`` those of the word before, by the power of two of its count.
    """

    contexts: np.ndarray
    unseen_pair: np.ndarray
    pairs: np.ndarray
    pair_scores: np.ndarray
    word_weight: float
    total: int
    distinct: int
    weights: np.ndarray
    pair_gains: np.ndarray

    def word_chance(self, count):
        return self.word_weight * count / max(1, self.total) + (1 - self.word_weight) / (self.distinct + 1)


def _summed(rows: DataFrame, schema: str, counter) -> DataFrame:
    """Counts of what ``counter`` finds in texts (words, or an array of keys), of rows to learn from (``used``) and rows set apart (``apart``)."""
    key = schema.split()[0]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, find = ([], []), counter()

        def frames() -> Iterator[pd.DataFrame]:
            for apart, own in enumerate(held):
                found, times = np.unique(np.concatenate([np.empty(0, np.int64), *own]), return_counts=True)
                yield pd.DataFrame({key: found, "used": times * (1 - apart), "apart": times * apart})
                own.clear()

        size = 0
        for batch in batches:
            for apart, text in zip(batch["apart"], batch["text"]):
                found = find(text)
                held[int(apart)].append(found if isinstance(found, np.ndarray) else word_keys(b" ".join(found)))
                size += len(found)
                if size > HELD:
                    yield from frames()
                    size = 0
        yield from frames()

    rows = rows.select(_apart().alias("apart"), "text")
    return rows.mapInPandas(count, f"{schema}, used long, apart long").groupBy(key).agg(
        F.sum("used").alias("used"), F.sum("apart").alias("apart"))


def _pairs_of(contexts: np.ndarray):
    def find(text: str) -> np.ndarray:
        after = _looked_up(contexts, np.arange(len(contexts)), token_keys(text))
        before = np.roll(after, 1)
        return (before * len(contexts) + after)[(before >= 0) & (after >= 0)]

    return lambda: find


def word_weight(counts: list[tuple[int, int]], total: int, distinct: int) -> float:
    """The weight of word frequencies against the uniform share; ``counts`` pairs a frequency with the tokens set apart that have it."""
    if not total or not sum(n for _, n in counts):
        return total / (total + distinct + 1)  # what adding one to every count amounts to
    own, times = (np.array(x, float) for x in zip(*counts))
    weight, own = 0.5, own / total
    for _ in range(ROUNDS):
        weight = float(np.average(weight * own / (weight * own + (1 - weight) / (distinct + 1)), weights=times))
    return min(weight, 1 - 1e-6)


def pair_weights(context: np.ndarray, estimate: np.ndarray, fallback: np.ndarray, apart: np.ndarray,
                 context_used: np.ndarray, context_apart: np.ndarray) -> np.ndarray:
    """The weight of the word before, for each context, shared by contexts of like frequency.

    For each pair: its context, its estimate, the chance of its second word
    alone, and how often it occurs in rows set apart. All other tokens after a
    context speak against it.
    """
    bucket = _bucket(context_used)
    asked = np.bincount(bucket, context_apart)
    weights = np.full(len(asked), 0.5)
    for _ in range(ROUNDS):
        own = weights[bucket[context]] * estimate
        part = apart * own / (own + (1 - weights[bucket[context]]) * fallback)
        weights = np.where(asked > 0, np.bincount(bucket[context], part, len(asked)) / np.maximum(asked, 1), 0.0)
        weights = np.clip(weights, 0, 1 - 1e-6)
    return weights[bucket]


def _bucket(count: np.ndarray) -> np.ndarray:
    return np.log2(count + 1).astype(np.int64)


def _bucket_of(count: Column) -> Column:
    return F.length(F.bin(count + 1)) - 1


def _apart() -> Column:
    return F.pmod(F.xxhash64("doc_id", "text"), F.lit(APART)) == 0


def _split(hashes: np.ndarray, parts: int, **columns: np.ndarray) -> pd.DataFrame:
    """The values of each group of ``hashes`` as bytes in one row."""
    part = ((hashes.view(np.uint64) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.uint16 if parts < 1 << 16 else np.uint32)
    order = np.argsort(part, kind="stable")
    found, starts = np.unique(part[order], return_index=True)
    cut = lambda own: [own[a:b].tobytes() for a, b in zip(starts, [*starts[1:], len(own)])]
    return pd.DataFrame({"part": found.astype(np.int32), **{name: cut(own[order]) for name, own in columns.items()}})


def _packed(parts: int, before: np.ndarray, after: np.ndarray, **columns: np.ndarray) -> pd.DataFrame:
    """The pairs of two words' keys, and other values for each, as bytes in one row for each group."""
    pair = _mixed(before.view(np.uint64) * np.uint64(_BASE) ^ after.view(np.uint64))
    return _split(pair, parts, **columns, pair=pair.view(np.uint8).reshape(-1, 8)[:, :PAIR_BYTES])


def _unpacked(packed: pd.Series, kind) -> np.ndarray:
    return np.frombuffer(b"".join(packed), kind)


def _pairs(packed: pd.Series) -> np.ndarray:
    own = _unpacked(packed, np.uint8).reshape(-1, PAIR_BYTES)
    pairs = np.zeros((len(own), 8), np.uint8)
    pairs[:, :PAIR_BYTES] = own
    return pairs.view(np.int64).ravel()


def _frequent(words: DataFrame) -> Broadcast:
    """The sorted keys of the most frequent ``words``, and their counts."""
    total = words.agg(F.sum("count")).first()[0] or 0
    most = words.filter((F.col("count") > 0) & (F.col("count") >= total * WORD_SHARE)).select("word", "count").toArrow()
    keys, counts = (most[name].to_numpy() for name in ("word", "count"))
    order = np.argsort(keys)
    return words.sparkSession.sparkContext.broadcast((keys[order], counts[order]))


def _matched(texts: DataFrame, words: DataFrame, most: Broadcast, chance, parts: int, frequent: Broadcast, finish, schema: str) -> DataFrame:
    """What ``finish`` makes of each group of pairs in ``asked`` texts that ``learned`` ones have too.

    ``texts`` has row, text and these two marks. ``finish`` gets the text's row,
    the bucket of the word before, and how many times as likely the pair's own
    frequency makes the word as ``chance`` does. ``words`` has the count of each
    word, ``most`` those of frequent ones. Pairs that are ``frequent`` (contexts
    and pairs) are left out.
    """
    words = words.filter("count > 0")

    def other(words: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        contexts, pairs = frequent.value
        place = _looked_up(contexts, np.arange(len(contexts)), words)
        both = np.flatnonzero((place[before] >= 0) & (place[after] >= 0))
        kept = np.ones(len(after), bool)
        kept[both] = _looked_up(pairs, pairs, place[before[both]] * len(contexts) + place[after[both]]) < 0
        return kept

    def packed(row: np.ndarray, learned: np.ndarray, asked: np.ndarray, words: np.ndarray, counts: np.ndarray,
               before: np.ndarray, after: np.ndarray) -> pd.DataFrame:
        ratio = 1 / (counts[before] * chance(counts)[after])
        return _packed(parts, words[before], words[after], row=np.where(asked, row, 0), learned=learned,
                       bucket=np.where(asked, _bucket(counts).astype(np.int8)[before], np.int8(-1)),
                       ratio=np.where(asked, ratio, 0).astype(np.float32))

    def marks(rows: pd.DataFrame, text: np.ndarray) -> list[np.ndarray]:
        return [rows[name].to_numpy()[text] for name in ("row", "learned", "asked")]

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, words, text, before, after in _read(batches):
            counts = _looked_up(*most.value, words)
            known = (counts[before] > 0) & (counts[after] > 0)
            kept = np.flatnonzero((known | ~rows["asked"].to_numpy()[text]) & other(words, before, after))
            yield packed(*marks(rows, text[kept]), words, np.maximum(counts, 1), before[kept], after[kept])

    def rare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, words, text, before, after in _read(batches):
            counts = _looked_up(*most.value, words)
            unknown = counts[after] < 0
            kept = np.flatnonzero(unknown | np.roll(unknown, 1))
            kept = kept[other(words, before[kept], after[kept])]
            row, learned, _ = marks(rows, text[kept])
            before, after = before[kept], after[kept]
            yield pd.DataFrame({"row": row, "learned": learned, "before": words[before], "after": words[after],
                                "count_before": counts[before], "count_after": counts[after]})

    def counted(pairs: DataFrame, word: str) -> DataFrame:
        """``pairs`` with the count of ``word`` where it is not known yet; the others are spread evenly."""
        count = F.col(f"count_{word}")
        key = F.when(count < 0, F.col(word)).otherwise(F.xxhash64("row", "before", "after"))
        found = pairs.join(words.toDF("word", "count"), (key == F.col("word")) & (count < 0), "left")
        return found.withColumn(f"count_{word}", F.when(count < 0, F.col("count")).otherwise(count)).drop("word", "count").filter(
            F.col(f"count_{word}").isNotNull())

    def deal_rare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []

        def frame() -> pd.DataFrame:
            own = pd.concat(held)
            held.clear()
            words, counts = (own[[f"{kind}before", f"{kind}after"]].to_numpy(np.int64).T.ravel() for kind in ("", "count_"))
            place = np.arange(len(own))
            return packed(own["row"].to_numpy(), own["learned"].to_numpy(bool), np.ones(len(own), bool), words, counts, place, place + len(own))

        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) > HELD // 8:
                yield frame()
        if held:
            yield frame()

    def match(pairs: pd.DataFrame) -> pd.DataFrame:
        row, learned, bucket, ratio = (_unpacked(pairs[name], kind) for name, kind in (
            ("row", np.int64), ("learned", bool), ("bucket", np.int8), ("ratio", np.float32)))
        place = np.unique(_pairs(pairs["pair"]), return_inverse=True)[1]
        times = np.bincount(place, learned)[place]
        seen = np.flatnonzero((times > 0) & (bucket >= 0))
        return finish(row[seen], bucket[seen], ratio[seen].astype(float) * times[seen])

    fields = "part int, row binary, learned binary, bucket binary, ratio binary, pair binary"
    few = texts.filter("asked").mapInPandas(
        rare, "row long, learned boolean, before long, after long, count_before long, count_after long")
    few = checkpointed(counted(counted(few, "before"), "after").mapInPandas(deal_rare, fields))
    return texts.mapInPandas(deal, fields).union(few).groupBy("part").applyInPandas(match, schema)


def _parts(texts: DataFrame) -> int:
    return 1 + (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // GROUP_LETTERS


def _fit(rows: DataFrame, words: DataFrame) -> Interpolation:
    used, apart, distinct = (n or 0 for n in words.agg(F.sum("used"), F.sum("apart"), F.count("*")).first())
    total = used + apart
    frequencies = words.groupBy("used").agg(F.sum("apart")).collect()  # a corpus has few distinct frequencies
    weight = word_weight([tuple(r) for r in frequencies], used, distinct)
    contexts = words.filter(F.col("used") + F.col("apart") >= total * CONTEXT_SHARE).orderBy("word").toPandas()
    keys = contexts["word"].to_numpy(np.int64)
    pairs = _summed(rows, "pair long", _pairs_of(keys))
    pairs = pairs.filter(F.col("used") + F.col("apart") >= total * PAIR_SHARE).toArrow().to_pandas().sort_values("pair", ignore_index=True)
    model = Interpolation(keys, np.zeros(len(contexts)), pairs["pair"].to_numpy(np.int64), np.zeros(len(pairs)), weight, total, distinct,
                          np.zeros(64), np.zeros(len(pairs)))
    if not total:
        return model
    chance = lambda count: weight * count / max(1, used) + (1 - weight) / (distinct + 1)

    def ratios(row: np.ndarray, bucket: np.ndarray, ratio: np.ndarray) -> pd.DataFrame:
        steps = pd.DataFrame({"bucket": bucket.astype(np.int64), "step": np.rint(np.log(ratio) * STEPS).astype(np.int64)})
        return steps.groupby(["bucket", "step"]).size().reset_index(name="apart")

    learned_from = words.select("word", F.col("used").alias("count"))
    texts = rows.select(F.xxhash64("text").alias("row"), "text", _apart().alias("asked"), (~_apart()).alias("learned"))
    rest = _matched(texts, learned_from, _frequent(learned_from), chance, _parts(rows),
                    rows.sparkSession.sparkContext.broadcast((model.contexts, model.pairs)), ratios, "bucket long, step long, apart long")
    rest = checkpointed(rest.groupBy("bucket", "step").agg(F.sum("apart").alias("apart"))).toPandas()
    asked = words.groupBy(_bucket_of(F.col("used")).alias("bucket")).agg(F.sum("apart").alias("apart")).toPandas()
    tokens_apart = np.bincount(asked["bucket"].to_numpy(np.int64), asked["apart"].to_numpy(float), 64)
    first, second = np.divmod(model.pairs, max(1, len(contexts)))
    own, both = contexts["used"].to_numpy(float), (contexts["used"] + contexts["apart"]).to_numpy(float)
    ratio = pairs["used"].to_numpy() / np.maximum(own[first], 1) / chance(own[second])
    ratio = np.concatenate((ratio, np.exp(rest["step"].to_numpy(float) / STEPS)))
    weights = pair_weights(np.concatenate((_bucket(own[first]), rest["bucket"].to_numpy(np.int64))), ratio, np.ones(len(ratio)),
                                 np.concatenate((pairs["apart"], rest["apart"])).astype(float), 2.0 ** np.arange(64) - 1, tokens_apart)
    full = np.flatnonzero(tokens_apart)
    if len(full):  # a bucket that no row set apart has asked for takes the weight of the one before
        model.weights = weights[full[np.maximum(np.searchsorted(full, np.arange(64), "right") - 1, 0)]]
        model.weights[0] = 0.0
    learned = model.weights[_bucket(both)]  # the finished model counts all training rows
    model.unseen_pair = np.log10(1 - learned)
    estimate = (pairs["used"] + pairs["apart"]).to_numpy() / both[first]
    model.pair_scores = np.log10(learned[first] * estimate + (1 - learned[first]) * model.word_chance(both[second]))
    model.pair_gains = model.pair_scores - model.unseen_pair[first] - np.log10(model.word_chance(both[second]))
    return model


def language_scores(docs: DataFrame, training: DataFrame | Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_tokens, n_known, train_tokens, base_score, score.

    Tokens are the words and one end. ``n_known`` counts those that occur in
    ``training``, ``train_tokens`` all tokens there. ``base_score`` is the log10
    probability under word frequencies with one added to every count; ``score``
    that of the interpolated model. A null text counts as empty: its only token
    is the end. Other columns are ignored. ``training`` is a table, or the
    condition for rows of ``docs``, whose pairs are then sent to groups only once.
    """
    within = isinstance(training, Column)
    rows = text_rows(docs.filter(training) if within else training, id_col, text_col)
    words = checkpointed(_summed(rows, "word long", lambda: token_keys))
    model = _fit(rows, words)
    words = words.select("word", (F.col("used") + F.col("apart")).alias("count"))
    most, shared = _frequent(words), docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema[id_col].dataType.simpleString()
    texts = text_rows(docs, id_col, text_col).withColumn("text_hash", F.xxhash64("text"))

    asked = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.lit(True).alias("asked"),
                        (F.coalesce(training, F.lit(False)) if within else F.lit(False)).alias("learned"))
    if not within:
        asked = asked.union(rows.select("text", F.lit(False), F.lit(True)))
    parts = _parts(asked)
    back = 1 + parts // 4

    def gains(row: np.ndarray, bucket: np.ndarray, ratio: np.ndarray) -> pd.DataFrame:
        own, place = np.unique(row, return_inverse=True)
        odds = model.weights / (1 - model.weights)
        gain = np.bincount(place, np.log10(1 + odds[bucket] * ratio), len(own))
        return _split(own, back, row=own, gain=gain.astype(np.float32))

    def add(packed: pd.DataFrame) -> pd.DataFrame:
        own, place = np.unique(_unpacked(packed["row"], np.int64), return_inverse=True)
        return pd.DataFrame({"text_hash": own, "gain": np.bincount(place, _unpacked(packed["gain"], np.float32), len(own))})

    pairs = docs.sparkSession.sparkContext.broadcast((model.contexts, model.pairs))
    paired = _matched(asked.select(F.xxhash64("text").alias("row"), "text", "asked", "learned"), words, most, model.word_chance, parts, pairs,
                      gains, "part int, row binary, gain binary")
    paired = checkpointed(paired.groupBy("part").applyInPandas(add, "text_hash long, gain double"))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for rows, words, text, before, after in _read(batches):
            count = _looked_up(*most.value, words)  # -1: rare or unknown
            context = _looked_up(model.contexts, np.arange(len(model.contexts)), words)
            seen = np.maximum(count, 0)
            alone = np.log10(model.word_chance(seen) * (1 - model.weights[_bucket(seen)]))  # every token is also the context of one other
            values = np.where(count < 0, 0.0, alone)[after]  # the join adds the others
            both = np.flatnonzero((context[before] >= 0) & (context[after] >= 0))
            pair = _looked_up(model.pairs, np.arange(len(model.pairs)), context[before[both]] * len(model.contexts) + context[after[both]])
            values[both[pair >= 0]] += model.pair_gains[pair[pair >= 0]]
            rare = np.flatnonzero(count[after] < 0)
            found, times = np.unique(text[rare] * len(words) + after[rare], return_counts=True)
            cuts = np.searchsorted(found, np.arange(1, len(rows)) * len(words))
            summed = lambda own: np.bincount(text, own, len(rows))
            yield pd.DataFrame({
                "doc_id": rows["doc_id"].array, "text_hash": rows["text_hash"].array, "n_tokens": np.bincount(text, minlength=len(rows)),
                "n_known": summed(count[after] >= 0).astype(np.int64), "above": summed(np.log10(seen + 1)[after]), "score": summed(values),
                "rare": np.split(words[found % len(words)], cuts), "times": np.split(times, cuts)})

    scored = checkpointed(texts.mapInPandas(
        score, f"doc_id {kind}, text_hash long, n_tokens long, n_known long, above double, score double, rare array<long>, times array<long>"))
    scored = scored.withColumn("row", F.monotonically_increasing_id())  # fixed, since the rows are read from the checkpoint
    rare = scored.select("row", F.explode(F.arrays_zip("rare", "times")).alias("r")).select(
        "row", F.col("r.rare").alias("word"), "r.times")
    seen, weights = F.coalesce("count", F.lit(0)), F.array(*map(F.lit, model.weights.tolist()))
    found = rare.join(words, "word", "left").groupBy("row").agg(
        F.sum(F.when(seen > 0, F.col("times")).otherwise(0)).alias("more_known"),
        F.sum(F.col("times") * F.log10(seen + 1)).alias("more_above"),
        F.sum(F.col("times") * F.log10(model.word_chance(seen) * (1 - F.element_at(weights, _bucket_of(seen) + 1)))).alias("more_score"))
    copies = scored.groupBy("text_hash").agg(F.count("*").alias("copies"))  # each added the same to the sum
    paired = paired.join(copies, "text_hash").select("text_hash", (F.col("gain") / F.col("copies")).alias("gain"))
    return scored.join(found, "row", "left").join(paired, "text_hash", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(model.total).cast("long").alias("train_tokens"),
        (F.col("above") + F.coalesce("more_above", F.lit(0.0))
         - F.col("n_tokens") * F.log10(F.lit(float(model.total + model.distinct + 1)))).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0)) + F.coalesce("gain", F.lit(0.0))).alias("score"))


def _looked_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The value of each wanted key in sorted ``keys``, or -1."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], -1)
