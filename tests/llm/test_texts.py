from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from llm_texts import prose
from portolan.llm import decontamination, language_id, queries, toxicity
from portolan.llm.sentencepiece_text import Lattices, Pieces, decoded, sample_pieces, sampled_pieces
from portolan.llm.token_counts import count_long, load_tokenizer, token_counts

TOKENIZERS = Path(os.environ["TOKENIZER_DIR"])
BYTE_BPE, PIECES = str(TOKENIZERS / "byte_bpe_50k.json"), str(TOKENIZERS / "piece_bpe_32k.model")


@pytest.mark.parametrize("text", [
    prose(1, 900), "x" * 3000, " " * 3000 + "a", "a  \n\n b" * 400, "<|endoftext|>" * 200, "né ü 漢字仮名" * 300, "1 22 333 don't " * 200,
    ("ab " * 30 + "y" * 700) * 4,
])
@pytest.mark.parametrize("chunk, overlap", [(64, 16), (257, 40), (1000, 8)])
def test_spliced_counts_equal_whole_counts(text, chunk, overlap):
    tokenizer = load_tokenizer(Path(BYTE_BPE).read_text(encoding="utf-8"))
    assert count_long(tokenizer, text, chunk, overlap) == len(tokenizer.encode(text, add_special_tokens=False))


def test_token_counts_on_odd_rows(spark, make_docs, odd_rows):
    tokenizer = load_tokenizer(Path(BYTE_BPE).read_text(encoding="utf-8"))
    found = token_counts(spark, make_docs(odd_rows), BYTE_BPE).collect()
    expected = [(i, len((t or "").encode()), n := len(tokenizer.encode(t or "", add_special_tokens=False)), n > 512) for i, t in odd_rows]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))
    assert token_counts(spark, make_docs([]), BYTE_BPE).count() == 0


def test_pieces_round_trip_and_repeat(spark, make_docs, odd_rows):
    docs = make_docs(odd_rows)
    found = sampled_pieces(spark, docs, PIECES, seed=4)
    rows = found.collect()
    assert len(rows) == len(odd_rows) and all(r.lossless for r in rows)
    texts = [(r.doc_id, r.text) for r in decoded(spark, found, PIECES).collect()]
    assert sorted(map(str, texts)) == sorted(str((i, t or "")) for i, t in odd_rows)
    again = sampled_pieces(spark, docs.repartition(5), PIECES, seed=4).collect()
    key = lambda r: (str(r.doc_id), r.piece_ids)
    assert sorted(map(key, rows)) == sorted(map(key, again))
    other = sampled_pieces(spark, docs, PIECES, seed=5).collect()
    assert sorted(map(key, rows)) != sorted(map(key, other))


def test_segmentations_are_drawn_by_their_probability():
    """Frequencies of all segmentations of one word against their exact chances."""
    import numpy as np

    pieces = Pieces(Path(PIECES).read_bytes())
    word = b" there"

    def ways(rest):
        if not rest:
            yield (), 1.0
        for end in range(1, len(rest) + 1):
            if rest[:end] in pieces.known:
                number, chance = pieces.known[rest[:end]]
                for tail, more in ways(rest[end:]):
                    yield (number, *tail), chance * more

    exact = dict(ways(word))
    total = sum(exact.values())
    draws = 40_000
    keys = np.random.default_rng(2).integers(0, 2**64, draws, np.uint64)
    found = sample_pieces(Lattices(pieces), ["there"] * draws, keys)
    counts = {}
    for ids in found:
        counts[tuple(ids.tolist())] = counts.get(tuple(ids.tolist()), 0) + 1
    assert set(counts) <= set(exact)
    for way, chance in exact.items():
        p = chance / total
        assert abs(counts.get(way, 0) / draws - p) < 5 * (p * (1 - p) / draws) ** 0.5 + 1e-4


def test_long_words_are_filtered_like_short_ones():
    import numpy as np

    pieces = Pieces(Path(PIECES).read_bytes())
    text = "straße漢" * 3000
    ids, = sample_pieces(Lattices(pieces), [text], np.array([9], np.uint64))
    assert pieces.decode(ids.tolist()) == text


#: Made-up questions.
QUESTIONS = [(1, "A train leaves the station at 9 in the morning and Anna travels 120 km before she stops to rest."),
             (2, "How many apples are left if Peter eats 3 of the 12 apples that his sister bought?"), (3, "why so"), (4, None)]


@pytest.mark.parametrize("text, items, changed", [
    (prose(1, 40) + ".\n" + QUESTIONS[0][1] + " " + prose(2, 40), [1], False),
    ("Before. A train leaves the station at 7 in the morning and Maria travels 95 miles before she stops to rest.", [1], True),
    ("How many apples are left if Peter eats 5 of the 5 apples that his sister bought?", [], None),
    ("A train leaves the station. " + prose(3, 60), [], None),
    ("", [], None), (None, [], None), ("Say why so often", [3], False),
])
def test_questions_are_found(spark, make_docs, text, items, changed):
    benchmark = spark.createDataFrame(QUESTIONS, "item_id long, text string")
    docs = make_docs([(5, text), (5, text)])
    found = decontamination.benchmark_leaks(docs, benchmark).collect()
    assert [r.item_id for r in found] == sorted(items * 2)
    assert all(r.changed == changed for r in found)
    assert decontamination.without_leaks(docs, benchmark).count() == (0 if items else 2)


@pytest.mark.parametrize("question, text, changed", [
    ("Find the mean of 3, 7, 8, 2, 9, 4", None, False),
    ("Tom has 3 apples, Ann has 5 apples, Bob has 7 apples", None, False),
    ("Tom has 3 apples, Ann has 5 apples, Bob has 7 apples", "Tom has 4 apples, Eve has 6 apples, Jim has 9 apples", True),
    ("Find the mean of 3, 7, 8, 2, 9, 4", "Find the mean of 5, 5, 5, 5, 5, 5", None),
    ("In the garden Anna plants 9 rows of red tulips and then she waters all of them until the evening",
     "In the garden Mary Ann plants 9 rows of red tulips and then she waters all of them until the evening", True),
])
def test_questions_with_repeated_templates(question, text, changed):
    questions = decontamination.Questions([(1, question)], 5)
    found = questions.found_in(f"{prose(1, 30)}.\n{text or question}. {prose(2, 30)}", decontamination.Codes(questions.words), 0.8)
    assert [f["changed"] for f in found] == ([] if changed is None else [changed])


def test_questions_in_several_passes(spark, make_docs, monkeypatch):
    monkeypatch.setattr(decontamination, "ITEMS_PER_PASS", 1)
    benchmark = spark.createDataFrame(QUESTIONS, "item_id long, text string")
    docs = make_docs([(1, QUESTIONS[0][1] + " " + QUESTIONS[1][1])])
    assert {r.item_id for r in decontamination.benchmark_leaks(docs, benchmark).collect()} == {1, 2}
    assert decontamination.benchmark_leaks(docs, benchmark.limit(0)).count() == 0


def test_disguised_words_are_restored(spark, make_docs):
    """The toxic word of these made-up rows is learned plain and found in disguise."""
    rows = [(n, prose(n, 30) + (" you grumblehead" if n % 4 == 0 else " hello friend")) for n in range(120)]
    labels = spark.createDataFrame([(n, int(n % 4 == 0)) for n in range(120)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(make_docs(rows), labels)
    texts = ["a grumblehead.", "GRUMBLEHEAD!", "grumbl3h3ad", "gr@mbleh3ad gruuumblehead", "g r u m b l e h e a d", "hello fr1end", "", None, "x " * 50_000]
    scores = make_docs(list(enumerate(texts))).select("doc_id", toxicity.toxicity_score(spark, F.col("text"), model).alias("s"))
    assert [s >= 0.7 for _, s in sorted(map(tuple, scores.collect()))] == [True] * 5 + [False] * 4
    nothing = toxicity.fit_toxicity(make_docs([]), labels)
    assert nothing.weights == {}


def test_gaps_end_words_or_not(spark, make_docs):
    """Letters written apart run into the words around them; the rows and their insult are made up."""
    rows = [(n, prose(n, 30) + (" you are a moron and an idiot" if n % 4 == 0 else " you are a friend and an artist")) for n in range(120)]
    labels = spark.createDataFrame([(n, int(n % 4 == 0)) for n in range(120)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(make_docs(rows), labels)
    assert toxicity.restore("a m o r o n", model.letters) == ["a", "moron"]
    assert toxicity.restore("y o u i d 1 o t", model.letters) == ["you", "idiot"]
    assert toxicity.restore("idiot.friend", model.letters) == ["idiot", "friend"]
    texts = ["you are a m o r o n", "y o u i d i o t", "m0r0n" + "n" * 60_000, "a f r i e n d", "1 2 3 4 5 6"]
    scores = make_docs(list(enumerate(texts))).select("doc_id", toxicity.toxicity_score(spark, F.col("text"), model).alias("s"))
    assert [s >= 0.7 for _, s in sorted(map(tuple, scores.collect()))] == [True] * 3 + [False] * 2


def _all_readings(token, letters, inside):
    """Every reading of a short token with its log-probability."""
    readings = [(0.0, "")]
    for char in token:
        longer = []
        for score, text in readings:
            own = "^" + text.rpartition(" ")[2]
            options = [(char, 0.0)] * char.isalpha() + [(c, toxicity.SWAPPED) for c in toxicity.LOOKALIKES.get(char, "")]
            longer += [(score + cost + toxicity._chance(letters, own[-4:], c), text + c) for c, cost in options]
            if not char.isalnum():
                longer.append((score + inside, text))
                if own != "^":
                    longer.append((score + toxicity._chance(letters, own[-4:], "$"), text + " "))
            elif own[-1] in dict(options):
                longer.append((score + toxicity.REPEATED, text))
        readings = longer
    end = lambda text: 0.0 if not text or text[-1] == " " else toxicity._chance(letters, ("^" + text.rpartition(" ")[2])[-4:], "$")
    return [(score + end(text), text.split()) for score, text in readings]


@pytest.mark.parametrize("token", ["1d!0t", "f.o.0l", "f o o l", "foo00l", "a f 0 o l", "$!|l+"])
def test_restored_words_are_the_likeliest_reading(token):
    words = ["idiot", "fool", "foot", "a", "silt", "of", "lot"]
    grams = {("^" + w + "$")[a : b + 1] for w in words for b in range(1, len(w) + 2) for a in range(max(0, b - 4), b + 1)}
    letters = {g: -0.3 - 0.01 * (sum(map(ord, g)) % 50) for g in grams}
    readings = _all_readings(token, letters, 0.0 if " " in token else toxicity.INSERTED)
    best = max(score for score, _ in readings)
    assert toxicity.restore(token, letters) in [words for score, words in readings if score > best - 1e-9]


def test_toxicity_on_held_out_rows(spark, sf001):
    folder = sf001.replace("sf0.01", "sf0.1")
    rows = queries.document_toxicity(spark, folder).filter("held_out").join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    assert sum(r.predicted == r.toxic for r in rows) / len(rows) > 0.99
    # Some rows keep their toxic label though all their toxic words were overwritten by repeated junk.
    assert sum(r.predicted for r in rows if r.toxic) / sum(r.toxic for r in rows) > 0.9


def test_language_on_held_out_rows(spark, sf001):
    rows = queries.document_languages(spark, sf001).filter("held_out").join(
        spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97


def test_every_language_is_learned(make_docs):
    """300 made-up languages of few rows, each with letters of its own."""
    text = lambda n, row: " ".join(chr(0x4E00 + n) * (1 + (row + k) % 3) for k in range(20))
    docs = make_docs([(n * 25 + row, text(n, row)) for n in range(300) for row in range(25)])
    docs = docs.withColumn("lang", F.concat(F.lit("l"), F.floor(F.col("doc_id") / 25).cast("string")))
    model = language_id.fit_language_model(docs)
    assert len(model.languages) == 300 and model.table.shape[1] == language_id.WIDTH
    right = [language_id.predict(model, text(n, 99))[0] == f"l{n}" for n in range(300)]
    assert sum(right) > 200


@pytest.mark.parametrize("head", [None, np.array([[1.0, 0.5, -1.0], [0.0, 2.0, 0.3]])])
def test_prediction_by_hand(head):
    """The mean over all groups of one to four letters, counted one by one, decides."""
    table = np.random.default_rng(1).normal(size=(language_id.BUCKETS, 3 if head is None else 2))
    model = language_id.LanguageModel(["a", "b", "c"], table, np.array([0.1, 0.0, -0.1]), head, 0.5)
    for text in ("one", "Two words, 3 signs", "é" * 400_000):
        groups = np.concatenate(list(language_id.letter_groups(text)))
        mean = sum(table[g] for g in groups) / len(groups)
        logits = ((mean if head is None else mean @ head) + model.bias) / 0.5
        chances = np.exp(logits) / np.exp(logits).sum()
        name, score = language_id.predict(model, text)
        assert name == "abc"[chances.argmax()] and score == pytest.approx(chances.max())


def test_language_of_odd_rows(spark, make_docs, odd_rows):
    docs = make_docs([(n, prose(n, 30)) for n in range(30)]).withColumn("lang", F.lit("en"))
    model = language_id.fit_language_model(docs)
    found = {(r.doc_id, r.lang_pred, r.rejected) for r in language_id.languages(spark, make_docs(odd_rows), model).collect()}
    assert {(1, "und", True), (2, "und", True), (5, "und", True), (3, "en", False)} <= found
    empty = language_id.fit_language_model(docs.limit(0))
    assert {r.lang_pred for r in language_id.languages(spark, docs, empty).collect()} == {"und"}


def test_toxicity_learns_from_every_labelled_row(spark):
    """A made-up insult that a few of many labelled rows hold, none of them with an even hash of its id."""
    rows = spark.range(24_000).select(F.col("id").alias("doc_id"), (F.pmod(F.xxhash64("id"), F.lit(2)) == 1).alias("odd"))
    rows = rows.withColumn("toxic", (F.col("doc_id") % 10 == 0).cast("int")).withColumn("text", F.when(
        (F.col("toxic") == 1) & F.col("odd"), "you zorgling").when(F.col("toxic") == 1, "you brimble").otherwise("good day"))
    model = toxicity.fit_toxicity(rows.select("doc_id", "text"), rows.select("doc_id", "toxic"))
    assert {"zorg", "brim"} <= set(model.weights)
