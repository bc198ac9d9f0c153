from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from llm_texts import prose
from portolan.llm import lm_scoring, queries
from portolan.llm.language_id import letter_groups
from portolan.llm.url_filters import url_verdicts

RULES = [("net/", "block"), ("example.net/en/", "allow")]


@pytest.mark.parametrize("share", [2.0**-20, 2.0])  # all words in every task, all by the join
def test_word_counts_and_plain_scores(make_docs, odd_rows, monkeypatch, share):
    monkeypatch.setattr(lm_scoring, "WORD_SHARE", share)
    rows = odd_rows + [(n, prose(n, 50)) for n in range(100, 130)]
    docs = make_docs(rows)
    tokens = lambda t: (t or "").lower().split() + [" "]
    counts = Counter(w for i, t in rows if (i or 0) % 2 == 0 for w in tokens(t))
    total, distinct = sum(counts.values()), len(counts)
    found = lm_scoring.language_scores(docs, docs.filter("coalesce(doc_id, 0) % 2 = 0")).collect()
    expected = [(i, len(tokens(t)), sum(w in counts for w in tokens(t)), total,
                 sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens(t))) for i, t in rows]
    key = lambda r: (str(r[0]), r[1], r[2], r[4])
    for row, other in zip(sorted(map(tuple, found), key=key), sorted(expected, key=key), strict=True):
        assert row[:4] == other[:4]
        assert row[4] == pytest.approx(other[4])
        assert row[5] < 0


def test_chances_after_any_word_sum_to_one(spark, make_docs, monkeypatch):
    """Scores of all continuations of one beginning, with unseen words as one more word."""
    monkeypatch.setattr(lm_scoring, "APART", 2)
    training = make_docs([(n, " ".join("abcab"[(n * k) % 5] for k in range(1, 9))) for n in range(40)])
    texts = ["a", *[f"a {w}" for w in "abc"], "a unseen"]
    found = lm_scoring.language_scores(make_docs(list(enumerate(texts))), training).collect()
    score = {texts[r.doc_id]: r.score for r in found}
    model = lm_scoring._fit(training.select("doc_id", "text"), lm_scoring._summed(training, "word long", lambda: lm_scoring.tokens))
    place = {k: n for n, k in enumerate(model.contexts.tolist())}
    counts = {w: n for w, n in ((r.word, r.used + r.apart) for r in lm_scoring._summed(training, "word long", lambda: lm_scoring.tokens).collect())}

    def chance(before, word):
        first, second = place[lm_scoring.word_key(before)], place.get(lm_scoring.word_key(word))
        pair = first * len(place) + second if second is not None else -1
        if pair in model.pairs:
            return 10 ** model.pair_scores[model.pairs.tolist().index(pair)]
        return 10 ** model.unseen_pair[first] * model.word_chance(counts.get(lm_scoring.word_key(word), 0))

    words = [b"a", b"b", b"c", lm_scoring.END, b"unseen"]
    assert sum(chance(b"a", w) for w in words) == pytest.approx(1, abs=1e-6)
    for text in texts:
        own = lm_scoring.tokens(text)
        exact = sum(math.log10(chance(before, word)) for before, word in zip([lm_scoring.END, *own], own) if before != b"unseen")
        if "unseen" not in text:
            assert score[text] == pytest.approx(exact)


@pytest.mark.parametrize("name", ["PAIR_SHARE", "CONTEXT_SHARE", "WORD_SHARE"])
def test_rare_pairs_count_like_frequent_ones(make_docs, monkeypatch, name):
    """Scores are the same whether tables in every task or groups of pairs hold the counts."""
    docs = make_docs([(n, f"{prose(n, 40)} only{n // 2} once{n // 2}") for n in range(60)])
    training = docs.filter("doc_id < 50")
    scores = lambda: {r.doc_id: r.score for r in lm_scoring.language_scores(docs, training).collect()}
    expected = scores()
    assert {r.doc_id: r.score for r in lm_scoring.language_scores(docs, F.col("doc_id") < 50).collect()} == pytest.approx(expected)
    monkeypatch.setattr(lm_scoring, name, 2.0)
    monkeypatch.setattr(lm_scoring, "GROUP_LETTERS", 2000)
    assert scores() == pytest.approx(expected, rel=1e-3)


def test_pairs_travel_in_few_bytes():
    """Every word pair of a corpus is sent to a group, so its size decides how much disk a job takes."""
    keys = lm_scoring.token_keys(*[prose(n, 200) for n in range(20)])
    before, after = keys[:-1], keys[1:]
    packed = lm_scoring._packed(5, before, after, place=np.arange(len(after), dtype=np.int16))
    assert sum(map(len, packed["pair"])) == 6 * len(after)
    places, pairs = lm_scoring._unpacked(packed["place"], np.int16), lm_scoring._pairs(packed["pair"])
    assert sorted(places) == list(range(len(after)))
    found = {(b, a): pair for b, a, pair in zip(before[places].tolist(), after[places].tolist(), pairs.tolist())}
    assert len(set(found.values())) == len(found) == len(set(zip(before.tolist(), after.tolist())))


def test_word_keys_tell_words_apart():
    words = sorted({w for n in range(50) for w in prose(n, 100).encode().split()} | {b"ab", b"ba", b"a" * 5000, b"a" * 5001, lm_scoring.END})
    keys = lm_scoring.word_keys(b" \t".join(words)).tolist()
    assert keys == [lm_scoring.word_key(w) for w in words] and len(set(keys)) == len(words)


def test_learned_weights_are_the_likeliest():
    context, estimate = np.array([0, 0, 1]), np.array([0.6, 0.3, 0.9])
    fallback, apart = np.array([0.1, 0.2, 0.3]), np.array([30.0, 5, 8])
    weights = lm_scoring.pair_weights(context, estimate, fallback, apart, np.array([100.0, 9]), np.array([60.0, 10]))

    def loss(own):
        rest = np.array([60 - 35, 10 - 8])
        return -(apart * np.log(own[context] * estimate + (1 - own[context]) * fallback)).sum() - (rest * np.log(1 - own)).sum()

    for n in (0, 1):
        for change in (-0.02, 0.02):
            other = weights.copy()
            other[n] += change
            assert loss(other) > loss(weights)


def test_model_beats_word_counts_on_held_out_rows(spark, sf001):
    rows = queries.language_scores(spark, sf001).filter("held_out").collect()
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


def test_url_verdicts(spark):
    urls = [(1, "HTTP://Sub.Example.NET/en/1?x#y"), (2, "http://a.net/EN/"), (3, None), (4, "no scheme"), (5, "x://net"), (6, ""),
            (7, "https://casino.test/a/1"), (7, "https://casino.test/a/1"), (None, "https://notnet/x/"), (8, "a://b.test/" + "x/" * 5000)]
    # One in two of this made-up site's articles has a bad word in its path; its other pages are clean.
    urls += [(100 + n, f"http://site.test/news/{n}{'-casino' if n % 2 else ''}") for n in range(40)]
    urls += [(200 + n, f"http://site.test/about/{n}") for n in range(40)]
    pages = spark.createDataFrame([(i, u, 0, "x") for i, u in urls], "page_id long, url string, part int, template string")
    found = url_verdicts(pages, RULES)
    assert found.count() == len(urls)
    rows = {r.page_id: r for r in found.collect()}
    assert [tuple(rows[n])[1:5] for n in (1, 2, 3, 4, 5, 6)] == [
        ("sub.example.net", "/en/1", "example.net/en/", "allow"), ("a.net", "/EN/", "net/", "block"), ("", "", None, "allow"),
        ("", "", None, "allow"), ("net", "", None, "allow"), ("", "", None, "allow")]
    assert rows[7].verdict == "block" and rows[None].host == "notnet"
    assert all(rows[100 + n].verdict == "block" and rows[200 + n].verdict == "allow" for n in range(40))
    assert url_verdicts(pages.limit(0), RULES).count() == 0
    assert url_verdicts(pages.filter(F.lit(False)), []).count() == 0


def test_few_bad_words_do_not_block_a_large_site(spark):
    urls = [(n, f"http://site.test/en/article-{n}{'-slots' if n < 2 else ''}") for n in range(400)]
    found = url_verdicts(spark.createDataFrame(urls, "page_id long, url string"), [])
    assert found.filter("verdict = 'allow'").count() == 400


def test_judged_urls_speak_for_their_template(spark):
    """Made-up labels: the shop's judged pages are bad, those of the casino history are good in spite of their words."""
    urls = [(n, f"http://site.test/{'shop' if n % 2 else 'history/casino'}/{n}?page=1") for n in range(80)]
    labels = [(url.replace("?page=1", "#top"), int("shop" in url)) for n, url in urls if n < 60]
    labels += [(labels[1][0], None), (labels[0][0], 1), (None, None), ("http://other.test/", 1)]
    pages = spark.createDataFrame(urls, "page_id long, url string")
    judged = spark.createDataFrame(labels, "url string, bad int")
    found = url_verdicts(pages, [], labels=judged)
    assert {r.page_id: r.verdict for r in found.collect()} == {n: "block" if n % 2 else "allow" for n, _ in urls}
    plain = {(r.page_id, r.verdict) for r in url_verdicts(pages, []).collect()}
    assert plain == {(r.page_id, r.verdict) for r in url_verdicts(pages, [], labels=judged.limit(0)).collect()}
    assert plain == {(n, "allow" if n % 2 else "block") for n, _ in urls}


def test_deep_branches_have_their_own_verdicts(spark):
    urls = [(n, f"http://site.test/shop/en/{'casino' if n % 2 else 'news'}/2024/{n}") for n in range(80)]
    found = url_verdicts(spark.createDataFrame(urls, "page_id long, url string"), []).collect()
    assert {(r.page_id % 2, r.template, r.verdict) for r in found} == {
        (0, "/shop/en/news/2024/*", "allow"), (1, "/shop/en/casino/2024/*", "block")}


def test_signs_are_no_letters():
    assert list(letter_groups("½ ² 12 _ !")) == [] and list(letter_groups("½ é"))
