from __future__ import annotations

import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from llm_texts import prose
from portolan.llm import simhash_dedup
from portolan.llm.components import connected_components
from portolan.llm.exact_dedup import build_filters, exact_duplicates, merge_filters
from portolan.llm.shared import checkpointed, keep_listed
from portolan.llm.simhash_dedup import near_duplicates, near_links, simhash


def components_of(links, nodes):
    """Component of each node by repeated relabelling, the plain way."""
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            m = min(low[a], low[b])
            changed |= low[a] != m or low[b] != m
            low[a] = low[b] = m
    return low


def test_filters_merge_without_loss():
    draw = np.random.default_rng(1)
    keys = draw.integers(0, 2**64, 5000, np.uint64)[draw.integers(0, 900, 4000)]
    parts = defaultdict(list)
    for piece in np.array_split(keys, 7):
        for number, *own in build_filters(piece, np.ones(len(piece), np.int64), 7):
            parts[number].append(own)
    merged = {}
    for number, own in parts.items():
        merged |= dict(zip(*(x.tolist() for x in merge_filters(number, own, 7))))
    found, counts = np.unique(keys, return_counts=True)
    assert merged == dict(zip(found.tolist(), counts.tolist()))


def test_exact_duplicates_on_odd_rows(make_docs, odd_rows):
    rows = exact_duplicates(make_docs(odd_rows)).collect()
    assert len(rows) == len(odd_rows)
    groups = defaultdict(list)
    for doc_id, text in odd_rows:
        groups[text or ""].append(doc_id)
    assert sum(r.kept for r in rows) == len(groups)
    expected = sorted((str(i), str(max((x for x in g if x is not None), default=None)), len(g)) for g in groups.values() for i in g)
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size) for r in rows) == expected


def test_keep_listed_keeps_one_row_of_each_text(make_docs, odd_rows):
    docs = make_docs(odd_rows)
    kept = keep_listed(docs, exact_duplicates(docs).filter("kept"))
    assert kept.columns == docs.columns
    assert sorted((r.text or "") for r in kept.collect()) == sorted({t or "" for _, t in odd_rows})


def test_empty_tables(make_docs):
    assert exact_duplicates(make_docs([])).count() == 0
    assert near_duplicates(make_docs([]), 4, 4).count() == 0


@pytest.mark.parametrize("shape", ["chain", "random", "star"])
def test_components(spark, shape):
    draw = random.Random(5)
    links = {"chain": [(n, n + 1) for n in range(60)], "star": [(0, n) for n in range(1, 40)] + [(99, 98)],
             "random": [(draw.randrange(80), draw.randrange(80)) for _ in range(60)]}[shape]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    low = components_of(links, {n for link in links for n in link})
    assert {(r.node, r.root) for r in found.collect()} == {(n, m) for n, m in low.items() if n != m}


@pytest.mark.parametrize("parts", [2, 6])
def test_links_connect_what_brute_force_connects(spark, parts):
    draw = random.Random(3)
    centres = [draw.getrandbits(64) for _ in range(60)]
    prints = set(centres)
    for centre in centres[:20]:
        prints |= {centre ^ sum(1 << b for b in draw.sample(range(64), draw.randrange(1, 6))) for _ in range(3)}
    crowd = centres[-1]  # many fingerprints that share most of their bits
    prints |= {crowd ^ (1 << a) ^ (1 << b) for a in range(0, 24, 2) for b in range(1, 24, 3)}
    signed = [p - (1 << 64) if p >> 63 else p for p in sorted(prints)]
    links = near_links(spark.createDataFrame([(p,) for p in signed], "fp long"), 4, parts).collect()
    near = lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= 4
    assert all(near(r.a, r.b) for r in links)
    expected = components_of([(a, b) for a in signed for b in signed if a < b and near(a, b)], signed)
    assert components_of([tuple(r) for r in links], signed) == expected


@pytest.mark.parametrize("aside", [0, 32])
def test_links_of_a_crowd_with_few_outside(spark, monkeypatch, aside):
    """Near copies of one text, some of which only a few others link to the rest, are joined without their full balls."""
    monkeypatch.setattr(simhash_dedup, "ASIDE", aside)
    if aside:
        monkeypatch.setattr(simhash_dedup, "_ball_links", lambda *_: pytest.fail("full balls were used"))
    draw = random.Random(8)
    text = draw.getrandbits(62)
    prints = {text ^ sum(1 << b for b in draw.sample(range(32), n)) for n in (1, 2, 5, 6, 7) for _ in range(60 if n < 3 else 6)}
    links = near_links(spark.createDataFrame([(p,) for p in prints], "fp long"), 4).collect()
    near = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 4]
    assert {(min(r), max(r)) for r in links} <= set(near)
    assert components_of([tuple(r) for r in links], prints) == components_of(near, prints)


def test_a_checkpoint_leaves_no_shuffle_files(spark):
    shuffles = lambda: set(Path(spark.conf.get("spark.local.dir", "/tmp")).glob("blockmgr-*/*/shuffle_*.data"))
    before = shuffles()
    kept = checkpointed(spark.range(1000).groupBy((F.col("id") % 100).alias("n")).count())
    assert not shuffles() - before
    assert kept.count() == 100


def test_fingerprint_is_the_majority_of_shingle_hashes():
    import xxhash

    text = "A b C d\te f  g a b c d"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[n : n + 4]).encode(), 42) for n in range(len(words) - 3)]
    assert simhash(text, 4) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash("One two", 4) == xxhash.xxh64_intdigest(b"one two", 42)
    assert simhash(" \n", 4) == 0


def test_near_duplicates(make_docs, odd_rows):
    base = prose(3, 400)
    rows = [*odd_rows, (20, base), (21, base.replace("dawn", "dusk", 1)), (22, base + " end"), (30, prose(4, 400))]
    found = near_duplicates(make_docs(rows), 4, 4).collect()
    assert len(found) == len(rows)
    prints = {t: simhash(t or "", 4) for _, t in rows}
    near = [(a, b) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4]
    texts = list(prints)
    low = components_of([(texts.index(a), texts.index(b)) for a, b in near], range(len(texts)))
    smallest = defaultdict(list)
    for doc_id, text in rows:
        smallest[low[texts.index(text)]].append(doc_id)
    expected = sorted((str(i), str(min((x for x in g if x is not None), default=None))) for g in smallest.values() for i in g)
    assert sorted((str(r.doc_id), str(r.component_id)) for r in found) == expected
