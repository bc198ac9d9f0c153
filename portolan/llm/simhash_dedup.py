"""Near duplicates by SimHash, found by hashing balls that meet in the middle.

Two fingerprints that differ in at most ``r`` bits have a common variant within
``r / 2`` bits of both, so fingerprints that emit all those variants meet on one.
Emitting them from all 64 bits costs 2,081 rows a fingerprint for r = 4, so the
same step runs first on parts of the fingerprint: of two halves, one differs in
at most r / 2 bits, and its variants within r / 4 bits are only 33. Sparse
meeting points are settled there by comparing whole fingerprints. At crowded ones
each is compared with a few others, which connects most of a crowd of near copies.
If few of the crowd are left outside its largest component, all are compared with
those few. Only the fingerprints of other crowds emit the full balls; all that meet
on a full variant are within ``r`` bits of each other, so linking each to its
neighbour in order joins the crowd without pairing it off.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portolan.llm.components import connected_components
from portolan.llm.shared import checkpointed, text_rows

SEED = 42
#: Shingles whose bits are counted at a time, which bounds the memory of a very long text.
BLOCK = 1 << 16
#: Distinct fingerprints that may meet on part of the bits before full balls are used.
CROWD = 8
#: Fingerprints outside a crowd's largest component that all of the crowd are compared with. A fingerprint is in at most
#: 66 crowds, so this takes about as many comparisons as its full ball has variants.
ASIDE = 32


def simhash(text: str, words_per_shingle: int) -> int:
    """The unsigned 64-bit fingerprint of ``text``; zero without words."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    size = min(words_per_shingle, len(words))
    starts, ends = (ends - lengths)[: len(words) - size + 1], ends[size - 1 :]
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), BLOCK):
        pieces = zip(starts[at : at + BLOCK].tolist(), ends[at : at + BLOCK].tolist())
        hashes = np.array([digest(joined[s:e], SEED) for s, e in pieces], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def fingerprint(text: Column, words_per_shingle: int) -> Column:
    """SimHash of a text column as a signed long."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t or "", words_per_shingle) for t in texts], np.uint64).view(np.int64))

    return fingerprints(text)


def _part_masks(parts: int) -> list[int]:
    """Masks of which at least one covers no more than half of any differing bits.

    Two parts: each half. Six parts: every four of them, for tables of billions
    of rows, where 32 bits no longer tell fingerprints apart.
    """
    edges = [64 * i // parts for i in range(parts + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(c) for c in combinations(masks, max(1, parts - 2))]


def _signed(number: int) -> int:
    return number - (1 << 64) if number >> 63 else number


def _flips(bits: list[int], most: int) -> list[int]:
    """Every set of at most ``most`` of ``bits``, as a number to combine by exclusive or."""
    return [_signed(sum(1 << b for b in c)) for n in range(most + 1) for c in combinations(bits, n)]


def _variants(flips: list[int]) -> Column:
    return F.explode(F.transform(F.expr(f"array({','.join(f'{f}L' if f != -2**63 else 'shiftleft(1L, 63)' for f in flips)})"),
                                 lambda flip: F.col("fp").bitwiseXOR(flip)))


def near_links(fingerprints: DataFrame, radius: int, parts: int = 2) -> DataFrame:
    """Links (a, b) that connect all distinct ``fp`` within ``radius`` bits of each other."""
    quarter = (radius // 2 + 1) // 2
    met = None
    for number, mask in enumerate(_part_masks(parts)):
        flips = _flips([b for b in range(64) if mask >> b & 1], quarter)
        own = fingerprints.select("fp", F.lit(number).alias("part"), _variants(flips).alias("variant"))
        own = own.withColumn("variant", F.col("variant").bitwiseAND(F.lit(_signed(mask))))
        met = own if met is None else met.unionByName(own)
    together = Window.partitionBy("part", "variant")
    met = met.withColumn("members", F.count("*").over(together)).filter("members > 1")
    before = [F.lag("fp", k).over(together.orderBy("fp")) for k in range(1, CROWD)]
    near = lambda other: F.bit_count(F.col("fp").bitwiseXOR(other)) <= radius
    crowded = F.col("members") > CROWD
    met = checkpointed(met.select("fp", "part", "variant", "members", F.array(*before).alias("before"))
                       .select("fp", F.when(crowded, F.struct("part", "variant")).alias("crowd"),
                               F.filter("before", lambda x: x.isNotNull() & near(x)).alias("near"))
                       .filter("crowd is not null or size(near) > 0").distinct())
    links = met.select("fp", F.explode("near").alias("other")).distinct().toDF("a", "b")
    crowds = met.filter("crowd is not null").select("fp", "crowd")
    if crowds.isEmpty():
        return links
    links = checkpointed(links)
    split = _split(crowds, connected_components(links))
    few = split.filter(F.col("others") <= ASIDE)
    aside = few.filter("root != main").groupBy("crowd").agg(F.collect_list("fp").alias("aside"))
    compared = few.join(aside, "crowd").select("fp", F.explode(F.filter("aside", lambda x: (x != F.col("fp")) & near(x))).alias("other"))
    links = links.union(compared)
    rest = split.filter(F.col("others") > ASIDE).select("fp").distinct()
    return (links if rest.isEmpty() else links.union(_ball_links(rest, radius))).distinct()


def _split(crowds: DataFrame, roots: DataFrame) -> DataFrame:
    """The rows of ``crowds`` (fp, crowd) whose crowd is in several components, with the ``root`` of
    their own and of the largest (``main``), and how many ``others`` of the crowd are outside that."""
    placed = checkpointed(crowds.join(roots.toDF("fp", "root"), "fp", "left").select("fp", "crowd", F.coalesce("root", "fp").alias("root")))
    parts = placed.groupBy("crowd", "root").agg(F.count("*").alias("size"))
    largest = parts.groupBy("crowd").agg(F.max(F.struct("size", "root")).alias("top"), F.sum("size").alias("size"))
    largest = largest.select("crowd", F.col("top.root").alias("main"), (F.col("size") - F.col("top.size")).alias("others"))
    return checkpointed(placed.join(largest.filter("others > 0"), "crowd"))


def _ball_links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links that connect all of ``fingerprints`` within ``radius`` bits of each other, from variants of all 64 bits."""
    full = fingerprints.select("fp", _variants(_flips(list(range(64)), radius // 2 + radius % 2)).alias("variant"))
    full = full.withColumn("other", F.lag("fp").over(Window.partitionBy("variant").orderBy("fp")))
    return full.filter(F.col("other").isNotNull() & (F.bit_count(F.col("fp").bitwiseXOR(F.col("other"))) <= radius)).select("fp", "other")


def near_duplicates(docs: DataFrame, words_per_shingle: int, radius: int, parts: int = 2,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, fp (signed long), text_hash, root, component_id.

    Documents are linked when their fingerprints differ in at most ``radius``
    bits; root is the smallest fingerprint and component_id the smallest id that
    links lead to. Only root tells components apart where ids are null or repeated. A null or empty
    text has fingerprint zero and is linked like any other. Ids that are null
    never name a component unless it has no other. Other columns are ignored.
    """
    rows = text_rows(docs, id_col, text_col)
    rows = checkpointed(rows.select("doc_id", fingerprint(F.col("text"), words_per_shingle).alias("fp"),
                                    F.xxhash64("text").alias("text_hash")))
    distinct = checkpointed(rows.groupBy("fp").agg(F.min("doc_id").alias("low_id")))
    roots = connected_components(near_links(distinct, radius, parts))
    owned = distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    owned = checkpointed(owned.select("fp", "root", "low_id"))
    named = owned.groupBy("root").agg(F.min("low_id").alias("component_id"))
    return rows.join(owned.select("fp", "root").join(named, "root"), "fp").select("doc_id", "fp", "text_hash", "root", "component_id")
