"""Fuzzy duplicates of single lines by MinHash.

Every line is signed with the least hash of its letter groups in each of many
bins. Lines that agree in all bins of a band are candidates; their letter groups
are then compared exactly. Distributed union-find joins the pairs that are alike
enough, and one line of each component is kept. Where many lines meet, only some
pairs are compared at first; lines that this leaves apart meet again on their
rarest letter groups, of which lines that are alike must share one.

Signing and comparing run in numpy and Python over Arrow batches; built-in
functions take too long for that many minima. Everything else is DataFrame
operations.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portolan.llm.components import connected_components
from portolan.llm.shared import checkpointed, sized, text_rows

#: Letters in a group, bands, and bins in a band: lines that share 0.8 of their groups meet with a chance above 0.998.
GROUP, BANDS, ROWS = 8, 16, 5
#: Lines that may meet in one band and all be compared; larger groups are split by a second band.
CROWD = 8
_EMPTY = np.uint64(2**64 - 1)
#: Letters whose groups are hashed at a time.
BLOCK = 1 << 20


def _mixed(z: np.ndarray) -> np.ndarray:
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


def _least(line: str) -> np.ndarray:
    """The least hash of the line's letter groups in each bin."""
    bins = np.full(BANDS * ROWS, _EMPTY)
    letters = np.frombuffer(line.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    size = min(GROUP, len(letters))
    for at in range(0, max(1, len(letters) - size + 1), BLOCK):
        part = letters[at : at + BLOCK + size - 1]
        count, hashes = len(part) - size + 1, np.uint64(size)
        for k in range(size):
            hashes = hashes * np.uint64(0x100000001B3) + part[k : k + count]
        hashes = _mixed(hashes)
        np.minimum.at(bins, ((hashes >> np.uint64(32)) * np.uint64(len(bins)) >> np.uint64(32)).astype(np.int64), hashes)
    return bins


def sign(lines: list[str]) -> np.ndarray:
    """One 32-bit key for each line and band. Empty bins borrow from the next full one."""
    bins = np.array([_least(line) for line in lines]).reshape(-1, BANDS * ROWS)
    while (bins == _EMPTY).any():
        bins = np.where(bins == _EMPTY, np.where(np.roll(bins, -1, 1) == _EMPTY, _EMPTY, np.roll(bins, -1, 1) + np.uint64(1)), bins)
    keys = np.zeros((len(lines), BANDS), np.uint64)
    for row in range(ROWS):
        keys = _mixed(keys + bins.reshape(-1, BANDS, ROWS)[:, :, row])
    return (keys >> np.uint64(32)).astype(np.uint32).view(np.int32)


def groups(line: str) -> set[str]:
    return {line[n : n + GROUP] for n in range(max(1, len(line) - GROUP + 1))}


def alike(a: str, b: str) -> float:
    """Jaccard similarity of two lines' letter groups."""
    a, b = groups(a), groups(b)
    return (both := len(a & b)) / (len(a) + len(b) - both)


def _meetings(keyed: DataFrame) -> DataFrame:
    """Rows (line, band, key, members) for every line and band in which it meets another."""
    return keyed.withColumn("members", F.count("*").over(Window.partitionBy("band", "key"))).filter("members > 1")


def _finer(met: DataFrame) -> DataFrame:
    """Rows (line, band, key) that split crowds: lines meet again only if they agree in two of their crowded bands."""
    own = met.filter(F.col("members") > CROWD).groupBy("line").agg(F.array_sort(F.collect_set(F.struct("band", "key"))).alias("own"))
    other = own.select("line", "own", F.posexplode("own").alias("at", "first"))
    other = other.select("line", "first", F.explode(F.expr("slice(own, at + 2, size(own))")).alias("second"))
    return other.select("line", (F.col("first.band") * BANDS + F.col("second.band")).alias("band"),
                        F.xxhash64("first.key", "second.key").alias("key"))


def _candidates(met: DataFrame) -> DataFrame:
    """Pairs (a, b) of lines that meet: all in small groups; in a crowd each line
    with the two before it and with the first. ``_unsettled`` gives the others."""
    order = Window.partitionBy("band", "key").orderBy("line")
    few = [F.when(F.col("members") <= CROWD, F.lag("line", k).over(order)) for k in range(3, CROWD)]
    others = F.array(F.lag("line", 1).over(order), F.lag("line", 2).over(order), F.first("line").over(order), *few)
    return (met.select("line", others.alias("others")).select("line", F.explode("others").alias("other"))
            .filter("other is not null and other != line").select(F.col("line").alias("a"), F.col("other").alias("b")))


def _unsettled(met: DataFrame, roots: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) of lines from crowds that no link connects yet, though they may be alike by ``least``.

    Of two such lines, each has a shared letter group among its rarest ones: if
    all of these were missing in the other line, too few groups would be left.
    """
    crowd = met.filter(F.col("members") > CROWD).join(roots.toDF("line", "root"), "line", "left")
    crowd = checkpointed(crowd.select("band", "key", "line", F.coalesce("root", "line").alias("root")))
    split = crowd.groupBy("band", "key").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low != high")
    lines = crowd.join(split, ["band", "key"], "left_semi").select("line", "root").distinct()

    @F.pandas_udf("array<string>")
    def pieces(own: pd.Series) -> pd.Series:
        return pd.Series([list(groups(line)) for line in own], dtype=object)

    pieces = pieces.asNondeterministic()  # else Spark also runs it below the join, on the lines of no crowd
    found = texts.join(lines, "line").select("line", "root", pieces("own").alias("groups"))
    found = checkpointed(found.select("line", "root", F.size("groups").alias("size"), F.explode("groups").alias("group"))
                         .withColumn("group", F.xxhash64("group")))
    common = found.groupBy("group").agg(F.count("*").alias("lines")).filter("lines > 1")
    ranked = found.join(common, "group", "left").groupBy("line", "root", "size").agg(
        F.array_sort(F.collect_list(F.struct(F.coalesce("lines", F.lit(1)).alias("lines"), "group"))).alias("groups"))
    rarest = F.slice("groups", F.lit(1), (F.col("size") - F.ceil(F.col("size") * least - 1e-6) + 1).cast("int"))
    rare = checkpointed(ranked.select("line", "root", "size", F.explode(rarest).alias("g")).filter("g.lines > 1")
                        .select("line", "root", "size", "g.group"))
    a, b = rare.toDF("a", "root_a", "size_a", "group"), rare.toDF("b", "root_b", "size_b", "group")
    return (a.join(b, "group").filter((F.col("a") < F.col("b")) & (F.col("root_a") != F.col("root_b"))
                                      & (F.least("size_a", "size_b") >= least * F.greatest("size_a", "size_b") - 1e-6))
            .select("a", "b").distinct())


def fuzzy_lines(docs: DataFrame, least: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each line of ``docs`` that isn't blank: doc_id, line_no (from 1), line, keep_doc_id, keep_line_no, kept.

    Lines whose letter groups are alike by ``least`` or more are linked; of all
    that links connect, the one with the smallest id and place is kept. ``line``
    is the hash of the line's text. Null and empty texts have no lines. Of
    repeated rows one counts as the first. Other columns are ignored.
    """
    rows = text_rows(docs, id_col, text_col)
    split = rows.select("doc_id", F.posexplode(F.split("text", "\n")).alias("at", "own")).filter("trim(own) != ''")

    @F.pandas_udf("array<int>")
    def bands(lines: pd.Series) -> pd.Series:
        parts = [sign(lines.iloc[at : at + 2000].tolist()) for at in range(0, len(lines), 2000)]
        return pd.Series([row for part in parts for row in part], dtype=object)

    signed = checkpointed(split.select("doc_id", (F.col("at") + 1).alias("line_no"), F.xxhash64("own").alias("line"),
                                       bands("own").alias("bands")))
    keyed = signed.select("line", "bands").dropDuplicates(["line"]).select("line", F.posexplode("bands").alias("band", "key"))
    met = checkpointed(_meetings(keyed))
    pairs = checkpointed(_candidates(met).union(_candidates(_meetings(_finer(met)))).distinct())
    wanted = sized(checkpointed(met.select("line").distinct()))
    texts = checkpointed(split.select(F.xxhash64("own").alias("line"), "own").join(wanted, "line", "left_semi").dropDuplicates(["line"]))

    @F.pandas_udf("double")
    def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([alike(x, y) for x, y in zip(a, b)], dtype="float64")

    def links(pairs: DataFrame) -> DataFrame:
        return checkpointed(pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
                            .filter(likeness("text_a", "text_b") >= least).select("a", "b"))

    found = links(pairs)
    roots = connected_components(found)
    more = links(_unsettled(met, roots, texts, least))
    if not more.isEmpty():
        roots = connected_components(found.union(more))
    roots = roots.withColumnRenamed("node", "line")
    placed = signed.select("doc_id", "line_no", "line", F.monotonically_increasing_id().alias("row"))  # fixed by the checkpoint
    first = placed.groupBy("line").agg(F.min(F.struct("doc_id", "line_no", "row")).alias("first"))
    first = checkpointed(first.join(roots, "line", "left").select("line", F.coalesce("root", "line").alias("root"), "first"))
    kept = first.groupBy("root").agg(F.min("first").alias("keep"))
    return placed.join(first.select("line", "root").join(kept, "root").select("line", "keep"), "line").select(
        "doc_id", "line_no", "line", F.col("keep.doc_id").alias("keep_doc_id"), F.col("keep.line_no").alias("keep_line_no"),
        (F.col("row") == F.col("keep.row")).alias("kept"))
