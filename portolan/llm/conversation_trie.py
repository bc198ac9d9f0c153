"""The tree of conversation beginnings, with what sharing them would save.

Every distinct beginning of a conversation is a node. Equal conversations are
collapsed first, so that only one of them is taken apart into its beginnings and
counts for all. Conversations that no other one continues are the leaves. All
other figures are sums over the distinct conversations through a node, so the
tree is built without walking it level by level.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from portolan.arrow_rows import batches_of, rows_of
from portolan.llm.conversations import turns_in_order
from portolan.llm.shared import checkpointed

ROOT = bytes(16)
#: Nodes with more than this share of all nodes as children are looked up in a table of at most as many rows as shares.
HOT_SHARES = 1000
#: Characters of an end list that pass from one task to the next at once.
LIST_PART = 1_000_000


def _beginnings(conv_id, rows: Iterable[tuple]) -> Iterator[tuple]:
    """conv_id, depth, key, parent, before, points and whether it is the end, for each beginning of a conversation.

    The key is a digest of all turns so far; ``before`` adds up the lengths of the turns before the last one."""
    depth, key, parent, before, points = 0, ROOT, None, 0, 0
    for said, _, content, length in rows:
        if said:
            yield conv_id, depth, key, parent, before, points, False
            depth, before, points = depth + 1, before + points, length
            key, parent = hashlib.blake2b(key + content, digest_size=16).digest(), key
    yield conv_id, depth, key, parent, before, points, True


def beginnings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All beginnings of all conversations, the empty one included."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    named = turns.filter(F.col("conv_id").isNotNull())
    ids = None if conversations is None else conversations.filter(F.col("conv_id").isNotNull())
    rows = turns_in_order(named, ids, content=content, points=F.length(text).cast("long"))
    kind = rows.schema["conv_id"].dataType
    schema = pa.schema([("conv_id", to_arrow_type(kind)), ("depth", pa.int64()), ("key", pa.binary()), ("parent", pa.binary()),
                        ("before", pa.int64()), ("points", pa.int64()), ("ends", pa.bool_())])

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = groupby(rows_of(batches), itemgetter(0))
        yield from batches_of((row for conv_id, said in own for row in _beginnings(conv_id, (r[1:] for r in said))), schema)

    return rows.mapInArrow(chain, f"conv_id {kind.simpleString()}, depth long, key binary, parent binary, before long, "
                                  "points long, ends boolean")


def end_digests(ends: DataFrame) -> DataFrame:
    """key and ends_sha256: the digest of the ascending, comma-joined conv_id of each key.

    The ids are sorted over all tasks, so the list of a frequent key is made in
    parts; what one task joins in the end are its parts and not its rows."""
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def joined():
            for key, own in groupby(rows_of(batches), itemgetter(0)):
                held, size, first = [], 0, None
                for _, conv_id, written in own:
                    first = conv_id if not held else first
                    held.append(written)
                    size += len(written) + 1
                    if size > LIST_PART:
                        yield key, first, ",".join(held)
                        held, size = [], 0
                if held:
                    yield key, first, ",".join(held)
        yield from batches_of(joined(), pa.schema([("key", pa.binary()), ("first", to_arrow_type(kind)), ("ids", pa.string())]))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def hashed():
            for key, own in groupby(rows_of(batches), itemgetter(0)):
                digest, comma = hashlib.sha256(), b""
                for _, _, ids in own:
                    digest.update(comma + ids.encode())
                    comma = b","
                yield key, digest.hexdigest()
        yield from batches_of(hashed(), pa.schema([("key", pa.binary()), ("ends_sha256", pa.string())]))

    kind = ends.schema["conv_id"].dataType
    ordered = ends.select("key", "conv_id", F.col("conv_id").cast("string").alias("written"))
    ordered = ordered.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
    lists = ordered.mapInArrow(parts, f"key binary, first {kind.simpleString()}, ids string")
    return lists.repartition("key").sortWithinPartitions("key", "first").mapInArrow(digests, "key binary, ends_sha256 string")


def with_parents(nodes: DataFrame) -> DataFrame:
    """``nodes`` with the conv_id of their parent; parents of very many nodes are looked up apart, so none gathers in a task."""
    fair = nodes.count() // HOT_SHARES
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    hot = parents.filter(F.col("n_children") > fair).drop("n_children")
    usual = parents.filter(F.col("n_children").between(1, fair)).drop("n_children")
    under_hot = nodes.join(F.broadcast(hot), "parent")
    others = nodes.join(F.broadcast(hot.select("parent")), "parent", "left_anti").join(usual, "parent")
    top = nodes.filter(F.col("parent").isNull()).withColumn("parent_conv_id", F.lit(None).cast(nodes.schema["conv_id"].dataType))
    return under_hot.unionByName(others).unionByName(top)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    A node is named by ``conv_id``, the smallest conversation that begins like
    it, and ``depth``, its number of turns; the root has depth 0 and no parent.
    n_convs conversations begin like it, n_children nodes go on from it and
    n_leaves nodes under it (itself included) end without continuation.
    ``saved_tokens`` are the characters that need not be stored again when all
    conversations share the beginnings in this subtree. ``ends_sha256`` is the
    digest of the comma-joined ids of conversations that end here.

    Turns are ordered by number, null first, and those with one number by their
    content. A null role or text counts as empty. Turns without conv_id are left
    out. ``conversations`` may name conversations (conv_id) without turns; they
    end at the root. Without any conversation there are no nodes.
    """
    paths = checkpointed(beginnings(turns, conversations))
    ends = paths.filter("ends")
    sequences = checkpointed(ends.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("number"), F.max(F.col("before") + F.col("points")).alias("total")))
    distinct = checkpointed(paths.join(sequences.select("conv_id", "number", "total"), "conv_id"))

    # A conversation is a leaf if none goes on from its end.
    continued = distinct.filter(~F.col("ends")).select("key").distinct()
    leaves = sequences.join(continued, "key", "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    # The nodes that a conversation is the smallest to pass through are the last ones on its path.
    named = distinct.groupBy("key").agg(F.min("conv_id").alias("conv_id"), F.min("before").alias("before"))
    own = named.groupBy("conv_id").agg(F.min("before").alias("own_before"))
    counted = distinct.join(leaves, "conv_id", "left").join(own, "conv_id", "left")

    # Each node counts for all its conversations but one, which is taken from the conversation that names it.
    stored_once = F.when(F.col("own_before").isNull(), 0).otherwise(F.col("total") - F.greatest("before", "own_before"))
    saved = F.col("number") * (F.col("total") - F.col("before")) - stored_once
    nodes = counted.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"),
        F.sum("number").alias("n_convs"), F.coalesce(F.sum("leaf"), F.lit(0)).alias("n_leaves"), F.sum(saved).alias("saved_tokens"))
    children = nodes.filter(F.col("parent").isNotNull()).groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "key", "left").fillna(0, ["n_children"]).join(end_digests(ends), "key", "left")
    nodes = with_parents(checkpointed(nodes))
    return nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
