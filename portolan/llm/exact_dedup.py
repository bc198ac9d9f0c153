"""Exact duplicates through counting quotient filters.

Every partition summarises its text fingerprints in a counting quotient
filter: a fingerprint is cut into a quotient, which is stored only as the
length of its run, and a remainder, kept in sorted order with a count. Filters
of the same fingerprint range merge without loss by merging their sorted
remainders. Only fingerprints that the merged filters count more than once can
belong to equal texts; those texts are compared byte by byte.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.llm.shared import checkpointed, sized, text_rows

#: Entries a task gathers before it writes its filters, and the aim for a merged range.
FILTER_ENTRIES = 1_000_000
QUOTIENT_BITS = 8
FILTER = "range int, runs binary, remainders binary, counts binary"


def build_filters(keys: np.ndarray, counts: np.ndarray, range_bits: int) -> Iterator[tuple]:
    """One filter for each range (the top ``range_bits``) of the 64-bit ``keys``."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.array([], int)
    keys, counts = keys[first], np.add.reduceat(counts, first) if len(first) else counts
    rest = 64 - range_bits - QUOTIENT_BITS
    ranges = keys >> np.uint64(64 - range_bits)
    quotients = (keys >> np.uint64(rest)) & np.uint64(2**QUOTIENT_BITS - 1)
    remainders = keys & np.uint64(2**rest - 1)
    starts = np.flatnonzero(np.concatenate(([True], ranges[1:] != ranges[:-1]))) if len(keys) else []
    for start, end in zip(starts, [*starts[1:], len(keys)]):
        runs = np.bincount(quotients[start:end].astype(np.int64), minlength=2**QUOTIENT_BITS)
        yield (int(ranges[start]), runs.astype("<u4").tobytes(), remainders[start:end].astype("<u8").tobytes(),
               counts[start:end].astype("<i8").tobytes())


def merge_filters(number: int, filters: list[tuple[bytes, bytes, bytes]], range_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit keys and summed counts of filters of one range."""
    rest = 64 - range_bits - QUOTIENT_BITS
    keys, counts = [], []
    for runs, remainders, own in filters:
        quotients = np.repeat(np.arange(2**QUOTIENT_BITS, dtype=np.uint64), np.frombuffer(runs, "<u4"))
        keys.append((quotients << np.uint64(rest)) | np.frombuffer(remainders, "<u8"))
        counts.append(np.frombuffer(own, "<i8"))
    keys, counts = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(keys, kind="stable")  # runs that are sorted already merge in linear time
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first] | np.uint64(number << (64 - range_bits)), np.add.reduceat(counts, first)


def repeated_fingerprints(fingerprints: DataFrame, rows: int) -> DataFrame:
    """Fingerprints (column ``fingerprint``, counted by ``copies``) whose total exceeds one.

    ``rows`` sizes the ranges, so that one merge holds about FILTER_ENTRIES
    entries however large the input is.
    """
    range_bits = max(7, math.ceil(math.log2(max(1, rows) / FILTER_ENTRIES)) if rows else 7)

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, counts, held = [], [], 0
        for batch in batches:
            keys.append(batch["fingerprint"].to_numpy(np.int64).view(np.uint64))
            counts.append(batch["copies"].to_numpy(np.int64))
            held += len(batch)
            if held >= FILTER_ENTRIES:
                yield pd.DataFrame(build_filters(np.concatenate(keys), np.concatenate(counts), range_bits),
                                   columns=["range", "runs", "remainders", "counts"])
                keys, counts, held = [], [], 0
        if held:
            yield pd.DataFrame(build_filters(np.concatenate(keys), np.concatenate(counts), range_bits),
                               columns=["range", "runs", "remainders", "counts"])

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        filters = list(zip(group["runs"], group["remainders"], group["counts"]))
        keys, counts = merge_filters(int(group["range"].iloc[0]), filters, range_bits)
        return pd.DataFrame({"fingerprint": keys[counts > 1].view(np.int64)})

    return (fingerprints.select("fingerprint", "copies").mapInPandas(build, FILTER)
            .groupBy("range").applyInPandas(merge, "fingerprint long"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256, text_hash, copies.

    Of equal texts the row with the largest id is kept. A null text counts as
    empty. A null id is smaller than any other. Of rows that repeat both id and
    text (``copies`` of them) exactly one can be kept. Other columns are ignored.
    """
    rows = text_rows(docs, id_col, text_col)
    ids = checkpointed(
        rows.select("doc_id", F.xxhash64("text").alias("fingerprint"), F.sha2("text", 256).alias("text_sha256"))
        .groupBy("doc_id", "fingerprint", "text_sha256").agg(F.count("*").alias("copies")))
    repeated = sized(checkpointed(repeated_fingerprints(ids, ids.count())))
    equal = (
        rows.withColumn("fingerprint", F.xxhash64("text")).join(repeated, "fingerprint", "left_semi")
        .groupBy("text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    copy = F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))).alias("copy")
    return (
        ids.join(equal, "text_sha256", "left")
        .select("doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
                F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
                "text_sha256", F.col("fingerprint").alias("text_hash"), "copies", copy)
        .select("doc_id", "keep_id", "group_size",
                (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
                "text_sha256", "text_hash", "copies"))
