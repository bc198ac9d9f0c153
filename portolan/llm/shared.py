"""Helpers that several text operators use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.session import ensure_checkpoint_dir

#: Most rows of a key table that is sent to every executor; larger ones are joined by a shuffle.
BROADCAST_ROWS = 500_000
#: Makes Spark remove the shuffle files of a query once it has ended.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpointed(frame: DataFrame) -> DataFrame:
    """``frame`` computed once and kept in the shared checkpoint folder, so a
    lost executor costs a read and not the whole lineage.

    Nothing reads its shuffle files after that. They are removed at once, so a
    job of many steps takes the disk of its largest step and not of all."""
    spark = frame.sparkSession
    ensure_checkpoint_dir(spark)
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        return frame.select("*").checkpoint()  # a new query, since one keeps the setting it began with
    finally:
        spark.conf.set(FREE_SHUFFLES, before)


def sized(keys: DataFrame) -> DataFrame:
    """``keys`` (checkpointed) with a broadcast hint if its counted rows allow it."""
    return F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys


def text_rows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and the whole text of every row; a null text counts as empty."""
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def id_fold(folds: int, id_col: str = "doc_id") -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``; a null id is in fold 0."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds, F.lit(0))


def keep_listed(docs: DataFrame, listed: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose (doc_id, text_hash) is in ``listed``, one row for each.

    ``listed`` has doc_id, text_hash and ``copies``, the number of rows of
    ``docs`` that share both. Only where copies exceed one is there anything
    to choose between, so only those rows are grouped.
    """
    names = docs.columns
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), F.col(id_col).alias("doc_id"),
                        F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("text_hash"))
    single, several = listed.filter("copies = 1"), listed.filter("copies > 1")

    def chosen(keys: DataFrame) -> DataFrame:
        keys = keys.select(F.col("doc_id").alias("k_id"), F.col("text_hash").alias("k_hash"))
        return keyed.join(keys, F.col("doc_id").eqNullSafe(F.col("k_id")) & (F.col("text_hash") == F.col("k_hash")),
                          "left_semi")

    kept = chosen(single)
    if not several.isEmpty():
        kept = kept.unionByName(chosen(several).dropDuplicates(["doc_id", "text_hash"]))
    return kept.select("row.*")
