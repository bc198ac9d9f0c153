"""From raw documents to training sequences, stage by stage.

Toxic documents go first, then exact and near copies (one document of each group
stays) and documents that hold benchmark questions. What is left is encoded into
subword pieces. Every stage reads what the one before it kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.llm import decontamination, exact_dedup, sentencepiece_text, simhash_dedup, toxicity
from portolan.llm.queries import RADIUS, SHINGLE_WORDS, TOXIC_FROM, learned_toxicity
from portolan.llm.shared import keep_listed
from portolan.session import work_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    score = toxicity.toxicity_score(spark, F.col("text"), learned_toxicity(spark, sf_dir))
    return docs.filter(score < TOXIC_FROM)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts, the document with the largest id stays."""
    return keep_listed(docs, exact_dedup.exact_duplicates(docs).filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id stays; one without an id only if none has any."""
    found = simhash_dedup.near_duplicates(docs, SHINGLE_WORDS, RADIUS)
    first = (found.groupBy("root", "doc_id", "text_hash").agg(F.count("*").alias("copies"))
             .groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash", "copies")).alias("kept")))
    return keep_listed(docs, first.select("kept.doc_id", "kept.text_hash", "kept.copies"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontamination.without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentencepiece_text.sampled_pieces(spark, docs, model)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages over ``documents``; each stage is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = work_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
