"""The operators with production parameters, over the tables of a folder.

Each function takes the session and a folder that holds the tables as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.llm import (decontamination, exact_dedup, language_id, line_dedup, lm_scoring, packing, sentencepiece_text,
                          simhash_dedup, token_counts, toxicity, url_filters)
from portolan.llm.shared import id_fold


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the document that stays for its text."""
    found = exact_dedup.exact_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_tokens(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Token counts of every document under the byte-level vocabulary of 50,000 merges."""
    tokenizer_folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    return token_counts.token_counts(spark, _table(spark, folder, "documents"), f"{tokenizer_folder}/byte_bpe_50k.json")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three of four folds."""
    docs = _table(spark, folder, "documents")
    model = language_id.fit_language_model(docs.filter(id_fold(4) != 2))
    found = language_id.languages(spark, docs, model)
    return found.select("doc_id", (id_fold(4) == 2).alias("held_out"), "lang_pred", "score", "rejected")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return decontamination.benchmark_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def learned_toxicity(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """The toxicity model, learned from two of three folds of the labelled documents."""
    return toxicity.fit_toxicity(_table(spark, folder, "documents").filter(id_fold(3) != 1), _table(spark, folder, "labels"))


#: Documents that score at least this count as toxic.
TOXIC_FROM = 0.7


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document."""
    docs = _table(spark, folder, "documents")
    score = toxicity.toxicity_score(spark, F.col("text"), learned_toxicity(spark, folder))
    scored = docs.select("doc_id", (id_fold(3) == 1).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def sampled_pieces(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """A sampled segmentation of every document into the pieces of a 32,000-piece model."""
    tokenizer_folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    return sentencepiece_text.sampled_pieces(spark, _table(spark, folder, "documents"), f"{tokenizer_folder}/piece_bpe_32k.model")


#: Near duplicates share this many bits but for the radius, over shingles of this many words.
SHINGLE_WORDS, RADIUS = 4, 4


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and the smallest document that near-duplicate links lead to."""
    found = simhash_dedup.near_duplicates(_table(spark, folder, "documents"), SHINGLE_WORDS, RADIUS)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The language-model score of every document, learned from six of seven folds."""
    docs = _table(spark, folder, "documents")
    found = lm_scoring.language_scores(docs, id_fold(7) != 2)
    return found.select("doc_id", (id_fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's URL."""
    return url_filters.url_verdicts(_table(spark, folder, "pages"), URL_RULES)


def fuzzy_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every document, with the line that is kept for it."""
    return line_dedup.fuzzy_lines(_table(spark, folder, "documents"))


#: Tokens of a training sequence.
SEQUENCE_TOKENS = 2048


def packed_documents(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """The place of every document in training sequences, under the word vocabulary of 49,000 pieces."""
    tokenizer_folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    return packing.packed_documents(spark, _table(spark, folder, "documents"), f"{tokenizer_folder}/word_bpe_49k.json", SEQUENCE_TOKENS)
