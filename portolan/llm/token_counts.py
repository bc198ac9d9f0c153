"""Token counts of whole texts, also of huge ones.

A long text is encoded in overlapping chunks. Where both chunks begin a word of
the tokenizer at the same place, the encodings can be spliced: splitting into
words only looks ahead, so from such a place on both agree with the encoding of
the whole text. An overlap without such a place is widened.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.llm.shared import text_rows

CHUNK, OVERLAP = 1 << 16, 1 << 8


def load_tokenizer(data: str):
    """A tokenizer from its JSON text, without truncation or padding."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(data)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _word_starts(tokenizer, text: str, offset: int) -> tuple[int, dict[int, int]]:
    """The number of tokens, and by place in the text the number of tokens before each word."""
    encoding = tokenizer.encode(text, add_special_tokens=False)
    words, spans = encoding.word_ids, encoding.offsets
    starts = {offset + spans[n][0]: n for n in range(len(words)) if n == 0 or words[n] is None or words[n] != words[n - 1]}
    return len(words), starts


def count_long(tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of ``text``, encoded ``chunk`` characters at a time."""
    # A special token that begins before the end of a chunk must be whole to be seen.
    guard = 2 + max((len(t.content) for t in tokenizer.get_added_tokens_decoder().values()), default=0)
    total, end = 0, chunk
    count, starts = _word_starts(tokenizer, text[:end], 0)
    since = 0  # tokens of the present chunk that belong to the one before
    while end < len(text):
        width = overlap
        while True:
            begin = max(0, end - width)
            following = end + max(chunk, width)
            next_count, next_starts = _word_starts(tokenizer, text[begin:following], begin)
            common = [p for p in next_starts.keys() & starts.keys() if begin < p <= end - guard and starts[p] >= since]
            if common:
                place = max(common)
                total += starts[place] - since
                count, starts, since, end = next_count, next_starts, next_starts[place], following
                break
            if begin == 0:  # the overlap reaches the beginning: this chunk is the whole text so far
                total, count, starts, since, end = 0, next_count, next_starts, 0, following
                break
            width *= 4
    return total + count - since


def token_counts(spark: SparkSession, docs: DataFrame, tokenizer_path: str, limit: int = 512,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes, n_tokens, over_limit (more than ``limit`` tokens).

    No tokens are added; special strings inside a text become special tokens,
    as is the library's default. A null text counts as empty and has none. The
    tokenizer file is read on the driver and sent to the tasks. Other columns
    are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())

    @F.pandas_udf("long")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = load_tokenizer(shared.value)
        for texts in batches:
            texts = texts.tolist()
            out = [0] * len(texts)
            short = [n for n, t in enumerate(texts) if len(t) <= CHUNK]
            for at in range(0, len(short), 256):
                own = short[at : at + 256]
                encodings = tokenizer.encode_batch_fast([texts[n] for n in own], add_special_tokens=False)
                for n, encoding in zip(own, encodings):
                    out[n] = len(encoding)
            for n, text in enumerate(texts):
                if len(text) > CHUNK:
                    out[n] = count_long(tokenizer, text)
            yield pd.Series(out, dtype="int64")

    counted = text_rows(docs, id_col, text_col).select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), counts("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
