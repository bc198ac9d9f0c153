"""Small tables for the text operators' tests. All texts are made up."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents (doc_id, text) with columns whose names operators also use."""

    def build(rows):
        schema = "doc_id long, text string, kept string, fp string, root int, score string, key int"
        return spark.createDataFrame([(i, t, "x", "y", 1, "z", 2) for i, t in rows], schema)

    return build


@pytest.fixture(scope="session")
def odd_rows():
    """Nulls, empty and very long texts, repeated rows and repeated ids."""
    long = "word " * 60_000
    return [(1, None), (2, ""), (None, "a b"), (None, "a b"), (3, long), (4, long), (5, "  \n\t "), (6, "ß ▁ é"),
            (6, "ß ▁ é"), (6, "other text"), (7, "x" * 70_000)]
