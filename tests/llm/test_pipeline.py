from __future__ import annotations

import random

import corpus_pipeline
from llm_texts import WORDS, prose


def _written(spark, folder, documents, labels, benchmark) -> str:
    documents.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int, text string").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_every_stage_takes_effect_and_clean_documents_stay(spark, make_docs, tmp_path):
    """Made-up documents with nulls, repeated ids and rows, and columns named like the stages' own."""
    vocabulary = [a + b for a in WORDS for b in WORDS]

    def text(seed: int, words: int = 80) -> str:
        return " ".join(random.Random(seed).choices(vocabulary, k=words))

    clean = [(n, text(n)) for n in range(100, 180)]
    toxic = [(n, f"{text(n, 40)} moron {text(n + 1000, 40)} idiot") for n in range(200, 280)]
    question, near = text(1, 40), text(2, 400)
    odd = [(1, text(3)), (2, text(3)), (3, near), (4, near + " end"), (5, f"{text(4)} {question} {text(5)}"), (6, ""), (7, None),
           (None, text(6)), (8, text(7)), (8, text(8)), (9, text(9)), (9, text(9))]
    labels = [(n, 0, "x") for n, _ in clean] + [(n, 1, "x") for n, _ in toxic] + [(None, 1, "x"), (1, None, "x")]
    folder = _written(spark, tmp_path, make_docs(clean + toxic + odd), labels, [(1, question), (2, None)])
    found = corpus_pipeline.run(spark, folder).collect()
    assert sorted(str(r.doc_id) for r in found) == sorted(map(str, [*(n for n, _ in clean), 2, 3, 7, None, 8, 8, 9]))
    assert all(r.lossless for r in found)


def test_empty_tables_give_an_empty_result(spark, make_docs, tmp_path):
    assert corpus_pipeline.run(spark, _written(spark, tmp_path, make_docs([]), [], [])).collect() == []


def test_near_copies_with_null_and_repeated_ids(spark, make_docs):
    """Unrelated texts all stay, whatever their ids; of near copies one stays, with an id if any has one."""
    null_ids = [(None, prose(n, 300)) for n in (1, 2, 3)]
    repeated = [(7, prose(4, 300)), (7, prose(5, 300))]
    copied = prose(6, 400)
    rows = [*null_ids, *repeated, (None, copied), (9, copied + " end"), (8, copied), (8, copied)]
    kept = corpus_pipeline.drop_near_copies(spark, make_docs(rows), "")
    assert sorted(str((r.doc_id, r.text)) for r in kept.collect()) == sorted(map(str, [*null_ids, *repeated, (8, copied)]))
