"""The corpus pipeline from raw documents to packed sequences."""

from __future__ import annotations

import random

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"


def written(spark, folder, documents, labels):
    spark.createDataFrame(documents, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_good_documents_are_packed_once(spark, vocabulary, tmp_path):
    """Made-up junk is in capitals; every good text comes twice, one repeats itself and one is short."""
    draw, texts = random.Random(8), []
    for i in range(300):
        words = ["".join(draw.choices("aeiourstln", k=5)) for _ in range(80)]
        texts.append(" ".join(words).upper() if i % 3 == 0 else " ".join(words))
    rows = [(i, t, "en", "web", len(t)) for i, t in enumerate(texts)] + [(1000 + i, t, "en", None, None) for i, t in enumerate(texts)]
    rows += [(2000, "one two three " * 60, "en", "web", 1), (2001, "too short", "en", "web", 9), (2002, None, None, None, None)]
    labels = [(i, int(i % 3 != 0), 0) for i in range(200)]
    packed = corpus_pipeline.run(spark, written(spark, tmp_path, rows, labels)).collect()
    good = {i for i in range(300) if i % 3}
    assert {r.doc_id for r in packed} <= good
    assert len({r.doc_id for r in packed}) > 0.95 * len(good)


def test_no_documents(spark, vocabulary, tmp_path):
    assert corpus_pipeline.run(spark, written(spark, tmp_path, [], [])).collect() == []
