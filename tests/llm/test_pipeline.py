"""The whole corpus pipeline, from documents to batches."""

from __future__ import annotations

import os

import corpus_pipeline
from farescope.llm.queries import read


def test_pipeline_keeps_good_texts_once(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.001")
    docs = read(spark, data_dir, "documents")
    folder = str(tmp_path)
    copies = docs.withColumn("doc_id", docs.doc_id + 1_000_000)
    docs.unionByName(copies).write.parquet(os.path.join(folder, "documents.parquet"))
    for name in ("labels", "benchmark"):
        read(spark, data_dir, name).write.parquet(os.path.join(folder, f"{name}.parquet"))
    placed = {row.doc_id for row in corpus_pipeline.run(spark, folder).select("doc_id").distinct().collect()}
    assert placed and max(placed) < 1_000_000
    labels = {row.doc_id: row.quality for row in read(spark, data_dir, "labels").collect()}
    good = [doc_id for doc_id, quality in labels.items() if quality == 1]
    bad = [doc_id for doc_id, quality in labels.items() if quality == 0]
    assert sum(doc_id in placed for doc_id in bad) <= 0.1 * len(bad)
    assert sum(doc_id in placed for doc_id in good) >= 0.5 * len(good)
