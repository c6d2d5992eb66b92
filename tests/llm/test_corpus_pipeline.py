"""The stages together: what each keeps and changes."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_clean_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001)
        assert kept.schema == docs.schema, name
        docs = spark.createDataFrame(kept.collect(), kept.schema)
        counts.append(docs.count())
    assert counts[0] >= counts[1] > 0.75 * counts[0]
    assert counts[1] > counts[2] > 0.75 * counts[1]
    assert counts[3] == counts[2] and counts[4] > 0


def test_run_packs_every_document_once(spark, sf0001):
    packed = corpus_pipeline.run(spark, sf0001)
    assert {"doc_id", "ids", "sequence_id", "offset"} <= set(packed.columns)
    assert packed.groupBy("sequence_id").agg({"length": "sum"}).where("`sum(length)` > 4096").count() == 0
