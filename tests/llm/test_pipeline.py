"""The corpus pipeline keeps clean documents and drops the others."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    out = corpus_pipeline.run(spark, sf001).collect()
    assert 0.4 * docs.count() < len(out) < docs.count()
    assert len({r.doc_id for r in out}) == len(out)


def test_odd_tables(spark, odd_dir):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, odd_dir).columns == docs.columns
        assert stage(spark, docs.limit(0), odd_dir).count() == 0
        assert 0 < stage(spark, docs, odd_dir).count() <= docs.count()
