"""Accuracy of language identification on documents held out from training."""

from __future__ import annotations

import os

from salescope.llm.language import document_languages, language, train


def test_held_out_accuracy(spark, sf01):
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet")).where("lang is not null").select("doc_id", "lang")
    rows = document_languages(spark, sf01).where("held_out and lang_pred <> 'und'").join(docs, "doc_id").collect()
    assert len(rows) > 100
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.95 * len(rows)


def test_odd_texts(spark):
    docs = spark.createDataFrame([("the cat", "en"), ("die Katze", "de"), (None, "en"), ("1 2", None), ("", "de")], "text string, lang string")
    model = train(docs)
    got = docs.select("text", language(spark, model).alias("found")).collect()
    assert [r.found.lang for r in got] == ["en", "de", "und", "und", "und"]
    assert docs.select(language(spark, train(docs.limit(0))).alias("f")).where("f.lang = 'und'").count() == 5
