"""Accuracy of the toxicity scores on documents the model did not learn from."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from salescope.llm.toxicity import THRESHOLD, document_toxicity, toxicity, train


@pytest.fixture(scope="module")
def sf1(sf01):
    return os.path.join(os.path.dirname(sf01), "sf0.1")


def test_held_out_accuracy(spark, sf01):
    labels = spark.read.parquet(os.path.join(sf01, "labels.parquet")).where("toxic is not null")
    rows = document_toxicity(spark, sf01).where("held_out").join(labels, "doc_id").select("toxic", "predicted").collect()
    hits = sum(r.toxic and r.predicted for r in rows)
    assert hits >= 0.6 * sum(r.toxic for r in rows)
    assert sum(r.predicted and not r.toxic for r in rows) <= 0.05 * len(rows)


def test_insults_of_rare_languages(spark):
    # Made-up insults for the test.
    insults = {"en": ("idiot", 60), "fr": ("crétin", 12), "de": ("dummkopf", 10)}
    rows = [(f"{lang} {word} {i}", 1) for lang, (word, n) in insults.items() for i in range(n)]
    rows += [(f"{lang} dumpfkopf {i}", 0) for lang in insults for i in range(200)]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id bigint, text string, toxic int")
    model = train(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    scored = docs.select("text", "toxic", (toxicity(model) >= THRESHOLD).cast("int").alias("predicted")).collect()
    assert [r.text for r in scored if r.toxic != r.predicted] == []


def test_held_out_recall_per_language(spark, sf1):
    labels = spark.read.parquet(os.path.join(sf1, "labels.parquet")).where("toxic = 1")
    langs = spark.read.parquet(os.path.join(sf1, "documents.parquet")).select("doc_id", "lang")
    found = document_toxicity(spark, sf1).where("held_out").join(labels, "doc_id").join(langs, "doc_id")
    recall = {r.lang: r.recall for r in found.groupBy("lang").agg(F.avg("predicted").alias("recall")).collect()}
    assert set(recall) == {"en", "fr", "de", "es"}
    assert min(recall.values()) >= 0.7, recall


def test_inserted_characters_and_odd_rows(spark):
    # Made-up insults for the test.
    good, bad = "you are an expert on day {}", "you are an idiot on day {}"
    rows = [(i, (bad if i % 3 == 0 else good).format(i), i % 3 == 0) for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, score boolean")
    labels = docs.selectExpr("doc_id", "int(score) as toxic")
    model = train(docs, labels)
    odd = [(1, None), (2, ""), (3, "x" * 100_000), (4, "the i.diot left"), (5, "the weather left"), (None, "id-iot")]
    scored = spark.createDataFrame(odd, "doc_id bigint, text string").select("doc_id", toxicity(model).alias("score"))
    got = {r.doc_id: r.score for r in scored.collect()}
    assert got[4] > 0.3 and got[None] > 0.3
    assert max(got[1], got[2], got[3], got[5]) < 0.3
    assert len(docs.limit(0).select(toxicity(model)).collect()) == 0
    assert len(docs.select(toxicity(train(docs, labels.limit(0)))).collect()) == 90


def test_separated_letters(spark):
    # Made-up insults for the test.
    rows = [(i, f"you are an {'idiot' if i % 3 == 0 else 'expert'} on day {i}", int(i % 3 == 0)) for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = train(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    spelt = ["i.di.ot", "id1ot", "1d10t", "i.d.i.o.t", "i d i o t", "I - D - I - O - T", "i_d_i_o_t"]
    plain = ["a b c", "3.14", "e.x.p.e.r.t", "room 101"]
    texts = spark.createDataFrame([(f"the {word} left",) for word in spelt + plain], "text string")
    got = [r.score >= THRESHOLD for r in texts.select(toxicity(model).alias("score")).collect()]
    assert got == [True] * len(spelt) + [False] * len(plain)
