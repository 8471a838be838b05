"""Language identification by naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.toxicity import held_out

BUCKETS = 1 << 15
UNKNOWN = "und"


def ngram_buckets(text: str) -> np.ndarray:
    """Hash buckets of all pairs and triples of characters of the lower-cased text."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), "<u4")
    pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:]
    triples = pairs[:-1] * np.uint32(0x85EBCA6B) + codes[2:]
    return (np.concatenate([pairs, triples]) * np.uint32(0xC2B2AE35)) >> np.uint32(17)


@dataclass
class LanguageModel:
    """log_rates[bucket, language] and the languages' log shares of documents."""

    languages: list[str]
    log_rates: np.ndarray
    log_shares: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        total = self.log_rates[ngram_buckets(text)].sum(axis=0) + self.log_shares
        odds = np.exp(total - total.max())
        return self.languages[int(odds.argmax())], float(odds.max() / odds.sum())


def train(docs: DataFrame) -> LanguageModel:
    """Count the n-grams of every row of ``docs`` (text, lang) with neither null.

    The counts brought together are BUCKETS per language, whatever the number
    of documents.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                total = totals.setdefault(lang.as_py(), np.zeros(BUCKETS + 1, np.int64))
                total[:BUCKETS] += np.bincount(ngram_buckets(text.as_py()), minlength=BUCKETS)
                total[BUCKETS] += 1  # documents
        for lang, total in totals.items():
            used = np.nonzero(total)[0]
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(used), "bucket": used, "n": total[used]})

    known = docs.select("text", "lang").where("text is not null and lang is not null")
    rows = known.mapInArrow(count, "lang string, bucket bigint, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = rows.toPandas()
    languages = sorted(table["lang"].unique())
    counts = np.zeros((BUCKETS + 1, len(languages)))
    counts[table["bucket"], np.searchsorted(languages, table["lang"])] = table["n"]
    rates = counts[:BUCKETS] + 0.5
    return LanguageModel(languages, np.log(rates / rates.sum(axis=0)), np.log(counts[BUCKETS] / max(1, counts[BUCKETS].sum())))


def language(spark: SparkSession, model: LanguageModel, text: str = "text") -> Column:
    """Struct (lang, score) for the column ``text``; score is the language's
    probability.  Null texts and texts without a letter are "und" with score 0."""
    sent = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def run(texts: pa.Array) -> pa.Array:
        found = [sent.value.predict(text.as_py()) for text in texts]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["lang", "score"]
        )

    return run(F.col(text))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from those not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = train(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), language(spark, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
