"""Cleans a folder's documents and encodes them for training a language model.

Each stage reads all that the one before it kept.  run() stores every stage's
result in the session's shared folder, so a lost executor costs one task.
Rows that share a doc_id, or have none, count as one document from the third
stage on: they stay or go together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.bpe import encode_documents, word_bpe_path
from salescope.llm.decontamination import benchmark_overlaps
from salescope.llm.exact_dedup import exact_duplicates, normal_text
from salescope.llm.simhash import simhash_duplicates
from salescope.llm.toxicity import THRESHOLD, held_out, toxicity, train
from salescope.operators.lineage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the toxicity model rejects."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = train(docs.where(~held_out()), labels.where(~held_out()))
    return docs.where(toxicity(model) < THRESHOLD)


def _keep(docs: DataFrame, ids: DataFrame) -> DataFrame:
    ids = ids.select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["kept_id"]), "left_semi")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of texts that are equal but for white space."""
    kept = exact_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept_id"), F.col("text_sha256").alias("kept_text"))
    marked = docs.withColumn("_text_sha256", F.sha2(normal_text(), 256))
    same = marked["doc_id"].eqNullSafe(kept["kept_id"]) & (marked["_text_sha256"] == kept["kept_text"])
    return marked.join(kept, same, "left_semi").dropDuplicates(["doc_id", "_text_sha256"]).drop("_text_sha256")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate component."""
    found = simhash_duplicates(docs, shingle_words=3, radius=3)
    return _keep(docs, found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    found = benchmark_overlaps(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return _keep(docs, found.where(F.size("spans") == 0))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every remaining document, and the text they decode to."""
    return encode_documents(docs, word_bpe_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
