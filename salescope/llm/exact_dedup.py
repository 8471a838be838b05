"""Exact duplicates found by comparing content-defined chunk recipes.

Every text is cut where its own content says so, so equal texts have equal
chunks.  Each distinct chunk gets a 64-bit identifier, checked against the
chunk's characters, and a text becomes its recipe: the ordered list of chunk
identifiers.  Grouping compares recipes, about a thirtieth of the texts' size;
the texts themselves are not moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators.lineage import stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"
# A chunk ends at the first such pair of letters after 256 characters, or at 4096.
CHUNK = r"(?s).{256,4095}?[b-gp-s][aeiou]|.{1,4096}"


def normal_text(text: str = "text") -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def chunk_identifier(chunk: Column) -> Column:
    return F.xxhash64(chunk)


def exact_duplicates(docs: DataFrame, identifier=chunk_identifier) -> DataFrame:
    """The group of every row of ``docs`` (doc_id, text; other columns are ignored).

    Texts are equal when identical after deleting ASCII white space; a null
    text counts as empty, and all empty texts are equal.  Of equal texts the
    row with the most characters stays, then the smallest doc_id (null last);
    of fully repeated rows, one.  Returns a row per input row: doc_id, keep_id,
    group_size, kept, text_sha256.

    Two different chunks may share an identifier (about n^2 / 2^65 of n
    chunks).  Such identifiers are found by comparing the distinct chunks, and
    recipes then hold the chunk itself in their place, so groups are exact.
    """
    texts = docs.select("doc_id", F.char_length(F.coalesce("text", F.lit(""))).alias("n_chars"), normal_text().alias("normal"))
    chunks = F.regexp_extract_all("normal", F.lit(CHUNK), F.lit(0))

    distinct = texts.select(F.explode(chunks).alias("chunk")).select(identifier(F.col("chunk")).alias("id"), "chunk").distinct()
    shared = distinct.groupBy("id").count().where("count > 1").agg(F.collect_list("id").alias("shared_ids"))

    def entry(chunk: Column) -> Column:
        number = identifier(chunk)
        return F.struct(number.alias("id"), F.when(F.array_contains("shared_ids", number), chunk).alias("chunk"))

    rows = stored(
        texts.join(F.broadcast(shared)).select(  # one row
            "doc_id",
            "n_chars",
            F.transform(chunks, entry).alias("recipe"),
            F.sha2("normal", 256).alias("text_sha256"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    order = F.struct("n_chars", F.col("doc_id").isNotNull(), -F.col("doc_id"), -F.col("row"))
    groups = rows.groupBy("recipe").agg(
        F.count(F.lit(1)).alias("group_size"),
        F.max(F.struct(order.alias("order"), "doc_id", "row")).alias("best"),
    )
    return rows.join(groups, "recipe").select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        "text_sha256",
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicate groups of the whole documents table."""
    return exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
