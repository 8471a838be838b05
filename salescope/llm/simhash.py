"""Near duplicates by SimHash, compared exactly in tiles.

Distinct fingerprints are dealt into tiles by their number of set bits.  Two
fingerprints within r bits differ by at most r in that number, so only tiles
that near to each other are compared: all pairs at once, by exclusive or and
bit counts in numpy.  Nothing is missed and no bucket can overflow.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.components import connected_components
from salescope.operators.lineage import stored

SEED = 42
TILE_ROWS = 8192


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Signed 64-bit SimHash of the lower-cased (A-Z) words of ``text``; 0 without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 4096):
        block = hashes[start : start + 4096].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id and fingerprint (bigint holding the 64 bits) of every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [fingerprint(text.as_py(), shingle_words) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(marks, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, fingerprint bigint")


def merge_labels(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Join the groups of nodes i[k] and j[k]; a group's label is its smallest node."""
    while True:
        low, high = np.minimum(label[i], label[j]), np.maximum(label[i], label[j])
        apart = low != high
        if not apart.any():
            return label
        np.minimum.at(label, high[apart], low[apart])
        while not np.array_equal(label, label[label]):
            label = label[label]


def tile_links(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Compare all of ``left`` with all of ``right``.  Returns links that
    connect the same groups as all close pairs would, at most one per node."""
    nodes = np.concatenate([left, right])
    label = np.arange(len(nodes))
    for start in range(0, len(left), 64):
        close = np.bitwise_count(left[start : start + 64, None] ^ right[None, :]) <= radius
        if close.any():
            i, j = np.nonzero(close)
            label = merge_labels(label, i + start, j + len(left))
    a, b = nodes[label], nodes
    return a[a != b], b[a != b]


def close_links(distinct: DataFrame, radius: int, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``radius`` bits."""
    spark = distinct.sparkSession
    weight = F.bit_count("fingerprint")
    sizes = {r["w"]: r["count"] for r in distinct.groupBy(weight.alias("w")).count().collect()}  # at most 65 rows
    parts = {w: math.ceil(n / tile_rows) for w, n in sizes.items()}
    near = [(v, parts[v], w, parts[w]) for v in parts for w in parts if v <= w <= v + radius]
    if not near:
        return spark.createDataFrame([], "a bigint, b bigint")

    count = F.create_map(*[F.lit(x) for item in parts.items() for x in item])[F.col("w")]
    tiles = stored(
        distinct.select("fingerprint", weight.alias("w"))
        .withColumn("p", F.pmod(F.xxhash64("fingerprint"), count))
        .groupBy("w", "p")
        .agg(F.collect_list("fingerprint").alias("tile"))  # about tile_rows each
    )
    pairs = (
        spark.createDataFrame(near, "w1 int, n1 bigint, w2 int, n2 bigint")
        .withColumn("p1", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n1") - 1)))
        .withColumn("p2", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n2") - 1)))
        .where("w1 < w2 or p1 <= p2")
    )
    left = tiles.select(F.col("w").alias("w1"), F.col("p").alias("p1"), F.col("tile").alias("left"))
    right = tiles.select(F.col("w").alias("w2"), F.col("p").alias("p2"), F.col("tile").alias("right"))
    tasks = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    work = pairs.join(left, ["w1", "p1"]).join(right, ["w2", "p2"]).repartition(tasks, "w1", "p1", "w2", "p2")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in zip(batch["left"], batch["right"]):
                found = tile_links(a.values.to_numpy(), b.values.to_numpy(), radius)
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], ["a", "b"])

    return work.select("left", "right").mapInArrow(run, "a bigint, b bigint")


def simhash_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with its fingerprint (16 hex
    digits) and component_id, the smallest doc_id reachable over links of at
    most ``radius`` differing bits.

    Texts without words, null ones included, have fingerprint 0 and are linked
    like any other.  Texts shorter than a shingle count as one shingle.
    Repeated rows share a component; other columns are ignored.
    """
    marks = stored(fingerprints(docs, shingle_words))
    distinct = stored(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(close_links(distinct, radius, tile_rows))
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = rooted.join(named, "root").select("fingerprint", "component_id")
    return marks.join(components, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of the whole documents table."""
    return simhash_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
