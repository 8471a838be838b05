"""Removal of long passages that occur earlier in the corpus.

A byte goes if a string of ``length`` bytes that covers it also starts earlier.
The corpus is put in order and cut into blocks, and strings are sorted in
buckets, without ever holding more than a block in memory:

1. Samples.  A string's sample is the shorter string with the smallest key
   among the 57 that begin in its first 57 places.  Equal strings have equal
   samples, and neighbouring strings mostly share theirs.  A block names each
   of its samples once, with the sum of the keys of the strings that have it.
2. Long ties.  Sorting the names tells which samples other blocks have too.
   Where an earlier block has the same sum, all strings of the sample occur
   there, so a long copied passage is settled without comparing its strings.
3. Buckets.  Only the strings left, mostly at the edges of copied passages,
   are dealt into buckets by their samples and sorted one by one.
4. Blocks then mark what occurred in earlier blocks or earlier in themselves.

Each block sends a sample or string once however often it holds it, so none,
however common, makes more rows than there are blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.operators.lineage import stored

LENGTH = 100
BLOCK_BYTES = 4 * 2**20
BUCKETS = 2**12
SPREAD = 57  # places in a string where its sample may begin
PIECE = 2**15  # bytes whose keys are computed together, so that they stay in the processor's cache


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    keys = left * np.uint64(0x9E3779B97F4A7C15)
    keys += right
    keys ^= keys >> np.uint64(29)
    keys *= np.uint64(0xBF58476D1CE4E5B9)
    keys ^= keys >> np.uint64(32)
    return keys


def window_keys(text: np.ndarray, sizes: tuple[int, ...]) -> list[np.ndarray]:
    """For each size, a 64-bit key of each run of so many bytes, built from runs of 1, 2, 4, ... bytes."""
    run, width = text.astype(np.uint64) + np.uint64(1), 1
    keys, done = [None] * len(sizes), [0] * len(sizes)
    while True:
        for i, size in enumerate(sizes):
            if size & width:
                part = run[done[i] : done[i] + len(text) - size + 1]
                keys[i] = part if keys[i] is None else _joined(keys[i], part)
                done[i] += width
        if 2 * width > max(sizes):
            return keys
        run, width = _joined(run[:-width], run[width:]), 2 * width


def smallest_within(keys: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive keys."""
    span = 1
    while 2 * span <= width:
        keys, span = np.minimum(keys[:-span], keys[span:]), 2 * span
    rest = width - span
    return np.minimum(keys[: len(keys) - rest], keys[rest:])


def starts_within(ends: np.ndarray, length: int) -> np.ndarray:
    """Positions where ``length`` bytes fit before the end of their document."""
    begins = np.concatenate([[0], ends[:-1]])
    sizes = np.maximum(ends - begins - length + 1, 0)
    return np.arange(sizes.sum()) + np.repeat(begins - np.cumsum(sizes) + sizes, sizes)


class Strings:
    """The strings of a block, in stretches of neighbours that share one sample.

    ``starts`` and ``keys`` hold a string each; ``first``, ``size`` and
    ``names`` hold a stretch each.  Equal strings lie in different stretches
    of one name.
    """

    def __init__(self, text: np.ndarray, ends: np.ndarray, length: int):
        self.length, self.n_bytes = length, len(text)
        count = max(0, len(text) - length + 1)
        keys, names, fresh = np.empty(count, np.uint64), np.empty(count, np.uint64), np.ones(count + 1, bool)
        for a in range(0, count, PIECE):
            b = min(a + PIECE, count)
            keys[a:b], samples = window_keys(text[a : b + length - 1], (length, length - SPREAD + 1))
            names[a:b] = smallest_within(samples, SPREAD)
            fresh[a + 1 : b + 1] = samples[: b - a] == names[a:b]  # the next string lacks this one's sample
        fresh[1:count] |= names[1:] != names[:-1]
        self.starts = starts_within(ends, length)
        self.keys = keys[self.starts]
        fresh = fresh[self.starts]
        fresh[1:] |= np.diff(self.starts) > 1
        fresh[:1] = True
        self.first = np.flatnonzero(fresh)
        self.size = np.diff(np.append(self.first, len(self.starts)))
        self.names = names[self.starts[self.first]] >> np.uint64(20)

    def of(self, stretches: np.ndarray) -> np.ndarray:
        """Numbers of the strings in the marked stretches."""
        return np.flatnonzero(np.repeat(stretches, self.size))

    def samples(self) -> tuple[np.ndarray, np.ndarray]:
        """Each name once, in order, with the sum of its different stretches."""
        if not len(self.first):
            return self.names, self.names
        sums = np.add.reduceat(self.keys, self.first)
        names, sums = _distinct(self.names, sums)
        first = np.flatnonzero(np.append(True, names[1:] != names[:-1]))
        return names[first], np.add.reduceat(sums, first)

    def undecided(self, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Names and keys of the different strings that have one of these samples."""
        stretches = np.isin(self.names, names)
        return _distinct(np.repeat(self.names[stretches], self.size[stretches]), self.keys[self.of(stretches)])

    def repeated_bytes(self, settled: np.ndarray, undecided: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        """Marks the bytes covered by strings with a settled sample, by those
        with an undecided one whose key is in ``earlier``, and by those found
        earlier in this block."""
        whole = self.of(np.isin(self.names, settled))
        sought = self.of(np.isin(self.names, undecided)) if len(earlier) else whole[:0]
        _, which, counts = np.unique(self.names, return_inverse=True, return_counts=True)
        local = self.of(counts[which] > 1)
        repeat = np.ones(len(local), bool)
        repeat[np.unique(self.keys[local], return_index=True)[1]] = False
        at = np.zeros(self.n_bytes + 1, np.int32)
        at[self.starts[np.concatenate([whole, local[repeat], sought[np.isin(self.keys[sought], earlier)]])]] = 1
        change = at.copy()
        change[self.length :] -= at[: -self.length]
        return np.cumsum(change[:-1]) > 0


def _distinct(names: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different pairs, in order."""
    order = np.lexsort((keys, names))
    names, keys = names[order], keys[order]
    new = np.ones(len(names), bool)
    new[1:] = (names[1:] != names[:-1]) | (keys[1:] != keys[:-1])
    return names[new], keys[new]


def corpus_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Documents in order of doc_id, packed into numbered blocks of whole
    documents, whose text is compressed as it is moved several times."""
    texts = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ordered = texts.withColumn("mark", F.xxhash64("text"))
    ordered = ordered.repartitionByRange(total // (8 * block_bytes) + 1, "doc_id", "mark").sortWithinPartitions("doc_id", "mark", "text")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        ids, texts, held = [], [], 0

        def block() -> pa.RecordBatch:
            ends = np.cumsum([len(t) for t in texts]).tolist()
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([number], pa.int64()),
                    pa.array([ids], pa.list_(pa.int64())),
                    pa.array([ends], pa.list_(pa.int64())),
                    pa.array([pa.compress(b"".join(texts), "zstd", asbytes=True)], pa.binary()),
                ],
                ["block", "doc_ids", "ends", "text"],
            )

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids.append(doc_id.as_py())
                texts.append(text.as_py())
                held += len(texts[-1])
                if held >= block_bytes:
                    yield block()
                    number, ids, texts, held = number + 1, [], [], 0
        if ids:
            yield block()

    return ordered.select("doc_id", "text").mapInArrow(
        pack, "block bigint, doc_ids array<bigint>, ends array<bigint>, text binary"
    )


def _each_block(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[dict, np.ndarray, Strings]]:
    """Row, bytes and strings of each block."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch[name][i] for name in batch.schema.names}
            ends = row["ends"].values.to_numpy()
            text = np.frombuffer(pa.decompress(row["text"].as_buffer(), int(ends[-1]), "zstd"), np.uint8)
            yield row, text, Strings(text, ends, length)


def _listed(values: pa.Scalar) -> np.ndarray:
    return np.empty(0, np.uint64) if values.values is None else values.values.to_numpy().view(np.uint64)


DEALT = "block bigint, bucket bigint, names array<int>, keys array<bigint>"


def _dealt(block: pa.Scalar, names: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
    """A row per bucket with the names and keys a block has there; ``names`` is sorted."""
    ends = pa.array(np.searchsorted(names >> np.uint64(32), np.arange(BUCKETS + 1, dtype=np.uint64)).astype(np.int32))
    lists = [pa.ListArray.from_arrays(ends, pa.array(v)) for v in (names.astype(np.uint32).view(np.int32), keys.view(np.int64))]
    rows = pa.RecordBatch.from_arrays(
        [pa.array(np.full(BUCKETS, block.as_py())), pa.array(np.arange(BUCKETS)), *lists], ["block", "bucket", "names", "keys"]
    )
    return rows.filter(pa.array(np.diff(ends.to_numpy()) > 0))


def _in_buckets(dealt: DataFrame) -> DataFrame:
    """One row per block, name and key, with the first block that has the same name and key."""
    rows = dealt.repartition("bucket").select("block", "bucket", F.inline(F.arrays_zip("names", "keys")).alias("name", "key"))
    return rows.withColumn("first", F.min("block").over(Window.partitionBy("bucket", "name", "key")))


def without_repeats(docs: DataFrame, length: int = LENGTH, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) without the passages that occur earlier.

    Returns doc_id, n_bytes, removed (runs of removed UTF-8 bytes, end
    exclusive) and kept (the other bytes; a cut may fall inside a character).
    Strings are judged on the texts as given, and none crosses documents.
    "Earlier" means a smaller doc_id, null first, or an earlier place in the
    same text; rows that share a doc_id are ordered by their texts, and of
    fully repeated rows one counts as the first.  Null texts are empty, an
    empty table gives an empty result, and other columns are ignored.
    ``length`` is at least 64.

    Strings of different blocks count as equal if a key of 64 bits and the 44
    bits of their sample's name agree, strings of one block if the key does.
    """
    if length < SPREAD + 7:
        raise ValueError(f"length must be at least {SPREAD + 7}")

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, _, strings in _each_block(batches, length):
            yield _dealt(row["block"], *strings.samples())

    def undecided(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, _, strings in _each_block(batches, length):
            yield _dealt(row["block"], *strings.undecided(_listed(row["open"])))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, text, strings in _each_block(batches, length):
            gone = strings.repeated_bytes(*(_listed(row[name]) for name in ("settled", "open", "earlier")))
            ends = row["ends"].values.to_numpy()
            for doc_id, begin, end in zip(row["doc_ids"], np.concatenate([[0], ends[:-1]]), ends):
                marks = gone[begin:end]
                edges = np.flatnonzero(np.diff(np.concatenate([[0], marks.astype(np.int8), [0]])))
                runs = [{"first": a, "after": b} for a, b in edges.reshape(-1, 2).tolist()]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([doc_id.as_py()], pa.int64()),
                        pa.array([len(marks)], pa.int64()),
                        pa.array([runs], pa.list_(pa.struct([("first", pa.int64()), ("after", pa.int64())]))),
                        pa.array([text[begin:end][~marks].tobytes()], pa.binary()),
                    ],
                    ["doc_id", "n_bytes", "removed", "kept"],
                )

    blocks = stored(corpus_blocks(docs, block_bytes))
    texts = blocks.select("block", "ends", "text")

    same = Window.partitionBy("bucket", "name")
    names = _in_buckets(texts.mapInArrow(sample, DEALT)).withColumn("differ", F.min("key").over(same) != F.max("key").over(same))
    name = F.shiftleft("bucket", 32).bitwiseOR(F.col("name").cast("bigint").bitwiseAND(F.lit(2**32 - 1)))
    shared = names.where("differ or block > first").groupBy("block").agg(
        F.collect_list(F.when(F.col("block") > F.col("first"), name)).alias("settled"),
        F.collect_list(F.when(F.col("block") == F.col("first"), name)).alias("open"),
    )
    shared = stored(shared)

    left = texts.join(shared.select("block", "open").where(F.size("open") > 0), "block")
    earlier = _in_buckets(left.mapInArrow(undecided, DEALT)).where("block > first")
    earlier = earlier.groupBy("block").agg(F.collect_list("key").alias("earlier"))
    known = shared.join(earlier, "block", "left")
    return blocks.join(known, "block", "left").mapInArrow(
        remove, "doc_id bigint, n_bytes bigint, removed array<struct<first: bigint, after: bigint>>, kept binary"
    )


def repeat_digests(docs: DataFrame) -> DataFrame:
    """Bytes and runs removed from each document, and a digest of the rest."""
    return without_repeats(docs).select(
        "doc_id",
        "n_bytes",
        F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, r: n + r["after"] - r["first"]).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Passages repeated across the whole documents table."""
    return repeat_digests(spark.read.parquet(f"{folder}/documents.parquet"))
