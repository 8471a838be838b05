"""Passages of evaluation benchmarks found in training documents.

Documents are indexed shard by shard; the benchmark's phrases are searched in
each shard's index, located, and merged into spans of words to remove.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.fm_index import FMIndex

WINDOW_WORDS = 10
SHARD_WORDS = 1_000_000
MAX_BENCHMARK_MB = 256

# ASCII letters and digits and all bytes of other characters belong to words.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").lower().translate(_WORD_BYTES).split()


@dataclass
class Phrases:
    """All windows of a benchmark: word numbers, one window per row, padded on
    the left with 0, and the items that hold each window."""

    numbers: dict[bytes, int]
    windows: np.ndarray
    lengths: np.ndarray
    items: list[list[str]]


def benchmark_phrases(items: list[tuple[str, str | None]], window_words: int = WINDOW_WORDS) -> Phrases:
    """Every run of ``window_words`` words of an item; a shorter item is one phrase."""
    numbers: dict[bytes, int] = {}
    holders: dict[tuple[int, ...], set[str]] = {}
    for item, text in items:
        words = [numbers.setdefault(w, len(numbers) + 1) for w in split_words(text)]
        for start in range(max(1, len(words) - window_words + 1) if words else 0):
            holders.setdefault(tuple(words[start : start + window_words]), set()).add(item)
    windows = np.zeros((len(holders), window_words), np.int64)
    for row, window in enumerate(holders):
        windows[row, window_words - len(window) :] = window
    return Phrases(numbers, windows, (windows > 0).sum(axis=1), [sorted(x) for x in holders.values()])


def search_shard(texts: list[list[bytes]], phrases: Phrases) -> list[tuple[list[tuple[int, int]], list[str]]]:
    """For each document of a shard: merged spans (first word, word after) and items found.

    Words that no phrase has can be in no match, so the index holds only runs
    of the other words, each at least as long as the shortest phrase.
    """
    sizes = np.array([len(t) for t in texts])
    starts = np.cumsum(sizes + 1) - sizes  # a 0 stands before every document
    words = np.zeros(int((sizes + 1).sum()) + 1, np.int64)
    for start, text in zip(starts, texts):
        words[start : start + len(text)] = [phrases.numbers.get(w, 0) for w in text]
    found: list[tuple[list[tuple[int, int]], list[str]]] = [([], []) for _ in texts]
    if not len(phrases.lengths):
        return found

    breaks = np.nonzero(words == 0)[0]
    long_runs = np.diff(breaks) > phrases.lengths.min()
    edges = np.zeros(len(words) + 1, np.int8)
    edges[breaks[:-1][long_runs]] += 1
    edges[breaks[1:][long_runs]] -= 1
    places = np.nonzero(np.cumsum(edges[:-1], dtype=np.int8))[0]  # each run with the 0 before it
    if not len(places):
        return found

    index = FMIndex(words[places], len(phrases.numbers))
    low, high = index.search(phrases.windows)
    counts = np.maximum(high - low, 0)
    window = np.repeat(np.arange(len(counts)), counts)
    rows = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + low[window]
    at = places[index.locate(rows)]

    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, at, 1)
    np.add.at(cover, at + phrases.lengths[window], -1)
    change = np.diff(np.concatenate([[0], (np.cumsum(cover) > 0).astype(np.int8)]))
    first, after = np.nonzero(change == 1)[0], np.nonzero(change == -1)[0]
    for doc, a, b in zip(np.searchsorted(starts, first, "right") - 1, first, after):
        found[doc][0].append((int(a - starts[doc]), int(b - starts[doc])))
    pairs = np.unique(np.stack([np.searchsorted(starts, at, "right") - 1, window]), axis=1)
    for doc, w in pairs.T.tolist():
        found[doc][1].extend(phrases.items[w])
    return [(spans, sorted(set(items))) for spans, items in found]


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, shard_words: int = SHARD_WORDS) -> DataFrame:
    """doc_id, n_words, spans and item_ids of every row of ``docs`` (doc_id, text).

    ``spans`` are the runs of words (numbered from 0, end exclusive) that
    phrases of ``benchmark`` (item_id, text) cover, and ``item_ids`` the items
    they come from, sorted as text.  Null and empty texts have no words; a null
    item_id counts as an empty one; other columns are ignored.

    The benchmark is sent to every executor.  One of more than
    MAX_BENCHMARK_MB of text is refused: pass it in parts.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > MAX_BENCHMARK_MB * 2**20:
        raise ValueError(f"the benchmark has {size} bytes of text, over {MAX_BENCHMARK_MB} MB; pass it in parts")
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").collect()
    phrases = docs.sparkSession.sparkContext.broadcast(benchmark_phrases([tuple(r) for r in items], window_words))
    schema = pa.schema(
        [
            ("doc_id", pa.int64()),
            ("n_words", pa.int64()),
            ("spans", pa.list_(pa.struct([("first", pa.int64()), ("after", pa.int64())]))),
            ("item_ids", pa.list_(pa.string())),
        ]
    )

    def results(ids: list[int], texts: list[list[bytes]]) -> pa.RecordBatch:
        found = search_shard(texts, phrases.value)
        spans = [[{"first": a, "after": b} for a, b in s] for s, _ in found]
        return pa.RecordBatch.from_pydict(
            {"doc_id": ids, "n_words": [len(t) for t in texts], "spans": spans, "item_ids": [i for _, i in found]}, schema
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids.append(doc_id.as_py())
                texts.append(split_words(text.as_py()))
                held += len(texts[-1])
                if held >= shard_words:
                    yield results(ids, texts)
                    ids, texts, held = [], [], 0
        if ids:
            yield results(ids, texts)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, n_words bigint, spans array<struct<first: bigint, after: bigint>>, item_ids array<string>"
    )


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Words hit and benchmark items found per document."""
    hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["after"] - s["first"])
    return benchmark_overlaps(docs, benchmark).select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark contamination of the whole documents table."""
    return contamination(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
