"""Passages in which a text repeats itself over and over.

A run is a stretch of words with period q (words q apart are the same) that
holds its period at least three times.  The words are appended one by one to
a suffix automaton's tree, whose nodes remember where their strings ended last.
Appending a word colours the path from its node to the root with its position.
Where a segment of that path was coloured by position e before, a string as
long as the segment's deepest node ends both here and at e: if it is at least
as long as the distance, the words repeat with that distance as their period.
Link-cut trees keep the segments, so even "na na na ..." takes few steps a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 24
MIN_PERIODS = 3
PROBE_WORDS = 8  # every stretch of this many words in a run recurs in it


def suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Longest string and suffix link of every state, and the states of all prefixes."""
    longest, link, follow = [0], [-1], [{}]
    prefixes, last = [], 0
    for word in words:
        state = len(longest)
        longest.append(longest[last] + 1)
        link.append(0)
        follow.append({})
        at = last
        while at >= 0 and word not in follow[at]:
            follow[at][word] = state
            at = link[at]
        if at >= 0:
            target = follow[at][word]
            if longest[target] != longest[at] + 1:
                copy = len(longest)
                longest.append(longest[at] + 1)
                link.append(link[target])
                follow.append(follow[target].copy())
                while at >= 0 and follow[at].get(word) == target:
                    follow[at][word] = copy
                    at = link[at]
                link[target] = copy
                target = copy
            link[state] = target
        last = state
        prefixes.append(state)
    return longest, link, prefixes


class LastEnds:
    """The tree of suffix links, cut into paths whose nodes ended last at the
    same position.  Each path is a splay tree ordered by depth; its root holds
    the position and, in ``above``, the node that the path hangs from."""

    def __init__(self, longest: list[int], link: list[int]):
        self.longest = longest
        self.above = link[:]
        self.left = [-1] * len(link)
        self.right = [-1] * len(link)
        self.ended = [-1] * len(link)

    def splay(self, x: int) -> None:
        above, left, right = self.above, self.left, self.right
        while (p := above[x]) >= 0 and (left[p] == x or right[p] == x):
            g = above[p]
            inner = g >= 0 and (left[g] == p or right[g] == p)
            if inner:
                self.rotate(p if (left[g] == p) == (left[p] == x) else x)
            self.rotate(x)

    def rotate(self, x: int) -> None:
        above, left, right = self.above, self.left, self.right
        p = above[x]
        g = above[p]
        if left[p] == x:
            child = left[p] = right[x]
            right[x] = p
        else:
            child = right[p] = left[x]
            left[x] = p
        if child >= 0:
            above[child] = p
        if g >= 0 and left[g] == p:
            left[g] = x
        elif g >= 0 and right[g] == p:
            right[g] = x
        else:
            self.ended[x] = self.ended[p]
        above[p], above[x] = x, g

    def append(self, state: int, position: int) -> Iterator[tuple[int, int]]:
        """Colour the path above ``state``; yield the earlier position and the
        longest string of each segment that had one."""
        below, x = -1, state
        while x >= 0:
            self.splay(x)
            if self.ended[x] >= 0:
                yield self.ended[x], self.longest[x]
            if self.right[x] >= 0:
                self.ended[self.right[x]] = self.ended[x]
            self.right[x] = below
            below, x = x, self.above[x]
        self.splay(state)
        self.ended[state] = position


def stretch_runs(words: list[int]) -> list[tuple[int, int, int]]:
    """(start, length, period) of the runs in ``words``."""
    longest, link, prefixes = suffix_automaton(words)
    tree = LastEnds(longest, link)
    ends: dict[tuple[int, int], int] = {}
    for position, state in enumerate(prefixes):
        for earlier, length in tree.append(state, position):
            period = position - earlier
            if length >= (MIN_PERIODS - 1) * period:
                ends[position - length - period + 1, period] = position
    runs = [(start, end - start + 1, period) for (start, period), end in ends.items()]
    return [run for run in runs if run[1] >= max(MIN_WORDS, MIN_PERIODS * run[2])]


def find_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs, by start, then period.

    Only stretches whose every PROBE_WORDS words recur in the text can hold a
    run, so the automaton is built for each of those alone.
    """
    if len(words) < MIN_WORDS:
        return []
    numbers: dict[str, int] = {}
    codes = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int64, len(words))
    keys = codes.astype(np.uint64)
    for step in (1, 2, 4):  # keys of 2, 4, then 8 words; a shared key only adds work
        keys = (keys[:-step] * np.uint64(0x9E3779B97F4A7C15) ^ keys[:-step] >> np.uint64(29)) + keys[step:]
    _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], (counts[which] > 1).astype(np.int8), [0]])))
    runs = []
    for first, after in edges.reshape(-1, 2).tolist():
        if after - first + PROBE_WORDS - 1 >= MIN_WORDS:
            found = stretch_runs(codes[first : after + PROBE_WORDS - 1].tolist())
            runs += [(first + start, length, period) for start, length, period in found]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def kept_words(n_words: int, runs: list[tuple[int, int, int]]) -> np.ndarray:
    """Marks the words that stay when every run is cut back to its first period."""
    cover = np.zeros(n_words + 1, np.int64)
    for start, length, period in runs:
        cover[start + period] += 1
        cover[start + length] -= 1
    return np.cumsum(cover[:-1]) == 0


def collapse_runs(docs: DataFrame) -> DataFrame:
    """doc_id, runs (start, length, period in words) and collapsed, the text
    with every run cut back to one period and one space between words, of each
    row of ``docs`` (doc_id, text; other columns are ignored).

    Words are what ASCII white space separates.  A null or empty text has no
    words and no runs; repeated rows are treated alike; an empty table gives an
    empty one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 256):
                batch, all_runs, texts = whole.slice(start, 256), [], []
                for text in batch["text"]:
                    words = (text.as_py() or "").encode("utf-8", "surrogatepass").split()
                    runs = find_runs(words)
                    if runs:
                        words = [words[i] for i in np.flatnonzero(kept_words(len(words), runs))]
                    all_runs.append([{"start": a, "length": b, "period": c} for a, b, c in runs])
                    texts.append(b" ".join(words))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"],
                        pa.array(all_runs, pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))),
                        pa.array(texts, pa.binary()).cast(pa.string()),
                    ],
                    ["doc_id", "runs", "collapsed"],
                )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of runs per document, the one that repeats most often (the first
    such, then the shortest period) and digests of all runs and of the collapsed text."""
    def more(a, b):  # compares length / period exactly
        return a["length"] * b["period"] > b["length"] * a["period"]

    best = F.aggregate("runs", F.element_at("runs", 1), lambda a, b: F.when(more(b, a), b).otherwise(a))
    found = collapse_runs(docs).withColumn("best", F.when(F.size("runs") > 0, best))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.floor(F.lit(1000) * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
