"""Runs compared with a direct search, and how texts are collapsed."""

from __future__ import annotations

import random

from salescope.llm.runs import MIN_WORDS, collapse_runs, find_runs, stretch_runs


def direct(words):
    """All runs by trying every period."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                length = i - start
                if length >= max(MIN_WORDS, 3 * period) and (start, length) not in found:
                    found[start, length] = period
                start = i - period + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def made_up_words(rng):
    words = []
    while len(words) < rng.choice([30, 120, 400]):
        part = rng.choices("abc" if rng.random() < 0.5 else "abcdefghijklmnop", k=rng.randint(1, 12))
        words += part * rng.choice([1, 1, 2, 3, 5, 9]) + part[: rng.randint(0, len(part))]
    return words


def test_runs_equal_direct_search():
    rng = random.Random(8)
    total = 0
    for _ in range(300):
        words = made_up_words(rng)
        runs = direct(words)
        total += len(runs)
        assert find_runs(words) == runs
        assert sorted(stretch_runs([ord(w) for w in words]), key=lambda r: (r[0], r[2])) == runs
    assert total > 300


def test_collapsed_texts(spark):
    rows = [(1, "so it goes on and on " + "na " * 30 + "hey", "x"), (2, None, "x"), (3, "", None), (4, "na " * 23, "x")]
    rows += [(5, "one two three\n" * 50_000, "x"), (5, "one two three\n" * 50_000, "x"), (None, "a\tb", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string")
    got = collapse_runs(docs).collect()
    texts = [(r.doc_id, len(r.runs), r.collapsed) for r in got]
    assert sorted(texts, key=repr) == sorted(
        [
            (1, 1, "so it goes on and on na hey"),
            (2, 0, ""),
            (3, 0, ""),
            (4, 0, " ".join(["na"] * 23)),
            (5, 1, "one two three"),
            (5, 1, "one two three"),
            (None, 0, "a b"),
        ],
        key=repr,
    )
    assert collapse_runs(docs.limit(0)).count() == 0
