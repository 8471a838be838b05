"""Benchmark phrases found through the index equal those found by direct search."""

from __future__ import annotations

import random

from salescope.llm.decontamination import benchmark_overlaps, split_words


def test_overlaps_match_direct_search(spark):
    rng = random.Random(8)
    words = ["Ab", "ba", "é1", "c", "dd"]  # few made-up words, so that phrases repeat
    items = [(i, " ".join(rng.choices(words, k=n))) for i, n in enumerate([3, 9, 2, 4, 6, 12])] + [(98, None), (99, "?!")]
    texts = [" ".join(rng.choices([*words, "zz"], k=rng.choice([1, 4, 40, 300]))) for _ in range(60)]
    texts += [None, "", "- -", items[5][1].replace(" ", ", "), *texts[:5]]
    windows = [
        (str(i), w[s : s + 4]) for i, text in items if (w := split_words(text)) for s in range(max(1, len(w) - 3))
    ]
    want = {}
    for doc, text in enumerate(texts):
        w, hit, found = split_words(text), set(), set()
        for item, window in windows:
            for s in range(len(w) - len(window) + 1):
                if w[s : s + len(window)] == window:
                    hit.update(range(s, s + len(window)))
                    found.add(item)
        want[doc] = (len(w), hit, sorted(found))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, item_id string")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    got = benchmark_overlaps(docs, benchmark, window_words=4, shard_words=500).collect()
    assert {r.doc_id: (r.n_words, {x for s in r.spans for x in range(s.first, s.after)}, r.item_ids) for r in got} == want
    assert all(a.after < b.first for r in got for a, b in zip(r.spans, r.spans[1:]))
    assert benchmark_overlaps(docs.limit(0), benchmark).count() == 0
    assert all(r.spans == [] for r in benchmark_overlaps(docs, benchmark.limit(0)).collect())
