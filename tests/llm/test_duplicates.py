"""Duplicate detection compared with direct computations on made-up rows."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from salescope.llm.exact_dedup import exact_duplicates
from salescope.llm.simhash import fingerprint, simhash_duplicates

SCHEMA = "doc_id bigint, text string, recipe string"


def made_up_rows():
    rng = random.Random(5)
    words = ["".join(rng.choices("abdeginorst", k=rng.randint(1, 8))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 2, 30, 400, 3000]))) for _ in range(60)]
    texts += [texts[i].replace(" ", "\n ", 3) for i in range(0, 60, 3)] + texts[:9]
    texts += [re.sub(r"^\S+", "changed", texts[i]) for i in range(60) if len(texts[i]) > 2000]
    texts += [None, "", " \t\n", "x" * 100_000, "x" * 100_000, "é ß ü", "é ß ü"]
    return [(i, t, "other") for i, t in enumerate(texts)]


def test_exact_groups_match_direct_grouping(spark):
    rows = made_up_rows()
    groups = {}
    for i, text, _ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i))
    want = {
        (i, min(members)[1], len(members), i == min(members)[1], hashlib.sha256(key.encode()).hexdigest())
        for key, members in groups.items()
        for _, i in members
    }
    docs = spark.createDataFrame(rows, SCHEMA)
    assert {tuple(r) for r in exact_duplicates(docs).collect()} == want
    # Identifiers of two bits, so that nearly all chunks share one.
    crowded = exact_duplicates(docs, lambda chunk: F.xxhash64(chunk).bitwiseAND(3))
    assert {tuple(r) for r in crowded.collect()} == want


def test_repeated_rows_and_null_ids(spark):
    docs = spark.createDataFrame([(1, "a b", ""), (1, "a b", ""), (None, "a b", ""), (None, None, "")], SCHEMA)
    got = exact_duplicates(docs).collect()
    assert sorted((r.keep_id or 0, r.group_size, r.kept) for r in got) == [(0, 1, True), (1, 3, False), (1, 3, False), (1, 3, True)]
    assert exact_duplicates(docs.limit(0)).count() == 0
    assert simhash_duplicates(docs).count() == 4
    assert simhash_duplicates(docs.limit(0)).count() == 0


def test_simhash_components_match_all_pairs(spark):
    rows = made_up_rows()
    marks = {i: fingerprint(text) for i, text, _ in rows}
    component = {i: i for i in marks}
    changed = True
    while changed:
        changed = False
        for i in marks:
            for j in marks:
                if component[j] < component[i] and ((marks[i] ^ marks[j]) & (2**64 - 1)).bit_count() <= 6:
                    component[i], changed = component[j], True
    want = {(i, f"{marks[i] & (2**64 - 1):016x}", component[i]) for i in marks}
    got = simhash_duplicates(spark.createDataFrame(rows, SCHEMA), radius=6, tile_rows=4)
    assert {tuple(r) for r in got.collect()} == want


def test_fingerprint_uses_the_same_hash_as_spark(spark):
    want = spark.sql("select xxhash64('one two three')").first()[0]
    assert fingerprint(" One two\tTHREE\n") == want
