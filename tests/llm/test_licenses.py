"""License notices compared with a direct search on made-up texts."""

from __future__ import annotations

import random
import re

from salescope.llm.licenses import NOTICES, license_notices

SCHEMA = "doc_id bigint, text string, license_id string"


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_matches_direct_search(spark):
    rng = random.Random(3)
    filler = lambda n: " ".join(rng.choices(["under", "the", "License", "work", "of", "été", "free"], k=n))
    rows = []
    for i in range(150):
        name, notice = rng.choice(NOTICES)
        words = notice.split()
        if i % 3 == 0:
            words[0] = "changed"
        if i % 7 == 0:
            words[len(words) // 2] = "changed"
        rows.append((i, f"{filler(rng.randint(0, 90))}. {'  '.join(words).upper()}.\n{filler(rng.randint(0, 90))}", "x"))
    rows += [(500, None, None), (501, "", "x"), (502, "Released under the MIT", "x"), (503, "word " * 50_000 + NOTICES[4][1], "x"), rows[1]]
    notices = spark.createDataFrame([*NOTICES, ("short", "MIT License"), ("none", None)], "license_id string, text string")
    found = {(r.doc_id, r.license_id): r.containment for r in license_notices(spark.createDataFrame(rows, SCHEMA), notices).collect()}
    want = {}
    for doc_id, text, _ in rows:
        for name, notice in NOTICES:
            share = len(shingles(notice) & shingles(text)) / len(shingles(notice))
            if share >= 0.8:
                want[doc_id, name] = max(share, want.get((doc_id, name), 0))
    assert len(want) > 50 and found == want


def test_each_notice_is_told_from_the_others(spark):
    docs = spark.createDataFrame([(i, f"Copyright. {text}. All else follows.", "x") for i, (_, text) in enumerate(NOTICES)], SCHEMA)
    found = license_notices(docs, spark.createDataFrame(NOTICES, "license_id string, text string")).collect()
    assert sorted((r.doc_id, r.license_id) for r in found) == [(i, name) for i, (name, _) in enumerate(NOTICES)]


def test_empty_tables(spark):
    notices = spark.createDataFrame(NOTICES, "license_id string, text string")
    docs = spark.createDataFrame([(1, NOTICES[0][1], "x")], SCHEMA)
    assert license_notices(docs.limit(0), notices).count() == 0
    assert license_notices(docs, notices.limit(0)).count() == 0
