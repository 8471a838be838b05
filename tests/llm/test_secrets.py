"""Secret scanning judged on held-out documents; all credentials here are made up."""

from __future__ import annotations

import hashlib
import random

from salescope.llm.secrets import find_secrets

SCHEMA = "doc_id bigint, text string, source string, value string"


def made_up(rng, doc_id):
    key = hashlib.sha1(str(doc_id).encode()).hexdigest()
    words = " ".join(rng.choices(["transport", "station", "information", "general", "internationalisation"], k=20))
    kind = doc_id % 3
    value = [key, key, str(10**15 + doc_id)][kind]
    text = [f'{words} api token = "{value}" {words}', f"{words} commit {value} {words}", f"{words} order {value} {words}"][kind]
    return (doc_id, text, "src", value), kind == 0


def test_held_out_findings(spark):
    rng = random.Random(2)
    rows = [made_up(rng, i) for i in range(300)]
    odd = [(900, None, None, None), (901, "", "src", None), (None, "x" * 100_000, None, None)]
    docs = spark.createDataFrame([r for r, _ in rows] + odd, SCHEMA)
    findings = spark.createDataFrame([(r[0], r[3], secret) for r, secret in rows[:200]], "doc_id bigint, value string, is_secret boolean")
    got = {(r.doc_id, r.value_sha256): r.secret for r in find_secrets(docs, findings).collect()}
    right = [got[r[0], hashlib.sha256(r[3].encode()).hexdigest()] == secret for r, secret in rows[200:]]
    assert sum(right) >= 95
    assert (None, hashlib.sha256(b"x" * 100_000).hexdigest()) in got


def test_without_labels_every_candidate_is_reported(spark):
    docs = spark.createDataFrame([(1, "an internationalisation", "src", None)] * 2, SCHEMA)
    none = spark.createDataFrame([], "doc_id bigint, value string, is_secret boolean")
    assert [(r.place, r.secret) for r in find_secrets(docs, none).collect()] == [(1, True)] * 2
    assert find_secrets(docs.limit(0), none).count() == 0
