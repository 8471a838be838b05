"""Removal of repeated passages compared with a direct search on made-up texts."""

from __future__ import annotations

import random

import numpy as np

from salescope.llm.repeated_passages import Strings, smallest_within, without_repeats

SCHEMA = "doc_id bigint, text string, removed string"


def direct(rows, length):
    seen, result = set(), []
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                gone[i : i + length] = b"\1" * length
            seen.add(data[i : i + length])
        result.append((doc_id, len(data), sum(gone), bytes(b for b, g in zip(data, gone) if not g)))
    return sorted(result, key=repr)


def made_up_rows():
    rng = random.Random(11)
    letters = lambda n: "".join(rng.choices("abcdé \n", k=n))
    shared = [letters(n) for n in (99, 100, 101, 130, 400)]
    rows = [(i, letters(rng.randint(0, 300)) + rng.choice(shared) + letters(rng.randint(0, 200)), "x") for i in range(80)]
    rows += [(100 + i, rows[i][1], None) for i in range(5)]
    rows += [(200, None, "x"), (201, "", "x"), (202, "a" * 20_000, "x"), (203, "ab" * 90, "x"), (None, shared[4], "x")]
    return rows + [rows[7], rows[7]]


def test_smallest_within():
    keys = np.random.default_rng(3).integers(0, 50, 300)
    for width in (1, 2, 57, 64):
        assert smallest_within(keys, width).tolist() == [keys[i : i + width].min() for i in range(301 - width)]


def test_equal_strings_share_a_sample_but_no_stretch():
    data = b"".join((text or "").encode() for _, text, _ in made_up_rows())
    strings = Strings(np.frombuffer(data, np.uint8), np.array([len(data)]), 100)
    seen = {}
    stretch = np.repeat(np.arange(len(strings.first)), strings.size)
    for start, number in zip(strings.starts, stretch):
        name, numbers = seen.setdefault(data[start : start + 100], (strings.names[number], set()))
        assert strings.names[number] == name and number not in numbers
        numbers.add(number)


def test_matches_direct_search(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for length, block_bytes in ((100, 700), (64, 5000), (100, 2**22)):
        found = without_repeats(docs, length, block_bytes).collect()
        got = [(r.doc_id, r.n_bytes, sum(s.after - s.first for s in r.removed), bytes(r.kept)) for r in found]
        assert sorted(got, key=repr) == direct(rows, length)


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
