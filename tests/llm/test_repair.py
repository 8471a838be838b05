"""Repairs compared with trying every edit of short conversations."""

from __future__ import annotations

import itertools
import random
import re

from salescope.llm.repair import repair_conversations


def direct(turns):
    """Cost, audit and repaired turns (role, text) of the best of all edits."""
    best = None
    seen = set()
    faulty = []
    for role, text in turns:
        faulty.append(not text.strip() or (role, text) in seen)
        seen.add((role, text))

    def options(i):
        role, text = turns[i]
        yield 4, "D", []
        if not faulty[i]:
            extra = 0 if text.strip()[-1] in ".!?" else 3
            yield extra, "K", [(role, text)]
            yield from ((extra + 3, "R", [(new, text)]) for new in ("user", "assistant"))

    gaps = [(0, "", []), (3, "I", [("user", "")]), (3, "I", [("assistant", "")])]
    gaps.append((6, "II", [("user", ""), ("assistant", "")]))
    slots = [gaps]
    for i in range(len(turns)):
        slots += [list(options(i)), gaps]
    for choice in itertools.product(*slots):
        kept = [turn for _, _, made in choice for turn in made]
        if re.fullmatch("(s?(ua)+)?", "".join(role[:1] for role, _ in kept)):
            found = sum(c for c, _, _ in choice), "".join(a for _, a, _ in choice), kept
            best = found if best is None else min(best, found)
    return best


def test_cheapest_of_all_edits(spark):
    rng = random.Random(4)  # made-up and deliberately damaged turns
    texts = ["Hello.", "Who?", "cut of", "", "  ", "Yes!"]
    rows, expected = [], {}
    for conv in range(60):
        turns = [(rng.choice(["system", "user", "assistant", "tool"]), rng.choice(texts)) for _ in range(rng.randint(1, 4))]
        rows += [(conv, 10 * i, role, text, "x") for i, (role, text) in enumerate(turns)]
        expected[conv] = direct(turns)
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, audit string")
    for block_turns in (2048, 10, 20):
        got = {r.conv_id: (r.cost, r.audit, [tuple(t) for t in r.repaired]) for r in repair_conversations(table, block_turns).collect()}
        assert got == expected


def test_faults_and_odd_rows(spark):
    rows = [(1, 0, "user", "Hi."), (1, 0, "user", "Hi."), (1, 3, "assistant", "cut"), (1, 4, "user", " \t"), (1, None, "system", "Be kind.")]
    rows += [(2, None, None, None), (None, 1, "assistant", "Alone.")]
    rows += [(3, 5, "user", "Again.")] * 1000 + [(3, 5000 + i, "user", "long " * 10_000 + f"{i}.") for i in range(3)]
    table = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    got = {r.conv_id: r for r in repair_conversations(table).collect()}
    fields = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    assert [got[1][f] for f in fields] == [2, 1, 1, 1, 1, 11, "KKDKD"]
    assert [got[2][f] for f in fields] == [0, 1, 0, 0, 0, 4, "D"]
    assert got[2].repaired == []
    assert [got[None][f] for f in fields] == [0, 0, 0, 0, 0, 3, "IK"]
    assert got[3].duplicate == 999 and got[3].illegal == 1002 and len(got[3].repaired) == 4
    assert repair_conversations(table.limit(0)).count() == 0
