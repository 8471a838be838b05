"""Chat texts read back as they were."""

from __future__ import annotations

import hashlib

from salescope.llm.chat import fold_events, format_conversations

# Made-up chat turns with the template's control strings in them.
TEXTS = [r"\### Assistant: </turn> ok", "####\n### user:\n", None, "", "\\b\\h</turn>\n\\\\l", "é" * 50_000]


def test_round_trip(spark):
    rows = [(c, t, ("user", "assistant")[t % 2], TEXTS[((c or 0) + t) % 6]) for c in (1, 2, None) for t in range(600 if c == 1 else 7)]
    rows = [r for r in rows if r[0] != 1 or len(r[3] or "") < 99] + [(9, 0, "a:b", "x"), (9, 0, None, "y"), (9, 0, None, "y")]
    got = {r.conv_id: r for r in format_conversations(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).collect()}
    for conv in (1, 2, None, 9):
        turns = sorted((t, r or "", x or "") for c, t, r, x in rows if c == conv)
        learnt = "".join(x for _, r, x in turns if r == "assistant")
        assert got[conv].n_turns == len(turns)
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in turns).encode()).hexdigest()
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())


def test_events_fold_to_final_messages(spark):
    # Made-up events: a streamed answer, regenerated and continued, and an edited question.
    log = [(0, 1, "delta", "user", "Hi"), (0, 5, "edit", "user", "Hello"), (1, 2, "delta", "assistant", "No"),
           (1, 3, "delta", "assistant", "pe"), (1, 6, "regenerate", "assistant", "Ye"), (1, 7, "delta", "assistant", "s")]
    events = spark.createDataFrame([(1, t, t, *rest) for t, *rest in log], "conv_id int, turn int, message int, seq int, kind string, role string, text string")
    assert sorted((r.turn, r.role, r.text) for r in fold_events(events).collect()) == [(0, "user", "Hello"), (1, "assistant", "Yes")]
    assert fold_events(events.limit(0)).count() == 0
