"""Cheapest repair of damaged conversations.

A conversation should be an optional system turn and then pairs of a user's and
an assistant's turn.  Each way to treat the next turn (keep it, give it another
role, delete it, insert an empty one before it) is a deduction from what the
turns so far came to, with a cost and an entry in the audit.  An agenda takes
the lightest item first, by cost and then audit; both only grow along a
deduction, so an item is final once taken.

Long conversations are cut into blocks of turns.  The same agenda finds a
block's lightest derivation between any two states, and then the conversation's
from those of its blocks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from salescope.operators.lineage import stored

BLOCK_TURNS = 2048
KEEP, REROLE, DELETE, INSERT = "KRDI"  # as they stand in an audit
REROLE_COST = INSERT_COST = 3
DELETE_COST = 4
TRUNCATED_COST = 3
START, SYSTEM, USER, ASSISTANT = range(4)  # what the repaired turns so far end with
AFTER = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
COMPLETE = (START, ASSISTANT)
NEXT_ROLE = {START: "user", SYSTEM: "user", ASSISTANT: "user", USER: "assistant"}
LEGAL = {"su", "ua", "au"}

Weight = tuple[int, str]
Deduction = tuple[int, int, Weight]  # from state, to state, what it adds


def lightest(steps: Sequence[Sequence[Deduction]], start: int, inserts: bool) -> dict[int, tuple[int, str, tuple]]:
    """The lightest derivation of every state after all ``steps``, from
    ``start``: cost, audit and path, a chain of (path before, state before, audit
    of the step).  With ``inserts``, empty turns may also be added anywhere."""
    agenda: list[tuple[int, str, int, int, tuple]] = [(0, "", 0, start, ())]
    final: set[tuple[int, int]] = set()
    found = {}
    while agenda and len(found) < 4:
        cost, audit, at, state, path = heapq.heappop(agenda)
        if (at, state) in final:
            continue
        final.add((at, state))
        if at == len(steps):
            found[state] = cost, audit, path
        else:
            for before, after, (more, entries) in steps[at]:
                if before == state:
                    heapq.heappush(agenda, (cost + more, audit + entries, at + 1, after, (path, state, entries)))
        if inserts:
            after = AFTER[state, NEXT_ROLE[state][0]]
            heapq.heappush(agenda, (cost + INSERT_COST, audit + INSERT, at, after, (path, state, INSERT)))
    return found


def turn_deductions(initial: str, faulty: bool, truncated: bool) -> list[Deduction]:
    """All ways to treat one turn; ``faulty`` ones must go."""
    ways = [(state, state, (DELETE_COST, DELETE)) for state in range(4)]
    if not faulty:
        extra = TRUNCATED_COST * truncated
        ways += [(state, after, (extra, KEEP)) for (state, role), after in AFTER.items() if role == initial]
        ways += [(state, AFTER[state, role[0]], (extra + REROLE_COST, REROLE)) for state, role in NEXT_ROLE.items()]
    return ways


def apply_audit(turns: list[tuple[str, str]], audit: str, state: int) -> Iterator[tuple[str, str]]:
    """The repaired turns (role, text) that ``audit`` makes of ``turns``."""
    rows = iter(turns)
    for entry in audit:
        role, text = (NEXT_ROLE[state], "") if entry == INSERT else next(rows)
        if entry != DELETE:
            role = role if entry == KEEP else NEXT_ROLE[state]
            yield role, text
            state = AFTER[state, role[0]]


def block_summary(turns: list[dict]) -> dict:
    """Faults of a block of turns and its lightest derivation between any two states."""
    steps, counts, initials = [], dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0), []
    for turn in turns:
        written, copies = turn["text"].strip(" \t\n\v\f\r"), turn["copies"]
        initial = turn["role"][:1]
        truncated = written[-1:] not in (".", "!", "?")
        faulty = not written or turn["repeated"]
        if not written:
            counts["blank"] += copies
        else:
            counts["duplicate"] += copies - (not faulty)
            counts["truncated"] += truncated and not faulty
        steps.append(turn_deductions(initial, faulty, truncated))
        if copies > 1:
            steps.append([(state, state, (DELETE_COST * (copies - 1), DELETE * (copies - 1))) for state in range(4)])
        counts["illegal"] += copies - 1 + bool(initials and initials[-1] + initial not in LEGAL)
        initials.append(initial)
    ways = [(start, end, cost, audit) for start in range(4) for end, (cost, audit, _) in lightest(steps, start, True).items()]
    numbers = {turn["turn"] for turn in turns} - {None}
    return counts | {
        "first": initials[0],
        "last": initials[-1],
        "low": min(numbers, default=None),
        "high": max(numbers, default=None),
        "numbers": len(numbers),
        "ways": [dict(zip(("before", "after", "cost", "audit"), way)) for way in ways],
    }


def whole_repair(blocks: list[dict]) -> dict:
    """Faults of a conversation and its cheapest repair, from its blocks' summaries."""
    steps = [[(w["before"], w["after"], (w["cost"], w["audit"])) for w in block["ways"]] for block in blocks]
    found = lightest(steps, START, False)
    cost, audit, path = min(found[state] for state in COMPLETE if state in found)
    pieces = []
    while path:
        path, state, entries = path
        pieces.append((state, entries))
    low = min((b["low"] for b in blocks if b["low"] is not None), default=0)
    high = max((b["high"] for b in blocks if b["high"] is not None), default=-1)
    total = {name: sum(block[name] for block in blocks) for name in ("blank", "duplicate", "truncated", "illegal")}
    total["illegal"] += sum(a["last"] + b["first"] not in LEGAL for a, b in zip(blocks, blocks[1:]))
    return total | {
        "gaps": high - low + 1 - sum(block["numbers"] for block in blocks),
        "cost": cost,
        "audit": audit,
        "pieces": [{"block": b["block"], "state": s, "audit": a} for b, (s, a) in zip(blocks, reversed(pieces))],
    }


_SUMMARY = (
    "blank bigint, duplicate bigint, truncated bigint, illegal bigint, first string, last string, low bigint, high bigint, "
    "numbers bigint, ways array<struct<before: int, after: int, cost: bigint, audit: string>>"
)
_REPAIR = (
    "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, "
    "pieces array<struct<block: bigint, state: int, audit: string>>"
)


def _mapped(df: DataFrame, of: str, function, schema: str) -> DataFrame:
    """``df`` with its column ``of`` replaced by the fields that ``function`` makes of it."""
    others = [c for c in df.columns if c != of]
    fields = T.StructType([*df.select(*others).schema, *T.StructType.fromDDL(schema)])
    names = [field.name for field in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 64):
                rows = [{**row, **function(row[of])} for row in whole.slice(start, 64).to_pylist()]
                yield pa.RecordBatch.from_pylist([{name: row[name] for name in names} for row in rows], to_arrow_schema(fields))

    return df.mapInArrow(run, fields)


def repair_conversations(conversations: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """Faults and cheapest repair of every conversation (conv_id, turn, role,
    text; other columns are ignored).

    Turns are taken in order of their number, null first, then role and text.
    A turn without a visible character is blank, one whose role and text came
    before is a duplicate, and one that does not end with . ! or ? is
    truncated; its first fault counts.  Blank turns and duplicates are always
    deleted.  Returns conv_id, gaps (missing turn numbers), blank, duplicate,
    truncated, illegal (neighbours whose roles cannot follow each other), cost,
    audit (one letter per edit, in order) and repaired (role, text).

    Null roles and texts count as empty, and null ids as one conversation; an
    empty table gives an empty one.  Rows repeated within a turn are counted
    before anything is gathered, however many they are.
    """
    text = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    turns = conversations.select("conv_id", F.col("turn").cast("bigint").alias("turn"), *text)
    turns = turns.groupBy("conv_id", "turn", "role", "text").agg(F.count(F.lit(1)).alias("copies"))
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    turns = turns.withColumn("repeated", F.row_number().over(earlier) > 1)
    block = F.coalesce(F.floor(F.col("turn") / block_turns), F.lit(-(2**62)))
    turn = F.struct("turn", "role", "text", "copies", "repeated")
    blocks = stored(turns.groupBy("conv_id", block.alias("block")).agg(F.sort_array(F.collect_list(turn)).alias("turns")))

    summaries = _mapped(blocks, "turns", block_summary, _SUMMARY)
    gathered = summaries.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct(*[c for c in summaries.columns if c != "conv_id"]))).alias("blocks")
    )
    repairs = stored(_mapped(gathered, "blocks", whole_repair, _REPAIR))

    pieces = repairs.select(F.col("conv_id").alias("id"), F.inline("pieces").alias("piece_block", "state", "audit"))
    same = F.col("conv_id").eqNullSafe(F.col("id")) & (F.col("block") == F.col("piece_block"))
    edits = blocks.join(pieces, same).select("conv_id", "block", F.struct("turns", "state", "audit").alias("edits"))

    def edit(edits: dict) -> dict:
        given = [(turn["role"], turn["text"]) for turn in edits["turns"] for _ in range(turn["copies"])]
        return {"kept": [{"role": r, "text": t} for r, t in apply_audit(given, edits["audit"], edits["state"])]}

    kept = _mapped(edits, "edits", edit, "kept array<struct<role: string, text: string>>")
    whole = kept.groupBy(F.col("conv_id").alias("id")).agg(F.sort_array(F.collect_list(F.struct("block", "kept"))).alias("parts"))
    return repairs.drop("pieces").join(whole, F.col("conv_id").eqNullSafe(F.col("id"))).select(
        *[c for c in repairs.columns if c != "pieces"], F.flatten("parts.kept").alias("repaired")
    )


def repair_digests(conversations: DataFrame) -> DataFrame:
    """Faults, cost and audit per conversation, and a digest of the repaired turns."""
    lines = F.transform("repaired", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"]))
    return repair_conversations(conversations).withColumn("repaired", F.sha2(F.array_join(lines, "\n"), 256)).withColumnRenamed(
        "repaired", "repaired_sha256"
    )
