"""Chat training texts rebuilt from event logs.

A log holds what happened to each message: streamed deltas, edits and
regenerations.  Folding it gives the final messages, which are rendered as

    ### role:
    text</turn>

Control strings inside texts are escaped, so the rendered text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_TURNS = 256
TURN = r"(?s)### ([^:]*):\n(.*?)</turn>\n"


def escape(text: Column) -> Column:
    text = F.replace(text, F.lit("\\"), F.lit("\\b"))
    text = F.regexp_replace(text, "#(?=##)", r"\\h")
    return F.replace(text, F.lit("</turn>"), F.lit("\\l/turn>"))


def unescape(text: Column) -> Column:
    for mark, char in (("\\c", ":"), ("\\l", "<"), ("\\h", "#"), ("\\b", "\\")):
        text = F.replace(text, F.lit(mark), F.lit(char))
    return text


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages (conv_id, turn, message, role, text) of an event log
    (conv_id, turn, message, seq, kind, role, text).

    In the order of ``seq``, a "delta" adds its text to the message; an "edit"
    or "regenerate" replaces what was there.  Null texts are empty, null roles
    too; the role is that of the last event.  Other columns are ignored.
    """
    event = F.struct("seq", "kind", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    folded = events.groupBy("conv_id", "turn", "message").agg(
        F.sort_array(F.collect_list(event)).alias("events"),
        F.max(F.when(F.col("kind") != "delta", F.col("seq"))).alias("reset"),
    )
    live = F.filter("events", lambda e: F.col("reset").isNull() | (e["seq"] >= F.col("reset")))
    return folded.select(
        "conv_id",
        "turn",
        "message",
        F.element_at("events", -1)["role"].alias("role"),
        F.array_join(F.transform(live, lambda e: e["text"]), "").alias("text"),
    )


def render(messages: DataFrame) -> DataFrame:
    """conv_id and segments of each conversation: its rendered text in pieces
    (text, loss), where ``loss`` marks what a model should learn to write, the
    assistant's texts.

    Messages are ordered by turn, then role and text where turns repeat.  Long
    conversations are put together in blocks of turns first.
    """
    role = F.replace(escape("role"), F.lit(":"), F.lit("\\c"))

    def piece(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    pieces = F.array(
        piece(F.concat(F.lit("### "), role, F.lit(":\n")), F.lit(False)),
        piece(escape("text"), F.col("role") == "assistant"),
        piece(F.lit("</turn>\n"), F.lit(False)),
    )
    block = F.floor(F.col("turn") / BLOCK_TURNS)
    turn = F.struct("turn", "role", "text", pieces.alias("pieces"))
    blocks = messages.groupBy("conv_id", block.alias("block")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    blocks = blocks.select("conv_id", F.struct("block", F.flatten("turns.pieces").alias("pieces")).alias("part"))
    whole = blocks.groupBy("conv_id").agg(F.sort_array(F.collect_list("part")).alias("parts"))
    return whole.select("conv_id", F.flatten("parts.pieces").alias("segments"))


def read_back(rendered: DataFrame) -> DataFrame:
    """Digests of the turns and of the learnt text, parsed from rendered conversations."""
    learnt = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    texts = rendered.select("conv_id", F.array_join("segments.text", "").alias("formatted"), F.array_join(learnt, "").alias("learnt"))
    role, text = (F.regexp_extract_all("formatted", F.lit(TURN), F.lit(group)) for group in (1, 2))
    turns = F.zip_with(role, text, lambda r, t: F.concat(unescape(r), F.lit("\n"), unescape(t), F.lit("\n")))
    return texts.withColumn("turns", turns).select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.char_length("learnt").cast("bigint").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"),
    )


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Render a table of finished turns (conv_id, turn, role, text), each row a
    message of one event, and read the result back."""
    events = conversations.select(
        "conv_id", "turn", F.monotonically_increasing_id().alias("message"), F.lit(0).alias("seq"), F.lit("delta").alias("kind"), "role", "text"
    )
    return read_back(render(fold_events(events)))
