"""Format conversations as training text with a loss mask, and read them back.

A conversation becomes one string. Each run of turns by one role is a block::

    <|start|>user<|text|>first turn<|next|>second turn<|end|>

Texts may hold strings that look like control marks, ours or those of common
chat templates (``</s>``, ``[INST]``). These get a backslash after their first
character when written and lose it when read, so no text can end its own turn
and every text comes back as it was.

Everything is built-in Spark expressions: turns are collected per conversation
as structs, sorted, and joined. A conversation is one row by definition, so the
collected group is as long as the conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, NEXT, END = "<|start|>", "<|text|>", "<|next|>", "<|end|>"
_MARK = r"(\||/?s>|/?INST\])"
_WRITTEN = r"([<\[])(\\*)" + _MARK
_ESCAPED = r"([<\[])\\(\\*)" + _MARK


def escape(text: Column) -> Column:
    """Put one more backslash into every control mark."""
    return F.regexp_replace(text, _WRITTEN, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def format_chats(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
    learned_role: str = "assistant",
) -> DataFrame:
    """One row per conversation: ``id_col``, ``formatted`` and ``loss_spans``.

    ``loss_spans`` lists start and end (code points, end exclusive) of every
    non-empty text of ``learned_role`` in ``formatted``. Turns are ordered by
    turn number, null first, then role and text. Null roles and texts count as
    empty, and repeated rows as turns of their own. A null id is a conversation.
    """
    turn = F.struct(
        F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )

    def piece(turns_: Column):
        def one(t: Column, i: Column) -> Column:
            fresh = F.concat(F.when(i > 0, F.lit(END + "\n")).otherwise(""), F.lit(START), escape(t["role"]), F.lit(TEXT))
            before = F.when(F.get(turns_, i - 1)["role"].eqNullSafe(t["role"]), F.lit(NEXT)).otherwise(fresh)
            return F.struct(before.alias("before"), escape(t["text"]).alias("text"), (t["role"] == learned_role).alias("learned"))

        return one

    none = F.array().cast("array<struct<start:int,end:int>>")

    def add(done: Column, p: Column) -> Column:
        start = done["at"] + F.length(p["before"])
        end = start + F.length(p["text"])
        span = F.when(p["learned"] & (end > start), F.array(F.struct(start.alias("start"), end.alias("end")))).otherwise(none)
        return F.struct(end.alias("at"), F.concat(done["spans"], span).alias("spans"))

    return (
        turns.groupBy(id_col).agg(F.sort_array(F.collect_list(turn)).alias("_turns"))
        .withColumn("_pieces", F.transform("_turns", piece(F.col("_turns"))))
        .select(
            id_col,
            F.concat(F.array_join(F.transform("_pieces", lambda p: F.concat(p["before"], p["text"])), ""), F.lit(END + "\n")).alias("formatted"),
            F.aggregate("_pieces", F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda a: a["spans"]).alias("loss_spans"),
        )
    )


def read_turns(formatted: Column) -> Column:
    """The turns ``(role, text)`` written in a formatted conversation, in order."""

    def parts(text: Column, mark: str) -> Column:
        return F.split(text, mark.replace("|", r"\|"))

    def block_turns(block: Column) -> Column:
        halves = parts(F.substring(block, len(START) + 1, 1 << 30), TEXT)
        return F.transform(F.transform(F.array(halves), lambda h: F.transform(
            parts(F.get(h, F.lit(1)), NEXT), lambda t: F.struct(unescape(F.get(h, F.lit(0))).alias("role"), unescape(t).alias("text"))
        )), lambda x: x)[0]

    blocks = parts(formatted, END + "\n")
    return F.flatten(F.transform(F.filter(blocks, lambda b: b != ""), block_turns))


def learned_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, as it was before it was escaped."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["end"] - s["start"]))), "")
