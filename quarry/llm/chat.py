"""Chat formatting: one training text per conversation, with a loss mask.

Template: ``<|start|>role<|says|>text<|end|>`` for each run of turns by the
same role, whose texts are joined with ``<|next|>``. Control strings inside
texts, also those of other common templates, get a backslash after their
first character, and existing backslashes there stay, so the original turns
can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SAYS, NEXT, END = "<|start|>", "<|says|>", "<|next|>", "<|end|>"
# What follows the first character of a control string: ``<|``, ``<s>``,
# ``</s>``, ``[INST]``, ``[/INST]``, ``<<SYS>>``, ``<</SYS>>``.
_TAIL = r"(\||/?s>|/?INST\]|</?SYS>>)"
SEGMENTS = "array<struct<text:string,loss:boolean>>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*){_TAIL}", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_TAIL}", r"$1$2$3")


def format_conversations(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``segments``, ``formatted``.

    ``turns`` holds conv_id, turn, role and text. ``segments`` is an array of
    (text, loss); joined, its texts are ``formatted``, and loss marks exactly
    the texts of ``loss_role``. Turns are sorted by (turn, role, text), nulls
    first. Null texts and roles count as empty, repeated rows are repeated
    turns, and other columns are ignored. A conversation is one record, so it
    must fit in one row.
    """
    turn = F.struct(
        F.col("turn"),
        F.coalesce(F.col("role"), F.lit("")).alias("role"),
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
    )
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segments(this: Column, i: Column) -> Column:
        def role(at: Column) -> Column:
            return F.get(F.col("turns"), at)["role"]

        opens = F.concat(F.lit(START), escape(this["role"]), F.lit(SAYS))
        before = F.when(role(i - 1).eqNullSafe(this["role"]), F.lit(NEXT)).otherwise(opens)
        after = F.when(role(i + 1).eqNullSafe(this["role"]), F.lit("")).otherwise(F.lit(END))
        return F.array(
            F.struct(before.alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(this["text"]).alias("text"), (this["role"] == loss_role).alias("loss")),
            F.struct(after.alias("text"), F.lit(False).alias("loss")),
        )

    return sorted_turns.select(
        "conv_id", F.flatten(F.transform("turns", segments)).cast(SEGMENTS).alias("segments")
    ).select("conv_id", "segments", F.array_join(F.col("segments")["text"], "").alias("formatted"))


def read_turns(formatted: Column) -> Column:
    """The original turns of a formatted conversation: array of (role, text)."""

    def block_turns(block: Column) -> Column:
        role = unescape(F.substring_index(block, SAYS, 1))
        body = F.split_part(F.split_part(block, F.lit(SAYS), F.lit(2)), F.lit(END), F.lit(1))
        return F.transform(F.split(body, r"<\|next\|>"), lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    blocks = F.split(formatted, r"<\|start\|>")
    return F.flatten(F.transform(F.slice(blocks, 2, F.greatest(F.size(blocks) - 1, F.lit(0))), block_turns))


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
