"""Conversations as training text, with a loss mask, in DataFrame expressions only.

The turns of a conversation are collected as structs and sorted. Adjacent turns
of one role merge into one block, and the blocks are concatenated:

    <turn user>first text<next/>second text</turn>
    <turn assistant>reply</turn>

Inside texts ``&`` and ``<`` are written ``&amp;`` and ``&lt;``, so a text that
holds a control string can't end its turn, and reading back gives exactly the
turns that went in.

Null texts and null roles count as empty. Turns with equal numbers are ordered
by role, then text; repeated rows are repeated turns. Rows without a
conversation id form one conversation. An empty table gives an empty result;
other columns are not read and may have any name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ESCAPED = "replace(replace({0}, '&', '&amp;'), '<', '&lt;')"
UNESCAPED = "replace(replace({0}, '&lt;', '<'), '&amp;', '&')"
ESCAPED_ROLE = f"replace({ESCAPED}, '>', '&gt;')"
UNESCAPED_ROLE = UNESCAPED.format("replace({0}, '&gt;', '>')")


def format_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", learn_role: str = "assistant") -> DataFrame:
    """One row per conversation: id, ``formatted`` and ``segments``.

    ``segments`` cuts ``formatted`` into pieces (``text``, ``loss``); ``loss``
    marks the texts of ``learn_role``, which a model is trained to write.
    """
    read = turns.select(
        F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    sorted_turns = read.groupBy("conv").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("t"))
    # A block starts where the role differs from that of the turn before.
    starts = sorted_turns.withColumn("s", F.expr("filter(sequence(1, size(t)), i -> i = 1 or t[i - 1].role <> t[i - 2].role)"))
    blocks = starts.select("conv", F.expr(
        "transform(s, (a, k) -> struct(t[a - 1].role as role,"
        " transform(slice(t, a, coalesce(get(s, k + 1), size(t) + 1) - a), x -> x.text) as texts))").alias("blocks"))
    segments = blocks.select("conv", F.expr(
        "flatten(transform(blocks, b -> concat("
        f"array(struct(concat('<turn ', {ESCAPED_ROLE.format('b.role')}, '>') as text, false as loss)),"
        " flatten(transform(b.texts, (x, i) -> array("
        "   struct(if(i = 0, '', '<next/>') as text, false as loss),"
        f"  struct({ESCAPED.format('x')} as text, b.role = '{learn_role}' as loss)))),"
        " array(struct('</turn>\\n' as text, false as loss)))))").alias("segments"))
    return segments.select(F.col("conv").alias(conv_col), F.expr("array_join(transform(segments, x -> x.text), '')").alias("formatted"),
                           F.expr("filter(segments, x -> x.text <> '')").alias("segments"))


def read_conversations(formatted: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """The turns (``role``, ``text``) read back from ``formatted``, and all text under the loss mask."""
    blocks = "slice(split(formatted, '</turn>\\n', -1), 1, size(split(formatted, '</turn>\\n', -1)) - 1)"
    turns = (
        f"flatten(transform({blocks}, b -> transform(split(substring(b, instr(b, '>') + 1), '<next/>', -1), x -> struct("
        f"{UNESCAPED_ROLE.format('substring(b, 7, instr(b, chr(62)) - 7)')} as role, {UNESCAPED.format('x')} as text))))")
    loss = UNESCAPED.format("array_join(transform(filter(segments, x -> x.loss), x -> x.text), '')")
    return formatted.select(conv_col, F.expr(turns).alias("turns"), F.expr(loss).alias("loss_text"), F.length("formatted").alias("formatted_chars"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format, read back and digest each conversation, to check that nothing is lost."""
    found = read_conversations(format_conversations(turns))
    return found.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.expr("array_join(transform(turns, t -> concat(t.role, '\\n', t.text, '\\n')), '')"), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"))
