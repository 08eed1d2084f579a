"""Chat turns as one training text per conversation, in Spark expressions only.

Format: ``<ROLE>TEXT</turn>`` for each message. Neighbouring turns of one role
are merged into one message, their texts kept apart by ``<next/>``. Inside
roles and texts ``&``, ``<`` and ``>`` are written ``&amp;``, ``&lt;`` and
``&gt;``, so no text can imitate a mark and each turn can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NEXT, CLOSE = "<next/>", "</turn>"
ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))


def _escape(text: Column) -> Column:
    for plain, escaped in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    for plain, escaped in reversed(ESCAPES):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def format_conversations(
    turns: DataFrame, learn_role: str = "assistant",
    id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
) -> DataFrame:
    """``conv_id`` and ``segments``, an array of ``text`` and ``loss``.

    The segments' texts in order are the formatted conversation; ``loss`` marks
    those to learn from: the texts of ``learn_role``, without marks. Null roles
    and texts are empty, a null turn number comes first, and rows with equal
    turn numbers go by role and text. Repeated rows are turns of their own.
    """
    turn = F.struct(
        F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    sorted_turns = turns.groupBy(F.col(id_col).alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    # Beside each turn stands the role before it; one last entry closes the last message.
    with_before = sorted_turns.withColumn(
        "before", F.concat(F.array(F.lit(None).cast("string")), F.transform("turns", lambda t: t["role"])))

    def segments(t: Column, before: Column) -> Column:
        opening = F.concat(F.lit("<"), _escape(t["role"]), F.lit(">"))
        mark = (
            F.when(t.isNull(), F.lit(CLOSE)).when(before.isNull(), opening)
            .when(before == t["role"], F.lit(NEXT)).otherwise(F.concat(F.lit(CLOSE), opening)))
        text = F.struct(F.coalesce(_escape(t["text"]), F.lit("")).alias("text"), F.coalesce(t["role"] == learn_role, F.lit(False)).alias("loss"))
        return F.array(F.struct(mark.alias("text"), F.lit(False).alias("loss")), text)

    return with_before.select("conv_id", F.flatten(F.zip_with("turns", "before", segments)).alias("segments"))


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``role`` and ``text``."""

    def turns(message: Column) -> Column:
        role = F.substring_index(message, ">", 1)
        texts = F.split(F.substr(message, F.length(role) + 2), NEXT, -1)
        return F.transform(texts, lambda t: F.struct(unescape(F.substr(role, F.lit(2))).alias("role"), unescape(t).alias("text")))

    messages = F.split(formatted, CLOSE, -1)
    return F.flatten(F.transform(F.slice(messages, 1, F.size(messages) - 1), turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and summarise what can be read back from them, one row each.

    The digests let a training run verify that formatting lost or moved nothing.
    """
    formatted = format_conversations(turns).select(
        "conv_id", formatted_text(F.col("segments")).alias("formatted"), loss_text(F.col("segments")).alias("learnt"))
    read = formatted.withColumn("turns", read_turns(F.col("formatted")))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
