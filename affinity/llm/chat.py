"""Chat formatting: conversations, stored one turn a row, become one text with a loss mask.

The template writes ``<|im_start|>role``, a line feed, the message and ``<|im_end|>``. Adjacent turns
of one role become one message, whose texts are parted by ``<|im_sep|>``. Inside roles and texts a
backslash goes between ``<`` and ``|`` wherever they would meet, so no text can write a control
string, and reading takes exactly one backslash away again.

All of it is built-in expressions over the array of a conversation's turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEP, END, LINE = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n", "<|nl|>"


def escape(text: Column) -> Column:
    """No ``<|`` is left: one backslash more stands in each run of backslashes between the two signs."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The inverse of :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _segment(text: Column, loss: Column | None = None) -> Column:
    return F.struct(text.alias("text"), (F.lit(False) if loss is None else loss).alias("loss"))


def _message_segments(message: Column) -> Column:
    """Header, texts and end of one message; only an assistant's texts bear loss."""
    role, loss = message["role"], message["role"] == "assistant"
    header = F.concat(F.lit(START), F.replace(escape(role), F.lit("\n"), F.lit(LINE)), F.lit("\n"))
    texts = F.transform(message["texts"], lambda t, i: F.when(i == 0, F.array(_segment(escape(t), loss))).otherwise(
        F.array(_segment(F.lit(SEP)), _segment(escape(t), loss))))
    return F.concat(F.array(_segment(header)), F.flatten(texts), F.array(_segment(F.lit(END))))


def format_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """(conversation, formatted, segments): one row for each conversation.

    ``segments`` are the pieces of ``formatted`` in order, each with a flag that says whether it
    bears loss. Turns are sorted by turn number (null first), then role and text, so equal turn
    numbers have a fixed order; repeated rows stay. Null roles and texts are empty strings. Rows
    whose conversation is null form one conversation. Other columns are not read.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
                    F.coalesce(text_col, F.lit("")).alias("text"))
    rows = turns.groupBy(F.col(conv_col).alias("conv")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def role_at(i: Column) -> Column:
        return F.get("turns", i)["role"]

    starts = rows.withColumn("starts", F.filter(F.sequence(F.lit(0), F.size("turns") - 1),
                                                lambda i: (i == 0) | (role_at(i) != role_at(i - 1))))
    merged = starts.withColumn("messages", F.transform("starts", lambda start, k: F.struct(
        role_at(start).alias("role"),
        F.transform(F.slice("turns", start + 1, F.coalesce(F.get("starts", k + 1), F.size("turns")) - start),
                    lambda t: t["text"]).alias("texts"))))
    segments = merged.select("conv", F.flatten(F.transform("messages", _message_segments)).alias("segments"))
    return segments.select(F.col("conv").alias(conv_col),
                           F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, as they were before merging and escaping."""
    messages = F.transform(F.split(formatted, r"<\|im_end\|>\n"), lambda m: F.struct(
        F.substring_index(F.replace(m, F.lit(START), F.lit("")), "\n", 1).alias("role"),
        F.split(F.regexp_replace(m, r"^[^\n]*\n", ""), r"<\|im_sep\|>").alias("texts")))
    messages = F.slice(messages, F.lit(1), F.size(messages) - 1)  # nothing follows the last end mark
    return F.flatten(F.transform(messages, lambda m: F.transform(m["texts"], lambda t: F.struct(
        unescape(F.replace(m["role"], F.lit(LINE), F.lit("\n"))).alias("role"), unescape(t).alias("text")))))


def loss_text(segments: Column) -> Column:
    """What stands under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
