"""Chat formatting: conversations as one training text each, with a loss mask.

A text looks like ``<|turn|>user<|text|>Hi<|next|>Are you there?<|end|>``, one line per speaker's
turn.  Rows of the same role that follow each other are merged into one turn, with ``<|next|>``
between them.  Inside roles and texts, ``<|`` is written ``<\\|`` and a backslash is doubled, so
no text can pass for a mark and everything can be read back.  All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>\n"
TRAINED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.replace(doubled, F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    marks = F.replace(text, F.lit("<\\|"), F.lit("<|"))
    return F.replace(marks, F.lit("\\\\"), F.lit("\\"))


def _segment(text: Column, trained: Column) -> Column:
    return F.struct(text.alias("text"), trained.alias("trained"))


def formatted_chats(turns: DataFrame, id_column: str = "conv_id",
                    order_column: str = "turn") -> DataFrame:
    """One row per conversation: its id and segments, an array of (text, trained).

    The segments' texts, joined, are the formatted conversation; trained marks those that count
    for the loss, which are the assistant's texts without any marks.  turns needs the columns
    role and text.  Rows are ordered by the order column, null first, then by role and text; a
    null role or text is an empty one.  Rows that repeat are repeated, rows with a null id are
    one conversation, and an empty table gives an empty result.
    """
    rows = turns.select(F.col(id_column), F.struct(
        F.col(order_column).alias("place"), escaped(F.col("role")).alias("role"),
        escaped(F.col("text")).alias("text")).alias("row"))
    sorted_rows = rows.groupBy(id_column).agg(F.sort_array(F.collect_list("row")).alias("rows"))

    # A speaker's turn starts where the role changes, and goes on until the next start.
    starts = F.filter(F.sequence(F.lit(0), F.size("rows") - 1), lambda i: (i == 0) | (
        F.get("rows", i)["role"] != F.get("rows", i - 1)["role"]))
    merged = F.transform("starts", lambda s, k: F.struct(
        F.get("rows", s)["role"].alias("role"),
        F.transform(F.slice("rows", s + 1, F.coalesce(F.get("starts", k + 1), F.size("rows")) - s),
                    lambda row: row["text"]).alias("texts")))

    def segments(turn: Column) -> Column:
        head = _segment(F.concat(F.lit(TURN), turn["role"], F.lit(TEXT)), F.lit(False))
        texts = F.flatten(F.transform(turn["texts"], lambda text, i: F.array(
            _segment(F.when(i > 0, NEXT).otherwise(""), F.lit(False)),
            _segment(text, turn["role"] == TRAINED_ROLE))))
        return F.concat(F.array(head), texts, F.array(_segment(F.lit(END), F.lit(False))))

    return (sorted_rows.withColumn("starts", starts).withColumn("turns", merged)
            .select(id_column, F.flatten(F.transform("turns", segments)).alias("segments")))


def chat_text(segments: Column) -> Column:
    """The formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def trained_text(segments: Column) -> Column:
    """All text that counts for the loss, as it was before formatting."""
    trained = F.filter(segments, lambda s: s["trained"])
    return F.array_join(F.transform(trained, lambda s: unescaped(s["text"])), "")


def read_turns(formatted: Column) -> Column:
    """The rows (role, text) that a formatted conversation was made of."""
    turns = F.filter(F.split(formatted, r"\Q" + TURN + r"\E"), lambda _, i: i > 0)

    def rows(turn: Column) -> Column:
        halves = F.split(F.substring(turn, F.lit(1), F.length(turn) - len(END)),
                         r"\Q" + TEXT + r"\E")
        return F.transform(F.split(halves[1], r"\Q" + NEXT + r"\E"), lambda text: F.struct(
            unescaped(halves[0]).alias("role"), unescaped(text).alias("text")))

    return F.flatten(F.transform(turns, rows))


def chat_digests(chats: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Sizes and digests of formatted chats, all read back from the formatted text."""
    read = chats.select(id_column, chat_text(F.col("segments")).alias("formatted"),
                        trained_text(F.col("segments")).alias("trained")).withColumn(
        "turns", read_turns(F.col("formatted")))
    lines = F.array_join(F.transform(
        "turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        id_column, F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
