"""Chat transcripts as training examples: each reply with all that was said before it.

A turn is written as its role and its text between marks. What looks like a mark inside a text gets a
backslash, so a transcript can always be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, SAYS, END = "<turn>", "<turn:text>", "</turn>"
LIKE_A_MARK, ESCAPED = r"<(\\*/?turn)", r"<\\(\\*/?turn)"


def escaped(text: Column) -> Column:
    """``text`` with one more backslash in everything that begins like a mark."""
    return F.regexp_replace(text, LIKE_A_MARK, r"<\\$1")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "<$1")


def examples(turns: DataFrame, reply_role: str = "assistant") -> DataFrame:
    """``conv_id, example, text, loss_start, loss_end, complete`` from ``turns`` (``conv_id, turn, role, text``).

    Every turn of ``reply_role`` gives one example: all turns up to it, of which only the reply is to be
    learned. ``loss_start`` and ``loss_end`` are the reply's place in ``text`` in code points. A
    conversation that ends with somebody else's turn has one more example without a place, so the one
    marked ``complete`` holds every turn. ``example`` is the position of its last turn, from 1.

    Turns come in order of ``turn``, those without a number last; ties go by role and text, and repeated
    rows are turns of their own. A null role or text counts as empty, and rows without a ``conv_id`` are
    one conversation. Other columns are not read. The output grows with the square of a conversation's
    length, as each reply repeats what came before, but only one example at a time is in memory.
    """
    known = lambda c: F.coalesce(F.col(c), F.lit(""))
    row = F.struct(F.col("turn").isNull().alias("unnumbered"), "turn", known("role").alias("role"), known("text").alias("text"))
    written = lambda t: F.struct(
        F.concat(F.lit(TURN), escaped(t["role"]), F.lit(SAYS), escaped(t["text"]), F.lit(END)).alias("turn"),
        F.when(t["role"] == reply_role, F.length(escaped(t["text"]))).alias("reply"),
    )
    whole = turns.groupBy("conv_id").agg(F.transform(F.array_sort(F.collect_list(row)), written).alias("turns"))
    each = whole.select("conv_id", "turns", F.posexplode("turns.reply").alias("at", "reply"))
    last = F.col("at") + 1 == F.size("turns")
    each = each.where(F.col("reply").isNotNull() | last).select(
        "conv_id", (F.col("at") + 1).alias("example"), F.array_join(F.slice("turns.turn", F.lit(1), F.col("at") + 1), "").alias("text"), "reply", last.alias("complete")
    )
    end = F.when(F.col("reply").isNotNull(), F.length("text") - len(END))
    return each.select("conv_id", "example", "text", (end - F.col("reply")).alias("loss_start"), end.alias("loss_end"), "complete")


def turns_of(text: Column) -> Column:
    """The turns in an example's text, as an array of ``role, text``."""
    parts = F.split(text, END)
    halves = F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), lambda part: F.split(part, SAYS))
    return F.transform(halves, lambda half: F.struct(unescaped(F.substring(half[0], len(TURN) + 1, 1 << 30)).alias("role"), unescaped(half[1]).alias("text")))


def learned_text(examples: DataFrame) -> Column:
    """The part of each example that is to be learned, as it was said; null if there is none."""
    return F.when(F.col("loss_start").isNotNull(), unescaped(F.substring(F.col("text"), F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))))


def digests(found: DataFrame) -> DataFrame:
    """Per conversation what can be read back from its examples, as counts and digests.

    ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``: the number of turns and
    a digest of all roles and texts, each ended by a line feed; code points and digest of the learned
    texts in order; and the code points of all examples.
    """
    said = F.when(F.col("complete"), turns_of(F.col("text")))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = found.select("conv_id", "example", F.length("text").alias("size"), said.alias("turns"), learned_text(found).alias("learned"))
    read = read.select("conv_id", "size", F.size("turns").alias("n"), F.sha2(lines, 256).alias("sha"), F.when(F.col("learned").isNotNull(), F.struct("example", "learned")).alias("learned"))
    learned = F.array_join(F.transform(F.array_sort(F.collect_list("learned")), lambda one: one["learned"]), "")
    each = read.groupBy("conv_id").agg(F.max("n").cast("long").alias("n_turns"), F.max("sha").alias("turns_sha256"), learned.alias("learned"), F.sum("size").alias("formatted_chars"))
    return each.select("conv_id", "n_turns", "turns_sha256", F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")
