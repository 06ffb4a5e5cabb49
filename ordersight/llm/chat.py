"""Chat formatting: one training example per assistant reply.

Every assistant turn becomes an example of its own: all turns before it are context, and
only the reply is trained on. A turn is written as::

    <turn>role<says>text</turn>

A text or role that itself holds one of these three markers gets a backslash after the
``<``, and one more if it already has some, so no text can end its turn or open another,
and reading back takes exactly one backslash off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, SAYS, CLOSE = "<turn>", "<says>", "</turn>"
MARKER = r"<(\\*(?:/?turn|says)>)"
ESCAPED = r"<\\(\\*(?:/?turn|says)>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, MARKER, r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, r"<$1")


def prefix_target_examples(
    turns: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    target_role: str = "assistant",
) -> DataFrame:
    """Examples of (conversation, example, text, loss_start, loss_end, is_last).

    ``text`` holds the context and the target turn; the characters from ``loss_start`` up to
    ``loss_end`` (from 0) are the reply, and the only ones to train on. ``example`` is the
    target's position in its conversation, from 1. Turns after the last reply form a last
    example with an empty loss range, so no turn is lost; ``is_last`` marks the example that
    holds the whole conversation.

    Null roles and texts count as empty. Turns with an equal or null number are ordered by
    role and text; repeated rows are kept. Other columns are ignored. A conversation has to
    fit in one row, as its last example holds all of it.
    """
    said = F.struct(
        F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    whole = turns.select(F.col(conversation).alias("conversation"), said.alias("said"))
    whole = whole.groupBy("conversation").agg(F.array_sort(F.collect_list("said")).alias("turns"))
    whole = whole.select(
        "conversation",
        F.transform(
            "turns", lambda t: F.concat(F.lit(OPEN), escape(t.role), F.lit(SAYS), escape(t.text), F.lit(CLOSE))
        ).alias("written"),
        F.transform("turns", lambda t: t.role == target_role).alias("is_target"),
    )
    positions = F.sequence(F.lit(1), F.size("written"))
    targets = F.filter(positions, lambda i: F.element_at("is_target", i) | (i == F.size("written")))
    examples = whole.select("*", F.explode(targets).alias("example"))
    reply = F.element_at("written", F.col("example"))
    examples = examples.select(
        "conversation",
        "example",
        F.array_join(F.slice("written", F.lit(1), F.col("example")), "").alias("text"),
        (F.length(reply) - F.length(F.substring_index(reply, SAYS, 1)) - len(SAYS) - len(CLOSE)).alias("reply_chars"),
        F.element_at("is_target", F.col("example")).alias("is_reply"),
        (F.col("example") == F.size("written")).alias("is_last"),
    )
    end = F.when(F.col("is_reply"), F.length("text") - len(CLOSE)).otherwise(F.length("text"))
    start = F.when(F.col("is_reply"), end - F.col("reply_chars")).otherwise(end)
    return examples.select(
        F.col("conversation").alias(conversation),
        "example",
        "text",
        start.alias("loss_start"),
        end.alias("loss_end"),
        "is_last",
    )


def read_turns(text: Column) -> Column:
    """The turns of a formatted text, as an array of (role, text)."""
    pieces = F.split(text, CLOSE)
    return F.transform(
        F.slice(pieces, F.lit(1), F.size(pieces) - 1),
        lambda p: F.struct(
            unescape(F.substring(F.substring_index(p, SAYS, 1), len(OPEN) + 1, 2**31 - 1)).alias("role"),
            unescape(p.substr(F.length(F.substring_index(p, SAYS, 1)) + 1 + len(SAYS), F.length(p))).alias("text"),
        ),
    )


def loss_text(text: Column, start: Column, end: Column) -> Column:
    """The text under the loss mask, as it was said."""
    return unescape(text.substr(start + 1, end - start))


def conversation_digests(examples: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Per conversation, what its examples say when read back: the number of turns and a
    digest of them, the length and digest of everything trained on, and all characters
    written. For checking a formatted set against its source."""
    turns = F.when(F.col("is_last"), read_turns(F.col("text")))
    lines = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    read = examples.select(
        F.col(conversation).alias("conversation"),
        turns.alias("turns"),
        F.struct("example", loss_text(F.col("text"), F.col("loss_start"), F.col("loss_end")).alias("text")).alias("loss"),
        F.length("text").alias("chars"),
    ).select(
        "conversation",
        F.when(F.col("turns").isNotNull(), F.size("turns")).alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        "loss",
        "chars",
    )
    found = read.groupBy("conversation").agg(
        F.max("n_turns").cast("long").alias("n_turns"),
        F.max("turns_sha256").alias("turns_sha256"),
        F.array_join(F.transform(F.array_sort(F.collect_list("loss")), lambda x: x.text), "").alias("loss"),
        F.sum("chars").cast("long").alias("formatted_chars"),
    )
    return found.select(
        F.col("conversation").alias(conversation),
        "n_turns",
        "turns_sha256",
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
