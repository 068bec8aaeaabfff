"""Format conversations as training examples, one for each assistant turn.

An example's text is all turns before the reply and the reply itself; only the reply is
trainable.  ``format_turns`` formats each turn once and ``example_texts`` makes the examples
from them, each with its whole text.  The texts of one conversation thus grow with the
square of its number of turns.

A turn is ``<|im_start|>role``, a line feed, the text, ``<|im_end|>`` and a line feed.
Inside roles and texts ``<|`` becomes ``<\\|``, and one backslash more where there are
some already, so no text can open or close a turn and ``unescape`` gives it back.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchyard.llm.storage import materialize

START = "<|im_start|>"
END = "<|im_end|>"
REPLIES = "assistant"

_ESCAPED = re.compile(r"<(\\*)\\\|")


def escape(text: Column) -> Column:
    """``text`` without control strings."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: str) -> str:
    """What ``escape`` was given."""
    return _ESCAPED.sub(r"<\1|", text)


def _escape_role(role: Column) -> Column:
    """A role on one line: the first line feed of a turn ends its role."""
    for old, new in (("%", "%25"), ("\n", "%0A")):
        role = F.replace(role, F.lit(old), F.lit(new))
    return escape(role)


def _unescaped(text: Column) -> Column:
    """``unescape`` for a column."""
    return F.regexp_replace(text, _ESCAPED.pattern, "<$1|")


def _unescaped_role(role: Column) -> Column:
    return F.replace(F.replace(_unescaped(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def format_turns(conversations: DataFrame) -> DataFrame:
    """Return (conv_id, position, example, start, piece, loss_start, loss_end) for each turn
    of ``conversations`` (conv_id, turn, role, text).

    ``piece`` is the formatted turn and ``start`` the number of characters before it in its
    conversation.  ``example`` counts the replies up to and including the turn, which is thus
    part of all later examples.  Only a reply has a loss span, the characters of its text.
    Turns are ordered by (turn, role, text) with nulls first, and repeated rows are all kept.
    A null role or text is an empty one.  An empty table gives an empty result.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    head = F.concat(F.lit(START), _escape_role(role), F.lit("\n"))
    turns = conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"),
                                 head.alias("head"), escape(text).alias("escaped"))
    turns = turns.withColumn("piece", F.concat("head", "escaped", F.lit(f"{END}\n")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_reply = F.col("role") == REPLIES
    start = F.sum(F.length("piece").cast("long")).over(so_far) - F.length("piece")
    loss_start = F.when(is_reply, F.col("start") + F.length("head"))
    return (turns.withColumns({"position": F.row_number().over(order), "start": start,
                               "example": F.sum(is_reply.cast("long")).over(so_far)})
            .withColumn("loss_start", loss_start)
            .select("conv_id", "position", "example", "start", "piece", "loss_start",
                    (F.col("loss_start") + F.length("escaped")).alias("loss_end")))


def example_texts(turns: DataFrame, rest: bool = False) -> DataFrame:
    """Return (conv_id, example, text, loss_start, loss_end, is_whole) for each reply among
    formatted ``turns``, with all turns before it written out.

    ``is_whole`` marks the text that holds its whole conversation.  With ``rest``, a conversation
    that ends with another turn than a reply has one more row, with its whole text and no loss span.
    """
    order = Window.partitionBy("conv_id").orderBy("position")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_reply, is_whole = F.col("loss_start").isNotNull(), F.col("is_whole")
    return (turns.withColumns({"text": F.array_join(F.collect_list("piece").over(so_far), ""),
                               "is_whole": F.lead("position").over(order).isNull()})
            .where(is_reply | is_whole if rest else is_reply)
            .select("conv_id", F.when(is_reply, F.col("example")).alias("example"), "text",
                    "loss_start", "loss_end", "is_whole"))


def _turns_in(text: Column) -> Column:
    """Role, line feed, text and line feed of every turn in a formatted text, as they were given."""
    def read(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        text = F.substr(piece, F.length(role) + 2)
        return F.concat(_unescaped_role(F.substr(role, F.lit(len(START) + 1))), F.lit("\n"), _unescaped(text), F.lit("\n"))

    pieces = F.split(text, re.escape(f"{END}\n"))
    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), read)


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format ``conversations``, store the examples, and describe each conversation as read
    back from them: its turns, the text under the loss mask and the characters stored."""
    examples = example_texts(format_turns(conversations), rest=True)
    stored = materialize(examples, "chat-examples", compression="zstd")  # it finds what examples share
    trained = _unescaped(F.substr("text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
    turns = F.when(F.col("is_whole"), _turns_in(F.col("text")))
    read = stored.select("conv_id", F.length("text").cast("long").alias("chars"), F.size(turns).cast("long").alias("n"),
                         F.sha2(F.array_join(turns, ""), 256).alias("turns"),
                         F.when(F.col("example").isNotNull(), F.struct("example", trained.alias("text"))).alias("reply"))
    replies = F.array_join(F.transform(F.array_sort(F.collect_list("reply")), lambda r: r["text"]), "")
    return (read.groupBy("conv_id")
            .agg(F.max("n").alias("n_turns"), F.max("turns").alias("turns_sha256"), replies.alias("trained"),
                 F.sum("chars").alias("formatted_chars"), F.count("reply").alias("n_examples"))
            .select("conv_id", "n_turns", "turns_sha256", F.length("trained").cast("long").alias("loss_chars"),
                    F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars", "n_examples"))
