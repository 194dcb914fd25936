"""Chat formatting: conversations as one training text with a loss mask.

Template: each run of turns by one role is ``<|im_start|>ROLE``, a line feed, the texts
with ``<|im_sep|>`` between them, ``<|im_end|>`` and a line feed.  Roles are URL-encoded.
Inside a text, every ``<|`` gets a backslash between its two characters (one more if it has some
already), so control strings never come from a text and the format can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkit.llm.common import let

START, SEP, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conv_id: ``formatted`` text and its ``segments`` with their loss flags.

    ``turns`` has conv_id, turn, role and text.  The segments joined give
    ``formatted``; ``learned`` marks those that count for the loss, which are the texts
    of the assistant without any marker.  Turns with the same number are ordered
    by role, then text, nulls first; repeated rows stay.  Null texts and roles are empty.
    Rows without a conv_id form one conversation; other columns are ignored.  An
    empty table gives an empty result.
    """
    ordered = (turns.groupBy("conv_id")
               .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")))

    def pieces(all_turns: Column, t: Column, i: Column) -> Column:
        role = F.coalesce(t["role"], F.lit(""))
        same = lambda j: F.coalesce(
            F.coalesce(F.get(all_turns, j)["role"], F.lit("")) == role,
            F.lit(False)) & (j >= 0) & (j < F.size(all_turns))
        head = F.when(same(i - 1), F.lit(SEP)).otherwise(
            F.concat(F.lit(START), F.url_encode(role), F.lit("\n")))
        tail = F.when(same(i + 1), F.lit("")).otherwise(F.lit(END + "\n"))
        segment = lambda text, learned: F.struct(text.alias("text"), learned.alias("learned"))
        return F.array(segment(head, F.lit(False)),
                       segment(escape(F.coalesce(t["text"], F.lit(""))), role == LEARNED_ROLE),
                       segment(tail, F.lit(False)))

    segments = ordered.select("conv_id", F.flatten(F.transform(
        "turns", lambda t, i: pieces(F.col("turns"), t, i))).alias("segments"))
    return segments.select(
        "conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"),
        "segments")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted text holds, in order."""
    blocks = F.split(formatted, r"<\|im_end\|>\n", -1)
    blocks = F.slice(blocks, 1, F.size(blocks) - 1)  # nothing follows the last end marker

    def turns(block: Column) -> Column:
        head = F.substring_index(block, "\n", 1)
        role = F.url_decode(F.substring(head, len(START) + 1, 1 << 30))
        body = block.substr(F.char_length(head) + 2, F.char_length(block))
        return F.transform(F.split(body, r"<\|im_sep\|>", -1), lambda text: F.struct(
            role.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def reading_report(formatted: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations, as counts and digests."""
    joined = lambda parts: F.array_join(parts, "")
    learned = joined(F.transform(F.filter("segments", lambda s: s["learned"]),
                                 lambda s: unescape(s["text"])))
    line = lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    read = let(read_turns(F.col("formatted")), lambda turns: F.struct(
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(joined(F.transform(turns, line)), 256).alias("turns_sha256")))
    loss = let(learned, lambda text: F.struct(
        F.char_length(text).cast("long").alias("loss_chars"),
        F.sha2(text, 256).alias("loss_sha256")))
    return (formatted.select("conv_id", read.alias("read"), loss.alias("loss"),
                             F.char_length("formatted").cast("long").alias("formatted_chars"))
            .select("conv_id", "read.*", "loss.*", "formatted_chars"))
