r"""Chat transcripts as training text, formatted and read back with Spark expressions only.

A block of turns of one role reads ``<|role:NAME|>``, a line break, the texts with
``<|next|>`` between them, then ``<|end|>`` and a line break. Inside names and texts
a backslash breaks up whatever a template or tokenizer might take for control:
``<|``, ``|>``, ``<s>``, ``</s>``, ``[INST]`` and ``[/INST]``. One that is already
broken gets one more, so reading back restores every text exactly.

The loss mask covers the texts of assistant turns, without any marks.

Turns come in the order of their number, ties by role and text. Null texts and
roles are empty; repeated rows are turns of their own; a null conv_id is a
conversation too. A conversation becomes one string, which Spark limits to 2 GB.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OPEN = r"(<|\[|\|)(\\*)"
_REST = r"(?=\||>|/?s>|/?INST\])"
NEXT, END = "<|next|>", "<|end|>\n"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, _OPEN + _REST, r"$1$2\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, _OPEN + r"\\" + _REST, "$1$2")


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): conv_id and formatted."""
    collected = turns.select(
        "conv_id", "turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    ).groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    all_turns = F.col("turns")

    def piece(turn: Column, i: Column) -> Column:
        """A text with the marks before it: turns that go on in the same role are merged."""
        goes_on = (i > 0) & (F.get(all_turns, i - 1)["role"] == turn["role"])
        head = F.concat(F.when(i > 0, F.lit(END)).otherwise(""), F.lit("<|role:"), escaped(turn["role"]), F.lit("|>\n"))
        return F.concat(F.when(goes_on, F.lit(NEXT)).otherwise(head), escaped(turn["text"]))

    return collected.select("conv_id", F.concat(F.array_join(F.transform(all_turns, piece), ""), F.lit(END)).alias("formatted"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of role and text."""
    blocks = F.split(formatted, r"<\|end\|>\n")
    blocks = F.slice(blocks, F.lit(1), F.size(blocks) - 1)

    def turns(block: Column) -> Column:
        role = F.substring_index(block, "|>\n", 1)
        texts = F.split(F.substring(block, F.length(role) + 4, F.length(block)), r"<\|next\|>")
        name = unescaped(F.substring(role, F.lit(len("<|role:") + 1), F.length(role)))
        return F.transform(texts, lambda t: F.struct(name.alias("role"), unescaped(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def chat_digest(turns: DataFrame) -> DataFrame:
    """Format all conversations, read them back and describe what was read.

    Returns conv_id, n_turns, turns_sha256, loss_chars, loss_sha256 and formatted_chars.
    """
    read = format_chats(turns).select("conv_id", F.length("formatted").alias("formatted_chars"), read_turns(F.col("formatted")).alias("turns"))
    texts = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform(F.filter("turns", lambda t: t["role"] == "assistant"), lambda t: t["text"]), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(texts.cast("binary"), 256).alias("turns_sha256"), loss.alias("loss"), "formatted_chars"
    ).select(
        "conv_id", "n_turns", "turns_sha256", F.length("loss").cast("long").alias("loss_chars"), F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"),
    )
