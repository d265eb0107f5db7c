"""Conversations as one training text each, with a loss mask over the assistant's words.

The text of a conversation is a row of blocks, one for each run of turns with the same role::

    <|im_start|>user\\nfirst text<|im_sep|>second text<|im_end|>\\n

``<|im_sep|>`` stands between the turns of a run, so every turn can be read back.  Control strings
that a turn itself contains (those of this template and of other common ones) get a backslash
after their first character, and one more if they had some, so that no turn can forge a mark and
:func:`read_chats` restores each text exactly.

Everything is built from Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logflow.llm.frames import let

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: What follows the first character of a control string.
_REST = r"(?:\|im_(?:start|sep|end)\|>|\|endoftext\|>|/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    """``text`` without control strings; :func:`unescape` undoes it."""
    return F.regexp_replace(text, rf"([<\[])(\\*)(?={_REST})", r"$1$2\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)\\(?={_REST})", "$1$2")


def format_chats(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text).

    Returns conv_id, ``formatted`` and ``loss_spans``: an array of (start, length) in code points
    of ``formatted``, one for each text of a ``loss_role`` turn.  Turns stand in order of ``turn``
    (nulls first); equal numbers in order of role and text.  Repeated rows are repeated turns, a
    null role or text is an empty one, and rows without conv_id form one conversation.  Other
    columns are left out.
    """
    turn = F.struct(
        F.col("turn"),
        escape(F.coalesce("role", F.lit(""))).alias("role"),
        escape(F.coalesce("text", F.lit(""))).alias("text"),
    )
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def pieces(all_turns: Column) -> Column:
        """Each turn as the marks before its text, the text, and the marks after it."""
        def piece(t: Column, i: Column) -> Column:
            before, after = F.get(all_turns, i - 1), F.get(all_turns, i + 1)
            same = F.coalesce(before["role"] == t["role"], F.lit(False))
            last = F.coalesce(after["role"] != t["role"], F.lit(True))
            return F.struct(
                F.when(same, F.lit(SEPARATOR))
                .otherwise(F.concat(F.lit(START), t["role"], F.lit("\n"))).alias("head"),
                t["text"].alias("text"),
                F.when(last, F.lit(END + "\n")).otherwise(F.lit("")).alias("tail"),
                (t["role"] == F.lit(loss_role)).alias("loss"),
            )
        return F.transform(all_turns, piece)

    def written(parts: Column) -> Column:
        text = F.array_join(
            F.transform(parts, lambda p: F.concat(p["head"], p["text"], p["tail"])), ""
        )
        start = F.struct(F.lit(0).alias("at"),
                         F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

        def step(acc: Column, p: Column) -> Column:
            begin = acc["at"] + F.length(p["head"])
            span = F.struct(begin.alias("start"), F.length(p["text"]).alias("length"))
            return F.struct(
                (begin + F.length(p["text"]) + F.length(p["tail"])).alias("at"),
                F.when(p["loss"], F.concat(acc["spans"], F.array(span)))
                .otherwise(acc["spans"]).alias("spans"),
            )
        spans = F.aggregate(parts, start, step, lambda acc: acc["spans"])
        return F.struct(text.alias("formatted"), spans.alias("loss_spans"))

    return chats.select(
        "conv_id", let(let(F.col("turns"), pieces), written).alias("chat")
    ).select("conv_id", "chat.formatted", "chat.loss_spans")


def read_chats(chats: DataFrame) -> DataFrame:
    """Add what formatted conversations say: ``turns`` (role, text) and ``loss_texts``."""
    def run_turns(block: Column) -> Column:
        cut = F.instr(block, "\n")
        role = unescape(F.substring(block, F.lit(1), cut - 1))
        texts = F.split(F.substring(block, cut + 1, F.length(block)), r"<\|im_sep\|>", -1)
        return F.transform(
            texts, lambda t: F.struct(role.alias("role"), unescape(t).alias("text"))
        )

    blocks = F.split(F.col("formatted"), r"<\|im_start\|>", -1)
    blocks = F.transform(
        F.filter(blocks, lambda b: b != ""),
        lambda b: F.substring(b, F.lit(1), F.length(b) - len(END) - 1),
    )
    return chats.select(
        "*",
        F.flatten(F.transform(blocks, run_turns)).alias("turns"),
        F.transform(
            "loss_spans",
            lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["length"])),
        ).alias("loss_texts"),
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns`` and report, per conversation, digests of what can be read back.

    ``turns_sha256`` covers role and text of every turn, each followed by a newline, and
    ``loss_sha256`` the texts under the loss mask, one after the other.
    """
    all_turns = F.transform(
        "turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    )
    loss = F.array_join("loss_texts", "")
    return read_chats(format_chats(turns)).select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(all_turns, ""), 256).alias("turns_sha256"),
        F.length(loss).cast("bigint").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
