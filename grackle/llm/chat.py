"""Chat transcripts as training text, with a mask of what the model learns.

A conversation becomes blocks ``<|turn|>role<|text|>text<|end|>``.  Adjacent
turns of one role share a block, with ``<|next|>`` between their texts.  A
control mark begins with ``<|``; wherever a text holds ``<``, any number of
backslashes and ``|``, one backslash is added, so no text can forge a mark and
every text can be read back.  Every expression is a Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>"
LEARNT_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def format_chats(turns: DataFrame) -> DataFrame:
    """conv_id, formatted text and loss spans of each conversation.

    ``turns`` has conv_id, turn, role and text; null roles and texts are
    empty.  Turns with equal numbers are ordered by role and text, and
    repeated rows stay.  ``loss`` lists (start, length) in characters of each
    assistant text within ``formatted``.
    """
    said = turns.select(
        "conv_id",
        F.struct(
            turns["turn"],
            F.coalesce(turns["role"], F.lit("")).alias("role"),
            F.coalesce(turns["text"], F.lit("")).alias("text"),
        ).alias("said"),
    )
    chats = said.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("turns"))
    places = F.sequence(F.lit(0), F.size("turns") - 1)
    begins = F.filter(places, lambda i: (i == 0) | (F.get("turns", i)["role"] != F.get("turns", i - 1)["role"]))
    chats = chats.withColumn("begins", F.concat(begins, F.array(F.size("turns"))))
    blocks = F.transform(
        F.slice("begins", F.lit(1), F.size("begins") - 1),
        lambda b, k: F.struct(
            F.get("turns", b)["role"].alias("role"),
            F.slice("turns", b + 1, F.get("begins", k + 1) - b)["text"].alias("texts"),
        ),
    )
    chats = chats.withColumn("blocks", blocks)
    pieces = F.flatten(F.transform("blocks", lambda block: F.transform(
        block["texts"],
        lambda text, k: F.struct(
            F.when(k == 0, F.concat(F.lit(TURN), escape(block["role"]), F.lit(TEXT))).otherwise(F.lit(NEXT)).alias("mark"),
            escape(text).alias("text"),
            F.when(k == F.size(block["texts"]) - 1, F.lit(END)).otherwise(F.lit("")).alias("end"),
            (block["role"] == LEARNT_ROLE).alias("learnt"),
        ),
    )))
    chats = chats.withColumn("pieces", pieces)
    span = "struct<start:bigint,length:bigint>"
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{span}>").alias("spans"))

    def add(done: Column, piece: Column) -> Column:
        begin = done["at"] + F.length(piece["mark"])
        size = F.length(piece["text"]).cast("long")
        found = F.array(F.struct(begin.alias("start"), size.alias("length")))
        return F.struct(
            (begin + size + F.length(piece["end"])).alias("at"),
            F.when(piece["learnt"], F.concat(done["spans"], found)).otherwise(done["spans"]).alias("spans"),
        )

    text = F.array_join(F.transform("pieces", lambda p: F.concat(p["mark"], p["text"], p["end"])), "")
    return chats.select(
        "conv_id", text.alias("formatted"), F.aggregate("pieces", start, add, lambda done: done["spans"]).alias("loss")
    )


def read_chats(chats: DataFrame) -> DataFrame:
    """conv_id, the turns (role, text) and the learnt text, read back from formatted chats."""
    blocks = F.slice(F.split("formatted", r"<\|turn\|>"), 2, 1 << 30)

    def turns(block: Column) -> Column:
        parts = F.split(block, r"<\|text\|>")
        texts = F.split(F.regexp_replace(F.get(parts, F.lit(1)), r"<\|end\|>$", ""), r"<\|next\|>")
        return F.transform(texts, lambda t: F.struct(
            unescape(F.get(parts, F.lit(0))).alias("role"), unescape(t).alias("text")
        ))

    learnt = F.transform("loss", lambda s: unescape(
        F.substring(F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int"))
    ))
    return chats.select(
        "conv_id", F.flatten(F.transform(blocks, turns)).alias("turns"), F.array_join(learnt, "").alias("learnt"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Counts and digests of each conversation, read back from its formatted text."""
    read = read_chats(format_chats(turns))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        "formatted_chars",
    )
