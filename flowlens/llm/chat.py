"""Chat formatting: typed content parts become one training text with a loss mask, and can be read back.

A turn is written as ``<|im_start|>role``, a line feed, its content, ``<|im_end|>`` and a line feed. Inside roles and
texts every ``<`` that a ``|`` follows, or that ends a part, is written ``<||``, so neither one text nor two in a row
can hold a mark; a line feed in a role is written ``<|nl|>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, LINE = "<|im_start|>", "<|im_end|>\n", "<|nl|>"

#: Attachment types and the model tokens that one unit takes: an image patch, a second of audio, a page.
TOKENS_PER_UNIT = {"image": 1.0, "audio": 25.0, "document": 1500.0}

PART_TYPE = "struct<type:string,text:string,ref:string,units:double>"


def text_parts(text: Column) -> Column:
    """A plain text as content: one text part."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("double").alias("units"))).cast(f"array<{PART_TYPE}>")


def _escape(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(?=\||\z)", "<||")


def _unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<"))


def _is_attachment(part: Column) -> Column:
    return F.coalesce(part["type"].isin(*TOKENS_PER_UNIT), F.lit(False))


def _render(part: Column) -> Column:
    return F.when(_is_attachment(part), F.concat(F.lit("<|"), part["type"], F.lit("|>"))).otherwise(
        _escape(part["text"]))


def _tokens(part: Column) -> Column:
    rate = F.lit(0.0)
    for kind, per_unit in TOKENS_PER_UNIT.items():
        rate = F.when(part["type"] == kind, F.lit(per_unit)).otherwise(rate)
    return F.ceil(F.coalesce(part["units"], F.lit(1.0)) * rate).cast("long")


def format_chats(messages: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                 content: str = "content") -> DataFrame:
    """One row per conversation from rows of turns whose content is an array of :data:`PART_TYPE`.

    Returns ``conv_id``, formatted (the training text), loss (for each assistant turn: its 0-based number, and start
    and length of its content in code points from the turn's start mark), attachments (turn, type, ref and
    n_tokens, in the order of their placeholders) and n_attachment_tokens.

    Turns are ordered by number, role and content, nulls first; repeated rows are repeated turns. Null roles and
    texts are empty, a null content has no parts, a part of unknown type is text, and an attachment without units
    counts one. Rows without a conversation id form one conversation. A conversation is one value and so must fit
    into one; other columns are left out. An empty table gives an empty result.
    """
    parts = F.coalesce(F.col(content), F.array().cast(f"array<{PART_TYPE}>"))
    name = F.replace(_escape(F.col(role)), F.lit("\n"), F.lit(LINE))
    head = F.concat(F.lit(START), name, F.lit("\n"))
    turns = messages.select(
        F.col(conv_id).alias("conv_id"),
        F.struct(F.col(turn).alias("turn"), head.alias("head"),
                 F.array_join(F.transform(parts, _render), "").alias("body"),
                 F.coalesce(F.col(role) == "assistant", F.lit(False)).alias("learn"),
                 F.transform(F.filter(parts, _is_attachment),
                             lambda p: F.struct(p["type"].alias("type"), p["ref"].alias("ref"),
                                                _tokens(p).alias("n_tokens"))).alias("attached")).alias("t"))
    chats = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))
    numbered = F.transform("t", lambda t, i: F.struct(
        i.alias("turn"), F.char_length(t["head"]).alias("start"), F.char_length(t["body"]).alias("length"),
        t["learn"].alias("learn")))
    attachments = F.flatten(F.transform("t", lambda t, i: F.transform(t["attached"], lambda a: F.struct(
        i.alias("turn"), a["type"].alias("type"), a["ref"].alias("ref"), a["n_tokens"].alias("n_tokens")))))
    return (chats.select(
        "conv_id",
        F.array_join(F.transform("t", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "").alias("formatted"),
        F.transform(F.filter(numbered, lambda s: s["learn"]), lambda s: F.struct(
            s["turn"].alias("turn"), s["start"].alias("start"), s["length"].alias("length"))).alias("loss"),
        attachments.alias("attachments"))
        .withColumn("n_attachment_tokens", F.aggregate("attachments", F.lit(0).cast("long"),
                                                       lambda n, a: n + a["n_tokens"])))


def read_chats(chats: DataFrame) -> DataFrame:
    """Add to :func:`format_chats` results what their text says.

    turns is an array of role and texts (the texts around the turn's placeholders); learned is an array of what
    lies under the loss mask, unescaped.
    """
    blocks = F.slice(F.split("formatted", r"<\|im_start\|>"), 2, 2_000_000_000)
    kinds = "|".join(TOKENS_PER_UNIT)

    def turn(block: Column) -> Column:
        name = F.substring_index(block, "\n", 1)
        start = F.char_length(name) + 2
        body = F.substring(block, start, F.char_length(block) - start + 1 - F.lit(len(END)))
        return F.struct(_unescape(F.replace(name, F.lit(LINE), F.lit("\n"))).alias("role"),
                        F.transform(F.split(body, rf"<\|(?:{kinds})\|>"), _unescape).alias("texts"))

    return (chats.withColumn("__blocks", blocks)
            .withColumn("turns", F.transform("__blocks", turn))
            .withColumn("learned", F.transform("loss", lambda s: _unescape(F.substring(
                F.get("__blocks", s["turn"]), s["start"] + 1 - F.lit(len(START)), s["length"]))))
            .drop("__blocks"))


def chat_digests(messages: DataFrame) -> DataFrame:
    """Format conversations of plain texts and digest what is read back from the result."""
    chats = read_chats(format_chats(messages.withColumn("content", text_parts(F.col("text")))))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), F.array_join(t["texts"], ""), F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return chats.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                        F.sha2(spoken, 256).alias("turns_sha256"),
                        F.char_length(learned).cast("long").alias("loss_chars"),
                        F.sha2(learned, 256).alias("loss_sha256"),
                        F.char_length("formatted").cast("long").alias("formatted_chars"), "formatted")
