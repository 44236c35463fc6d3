"""Conversations as single training texts, with the mask of what a model learns to say."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Control strings of the template: begin and end of a block, border between turns in a block, newline in a role.
BEGIN, END, NEXT, LINE = "<|im_start|>", "<|im_end|>\n", "<|im_next|>", "<|im_line|>"


def escaped(text: Column) -> Column:
    r"""`text` without the characters `<|` in a row: `<|` becomes `<\|`, `<\|` becomes `<\\|`, and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    """The text that `escaped` was given."""
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def format_conversations(conversations: DataFrame) -> DataFrame:
    r"""One `formatted` text for each conversation of `conversations` (conv_id, turn, role, text).

    Turns are sorted by turn, then role and text, null first; repeated rows are turns of their own.
    Null roles and texts count as empty. Adjacent turns of one role share a block:
        <|im_start|>role\nfirst text<|im_next|>second text<|im_end|>\n
    Control strings inside roles and texts are escaped, so `read_turns` gets back every turn as it was.

    `loss` lists where the assistant's texts stand in `formatted`: begin (from 1) and length, in
    characters. Columns: conv_id, formatted, loss.
    """
    turn = F.struct("turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    turns = F.sort_array(F.collect_list(turn))

    def pieces(row: Column, place: Column) -> Column:
        """What comes before a turn's text, and the text."""
        before = F.get("turns", place - 1)
        role = F.replace(escaped(row["role"]), F.lit("\n"), F.lit(LINE))
        opening = F.concat(F.lit(BEGIN), role, F.lit("\n"))
        head = F.when(place == 0, opening).when(before["role"] == row["role"], F.lit(NEXT)).otherwise(F.concat(F.lit(END), opening))
        return F.struct(head.alias("head"), escaped(row["text"]).alias("body"), (row["role"] == "assistant").alias("learnt"))

    def advance(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.char_length(piece["head"])
        span = F.struct(begin.alias("begin"), F.char_length(piece["body"]).alias("length"))
        return F.struct(
            (begin + F.char_length(piece["body"])).alias("at"),
            F.when(piece["learnt"], F.concat(state["loss"], F.array(span))).otherwise(state["loss"]).alias("loss"),
        )

    start = F.struct(F.lit(1).alias("at"), F.array().cast("array<struct<begin:int,length:int>>").alias("loss"))
    texts = F.transform("pieces", lambda piece: F.concat(piece["head"], piece["body"]))
    return (
        conversations.groupBy("conv_id")
        .agg(turns.alias("turns"))
        .select("conv_id", F.transform("turns", pieces).alias("pieces"))
        .select(
            "conv_id",
            F.concat(F.array_join(texts, ""), F.lit(END)).alias("formatted"),
            F.aggregate("pieces", start, advance)["loss"].alias("loss"),
        )
    )


def read_turns(formatted: str = "formatted") -> Column:
    """The turns (role, text) of a formatted conversation."""

    def turns(block: Column) -> Column:
        head = F.substring_index(block, "\n", 1)
        role = unescaped(F.replace(F.substr(head, F.lit(len(BEGIN) + 1)), F.lit(LINE), F.lit("\n")))
        texts = F.split(F.substr(block, F.char_length(head) + 2), r"<\|im_next\|>")
        return F.transform(texts, lambda text: F.struct(role.alias("role"), unescaped(text).alias("text")))

    blocks = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda block: block != "")
    return F.flatten(F.transform(blocks, turns))


def learnt_text(formatted: str = "formatted", loss: str = "loss") -> Column:
    """All text under the loss mask, in order, as it was before formatting."""
    spans = F.transform(loss, lambda span: unescaped(F.substr(F.col(formatted), span["begin"], span["length"])))
    return F.array_join(spans, "")
