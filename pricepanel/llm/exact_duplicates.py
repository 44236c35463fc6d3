"""Copies of the same text, white space aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepanel.llm.storage import ROW, numbered

WHITE_SPACE = " \t\n\x0b\f\r"


def normalised(text: str = "text") -> Column:
    """`text` without its ASCII white space; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def _groups(documents: DataFrame, *ties: str) -> DataFrame:
    """Each normalised text (hash, bytes) with its group_size and the `best` row: most characters, then smallest `ties`."""
    text = normalised()
    # of rows with equal length, the largest complement is the smallest number
    best = F.struct(F.char_length(F.coalesce("text", F.lit(""))).alias("characters"), *(F.bitwise_not(tie).alias(tie) for tie in ties))
    return (
        documents.select(F.md5(text).alias("hash"), text.alias("bytes"), best.alias("best"))
        .groupBy("hash", "bytes")
        .agg(F.max("best").alias("best"), F.count(F.lit(1)).alias("group_size"))
    )


def mark_copies(documents: DataFrame) -> DataFrame:
    """Which of `documents` (doc_id long, text) stay when copies go: one row for each document.

    Texts are equal when their normalised forms are. They meet by 128-bit hash, and inside a hash's
    group the bytes themselves are compared, so no collision joins different texts. Of equal texts,
    the row with the most characters in its original text stays, and of these the smallest doc_id.
    Copies are combined before the shuffle, so a group may hold any share of the rows.

    Columns: doc_id, keep_id, group_size, kept, text_sha256 (of the normalised text). Rows that
    repeat a kept row are marked as kept too; `drop_copies` keeps one of them. A row without a
    doc_id stays only if its text is longer than that of all others.
    """
    groups = _groups(documents, "doc_id").select(
        F.sha2("bytes", 256).alias("text_sha256"), F.bitwise_not("best.doc_id").alias("keep_id"), "group_size"
    )
    return (
        documents.select("doc_id", F.sha2(normalised(), 256).alias("text_sha256"))
        .join(groups, "text_sha256")
        .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    )


def drop_copies(documents: DataFrame) -> DataFrame:
    """`documents` with one row of each group of equal texts, all columns as they were.

    It is the row that `mark_copies` chooses. Different texts all stay, also those that share a
    doc_id or have none.
    """
    rows = numbered(documents, "copies")
    kept = _groups(rows, "doc_id", ROW).select(F.bitwise_not(f"best.{ROW}").alias(ROW))
    return rows.join(kept, ROW, "left_semi").select(*(rows[c] for c in documents.columns))
