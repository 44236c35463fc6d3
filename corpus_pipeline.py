"""From raw documents to packed training sequences: each stage works on what the one before it kept.

`run(spark, root)` reads `<root>/documents.parquet`, applies the STAGES in order and writes each
result as Parquet under the shared checkpoint folder. All stages but the last return the columns of
documents, whatever further columns these have.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricepanel.llm import exact_duplicates, language, mixing, near_duplicates, packing, tokens
from pricepanel.llm.storage import stored
from pricepanel.sources.tables import read_table


def keep_identified(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in one of the languages that the labelled ones teach; texts without letters go, and unclear ones.

    Where no document has a `lang`, nothing can be learned and all texts with letters stay.
    """
    return language.keep_identified(docs, language.fit_languages(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group with the same text, white space aside."""
    return exact_duplicates.drop_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-identical texts."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents repeated or left out so that sources have their target shares of words."""
    return mixing.take_mix(docs)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' token ids in pieces, each with its place in a training sequence of 4096."""
    return packing.pack_documents(docs, tokens.tokenizer_source("word_bpe_49k.json"), end_id=2, length=4096)


STAGES = [
    ("identify languages", keep_identified),
    ("drop copies", drop_copies),
    ("drop near duplicates", drop_near_duplicates),
    ("mix sources", mix_sources),
    ("pack", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The packed sequences of all documents under `root`."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
