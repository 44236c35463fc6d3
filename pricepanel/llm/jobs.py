"""One (spark, root) entry point for each corpus operator, over a folder's stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.llm import (
    centroids,
    chat,
    collocations,
    exact_duplicates,
    language,
    mixing,
    near_duplicates,
    packing,
    repeated_passages,
    sharding,
    token_files,
    tokens,
    topk,
    urls,
)
from pricepanel.session import scratch_path
from pricepanel.sources.tables import read_table


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 8 shards of near equal bytes, equal texts together."""
    return sharding.shard_documents(read_table(spark, root, "documents"), shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents, tokenized and packed into sequences of 4096 ids; each piece with a checksum of its ids."""
    source = tokens.tokenizer_source("word_bpe_49k.json")
    pieces = packing.pack_documents(read_table(spark, root, "documents"), source, end_id=2, length=4096)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def write_token_files(spark: SparkSession, root: str) -> DataFrame:
    """All documents' token ids, written to Arrow files and read back: place, number and checksum of each one's ids."""
    source = tokens.tokenizer_source("byte_bpe_50k.json")
    documents = read_table(spark, root, "documents")
    files = token_files.write_token_files(documents, scratch_path(spark, "token-ids"), source, end_id=0)
    return token_files.read_token_files(files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def top_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 5 best matches of every fiftieth vector among all others."""
    return topk.top_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix takes of each document, with sources weighted 1, 2, 3 in turn and taken 3 times at most."""
    mix = mixing.mix_sources(read_table(spark, root, "documents"), weights=(1, 2, 3), most=3)
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Digests of all turns and of the learnt text of every conversation, read back from its formatted text."""
    turns, learnt = chat.read_turns(), chat.learnt_text()
    lines = F.transform(turns, lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return chat.format_conversations(conversations).select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length(learnt).cast("long").alias("loss_chars"),
        F.sha2(learnt, 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )


def judge_urls(spark: SparkSession, root: str) -> DataFrame:
    """Every page's verdict under a few rules for whole domains and for sites' language folders."""
    blocked = spark.createDataFrame([("net/",), ("example.com/de/",)], "key string")
    allowed = spark.createDataFrame([("example.net/en/",), ("org/fr/",)], "key string")
    return urls.judge_urls(read_table(spark, root, "pages"), blocked, allowed)


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-identical texts of every document, linked from a similarity of 0.85."""
    return near_duplicates.group_near_duplicates(read_table(spark, root, "documents"), percent=85)


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language, learned from three quarters of the labelled ones; the rest is held out."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out")
    documents = read_table(spark, root, "documents")
    model = language.fit_languages(documents.where(~held_out))
    return language.identify_languages(documents, model).select("doc_id", held_out, "lang_pred", "score")


def mark_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one that stays of all with the same text."""
    return exact_duplicates.mark_copies(read_table(spark, root, "documents"))


def mine_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language whose words attract each other most, of those that occur 100 times or more."""
    return collocations.mine_collocations(read_table(spark, root, "documents"), least=100, longest=5, top=2000)


def cluster_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every vector after 5 rounds with 40 centroids; each centroid as a checksum."""
    clusters = centroids.cluster_vectors(read_table(spark, root, "embeddings"), dimensions=64, clusters=40, rounds=5, seed=2)
    centroid = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return clusters.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", centroid.alias("centroid_sha256"))


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document goes when strings of 400 bytes that stand elsewhere are removed, and a checksum of the rest."""
    cleaned = repeated_passages.remove_repeated_passages(read_table(spark, root, "documents"), length=400)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["begin"])
    return cleaned.select(
        "doc_id",
        (F.octet_length("kept") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
