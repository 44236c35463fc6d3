"""Phrases whose words meet more often than chance, counted exactly in each language."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.llm.near_duplicates import mixed
from pricepanel.llm.storage import stored
from pricepanel.llm.tokens import slices

#: Parts of the corpus that are scanned in turn, over and over, until every phrase has met each once.
SHARDS = 3
#: Entries of the table that says when phrases became frequent; one byte each.
SLOTS = 1 << 24
NEVER = np.uint8(255)
BLANK, BORDER = 0x20, 0x0A
#: What a byte counts as: A-Z as a-z, and white space and punctuation as a blank or a piece's border.
BYTES = bytes(
    BORDER if chr(b) in ".,;:!?\n\x0b\x0c\r" else BLANK if chr(b) == "\t" else b + 32 if 65 <= b <= 90 else b for b in range(256)
)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """(distinct words, code of every word in order, number of its piece); no piece spans two texts."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw.slice(offsets[0], offsets[-1] - offsets[0]).to_pybytes().translate(BYTES) if raw else b"", dtype=np.uint8)
    text_begins = (offsets[:-1] - offsets[0])[np.diff(offsets) > 0]
    inside = (data != BLANK) & (data != BORDER)
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    first[text_begins] = inside[text_begins]
    begins = np.flatnonzero(first)
    borders = np.union1d(np.flatnonzero(data == BORDER), text_begins)
    letters = data[inside]
    ends = np.append(np.flatnonzero(first[inside]), len(letters))
    words = pa.LargeStringArray.from_buffers(len(begins), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(letters))
    coded = words.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy().astype(np.int64), np.searchsorted(borders, begins, side="right")


def count_phrases(codes: np.ndarray, at: np.ndarray, length: int, words: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """The distinct phrases that begin `at` these places: (codes word by word, a place of each, counts).

    A phrase is its codes as digits of one number. Where that would outgrow 64 bits, the numbers so far
    are first replaced by their ranks.
    """
    key, span = codes[at], words
    for place in range(1, length):
        if span > np.iinfo(np.int64).max // words:
            ranks, key = np.unique(key, return_inverse=True)
            span = len(ranks)
        key, span = key * words + codes[at + place], span * words
    _, first, counts = np.unique(key, return_index=True, return_counts=True)
    first = at[first]
    return [codes[first + place] for place in range(length)], first, counts


def _scan(packed: bytes, step: int, longest: int):
    """Counts the phrases that are active in this step: (lang, length, phrase, n, slot, opened).

    `packed`, compressed, has for each slot the step from which its phrases were frequent. A longer phrase is active
    for SHARDS steps from the one in which both the phrase without its last word and the one without
    its first are frequent. A phrase of length 0 counts all words.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        since = np.frombuffer(zlib.decompress(packed), dtype=np.uint8)
        for part in (part for batch in batches for part in slices(batch)):
            for lang in part.column("lang").unique():
                words, codes, pieces = split_words(part.column("text").filter(pc.equal(part.column("lang"), lang)))
                hashes = pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)
                salt = np.uint64(pd.util.hash_array(np.array([lang.as_py()], dtype=object))[0])

                def result(length: int, phrase: pa.Array, n: np.ndarray, slot: np.ndarray, begin: np.ndarray) -> pa.RecordBatch:
                    size = len(n)
                    columns = {
                        "lang": pa.array([lang.as_py()] * size, pa.string()),
                        "length": np.full(size, length, dtype=np.int32),
                        "phrase": phrase.cast(pa.string()),
                        "n": n.astype(np.int64),
                        "slot": slot.astype(np.int32),
                        "opened": begin.astype(np.int32),
                    }
                    return pa.RecordBatch.from_pydict(columns)

                def slots(keys: np.ndarray) -> np.ndarray:
                    return (keys % np.uint64(len(since))).astype(np.int64)

                word_keys = mixed(hashes + salt)
                if step < SHARDS:
                    n = np.bincount(codes, minlength=len(words))
                    yield result(1, words, n, slots(word_keys), np.zeros(len(words)))
                    yield result(0, pa.array([""]), np.array([len(codes)]), np.zeros(1), np.zeros(1))
                keys, begin = word_keys[codes], np.zeros(len(codes), dtype=np.int32)
                for length in range(2, longest + 1):
                    # a phrase never joins in before its parts did, whatever shares their entries
                    ready = np.maximum(since[slots(keys)], begin)
                    begin = np.maximum(ready[:-1], ready[1:])
                    whole = pieces[: len(begin)] == pieces[length - 1 :]
                    if not (whole & (begin < NEVER)).any():
                        break
                    keys = mixed(keys[:-1] + hashes[codes[length - 1 :]])
                    at = np.flatnonzero(whole & (begin <= step) & (step < begin + SHARDS))
                    if len(at):
                        phrases, first, n = count_phrases(codes, at, length, len(words))
                        text = pc.binary_join_element_wise(*(words.take(pa.array(p)) for p in phrases), pa.scalar(" ", pa.large_string()))
                        yield result(length, text, n, slots(keys[first]), begin[first])

    return scan


def frequent_phrases(documents: DataFrame, least: int = 100, longest: int = 5) -> DataFrame:
    """Phrases of 1 to `longest` words that occur at least `least` times in a language of `documents` (text, lang).

    See `mine_collocations` for what words and phrases are. The corpus is dealt to SHARDS shards, which
    are scanned in turn. All words are counted from the first scan on. A longer phrase joins in as soon
    as both phrases of one word less are frequent in what was counted so far, and is counted for one full
    cycle of shards, so its count is exact. A table of fixed size tells tasks which phrases are frequent.
    Where two share an entry, some phrases are counted in vain, but none is missed or counted twice.

    Columns: lang, length, phrase, n. Length 0 gives the number of all words of a language.
    """
    shard = F.pmod(F.monotonically_increasing_id(), F.lit(SHARDS)).alias("shard")
    corpus = stored(documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text", shard), "phrase-shards", by="shard")
    since = np.full(SLOTS, NEVER)
    counted, step, last = None, 0, 0
    while step < last + SHARDS:
        scanned = (
            corpus.where(F.col("shard") == step % SHARDS)
            .select("lang", "text")
            .mapInArrow(_scan(zlib.compress(since, 1), step, longest), "lang string, length int, phrase string, n long, slot int, opened int")
        )
        rows = scanned if counted is None else counted.unionByName(scanned)
        summed = rows.groupBy("lang", "length", "phrase", "slot", "opened").agg(F.sum("n").alias("n"))
        # complete counts that are too small go
        counted = stored(summed.where((F.col("n") >= least) | (F.col("length") == 0) | (F.col("opened") + SHARDS - 1 > step)), "phrase-counts")
        step += 1
        reached = counted.where((F.col("n") >= least) & F.col("length").between(1, longest - 1)).select("slot").distinct()
        slots = reached.toArrow().column("slot").to_numpy().astype(np.int64)  # SLOTS at most
        new = slots[since[slots] == NEVER]
        if len(new):
            since[new], last = step, step
    return counted.select("lang", "length", "phrase", "n")


def mine_collocations(documents: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, absorbed_percent: int = 100) -> DataFrame:
    """The phrases of each language whose words attract each other most, from `documents` (text, lang).

    A-Z count as lower case. Pieces of text end at `.,;:!?`, line ends and other vertical space; words
    stand between blanks and tabs. A phrase is 2 to `longest` words in a row within a piece that occur at
    least `least` times in the language; a null lang is `und`. Overlapping occurrences count, too.

    A phrase is cut where its two parts explain it best: with a its count, l and r those of the parts and n
    the number of the language's words, score = floor(1000 * a * n / (l * r)) is least over all cuts, ties to
    the first one. Phrases inside a longer one that has at least `absorbed_percent` of their count go. The first `top` of each
    language return, by score, then count, then text.

    Columns: lang, rank (from 1), phrase, a, l, r, n, score. Null and empty texts have no words. Repeated
    rows count one by one. An empty table gives none.
    """
    counts = frequent_phrases(documents, least, longest)
    words = F.split("phrase", " ")
    phrases = counts.where("length > 1").select("lang", "phrase", "length", F.col("n").alias("a"), words.alias("words"))

    def part(begin, size):
        return F.array_join(F.slice("words", begin, size), " ")

    cuts = phrases.select("lang", "phrase", "a", "words", "length", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(1, F.col("k")).alias("first"), part(F.col("k") + 1, F.col("length") - F.col("k")).alias("rest"))
    known = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    total = counts.where("length = 0").select("lang", F.col("n").alias("n"))
    exact = lambda x: x.cast("decimal(19,0)")
    score = F.call_function("div", exact(1000 * F.col("a")) * exact(F.col("n")), exact(F.col("l")) * exact(F.col("r")))
    best = (
        cuts.join(known("first", "l"), ["lang", "first"])
        .join(known("rest", "r"), ["lang", "rest"])
        .join(F.broadcast(total), "lang")  # one row for each language
        .groupBy("lang", "phrase", "a", "n")
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    )
    inner = F.flatten(
        F.transform(
            F.sequence(F.lit(2), F.col("length") - 1),
            lambda size: F.transform(F.sequence(F.lit(1), F.col("length") - size + 1), lambda begin: part(begin, size)),
        )
    )
    absorbing = (
        phrases.where("length > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    )
    kept = best.join(absorbing, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < absorbed_percent * F.col("a"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (
        kept.withColumn("rank", F.row_number().over(order).cast("long"))
        .where(F.col("rank") <= top)
        .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )
