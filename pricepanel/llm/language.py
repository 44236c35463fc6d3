"""Language identification by words first, backing off to ever shorter character sequences."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.llm.near_duplicates import mixed
from pricepanel.llm.storage import stored
from pricepanel.llm.tokens import slices

#: Character sequences tried for a word that no language knows, longest first.
LENGTHS = (5, 4, 3, 2, 1)
UNKNOWN = "und"
#: Bytes of text whose words a worker scores at a time; this bounds its memory.
SCORED_BYTES = 2 << 20


def sequence_keys(characters: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the `length` characters (code points) that begin at each place."""
    keys = np.zeros(max(0, len(characters) - length + 1), dtype=np.uint64)
    for i in range(length):
        keys = keys * np.uint64(0xD6E8FEB86659FD93) + characters[i : i + len(keys)]
    return mixed(keys)


def word_keys(words: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word."""
    return pd.util.hash_array(words, categorize=False)


@dataclass(frozen=True)
class Frequencies:
    """Log frequencies of words, or of sequences of one length, in the languages that have them.

    Entry i has the hash keys[i] (ascending) and the rows offsets[i] to offsets[i + 1] of `languages` and
    `above`: how far its log frequency is above `missing`, the value for all other languages.
    """

    keys: np.ndarray
    offsets: np.ndarray
    languages: np.ndarray
    above: np.ndarray
    missing: float

    def means(self, keys: np.ndarray, owners: np.ndarray, count: int, languages: int) -> tuple[np.ndarray, np.ndarray]:
        """([owner, language]: mean log frequency of each owner's known keys; whether it has any), for `count` owners."""
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = self.keys[at] == keys
        at, owners = at[known], owners[known]
        sizes = self.offsets[at + 1] - self.offsets[at]
        rows = np.arange(sizes.sum()) + np.repeat(self.offsets[at] - np.cumsum(sizes) + sizes, sizes)
        cells = np.repeat(owners, sizes) * languages + self.languages[rows]
        above = np.bincount(cells, self.above[rows], count * languages).reshape(count, languages)
        met = np.bincount(owners, minlength=count)
        return self.missing + above / np.maximum(met, 1)[:, None], met > 0


@dataclass(frozen=True)
class Model:
    """Languages in order, and the frequencies of words (length 0) and of sequences by their length."""

    languages: list[str]
    frequencies: dict[int, Frequencies]

    def score_words(self, words: np.ndarray) -> np.ndarray:
        """[word, language]: its log frequency; for an unseen word, the mean over its longest known parts, or 0."""
        scores, size = np.zeros((len(words), len(self.languages))), len(self.languages)
        if not size or not len(words):
            return scores
        scores, known = self.frequencies[0].means(word_keys(words), np.arange(len(words)), len(words), size)
        scores[~known] = 0
        left = np.flatnonzero(~known)
        for length in LENGTHS:
            if not len(left) or length not in self.frequencies:
                continue
            text = f" {'  '.join(words[left])} "
            characters = np.frombuffer(text.encode("utf-32-le"), dtype="<u4")
            sizes = np.fromiter(map(len, words[left]), dtype=np.int64, count=len(left)) + 2
            owners = np.repeat(np.arange(len(left)), sizes)
            keys = sequence_keys(characters, length)
            inside = owners[: len(keys)] == owners[length - 1 :]
            found, known = self.frequencies[length].means(keys[inside], owners[: len(keys)][inside], len(left), size)
            scores[left[known]] = found[known]
            left = left[~known]
        return scores

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        """For each text, the sum of its words' scores by language and, last, the number of words."""
        texts = pc.fill_null(texts, "")
        for space in "\n\t\r":
            texts = pc.replace_substring(texts, space, " ")
        tokens = pc.split_pattern(texts, " ")
        coded = tokens.flatten().dictionary_encode()
        parts = pc.split_pattern(pc.replace_substring_regex(pc.utf8_lower(coded.dictionary), r"\P{L}+", " "), " ")
        owners = np.repeat(np.arange(len(parts)), np.diff(parts.offsets.to_numpy()))
        words = parts.flatten()
        real = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
        words, owners = words.filter(pa.array(real)).dictionary_encode(), owners[real]
        scores = self.score_words(words.dictionary.to_numpy(zero_copy_only=False))
        codes, starts = coded.indices.to_numpy(), tokens.offsets.to_numpy()[:-1] - tokens.offsets[0].as_py()
        # one language at a time, which bounds the memory
        columns = [*(scores[:, i][words.indices.to_numpy()] for i in range(len(self.languages))), None]
        return np.stack([np.add.reduceat(np.bincount(owners, column, len(parts))[codes], starts) for column in columns], axis=1)


def fit_languages(labelled: DataFrame, documents: int = 2000) -> Model:
    """Log frequencies of words and character sequences per language, from `labelled` (doc_id, text, lang).

    About `documents` texts of each language are read, chosen by a hash of doc_id, or all where there
    are fewer; this bounds the model. Sequences are taken with the blanks around a word. What a language
    lacks counts as half an occurrence in the largest language, the same for all, so a language with
    few texts gains nothing from words it never showed.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = labelled.groupBy("lang").count()
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    # one row for each language: the texts of a common one stay spread over tasks
    read = labelled.join(F.broadcast(counts), "lang").where(share * F.col("count") < documents)
    words = (
        read.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))).alias("word"))
        .groupBy("lang", "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    words = stored(words, "language-words")
    spaced = words.select("lang", F.concat(F.lit(" "), "word", F.lit(" ")).alias("word"), "n")

    def parts(length: int) -> DataFrame:
        begins = F.sequence(F.lit(1), F.char_length("word") - length + 1)
        part = F.explode(F.transform(begins, lambda at: F.substr("word", at, F.lit(length)))).alias("key")
        return spaced.where(F.char_length("word") >= length).select("lang", part, "n").groupBy("lang", "key").agg(F.sum("n").alias("n"))

    languages: list[str] = []
    frequencies = {}
    for length in (0, *LENGTHS):
        table = (parts(length) if length else words.withColumnRenamed("word", "key")).toArrow().combine_chunks()
        if not length:
            languages = sorted(table.column("lang").unique().to_pylist())
        if table.num_rows:
            frequencies[length] = _frequencies(table, languages, length)
    return Model(languages, frequencies)


def _frequencies(table: pa.Table, languages: list[str], length: int) -> Frequencies:
    """The entries of `table` (lang, key, n), with keys of `length` characters, or words for 0."""
    texts = table.column("key").to_numpy()
    if length:
        keys = sequence_keys(np.frombuffer("".join(texts).encode("utf-32-le"), dtype="<u4"), length)[::length]
    else:
        keys = word_keys(texts)
    language = pc.index_in(table.column("lang"), pa.array(languages)).to_numpy()
    order = np.lexsort((language, keys))
    keys, language, n = keys[order], language[order], table.column("n").to_numpy()[order]
    totals = np.bincount(language, n, len(languages))
    missing = np.log(0.5 / totals.max())
    distinct, offsets = np.unique(keys, return_index=True)
    above = (np.log(n / totals[language]) - missing).astype(np.float32)
    return Frequencies(distinct, np.append(offsets, len(keys)), language.astype(np.int32), above, float(missing))


def identify_languages(documents: DataFrame, model: Model) -> DataFrame:
    """The language of every whole text of `documents` (doc_id, text): doc_id, lang_pred, score.

    A text's score in a language is the mean log frequency of its words; lang_pred has the highest,
    of equal ones the first by name. `score`, from 0 to 1, is its share when the scores are read as
    log odds. A text that is null or has no letter is `und` with score 0, as is every text when the
    model knows no language. Repeated rows are judged each.
    """

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in batches:
            for part in slices(batch, size=SCORED_BYTES):
                sums = model.score_texts(part.column("text"))
                words = sums[:, -1]
                mean = sums[:, :-1] / np.maximum(words, 1)[:, None]
                odds = np.exp(mean - mean.max(axis=1, initial=-np.inf, keepdims=True))
                known = (words > 0) & (len(names) > 1)
                best = np.where(known, odds.argmax(axis=1) if len(names) > 1 else 0, len(names) - 1)
                score = np.where(known, 1 / np.maximum(odds.sum(axis=1), 1), 0.0)
                columns = {"doc_id": part.column("doc_id"), "lang_pred": pa.array(names[best], pa.string()), "score": score}
                yield pa.RecordBatch.from_pydict(columns)

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(identify, f"doc_id {id_type}, lang_pred string, score double")


def keep_identified(documents: DataFrame, model: Model) -> DataFrame:
    """`documents` whose language is clear to the model, all columns as they were.

    It is clear when one language's score leads the second-best, however many others there are; a text
    that tells the model nothing has no such lead. A model of one language or none has nothing to
    compare, so all texts with letters stay. Texts without letters go. Each row is judged by its
    own text, also where rows share a doc_id or have none.
    """

    @F.arrow_udf("boolean")
    def identified(texts: pa.Array) -> pa.Array:
        kept = [np.zeros(0, dtype=bool)]
        for part in slices(pa.RecordBatch.from_arrays([texts], ["text"]), size=SCORED_BYTES):
            sums = model.score_texts(part.column("text"))
            ranked = np.sort(sums[:, :-1], axis=1)
            clear = ranked[:, -1] > ranked[:, -2] if len(model.languages) > 1 else True
            kept.append((sums[:, -1] > 0) & clear)
        return pa.array(np.concatenate(kept))

    return documents.where(identified("text"))
