"""Collocations, centroid clusters and repeated passages against plain Python. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricepanel.llm import centroids, collocations, repeated_passages

LOWER = {i: i + 32 for i in range(65, 91)}


def brute_collocations(rows, least: int, longest: int, top: int) -> list[tuple]:
    found, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, longest + 1):
                found[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, counts in found.items():
        frequent = {phrase: n for phrase, n in counts.items() if n >= least}
        longer = Counter()
        for phrase, n in frequent.items():
            for size in range(2, len(phrase)):
                for i in range(len(phrase) - size + 1):
                    longer[phrase[i : i + size]] = max(n, longer[phrase[i : i + size]])
        ranked = []
        for phrase, a in frequent.items():
            if len(phrase) > 1 and longer[phrase] < a:
                parts = [(frequent[phrase[:k]], frequent[phrase[k:]], k) for k in range(1, len(phrase))]
                score, _, l, r = min((1000 * a * total[lang] // (l * r), k, l, r) for l, r, k in parts)
                ranked.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:top]):
            result.append((lang, rank + 1, phrase.decode(), -a, l, r, total[lang], -score))
    return sorted(result)


@pytest.mark.parametrize("slots", [1 << 24, 7])
def test_collocations_match_counting_everything(spark, monkeypatch, slots):
    monkeypatch.setattr(collocations, "SLOTS", slots)  # with 7, nearly all phrases share their entry with a frequent one
    rng = random.Random(4)
    words = ["New", "york", "is", "größer", "a b", "#", "x", "the", "of"]
    texts = ["".join(rng.choice(words) + rng.choice("     \t\t.,\n;!") for _ in range(rng.randint(0, 60))) for _ in range(150)]
    rows = [(rng.choice(["en", "de", None]), text) for text in texts]
    rows += [("en", None), ("fr", ""), ("en", "one two three four five six " * 30), *rows[:5]]
    documents = spark.createDataFrame([(i, *row, "clash") for i, row in enumerate(rows)], "doc_id long, lang string, text string, n string")
    got = collocations.mine_collocations(documents.repartition(5), least=12, longest=5, top=40)
    assert sorted(map(tuple, got.collect())) == brute_collocations(rows, least=12, longest=5, top=40)
    assert collocations.mine_collocations(documents.where("doc_id < 0")).count() == 0


def test_collocations_of_rare_languages_are_whole_where_phrases_share_entries(spark, monkeypatch):
    monkeypatch.setattr(collocations, "SLOTS", 400)
    rng = random.Random(9)
    rows = []
    for lang in range(60):  # words of few texts become frequent late, when others already hold their phrases' entries
        words = ["".join(rng.choice("abcd") for _ in range(3)) for _ in range(rng.choice([2, 3, 6]))]
        texts = rng.choice([2, 5, 20])
        rows += [(f"l{lang}", " ".join(rng.choice(words) for _ in range(300 // texts))) for _ in range(texts)]
    documents = spark.createDataFrame(rows, "lang string, text string").repartition(9)
    got = collocations.mine_collocations(documents, least=20, longest=5, top=40)
    assert sorted(map(tuple, got.collect())) == brute_collocations(rows, least=20, longest=5, top=40)
    assert {kind for name, kind in got.dtypes if name not in ("lang", "phrase")} == {"bigint"}


def test_phrases_of_many_different_words_are_told_apart():
    codes = np.array([0, 1, 2, 3, 4, 0, 1, 2, 3, 4, 0, 1, 2, 3, 5])
    phrases, first, counts = collocations.count_phrases(codes, np.arange(11), 5, words=1 << 20)
    found = dict(zip(zip(*(p.tolist() for p in phrases)), counts.tolist()))
    assert found == Counter(tuple(codes[i : i + 5].tolist()) for i in range(11))


def test_clusters_match_plain_rounds(spark):
    rng = random.Random(5)
    rows = [(i, [rng.gauss(i % 7, 0.3) for _ in range(6)]) for i in range(300)]
    rows += [(300, rows[0][1]), (301, rows[0][1]), (5, rows[9][1])]
    odd = [(400, None), (401, [None] * 6), (402, [math.nan] * 6), (403, [math.inf] * 6), (404, [1.0]), (405, [])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("cluster", F.lit("clash"))
    whole = sorted((hashlib.sha256(f"2:{i}".encode()).hexdigest(), [math.floor(256 * x) for x in v], i) for i, v in rows)
    centres = [v for _, v, _ in whole[:9]]
    apart = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    for turn in range(4):
        nearest = [min((apart(v, c), k) for k, c in enumerate(centres)) for _, v, _ in whole]
        if turn < 3:
            for k in {k for _, k in nearest}:
                inside = [v for (_, v, _), (_, own) in zip(whole, nearest) if own == k]
                centres[k] = [sum(column) // len(inside) for column in zip(*inside)]
    sums = Counter()
    for distance, k in nearest:
        sums[k] += distance
    want = sorted((i, k, d, sums[k], sum(sums.values()), centres[k]) for (_, _, i), (d, k) in zip(whole, nearest))
    got = centroids.cluster_vectors(vectors, dimensions=6, clusters=9, rounds=3)
    assert sorted(map(tuple, got.collect())) == want
    few = centroids.cluster_vectors(vectors.where("vec_id in (300, 301)"), dimensions=6)  # two equal vectors, no pivots
    assert sorted(few.select("cluster", "distance", "inertia").collect()) == [(0, 0, 0), (0, 0, 0)]
    assert centroids.cluster_vectors(vectors.where("vec_id = 400")).count() == 0


def test_bounds_never_exceed_distances():
    rng = np.random.default_rng(6)
    vectors, centres = (rng.integers(-300, 300, (n, 5)) for n in (200, 30))
    pivots = centres[[point for pair in centroids.far_pairs(centres) for point in pair]]
    to_pivots = np.sqrt(centroids.squared_distances(vectors[:, None], pivots[None]))
    bounds = centroids.lower_bounds(to_pivots, centres, pivots)
    exact = np.sqrt(centroids.squared_distances(vectors[:, None], centres[None]))
    assert (bounds <= exact).all() and (bounds > exact / 2).mean() > 0.2


def without_repeats(texts: list[bytes], length: int) -> list[bytes]:
    seen = Counter(text[i : i + length] for text in texts for i in range(len(text) - length + 1))
    kept = []
    for text in texts:
        gone = {j for i in range(len(text) - length + 1) if seen[text[i : i + length]] > 1 for j in range(i, i + length)}
        kept.append(bytes(byte for i, byte in enumerate(text) if i not in gone))
    return kept


@pytest.mark.parametrize("most", [1 << 14, 3])
def test_repeated_passages_go_and_nothing_else(spark, monkeypatch, most):
    monkeypatch.setattr(repeated_passages, "MOST", most)  # with 3, most strings are counted one by one
    monkeypatch.setattr(repeated_passages, "TOGETHER", 100)
    monkeypatch.setattr(repeated_passages, "BATCH", 20)
    rng = random.Random(7)
    text = lambda words: " ".join("".join(rng.choice("abcdé") for _ in range(rng.randint(2, 7))) for _ in range(words))
    shared = [text(30) for _ in range(5)]
    texts = [text(rng.randint(0, 60)) for _ in range(50)]
    texts += [text(rng.randint(0, 20)) + rng.choice(shared)[rng.randint(0, 40) :] + text(rng.randint(0, 20)) for _ in range(80)]
    texts += ["a" * 200, "ab" * 80, None, "", "x" * 39, texts[3] + texts[3], texts[4], texts[60], texts[60]]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("row", F.lit("clash"))
    got = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(documents, length=47).collect()}
    whole = [(text or "").encode() for text in texts]
    assert [bytes(got[i].kept) for i in range(len(texts))] == without_repeats(whole, 47)
    for i, original in enumerate(whole):
        assert len(got[i].kept) + sum(end - begin for begin, end in got[i].removed) == len(original)
    assert repeated_passages.remove_repeated_passages(documents.where("doc_id < 0")).count() == 0


def test_documents_without_an_id_lose_their_copies_too(spark):
    documents = spark.createDataFrame([(None, "p" + "q" * 60), (None, "r" + "q" * 60), (1, "other")], "doc_id long, text string")
    got = repeated_passages.remove_repeated_passages(documents, length=50).select("doc_id", F.col("kept").cast("string")).collect()
    assert sorted(got, key=str) == [(1, "other"), (None, "p"), (None, "r")]
