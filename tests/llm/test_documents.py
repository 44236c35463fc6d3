"""Operators on whole documents against plain Python over the same rows. The texts are made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pricepanel.llm import exact_duplicates, language, mixing, near_duplicates, packing, sharding, token_files, tokens

SCHEMA = "doc_id long, text string, lang string, source string, size string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Odd rows: null and empty texts, white space only, control strings, rare white space, a repeated row,
#: a null in every column. The column `size` clashes with names the operators use.
ODD = [
    (900, None, "en", "a", "x"),
    (901, "", "en", None, None),
    (902, " \t\n ", None, "b", "x"),
    (903, "One<|endoftext|> two\u00a0three\t four  five\n\n six \x1c.", "en", "a", "x"),
    (904, "\u4f60\u597d \u4e16\u754c. e\u0301a \u03a3\u03a3", "zh", "a", "x"),
    (905, "12345 !!! ***", "en", "b", "x"),
    (906, "same row", "en", "b", "x"),
    (906, "same row", "en", "b", "x"),
    (907, "a\0b c\0 d", None, None, None),
]


def words(seed: int, count: int, stem: str = "") -> list[str]:
    rng = random.Random(seed)
    return [stem + "".join(rng.choice(["an", "ti", "on", "re", "sh", "be"]) for _ in range(rng.randint(1, 4))) for _ in range(count)]


@pytest.fixture(scope="module")
def rows():
    out = list(ODD)
    for i in range(120):
        text = " ".join(w + ("." if k % 9 == 8 else "") for k, w in enumerate(words(i, 5 + i * 3)))
        out.append((i, text, "en", f"s{i % 4}", "x"))
    out.append((500, " ".join(words(500, 30_000)), "en", "s0", "x"))
    out += [(600 + i, out[20][1], "en", "s1", "x") for i in range(40)]  # copies of one text
    return out


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def library_ids(name: str, text: str | None, end_id: int) -> list[int]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_those_of_whole_texts(name):
    from tokenizers import Tokenizer

    source = tokens.tokenizer_source(name)
    plain = Tokenizer.from_str(source)
    rng = random.Random(5)
    alphabet = " \n\t\u00a0\u2003\x1c\x85.,!'sS1_\u00e9\u0301a\u4f60<|\\"
    texts = ["".join(rng.choice(alphabet if i % 2 else " \n.,'sAa1;\u00e9\u0301") for _ in range(rng.randint(0, 30))) for i in range(4000)]
    texts += ["One<|endoftext|> two. Three", "<|ENDOFTEXT|> four", "five<|startoftext|>six.<|endoftext|>"]
    ids, counts = tokens.Encoder(source).encode(pa.array([*texts, None]))
    parts = np.split(ids, np.cumsum(counts)[:-1])
    for text, part in zip(texts, parts):
        assert part.tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)
    assert not len(parts[-1])


def test_cuts_cost_no_more_than_any_other():
    rng = random.Random(3)
    for _ in range(60):
        places = np.array([0, *sorted(rng.sample(range(1, 60), 12)), 60])
        penalties = np.array([0, *(rng.choice([0, 2, 9]) for _ in places[1:])], dtype=float)
        length = max(18, int(np.diff(places).max()))
        best = {0: 0.0}
        for j in range(1, len(places)):
            best[j] = penalties[j] + min(best[i] + length - (places[j] - places[i]) for i in range(j) if places[j] - places[i] <= length)
        cuts = packing.best_cuts(places, penalties, length)
        assert cuts[0] == 0 and cuts[-1] == 60 and np.diff(cuts).max() <= length
        cost = sum(length - d for d in np.diff(cuts)) + penalties[np.searchsorted(places, cuts[1:])].sum()
        assert cost == pytest.approx(best[len(places) - 1])


def test_packing_places_every_id_once(spark, documents, rows, empty, monkeypatch):
    source = tokens.tokenizer_source("word_bpe_49k.json")
    pieces = packing.pack_documents(documents, source, end_id=2, length=512).collect()
    found = collections.defaultdict(list)
    windows = collections.defaultdict(list)
    for p in pieces:
        found[p.doc_id].append((p.start, np.frombuffer(p.ids, "<u4").tolist(), p.doc_tokens))
        windows[p.sequence_id].append((p.offset, p.length))
        assert len(p.ids) == 4 * p.length > 0
    for doc_id, text, *_ in rows:
        want = library_ids("word_bpe_49k.json", text, 2)
        if doc_id == 906:  # a repeated row is a document of its own
            assert sorted(found[doc_id]) == [(0, want, len(want))] * 2
            continue
        assert [i for _, ids, _ in sorted(found[doc_id]) for i in ids] == want
        assert {n for *_, n in found[doc_id]} == {len(want)}
    for parts in windows.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 512
    total = sum(p.length for p in pieces)
    assert len(windows) * 512 <= 1.05 * total + 3 * 512
    assert packing.pack_documents(empty, source, end_id=2).count() == 0


def test_encoding_holds_a_small_part_of_the_texts():
    text = " ".join(f"word{i * 7919 % 503}" for i in range(1000))
    batch = pa.RecordBatch.from_pydict({"text": [f"{text} {i % 50}" for i in range(1000)]})
    encode = tokens.encoder(tokens.tokenizer_source("word_bpe_49k.json"))
    most = 0
    tracemalloc.start()
    try:
        for part in tokens.slices(batch):
            encode.encode_documents(part.column("text"), 2)
            most = max(most, tracemalloc.get_traced_memory()[1])
    finally:
        tracemalloc.stop()
    assert most < 6 * batch.nbytes


def test_packing_in_blocks_keeps_documents_whole(monkeypatch):
    """Blocks are an implementation detail of long partitions: the cuts of a block's last window are chosen again."""
    ids = np.arange(5000, dtype=np.uint32)
    places, cost = packing.cut_places(ids, np.array([100, 101, 4000, 5000]), np.array([7, 50], dtype=np.uint32), (1, 5))
    assert np.diff(places).max() <= packing.LONGEST_STRETCH and {0, 8, 51, 100, 101, 4000, 5000} <= set(places.tolist())
    assert cost[places.tolist().index(4000)] == 0 and cost[places.tolist().index(8)] == 1


def test_token_files_round_trip(spark, documents, rows, empty, tmp_path_factory):
    from pricepanel.session import scratch_path

    source = tokens.tokenizer_source("byte_bpe_50k.json")
    files = token_files.write_token_files(documents, scratch_path(spark, "files"), source, end_id=0, length=64)
    got = [(r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in token_files.read_token_files(files).collect()]
    got.sort(key=lambda r: r[1])
    want = sorted((doc_id, library_ids("byte_bpe_50k.json", text, 0)) for doc_id, text, *_ in rows)
    assert [(d, ids) for d, _, ids in got] == want
    assert [s for _, s, _ in got] == [sum(len(ids) for _, ids in want[:i]) for i in range(len(want))]
    with pa.memory_map(files.first().path.removeprefix("file://")) as mapped:
        batch = pa.ipc.open_file(mapped).get_batch(0)
        assert batch.schema.field("ids").type.list_size == batch.schema.field("mask").type.list_size == 64
    none = token_files.write_token_files(empty, scratch_path(spark, "files"), source, end_id=0)
    assert token_files.read_token_files(none).count() == 0


def test_shards_are_even_and_keep_equal_texts_together(documents, rows, empty):
    got = sharding.shard_documents(documents, shards=4).collect()
    texts = {doc_id: text or "" for doc_id, text, *_ in rows}
    assert sorted(r.doc_id for r in got) == sorted(doc_id for doc_id, *_ in rows)
    shards, slots, load = collections.defaultdict(set), collections.defaultdict(list), collections.Counter()
    for r in got:
        text = texts[r.doc_id].encode()
        assert (r["size"], r.text_crc32) == (len(text) + 1, zlib.crc32(text))
        shards[text].add(r.shard)
        slots[r.shard].append(r.slot)
        load[r.shard] += r["size"]
    assert all(len(s) == 1 for s in shards.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    big = max(load.values())  # the one long text fills a shard alone
    rest = sorted(load.values())[:3]
    assert big == len(texts[500].encode()) + 1 and rest[2] - rest[0] <= 0.02 * rest[2]
    assert sharding.shard_documents(empty).count() == 0


def test_longest_first_equals_dealing_one_by_one():
    rng = random.Random(8)
    for shards in (1, 3, 8):
        for _ in range(50):
            groups = {rng.choice([1, 2, 3, 10, 50, 3000]): rng.randint(1, 60) for _ in range(rng.randint(0, 5))}
            loads = [0] * shards
            for size in sorted(groups, reverse=True):
                for _ in range(groups[size]):
                    loads[loads.index(min(loads))] += size
            dealt = sharding.longest_first(list(groups.items()), shards)
            numbers = collections.Counter((size, i) for size, _, first, end in dealt for i in range(first, end))
            assert numbers == collections.Counter((size, i) for size, n in groups.items() for i in range(n))
            assert sorted(sum(size * (end - first) for size, own, first, end in dealt if own == shard) for shard in range(shards)) == sorted(loads)


def brute_targets(sizes: dict, most: int) -> dict:
    """Weights 1, 2, 3 repeating; what goes over a source's limit is given to the others again and again."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    target, fixed = {}, set()
    while True:
        free = [s for s in order if s not in fixed]
        rest = sum(sizes.values()) - sum(most * sizes[s] for s in fixed)
        target = {s: most * sizes[s] if s in fixed else rest * weight[s] / sum(weight[f] for f in free) for s in order}
        over = {s for s in free if target[s] > most * sizes[s]}
        if not over:
            return target
        fixed |= over


def test_mix_meets_targets(spark, documents, rows, empty):
    got = mixing.mix_sources(documents).collect()
    count = lambda text: len(WORD.findall(text or ""))
    assert sorted((r.doc_id, r["size"]) for r in got) == sorted((doc_id, count(text)) for doc_id, text, *_ in rows)
    sizes, taken = collections.Counter(), collections.Counter()
    for r in got:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        assert r.taken == r.copies * r["size"] and 0 <= r.copies <= 3
    want = brute_targets(sizes, 3)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
    for source in sizes - collections.Counter(s0=10**9):  # one text holds most words of s0
        assert abs(taken[source] - want[source]) <= max(12, 0.01 * want[source]), source
    again = mixing.mix_sources(documents.repartition(7)).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, got))
    assert mixing.mix_sources(empty).count() == 0
    assert mixing.take_mix(documents).columns == documents.columns
    assert mixing.take_mix(documents).count() == sum(r.copies for r in got)


def test_rows_with_one_doc_id_have_their_own_copies(spark):
    rows = [(None if i % 2 else 7, " ".join(words(i, 5 + i)), f"s{i % 3}") for i in range(60)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    want = {(r.source, r["size"]): r.copies for r in mixing.mix_sources(documents).collect() if r.copies}
    taken = collections.Counter((r.source, len(r.text.split())) for r in mixing.take_mix(documents).collect())
    assert taken == want and set(want.values()) > {1}


def test_tilted_rates_meet_their_target():
    size = np.array([0.01, 0.5, 1, 7, 60])
    total = np.array([3.0, 40, 50, 90, 60])
    for share in (0.001, 0.3, 1, 1.7, 2.999):
        tilt = mixing.fitted_tilt(total, size, share * total.sum(), 3)
        assert total @ mixing.rates(tilt, size, 3) == pytest.approx(share * total.sum(), rel=1e-6)


def test_copies_by_normalised_text(documents, rows, empty):
    normal = lambda text: re.sub(r"[\x20\x09-\x0D]", "", text or "")
    groups = collections.defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[normal(text)].append((-len(text or ""), doc_id))
    want = []
    for doc_id, text, *_ in rows:
        group = groups[normal(text)]
        keep = min(group)[1]
        want.append((doc_id, keep, len(group), doc_id == keep, hashlib.sha256(normal(text).encode()).hexdigest()))
    assert sorted(map(tuple, exact_duplicates.mark_copies(documents).collect())) == sorted(want)
    left = exact_duplicates.drop_copies(documents)
    assert left.columns == documents.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted({w[1] for w in want})
    assert exact_duplicates.mark_copies(empty).count() == 0


@pytest.mark.parametrize("doc_id", [None, 7])
def test_different_texts_with_one_doc_id_stay(spark, doc_id):
    rows = [(doc_id, "a b"), (doc_id, "a  b"), (doc_id, "c"), (doc_id, "d"), (1, "c"), (2, "d "), (3, "e"), (doc_id, None), (doc_id, "")]
    left = exact_duplicates.drop_copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted((r.text or "", r.doc_id) for r in left) == [("", doc_id), ("a  b", doc_id), ("c", 1), ("d ", 2), ("e", 3)]


def shingles(text: str | None) -> set:
    found = [w.translate({i: i + 32 for i in range(65, 91)}) for w in WORD.findall(text or "")]
    return {tuple(found[i : i + 5]) for i in range(len(found) - 4)} if len(found) >= 5 else {tuple(found)} if found else set()


def brute_components(texts: dict, percent: int) -> dict:
    sets, root = {d: shingles(t) for d, t in texts.items()}, {d: d for d in texts}
    ids = sorted(texts)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {d: low if r == high else r for d, r in root.items()}
    return root


@pytest.mark.parametrize("percent", [85, 80])
def test_near_duplicates_match_all_pairs(spark, percent):
    texts = {doc_id: text for doc_id, text, *_ in ODD}
    rng = random.Random(percent)
    shared = words(1, 60)
    for i in range(50):
        texts[i] = " ".join([*shared, *words(100 + i, 60, "x")])  # a common passage links nothing
    for i in range(60):  # many copies with a word or two changed, some of them far from each other
        copy = words(2, 140)
        for _ in range(1 + i % 3):
            copy[rng.randrange(140)] = f"new{i}"
        texts[100 + i] = " ".join(copy)
    chain = words(3, 200)
    for i in range(12):  # neighbours are similar, ends are not
        texts[200 + i] = " ".join(chain[i * 6 : i * 6 + 100]).upper() + "\n"
    texts |= {300: "four words are short", 301: "Four  words\tare short", 302: "four words are", 303: " ".join(words(2, 140))}
    documents = spark.createDataFrame([(d, t) for d, t in texts.items()], "doc_id long, text string").repartition(3)
    want = brute_components(texts, percent)
    got = near_duplicates.group_near_duplicates(documents, percent).collect()
    assert len(got) == len(texts)
    for r in got:
        assert (r.n_shingles, r.component_id, r.kept) == (len(shingles(texts[r.doc_id])), want[r.doc_id], want[r.doc_id] == r.doc_id), r
    left = near_duplicates.drop_near_duplicates(documents, percent)
    assert sorted(r.doc_id for r in left.collect()) == sorted(set(want.values()))


def test_near_duplicates_of_repeated_rows_and_null_ids(spark, documents, empty):
    assert near_duplicates.group_near_duplicates(empty).count() == 0
    rows = [(None, "a b c d e f"), (None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f")]
    got = near_duplicates.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [(0, 0, True)] * 2 + [(1, 1, True)] * 2 + [(2, 1, False)]


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(1)
    for n in (1, 3, 40, 3000):
        a = np.unique(rng.integers(0, 2**63, n).astype(np.uint64))
        b = np.unique(np.concatenate((a[: max(1, int(0.8 * n))], rng.integers(0, 2**63, n - int(0.8 * n)).astype(np.uint64))))
        similar = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
        assert np.mean(near_duplicates.sketch(a) == near_duplicates.sketch(b)) == pytest.approx(similar, abs=0.13)


def test_sketching_needs_less_memory_than_the_texts():
    text = " ".join(f"word{i * 7919 % 5003}" for i in range(1000))
    batch = pa.RecordBatch.from_pydict({"doc_id": range(1500), "text": [f"{text} {i}" for i in range(1500)]})
    tracemalloc.start()
    try:
        assert sum(part.num_rows for part in near_duplicates._sketches(iter([batch]))) == 1500
        assert tracemalloc.get_traced_memory()[1] < batch.nbytes
    finally:
        tracemalloc.stop()


def test_languages_of_held_out_texts(spark, data_dir):
    documents = spark.read.parquet(str(data_dir / "sf0.01" / "documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.fit_languages(documents.where(~held_out))
    got = language.identify_languages(documents.where(held_out), model).join(documents.select("doc_id", "lang"), "doc_id").collect()
    assert len(got) > 150 and np.mean([r.lang == r.lang_pred for r in got]) > 0.97


def test_language_backs_off_and_rejects(spark, documents, empty):
    taught = [(1, "the thing that they think", "en"), (2, "der das und nicht schule", "de"), (3, None, "fr"), (4, "x", None)]
    model = language.fit_languages(spark.createDataFrame(taught, "doc_id long, text string, lang string"))
    asked = [(1, "THE"), (2, "thingthat"), (3, "nichts schulen"), (4, None), (5, " 12 !"), (6, "\u4f60")]
    got = {r.doc_id: r for r in language.identify_languages(spark.createDataFrame(asked, "doc_id long, text string"), model).collect()}
    assert [got[i].lang_pred for i in range(1, 6)] == ["en", "en", "de", "und", "und"]
    assert all(0 <= r.score <= 1 for r in got.values()) and got[6].lang_pred in ("de", "en")
    assert language.identify_languages(empty, model).count() == 0
    none = language.fit_languages(empty)
    assert {r.lang_pred for r in language.identify_languages(documents, none).collect()} == {"und"}
    assert language.keep_identified(documents, model).columns == documents.columns


@pytest.mark.parametrize("few", [1, 5])
def test_language_with_few_texts_wins_only_its_own(spark, few):
    stems = {"large": "th", "other": "sch", "small": "qu"}
    vocabulary = {lang: words(i, 300, stem) for i, (lang, stem) in enumerate(stems.items())}
    rng = random.Random(few)
    text = lambda lang: " ".join(rng.choices(vocabulary[lang], k=15))
    taught = [(lang, text(lang)) for lang in stems for _ in range(few if lang == "small" else 200)]
    model = language.fit_languages(spark.createDataFrame([(i, t, lang) for i, (lang, t) in enumerate(taught)], "doc_id long, text string, lang string"))
    asked = [(i, text(lang), lang) for i, lang in enumerate(sorted(stems) * 10)]
    got = language.identify_languages(spark.createDataFrame(asked, "doc_id long, text string, lang string"), model).collect()
    assert {r.doc_id: r.lang_pred for r in got} == {doc_id: lang for doc_id, _, lang in asked}


def test_each_row_is_identified_by_its_own_text(spark):
    taught = [(1, "the thing that they think", "en"), (2, "der das und nicht schule", "de")]
    model = language.fit_languages(spark.createDataFrame(taught, "doc_id long, text string, lang string"))
    rows = [(None, "they think"), (None, "123"), (None, None), (7, "nicht das"), (7, "!!"), (8, "the thing")]
    left = language.keep_identified(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    assert {tuple(r) for r in left} == {(None, "they think"), (7, "nicht das"), (8, "the thing")}


def test_clear_languages_stay_among_many(spark):
    taught = [(i, "common common common clear" if i == 3 else "common", f"l{i:02}") for i in range(60)]
    model = language.fit_languages(spark.createDataFrame(taught, "doc_id long, text string, lang string"))
    rows = [(1, "clear"), (2, "common"), (3, "common clear common")]
    left = language.keep_identified(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    assert {r.doc_id for r in left} == {1, 3}


def test_texts_stay_when_no_language_is_labelled(spark):
    rows = [(1, "they think", None), (2, "123", None), (3, None, None), (None, "nicht das", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    left = language.keep_identified(documents, language.fit_languages(documents)).collect()
    assert {r.text for r in left} == {"they think", "nicht das"}


def test_rows_with_one_doc_id_are_near_duplicates_by_their_own_text(spark):
    near = words(40, 60)
    texts = [" ".join(near), " ".join([*near[:-1], "changed"]), " ".join(words(41, 60))]
    for ids in ([1, 2, 2], [None, None, None]):
        documents = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")
        kept = [row.text for row in near_duplicates.drop_near_duplicates(documents).collect()]
        assert len(kept) == 2 and texts[2] in kept


def test_numbers_are_no_letters(spark):
    taught = spark.createDataFrame([(i, f"{w} der und", "de") for i, w in enumerate(words(42, 30))], "doc_id long, text string, lang string")
    asked = spark.createDataFrame([(1, "\u00bd \u00b2 3"), (2, "der")], "doc_id long, text string")
    found = {row.doc_id: row.lang_pred for row in language.identify_languages(asked, language.fit_languages(taught)).collect()}
    assert found == {1: "und", 2: "de"}
