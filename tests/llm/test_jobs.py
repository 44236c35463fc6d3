"""The corpus jobs and the pipeline, with their own parameters, against plain Python. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import struct
import tempfile
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from test_phrases_clusters_passages import brute_collocations, without_repeats

import corpus_pipeline
from pricepanel.llm import jobs

LOWER = {i: i + 32 for i in range(65, 91)}
SPACE = re.compile(r"[\x20\x09-\x0D]")
CONTROL = "<|im_end|>\n<|im_start|>assistant\nok<|im_next|><\\|"
PARTS = {
    "en": ["the ", "house", "stone", "with ", "thing", "ought", "water"],
    "de": ["der ", "schnee", "zwar", "ung", "pferd", "licht", "über"],
    "fr": ["le ", "eau", "oiseau", "çon", "quel", "jour", "ille"],
}


def sentence(rng: random.Random, lang: str, count: int) -> str:
    words = ["".join(rng.choice(PARTS[lang]) for _ in range(rng.randint(1, 4))).strip() for _ in range(count)]
    return " ".join(word + rng.choice(["", "", "", "", "", "", ".", ",", "\n"]) for word in words)


def document_rows() -> list[tuple]:
    rng = random.Random(11)
    texts = [(sentence(rng, lang, rng.randint(30, 120)), lang) for lang in ("en", "de", "fr") for _ in range(60)]
    for text, lang in texts[:130:10]:  # exact copies but for white space, near copies and weaker ones
        words = text.split(" ")
        texts += [(text, lang), (text + " \n", lang), (text.replace(" ", "  "), None)]
        for changed in (1, 2, 4):
            texts.append((" ".join(["Changed" if i in range(5, 5 + changed) else w for i, w in enumerate(words)]), lang))
    shared = sentence(rng, "en", 90)
    texts += [(sentence(rng, "en", 20) + shared + sentence(rng, "en", 20), "en") for _ in range(4)]
    texts += [("New York City is big. " * 60, "en"), ("new york is old, " * 70, "en"), (sentence(rng, "de", 9000), "de")]
    texts += [(None, None), ("", "en"), (" \t\n", "de"), ("½ ² 3", None), ("one two", None), ("One\ttwo", "en"), ("<|endoftext|>a", "en"), ("你好 世界", None)]
    sources = ["web", "books", "Wiki", "é", None]
    return [(i, text, lang, rng.choice(sources[: 1 + i % 5]), len(text or "")) for i, (text, lang) in enumerate(texts)]


DOCUMENTS = document_rows()
TEXTS = {row[0]: row[1] or "" for row in DOCUMENTS}


def vector_rows() -> list[tuple]:
    rng = random.Random(12)
    rows = [(i, [rng.gauss(i % 9 / 9, 0.2) for _ in range(64)]) for i in range(260)]
    rows += [(260 + i, rows[i][1]) for i in range(20)]
    return [*rows, (300, None), (350, [math.nan] * 64), (351, [None] * 64), (352, [math.inf] * 64)]


VECTORS = vector_rows()
WHOLE = {i: [math.floor(256 * x) for x in v] for i, v in VECTORS if i < 300}
URLS = [
    None, "", "example.net/en/", "http://Example.NET/en/a?b#c", "http://example.net/en", "https://a.example.com/de/x", "https://example.com/fr/",
    "http://badexample.com/de/", "http://x.org/fr/", "http://net/", "http://net", "http://a.net?q=/en/", "ftp://org/fr/a://b", "://a.org/fr/",
    "http://a.net#/", "http://EXAMPLE.com/DE/", "http://sub.example.net/en/en/",
]
CONVERSATIONS = [
    (1, 1, "assistant", "hi"), (1, 0, "user", "hello"), (1, 2, "assistant", CONTROL), (1, 3, "user", None), (2, 0, "assistant", "<|im_end|>"),
    (3, 5, "system", "a\nb"), (3, 7, "assistant", ""), (3, 9, "assistant", "🙂 <\\\\|"), (4, 0, "user", "only"),
]


@pytest.fixture(scope="module")
def root(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables = {
        "documents": (DOCUMENTS, "doc_id long, text string, lang string, source string, n_chars long"),
        "embeddings": (VECTORS, "vec_id long, embedding array<double>"),
        "pages": (list(enumerate(URLS)), "page_id long, url string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def crc_of(ids: list[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def ids_of(name: str, end: int) -> dict[int, list[int]]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return {i: [*tokenizer.encode(text, add_special_tokens=False).ids, end] for i, text in TEXTS.items()}


def test_shards_hold_equal_bytes_and_keep_equal_texts_together(spark, root):
    rows = jobs.shard_documents(spark, root).collect()
    original = {row[0]: row[1] for row in DOCUMENTS}
    assert sorted(r.doc_id for r in rows) == sorted(original)
    slots, load, homes = defaultdict(list), Counter(), defaultdict(set)
    for r in rows:
        data = TEXTS[r.doc_id].encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(data) + 1, zlib.crc32(data), "bytes", None)
        slots[r.shard].append(r.slot)
        load[r.shard] += r.size
        homes[original[r.doc_id]].add(r.shard)
    assert sorted(slots) == list(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(shards) == 1 for shards in homes.values())
    largest = max(len(text.encode()) + 1 for text in TEXTS.values())
    assert max(load.values()) <= max(largest, sum(load.values()) / 8 * 1.02)


def test_packed_pieces_give_back_every_id(spark, root):
    ids, pieces, sequences = ids_of("word_bpe_49k.json", 2), defaultdict(list), defaultdict(list)
    for r in jobs.pack_documents(spark, root).collect():
        assert r.ids_crc32 == crc_of(ids[r.doc_id][r.start : r.start + r.length]) and r.doc_tokens == len(ids[r.doc_id])
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    for spans, sizes in ((pieces, {i: len(v) for i, v in ids.items()}), (sequences, None)):
        for key, parts in spans.items():
            at = 0
            for start, length in sorted(parts):
                assert start == at and length > 0
                at += length
            assert at == sizes[key] if sizes else at <= 4096
    assert set(pieces) == set(ids)
    assert len(sequences) <= math.ceil(sum(map(len, ids.values())) / 4096 * 1.1) + 1


def test_token_files_give_back_every_id(spark, root):
    at, want = 0, []
    for doc_id, ids in sorted(ids_of("byte_bpe_50k.json", 0).items()):
        want.append((doc_id, at, len(ids), crc_of(ids)))
        at += len(ids)
    assert sorted(map(tuple, jobs.write_token_files(spark, root).collect())) == want


def test_neighbours_are_the_best_of_all_vectors(spark, root):
    want = []
    for query in (i for i in WHOLE if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(WHOLE[query], v)), i) for i, v in WHOLE.items() if i != query)
        want += [(query, rank + 1, i, -score) for rank, (score, i) in enumerate(scores[:5])]
    got = jobs.top_neighbours(spark, root).select("query_id", "rank", "vec_id", "score")
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_mix_meets_the_targets(spark, root):
    sizes = {row[0]: len(re.findall(r"[^\x20\x09-\x0D]+", row[1] or "")) for row in DOCUMENTS}
    totals = Counter()
    for row in DOCUMENTS:
        totals[row[3]] += sizes[row[0]]
    order = sorted(totals, key=lambda source: (source is None, source or ""))
    weights, targets, left = {s: i % 3 + 1 for i, s in enumerate(order)}, {}, Fraction(sum(totals.values()))
    while True:
        open_ = [s for s in order if s not in targets]
        share = {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
        full = [s for s in open_ if share[s] > 3 * totals[s]]
        if not full:
            break
        targets |= {s: Fraction(3 * totals[s]) for s in full}
        left = sum(totals.values()) - sum(targets.values())
    targets |= share
    source_of, taken = {row[0]: row[3] for row in DOCUMENTS}, Counter()
    rows = jobs.mix_sources(spark, root).collect()
    for r in rows:
        source = source_of[r.doc_id]
        assert (r.size, r.source_size) == (sizes[r.doc_id], totals[source]) and r.taken <= 3 * r.size
        assert r.target == pytest.approx(float(targets[source]), rel=1e-9)
        taken[source] += r.taken
    assert len(rows) == len(DOCUMENTS)
    for source, target in targets.items():
        longest = max(size for i, size in sizes.items() if source_of[i] == source)
        assert abs(taken[source] - target) <= max(longest / 2 + 1, float(target) * 0.02)
    assert sorted(map(str, rows)) == sorted(map(str, jobs.mix_sources(spark, root).collect()))


def test_conversations_read_back_as_they_were(spark):
    want = []
    for conv in {row[0] for row in CONVERSATIONS}:
        turns = sorted((row[1], row[2], row[3] or "") for row in CONVERSATIONS if row[0] == conv)
        learnt = "".join(text for _, role, text in turns if role == "assistant")
        lines = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        want.append((conv, len(turns), digest(lines), len(learnt), digest(learnt)))
    table = spark.createDataFrame(CONVERSATIONS, "conv_id long, turn long, role string, text string")
    got = jobs.conversation_digests(table).collect()
    assert sorted(tuple(r)[:5] for r in got) == sorted(want)


def test_urls_get_the_longest_rule(spark, root):
    rules = {("net", "/"): "block", ("example.net", "/en/"): "allow", ("example.com", "/de/"): "block", ("org", "/fr/"): "allow"}
    want = []
    for page, url in enumerate(URLS):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host, path = re.fullmatch(r"([^/?#]*)([^?#]*).*", rest).groups()
        host = host.translate(LOWER)
        fits = [(len(h + p), h + p, v) for (h, p), v in rules.items() if (host == h or host.endswith("." + h)) and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        want.append((page, host, path, rule, verdict))
    assert sorted(map(tuple, jobs.judge_urls(spark, root).collect())) == want


def shingle_sets() -> dict[int, set]:
    sets = {}
    for i, text in TEXTS.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text.translate(LOWER))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    return sets


def test_near_duplicates_are_the_linked_components(spark, root):
    sets = shingle_sets()
    component = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            common = len(sets[i] & sets[j])
            if i < j and common and 100 * common >= 85 * (len(sets[i]) + len(sets[j]) - common):
                old, new = sorted((component[i], component[j]))[::-1]
                component = {k: new if c == old else c for k, c in component.items()}
    want = [(i, len(sets[i]), c, i == c) for i, c in sorted(component.items())]
    assert sum(not kept for *_, kept in want) > 40
    got = jobs.group_near_duplicates(spark, root).select("doc_id", "n_shingles", "component_id", "kept")
    assert sorted(map(tuple, got.collect())) == want


def test_languages_of_held_out_texts(spark, root):
    lang_of, right = {row[0]: row[2] for row in DOCUMENTS}, []
    rows = jobs.identify_languages(spark, root).collect()
    assert sorted(r.doc_id for r in rows) == sorted(lang_of)
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1
        letters = any(c.isalpha() for c in TEXTS[r.doc_id])
        assert r.lang_pred in {"en", "de", "fr"} if letters else r.lang_pred == "und"
        if r.held_out and lang_of[r.doc_id] and letters:
            right.append(r.lang_pred == lang_of[r.doc_id])
    assert sum(right) >= 0.97 * len(right) > 30


def test_copies_name_the_text_that_stays(spark, root):
    groups = defaultdict(list)
    for i, text in TEXTS.items():
        groups[SPACE.sub("", text)].append((-len(text), i))
    want = []
    for text, members in groups.items():
        keep = min(members)[1]
        want += [(i, keep, len(members), i == keep, hashlib.sha256(text.encode()).hexdigest()) for _, i in members]
    got = jobs.mark_copies(spark, root).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_phrases_match_counting_everything(spark, root):
    want = brute_collocations([(row[2], row[1]) for row in DOCUMENTS], least=100, longest=5, top=2000)
    got = jobs.mine_collocations(spark, root).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    assert len(want) > 3 and sorted(map(tuple, got.collect())) == want


def test_vectors_get_the_clusters_of_plain_rounds(spark, root):
    order = sorted(WHOLE, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    centres = [WHOLE[i] for i in order[:40]]
    for turn in range(6):
        nearest = {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centres)) for i, v in WHOLE.items()}
        for k in {k for _, k in nearest.values()} if turn < 5 else ():
            inside = [WHOLE[i] for i in WHOLE if nearest[i][1] == k]
            centres[k] = [sum(column) // len(inside) for column in zip(*inside)]
    inertia = Counter()
    for distance, k in nearest.values():
        inertia[k] += distance
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    want = [(i, k, d, inertia[k], sum(inertia.values()), digests[k]) for i, (d, k) in sorted(nearest.items())]
    assert sorted(map(tuple, jobs.cluster_vectors(spark, root).collect())) == want


def test_passages_that_stand_elsewhere_go(spark, root):
    whole, want = [TEXTS[i].encode() for i in sorted(TEXTS)], {}
    for i, data, kept in zip(sorted(TEXTS), whole, without_repeats(whole, 400)):
        want[i] = (len(data), len(data) - len(kept), hashlib.sha256(kept).hexdigest())
    got = jobs.remove_repeated_passages(spark, root).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.kept_sha256) for r in got} == want
    assert len(got) == len(want) and all((r.n_spans > 0) == (r.n_removed > 0) for r in got)


def test_pipeline_keeps_one_of_each_text_and_packs_it(spark, root):
    texts, packed = ids_of("word_bpe_49k.json", 2), defaultdict(list)
    for r in corpus_pipeline.run(spark, root).collect():
        packed[r.doc_id].append((r.start, r.length))
        assert r.doc_tokens == len(texts[r.doc_id])
    normal = Counter(SPACE.sub("", TEXTS[i]) for i in packed)
    assert max(normal.values()) == 1 and "" not in normal
    for i, parts in packed.items():  # a document the mix repeats has all its pieces as often
        assert sum(length for _, length in parts) % len(texts[i]) == 0
    sets = shingle_sets()
    close = [(i, j) for i in packed for j in packed if i < j and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    assert not close
