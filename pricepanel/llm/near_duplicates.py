"""Groups of near-identical texts: sketches find candidates, whole texts confirm them."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.llm.storage import ROW, numbered, stored
from pricepanel.llm.tokens import slices

#: Words in a shingle.
SHINGLE = 5
#: Coordinates of a sketch, as bands of rows. The odds that two texts share no band are 5 in a million
#: at similarity 0.8, and 1 in a hundred million at 0.85.
BANDS, ROWS = 40, 6
#: One bit of each of so many coordinates goes into the fingerprint. At similarity 0.8 about 13 of
#: them differ, and more than FINGERPRINT_MOST at odds of 1 in a hundred million.
FINGERPRINT_BITS, FINGERPRINT_MOST = 128, 34
#: Counters that order shingles from rare to common; 1 MB whatever the corpus.
COUNTERS = 1 << 18
EMPTY = np.uint64(2**64 - 1)
#: Bytes of text whose shingles a worker holds at a time; this bounds its memory.
SHINGLED_BYTES = 1 << 20
#: Column for the rows' own ids.
ID = "pricepanel_row_id"


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit integers scattered evenly, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


SEEDS = mixed(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
POWERS = np.array([pow(0xD6E8FEB86659FD93, n, 2**64) for n in range(SHINGLE)], dtype=np.uint64)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """For each text, its distinct shingles as ascending 64-bit hashes.

    Words are what stands between ASCII white space, with A-Z in lower case. A text of fewer than
    SHINGLE words is one shingle; one without words, or null, has none.
    """
    texts = pc.ascii_lower(pc.fill_null(texts, ""))
    for space in "\t\n\x0b\f\r":
        texts = pc.replace_substring(texts, space, " ")
    words = pc.split_pattern(texts, " ")
    coded = words.flatten().dictionary_encode()
    distinct = coded.dictionary.to_numpy(zero_copy_only=False)
    hashes = pd.util.hash_array(distinct, categorize=False)
    code = coded.indices.to_numpy()
    present = (distinct != "")[code]
    hashed = hashes[code[present]]
    ends = np.concatenate(([0], np.cumsum(present)))[words.offsets.to_numpy() - words.offsets[0].as_py()]
    rolled = np.zeros(max(0, len(hashed) - SHINGLE + 1), dtype=np.uint64)
    for i, power in enumerate(POWERS):
        rolled += hashed[i : i + len(rolled)] * power
    rolled = mixed(rolled)
    sets = []
    for begin, end in zip(ends[:-1].tolist(), ends[1:].tolist()):
        if end - begin >= SHINGLE:
            sets.append(np.unique(rolled[begin : end - SHINGLE + 1]))
        else:
            short = hashed[begin:end]
            sets.append(mixed((short * POWERS[: len(short)]).sum(keepdims=True) + SEEDS[len(short)]) if len(short) else short)
    return sets


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The similarity sketch of a set: in each coordinate, equal for two sets as often as they are similar.

    In each round, every shingle is thrown into a bin, where the smallest value stays. Values grow
    with the round, so later rounds only fill bins that are still empty. After as many rounds as
    there are bins, each further round throws all shingles into one bin, so every bin gets a value.
    """
    size = BANDS * ROWS
    bins = np.full(size, EMPTY)
    at, step = 0, 1 + 4 * size // len(shingles)
    while at < 2 * size and bins.max() == EMPTY:
        rounds = np.arange(at, min(at + step, 2 * size), dtype=np.uint64)[:, None]
        thrown = mixed(shingles[None, :] ^ SEEDS[rounds.astype(np.int64)])
        place = np.where(rounds < size, ((thrown >> np.uint64(32)) * np.uint64(size)) >> np.uint64(32), rounds - np.uint64(size))
        np.minimum.at(bins, place.ravel().astype(np.int64), ((rounds << np.uint64(32)) | (thrown & np.uint64(0xFFFFFFFF))).ravel())
        at += step
    return mixed(bins)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    lanes = SEEDS[:ROWS] | np.uint64(1)
    for batch in batches:
        for part in slices(batch, size=SHINGLED_BYTES):
            sets = shingle_sets(part.column("text"))
            bands, prints = np.zeros((len(sets), BANDS), dtype=np.uint64), np.zeros((len(sets), 2), dtype=np.int64)
            for i, shingles in enumerate(sets):
                if len(shingles):
                    bins = sketch(shingles)
                    bands[i] = mixed((bins.reshape(BANDS, ROWS) * lanes).sum(axis=1) + SEEDS[:BANDS])
                    prints[i] = np.packbits((bins[:FINGERPRINT_BITS] & np.uint64(1)).astype(bool)).view(np.int64)
            columns = {
                "doc_id": part.column("doc_id").cast(pa.int64()),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "content": pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                "print_a": prints[:, 0],
                "print_b": prints[:, 1],
                "bands": pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.view(np.int64).ravel()),
            }
            yield pa.RecordBatch.from_pydict(columns)


def connected(edges: DataFrame) -> DataFrame:
    """node and its component's smallest node (`root`), for all nodes in `edges` (a, b) but the roots.

    Every node's larger neighbours, then its smaller ones, are linked to its smallest neighbour
    instead, until nothing changes. The number of rounds grows with the logarithm of the largest
    component, and no step gathers a node's neighbours in one place.
    """
    known = None
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        edges = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        moved = edges.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(moved.union(least).distinct(), "links")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == known:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        known = state


def _similar(percent: int):
    """Keeps the pairs (a, b) whose texts are similar by their whole sets of shingles."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text_a", SHINGLED_BYTES):
                kept = []
                # many pairs share their second text
                coded = part.column("text_b").dictionary_encode()
                seconds = shingle_sets(coded.dictionary)
                for first, code in zip(shingle_sets(part.column("text_a")), coded.indices.to_numpy()):
                    second = seconds[code]
                    common = len(np.intersect1d(first, second, assume_unique=True))
                    kept.append(100 * common >= percent * (len(first) + len(second) - common))
                yield part.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return confirm


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many shingles of the texts fall on each counter."""
    counts = np.zeros(COUNTERS, dtype=np.int64)
    for batch in batches:
        for part in slices(batch, size=SHINGLED_BYTES):
            for shingles in shingle_sets(part.column("text")):
                np.add.at(counts, (shingles % np.uint64(COUNTERS)).astype(np.int64), 1)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_pydict({"counter": used, "n": counts[used]})


def _rarest(counts: np.ndarray, percent: int):
    """Gives each text's rarest shingles: so many that a similar text must have one of them."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, size=SHINGLED_BYTES):
                chosen = []
                for shingles in shingle_sets(part.column("text")):
                    order = np.lexsort((shingles, counts[(shingles % np.uint64(COUNTERS)).astype(np.int64)]))
                    chosen.append(shingles[order[: len(shingles) * (100 - percent) // 100 + 1]].view(np.int64))
                rare = pa.array(chosen, pa.list_(pa.int64()))
                yield pa.RecordBatch.from_pydict({"id": part.column("id"), "rare": rare})

    return choose


def _favourites(members: DataFrame) -> DataFrame:
    """One pair (a, b) for each id in `members` (id, pivot): with the pivot it meets most often."""
    votes = members.where("id != pivot").groupBy("id", "pivot").count()
    best = votes.groupBy("id").agg(F.max(F.struct("count", F.bitwise_not("pivot").alias("complement"))).alias("best"))
    return best.select(F.col("id").alias("a"), F.bitwise_not("best.complement").alias("b"))


def group_near_duplicates(documents: DataFrame, percent: int = 80) -> DataFrame:
    """The group of near-identical texts that each of `documents` (doc_id long, text) belongs to.

    Two texts are linked when their sets of five-word shingles have a Jaccard similarity of at least
    `percent` (80 or more); a group holds all that can be reached over links. Null texts and texts
    without words are linked with nothing.

    Documents with equal sets count as one text. Texts that share a band of their sketches form a
    bucket, and only links between different groups matter. So each text is first compared with the
    smallest member of its buckets, then with the member that has most links. Buckets that still
    span several groups are settled exactly: of two similar texts, each has one of the other's
    rarest shingles, far enough up in the order from rare to common. No bucket is gathered in one
    place or expanded into all pairs, whatever its size, and no candidate is left out.

    Columns: doc_id, n_shingles, component_id (the group's smallest doc_id), kept (whether it is this
    document). Rows that share a doc_id are one document, in one group. Rows without a doc_id are
    linked with nothing and kept, with a null component_id.
    """
    sketches = stored(
        documents.select("doc_id", "text").mapInArrow(
            _sketches, "doc_id long, n_shingles long, content binary, print_a long, print_b long, bands array<long>"
        ),
        "sketches",
    )
    filled = sketches.where("n_shingles > 0 and doc_id is not null")
    texts = stored(filled.groupBy("content").agg(F.min("doc_id").alias("id")), "distinct-texts")
    kinds = filled.withColumnRenamed("doc_id", "id").join(texts, ["content", "id"]).dropDuplicates(["content", "id"])
    prints = stored(kinds.select("id", "n_shingles", "print_a", "print_b"), "fingerprints")
    rows = kinds.select("id", F.explode("bands").alias("band"))
    shared = rows.groupBy("band").agg(F.min("id").alias("pivot"), F.count(F.lit(1)).alias("members")).where("members > 1")
    buckets = stored(rows.join(shared.select("band", "pivot"), "band"), "buckets")
    members = buckets.select("id").distinct()
    wanted = stored(documents.select(F.col("doc_id").alias("id"), "text").join(members, "id", "left_semi"), "candidate-texts")

    def confirmed(pairs: DataFrame) -> DataFrame:
        """The `pairs` (a, b) that are links; sizes and fingerprints spare most others the reading of texts."""
        side = lambda s: prints.select(*(F.col(c).alias(f"{c}_{s}") for c in prints.columns))
        differing = sum((F.bit_count(F.col(f"{c}_a").bitwiseXOR(F.col(f"{c}_b"))) for c in ("print_a", "print_b")), F.lit(0))
        smaller, larger = F.least("n_shingles_a", "n_shingles_b"), F.greatest("n_shingles_a", "n_shingles_b")
        likely = (
            pairs.join(side("a"), F.col("a") == F.col("id_a"))
            .join(side("b"), F.col("b") == F.col("id_b"))
            .where((100 * smaller >= percent * larger) & (differing <= FINGERPRINT_MOST))
            .select("a", "b")
        )
        text = lambda s: wanted.select(F.col("id").alias(s), F.col("text").alias(f"text_{s}"))
        return likely.join(text("a"), "a").join(text("b"), "b").select("a", "b", "text_a", "text_b").mapInArrow(_similar(percent), "a long, b long")

    def still_split(roots: DataFrame) -> DataFrame:
        """The members (band, id, root) of buckets that span several groups."""
        grouped = buckets.join(roots.withColumnRenamed("node", "id"), "id", "left").select("band", "id", F.coalesce("root", "id").alias("root"))
        split = grouped.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
        return grouped.join(split.select("band"), "band")

    links = stored(confirmed(_favourites(buckets)), "links")
    split = stored(still_split(connected(links)), "split-buckets")
    degree = links.select("a").union(links.select("b")).groupBy(F.col("a").alias("id")).count()
    ranked = split.join(degree, "id", "left").select("band", "id", "root", F.coalesce("count", F.lit(0)).alias("links"))
    hubs = ranked.groupBy("band").agg(F.max(F.struct("links", F.bitwise_not("id").alias("complement"), "root")).alias("hub"))
    apart = split.join(hubs, "band").where(F.col("root") != F.col("hub.root"))
    links = stored(links.union(confirmed(_favourites(apart.select("id", F.bitwise_not("hub.complement").alias("pivot"))))), "links")

    split = stored(still_split(connected(links)).select("id", "root").distinct(), "split-texts")
    unsettled = stored(wanted.join(split.select("id"), "id", "left_semi"), "unsettled-texts")
    counts = np.zeros(COUNTERS, dtype=np.int32)
    table = unsettled.mapInArrow(_counted, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    counts[table["counter"]] = np.minimum(table["n"], np.iinfo(np.int32).max)
    rare = (
        unsettled.mapInArrow(_rarest(counts, percent), "id long, rare array<long>")
        .join(split, "id")
        .join(prints.select("id", "n_shingles"), "id")
        .select("id", "root", "n_shingles", F.posexplode("rare").alias("place", "shingle"))
    )
    side = lambda s: rare.select("shingle", *(F.col(c).alias(f"{c}_{s}") for c in ("id", "root", "n_shingles", "place")))
    rest = F.least(F.col("n_shingles_a") - F.col("place_a"), F.col("n_shingles_b") - F.col("place_b"))
    meeting = (F.col("id_a") > F.col("id_b")) & (F.col("root_a") != F.col("root_b"))
    # the first common shingle leaves at most `rest` common ones, itself included
    enough = (100 + percent) * rest >= percent * (F.col("n_shingles_a") + F.col("n_shingles_b"))
    left, right = side("a").withColumnRenamed("shingle", "key"), side("b")
    pairs = left.join(right, (F.col("key") == F.col("shingle")) & meeting & enough).select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct()
    roots = connected(stored(links.union(confirmed(pairs)), "links"))

    component = texts.join(roots.withColumnRenamed("node", "id"), "id", "left").select("content", F.coalesce("root", "id").alias("component_id"))
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (
        sketches.join(component, "content", "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), own).alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def drop_near_duplicates(documents: DataFrame, percent: int = 80) -> DataFrame:
    """`documents` with one row of each group of near-identical texts, all columns as they were.

    It is the row with the smallest doc_id: the earliest text is the likeliest source of the others, and
    groups settle soonest around it. Each row is judged by its own text. Rows that share a doc_id or have
    none get ids of their own by hash, so which of their group stays is arbitrary.
    """
    shared = documents.groupBy("doc_id").count().where("count > 1 or doc_id is null").select("doc_id", F.lit(True).alias("shared"))
    rows = documents.withColumn(ID, F.col("doc_id"))
    if not shared.isEmpty():
        alone = F.col("doc_id").isNotNull() & F.col("shared").isNull()
        joined = numbered(documents, "near-duplicate-rows").join(shared, "doc_id", "left")
        rows = stored(joined.withColumn(ID, F.when(alone, F.col("doc_id")).otherwise(F.xxhash64("doc_id", ROW))), "near-duplicate-ids")
    kept = group_near_duplicates(rows.select(F.col(ID).alias("doc_id"), "text"), percent).where("kept")
    return rows.join(kept.select(F.col("doc_id").alias(ID)), ID, "left_semi").select(*documents.columns)
