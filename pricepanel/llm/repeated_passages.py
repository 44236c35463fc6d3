"""Removing long passages that stand anywhere else in the corpus, byte for byte."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.llm.near_duplicates import mixed
from pricepanel.llm.storage import ROW, numbered, stored

#: Bytes of text looked at together; a longer text is taken in parts that overlap.
TOGETHER = 1 << 20
#: Passages whose order is built together.
BATCH = 1 << 15
#: Different passages around one anchor up to which their order is built; beyond, strings are counted one by one.
MOST = 1 << 14


def anchor_size(length: int) -> int:
    """Bytes of an anchor within strings of `length` bytes: a power of two, about a sixth."""
    return 1 << max(3, (length // 5).bit_length() - 1)


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(place of the anchor of the string of `length` bytes that begins at each place, its hash).

    The anchor is the part of anchor_size bytes whose hash is smallest, of equal ones the first. It
    depends on the string alone, and neighbouring strings mostly share theirs.
    """
    size = anchor_size(length)
    keys = np.ndarray(len(data) - 7, dtype="<u8", buffer=np.ascontiguousarray(data), strides=(1,)) * np.uint64(0x9E3779B97F4A7C15)
    keys ^= keys >> np.uint64(29)
    width = 8
    while width < size:
        keys = keys[:-width] * np.uint64(0xD6E8FEB86659FD93) + keys[width:]
        keys ^= keys >> np.uint64(32)
        width *= 2
    # the upper half orders parts by hash, the lower one by place
    ranked = (mixed(keys) & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(keys), dtype=np.uint64)
    window = length - size + 1
    strings = len(data) - length + 1
    blocks = np.full(-(-len(ranked) // window) * window, np.uint64(2**64 - 1))
    blocks[: len(ranked)] = ranked
    blocks = blocks.reshape(-1, window)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    least = np.minimum(ahead[:strings], behind[window - 1 : window - 1 + strings])
    place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return place, keys[place]


def _binary(column: pa.Array) -> list[memoryview]:
    """Each text's bytes, null as empty, without copies."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1].tolist()
    data = memoryview(column.buffers()[2] or b"")
    return [data[begin:end] for begin, end in zip(offsets, offsets[1:])]


def _digest(data: bytes | memoryview) -> bytes:
    return hashlib.blake2b(data, digest_size=16).digest()


def _passages(length: int):
    """All strings of `length` bytes as passages: (row, begin, strings, key, anchor, content).

    A passage is a longest run of strings that have one anchor; it begins at `begin`, with the anchor
    `anchor` bytes further on, and `content` is a hash of all its bytes.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, list] = {name: [] for name in ("row", "begin", "strings", "key", "anchor", "content")}
            for row, text in zip(batch.column(ROW).to_pylist(), _binary(batch.column("text"))):
                for start in range(0, len(text) - length + 1, TOGETHER):
                    part = text[start : start + TOGETHER + length - 1]
                    place, keys = anchors(np.frombuffer(part, dtype=np.uint8), length)
                    begins = np.flatnonzero(np.diff(place, prepend=-1))
                    sizes = np.diff(begins, append=len(place))
                    found["row"].append(np.full(len(begins), row))
                    found["begin"].append(begins + start)
                    found["strings"].append(sizes)
                    found["key"].append(keys[begins].view(np.int64))
                    found["anchor"].append(place[begins] - begins)
                    ends = (begins + sizes + length - 1).tolist()
                    found["content"] += [_digest(part[begin:end]) for begin, end in zip(begins.tolist(), ends)]
            numbers = {name: np.concatenate(parts or [[]]).astype(np.int64) for name, parts in found.items() if name != "content"}
            yield pa.RecordBatch.from_pydict(numbers | {"content": pa.array(found["content"], pa.binary())})

    return cut


def repeated_strings(columns: np.ndarray, group: np.ndarray, length: int, first: int) -> np.ndarray:
    """Which strings of `length` bytes stand in two passages of a group, at the same place: [place, passage].

    `columns` has a row for every place and a column for every passage, all of a group aligned at their
    anchor and side by side; what a passage lacks is -1. Only strings that begin at the `first` places are judged.

    The order of the passages' suffixes grows by one byte of every passage each round, from the last
    place to the first: sorted by what follows, the bytes of a place are a column of the transform, and
    a stable sort by these bytes gives the next order. `shared` is how many bytes each suffix has in
    common with the one before it; the longest common string of all is with a neighbour.
    """
    count = columns.shape[1]
    order, shared = np.arange(count), np.zeros(count, dtype=np.int64)
    repeated = np.zeros((first, count), dtype=bool)
    base = group * 257 + 1
    for place in range(len(columns) - 1, -1, -1):
        symbols = columns[place][order]
        keys = base[order] + symbols
        if (keys[1:] >= keys[:-1]).all():
            same = np.append(False, (keys[1:] == keys[:-1]) & (symbols[1:] >= 0))
            shared = np.where(same, shared + 1, 0)
        else:
            moved = np.argsort(keys, kind="stable")
            keys, symbols = keys[moved], symbols[moved]
            same = np.flatnonzero((keys[1:] == keys[:-1]) & (symbols[1:] >= 0)) + 1
            # two that come together share what all between them shared
            spans = np.stack((moved[same - 1] + 1, moved[same] + 1), axis=1).ravel()
            least = np.minimum.reduceat(np.append(shared, 0), spans)[::2] if len(spans) else spans
            shared = np.zeros(count, dtype=np.int64)
            shared[same] = least + 1
            order = order[moved]
        if place < first:
            long = shared >= length
            long[:-1] |= long[1:]
            repeated[place, order[long]] = True
    return repeated


def _order(length: int):
    """The strings that another passage has, too, of passages (key, row, begin, copies, anchor, strings, bytes) sorted by key.

    Result for passages without copies: row, and runs of such strings as `begin` and `end` in the text.
    """
    reach = length - anchor_size(length)

    def settle(rows: pa.Table) -> pa.RecordBatch:
        anchor, strings = (rows.column(name).to_numpy() for name in ("anchor", "strings"))
        group = np.unique(rows.column("key").to_numpy(), return_inverse=True)[1]
        columns = np.full((len(group), reach + length), -1, dtype=np.int16)
        for i, data in enumerate(_binary(rows.column("bytes").combine_chunks())):
            begin = reach - anchor[i]
            columns[i, begin : begin + len(data)] = np.frombuffer(data, dtype=np.uint8)
        repeated = repeated_strings(np.ascontiguousarray(columns.T), group, length, reach + 1).T
        judged = np.arange(reach + 1)[None] - (reach - anchor)[:, None]
        repeated &= (judged >= 0) & (judged < strings[:, None]) & (rows.column("copies").to_numpy() == 1)[:, None]
        edges = np.diff(repeated.astype(np.int8), axis=1, prepend=0, append=0)
        (passage, begin), end = np.nonzero(edges == 1), np.nonzero(edges == -1)[1]
        offset = (rows.column("begin").to_numpy() - (reach - anchor))[passage]
        return pa.RecordBatch.from_pydict({"row": rows.column("row").to_numpy()[passage], "begin": offset + begin, "end": offset + end})

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(part.num_rows for part in waiting) >= BATCH:
                rows = pa.Table.from_batches(waiting)
                keys = rows.column("key").to_numpy()
                whole = int(np.searchsorted(keys, keys[-1]))  # the last group may go on
                if whole:
                    yield settle(rows.slice(0, whole))
                waiting = rows.slice(whole).to_batches()
        if waiting:
            yield settle(pa.Table.from_batches(waiting))

    return build


def _bytes_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The passages of each text, one row each, with their bytes."""
    for batch in batches:
        wanted = batch.column("passages")
        owner = np.repeat(np.arange(batch.num_rows), np.diff(wanted.offsets.to_numpy()))
        texts, fields = _binary(batch.column("text")), wanted.flatten()
        sizes = fields.field("size").to_numpy()
        cut = [texts[i][begin : begin + size] for i, begin, size in zip(owner.tolist(), fields.field("begin").to_numpy().tolist(), sizes.tolist())]
        passages = pa.RecordBatch.from_struct_array(fields).append_column("bytes", pa.array(cut, pa.binary()))
        for begin in range(0, passages.num_rows, 10_000):
            yield passages.slice(begin, 10_000)


def _strings(length: int):
    """Every string of passages (row, begin, copies, bytes): row, begin, copies, content (its hash)."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (batch.slice(begin, 500) for batch in batches for begin in range(0, batch.num_rows, 500)):
            passages = _binary(batch.column("bytes"))
            counts = np.array([len(data) - length + 1 for data in passages])
            owner = np.repeat(np.arange(batch.num_rows), counts)
            place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
            hashes = [_digest(passages[i][begin : begin + length]) for i, begin in zip(owner.tolist(), place.tolist())]
            columns = {name: batch.column(name).to_numpy()[owner] for name in ("row", "begin", "copies")}
            yield pa.RecordBatch.from_pydict(columns | {"begin": columns["begin"] + place, "content": pa.array(hashes, pa.binary())})

    return explode


def _cut_out(length: int):
    """Texts (row, doc_id, text) without the bytes under their `runs` of strings."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, kept = [], []
            for text, runs in zip(_binary(batch.column("text")), batch.column("runs").to_pylist()):
                merged: list[dict[str, int]] = []
                for begin, end in sorted((run["begin"], run["end"] + length - 1) for run in runs or ()):
                    if merged and begin <= merged[-1]["end"]:
                        merged[-1]["end"] = max(end, merged[-1]["end"])
                    else:
                        merged.append({"begin": begin, "end": end})
                borders = [0, *(place for span in merged for place in span.values()), len(text)]
                kept.append(b"".join(text[begin:end] for begin, end in zip(borders[::2], borders[1::2])))
                spans.append(merged)
            columns = {
                "doc_id": batch.column("doc_id"),
                "removed": pa.array(spans, pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))),
                "kept": pa.array(kept, pa.binary()),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return cut


def remove_repeated_passages(documents: DataFrame, length: int = 400) -> DataFrame:
    """`documents` (doc_id, text) without any byte that lies in a string of `length` bytes which stands elsewhere, too.

    Elsewhere is any other document or another place of the same one, also an overlapping one. All strings are
    judged on the texts as they are given. Texts are UTF-8 bytes, so a cut can fall inside a character.

    Every string has an anchor, its part with the smallest hash. Equal strings have it at the same place,
    so only passages around equal anchors are compared. Passages equal as a whole are settled by their
    hashes. Of different ones, a suffix order is built column by column, see `repeated_strings`. An
    anchor can stand in any share of all texts: beyond MOST different passages, their strings are
    spread by hash and counted instead. No anchor's passages are gathered in one place, and none is left out.

    Columns: doc_id, removed (array of begin and end, in bytes), kept (the remaining bytes). Null texts
    count as empty. Repeated rows, and rows that share a doc_id or have none, are documents of their own.
    An empty table gives none. `length` is 40 or more.
    """
    if length < 40:
        raise ValueError("strings of fewer than 40 bytes have no room for an anchor")
    texts = numbered(documents.select("doc_id", "text"), "texts")
    passages = stored(
        texts.select(ROW, "text").mapInArrow(
            _passages(length), "row long, begin long, strings long, key long, anchor long, content binary"
        ),
        "passages",
    )
    place = F.min(F.struct("row", "begin", "strings", "anchor")).alias("place")
    contents = stored(passages.groupBy("key", "content").agg(F.count(F.lit(1)).alias("copies"), place), "passage-contents")
    copied = passages.join(contents.where("copies > 1").select("content"), "content", "left_semi")
    whole = copied.select("row", "begin", (F.col("begin") + F.col("strings")).alias("end"))

    shared = contents.groupBy("key").agg(F.count(F.lit(1)).alias("different")).where("different > 1")
    size = (F.col("place.strings") + length - 1).alias("size")
    wanted = contents.join(shared, "key").select("key", "different", "copies", "place.*", size)
    by_text = wanted.groupBy(F.col("row").alias(ROW)).agg(F.collect_list(F.struct(*wanted.columns)).alias("passages"))
    fields = ", ".join(f"{name} long" for name in wanted.columns)
    compared = stored(texts.join(by_text, ROW).select("text", "passages").mapInArrow(_bytes_of, f"{fields}, bytes binary"), "compared-passages")

    runs = "row long, begin long, end long"
    ordered = compared.where(F.col("different") <= MOST).drop("different", "size")
    ordered = ordered.repartition("key").sortWithinPartitions("key").mapInArrow(_order(length), runs)
    crowded = compared.where(F.col("different") > MOST).select("row", "begin", "copies", "bytes")
    strings = stored(crowded.mapInArrow(_strings(length), "row long, begin long, copies long, content binary"), "strings")
    twice = strings.groupBy("content").count().where("count > 1")
    single = strings.where("copies = 1").join(twice, "content", "left_semi").select("row", "begin", (F.col("begin") + 1).alias("end"))

    found = whole.union(ordered).union(single).groupBy(F.col("row").alias(ROW)).agg(F.collect_list(F.struct("begin", "end")).alias("runs"))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    result = f"doc_id {id_type}, removed array<struct<begin:long,end:long>>, kept binary"
    return texts.join(found, ROW, "left").select("doc_id", "text", "runs").mapInArrow(_cut_out(length), result)
