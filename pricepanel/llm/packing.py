"""Packing documents into training sequences of bounded length, in order and with little padding."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from pricepanel.llm.tokens import encoder, id_slices, slices

#: Ids gathered before cuts are chosen.
BLOCK_IDS = 1 << 20
#: The longest stretch without a place to cut; longer sentences get places this far apart.
LONGEST_STRETCH = 256


def best_cuts(places: np.ndarray, penalties: np.ndarray, length: int) -> np.ndarray:
    """The ascending `places` at which to cut so that padding plus penalties is least.

    `places` starts with the begin of the stream and ends with its end, which are always cuts, and
    has no gap over `length`. A window from place i to j costs its padding up to `length` plus j's
    penalty, so cost[j] = penalty[j] + length - place[j] + min(cost[i] + place[i]) over the places i
    that are at most `length` before j. A queue of candidates with ascending values gives that
    minimum in constant time.
    """
    at, penalty = places.tolist(), penalties.tolist()
    value, before = [float(at[0])] * len(at), [0] * len(at)
    queue = deque([0])
    for j in range(1, len(at)):
        while at[j] - at[queue[0]] > length:
            queue.popleft()
        before[j] = queue[0]
        value[j] = value[queue[0]] + length + penalty[j]
        while queue and value[queue[-1]] >= value[j]:
            queue.pop()
        queue.append(j)
    cuts = [len(at) - 1]
    while cuts[-1]:
        cuts.append(before[cuts[-1]])
    return places[cuts[::-1]]


def cut_places(ids: np.ndarray, document_ends: np.ndarray, sentence_ends: np.ndarray, penalties: tuple[float, float]):
    """(places, penalties): document ends are free; sentence ends and forced places cost `penalties`."""
    sentences = np.flatnonzero(np.isin(ids, sentence_ends)) + 1
    natural = np.union1d(np.append(document_ends, 0), sentences)
    gaps = np.diff(natural)
    extra = (gaps - 1) // LONGEST_STRETCH
    step = np.arange(extra.sum()) - np.repeat(np.cumsum(extra) - extra, extra) + 1
    forced = np.repeat(natural[:-1], extra) + step * LONGEST_STRETCH
    places = np.union1d(natural, forced)
    cost = np.full(len(places), penalties[0])
    cost[np.searchsorted(places, forced)] = penalties[1]
    cost[np.searchsorted(places, document_ends)] = 0
    return places, cost


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    end_id: int,
    length: int = 4096,
    sentence_penalty: float = 16,
    forced_penalty: float = 128,
) -> DataFrame:
    """Pieces of tokenized `documents` (doc_id, text), placed in sequences of at most `length` ids.

    Every document's ids are those of `tokenizer` (a tokenizer file's JSON) and `end_id`; a null or
    empty text gives just `end_id`. Order is kept, and each id lies in exactly one piece. Cuts fall
    on document ends for free, on sentence ends at `sentence_penalty` ids, and inside sentences over
    LONGEST_STRETCH ids at `forced_penalty`; the sum of padding and penalties is minimised.

    Each input partition is packed by itself, without a shuffle and in blocks of bounded size; only
    its last sequence can be far from full, so partitions should hold some hundred sequences.
    Repeated rows, and rows that share a doc_id or have none, are separate documents.

    Columns: doc_id, start (the piece's place in its document), length, ids (little-endian 32-bit),
    doc_tokens, sequence_id, offset (the piece's place in its sequence). An empty table gives none.
    """
    schema = (
        f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, start long, length long, ids binary, "
        "doc_tokens long, sequence_id long, offset long"
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        stops = [v for t, v in encode.tokenizer.get_vocab().items() if t.removesuffix("</w>") in (".", "!", "?")]
        marks = (encode.tokenizer.encode(mark, add_special_tokens=False).ids for mark in "。！？।؟")
        stops = np.array(stops + [ids[0] for ids in marks if len(ids) == 1], dtype=np.uint32)
        sequence = TaskContext.get().partitionId() << 32
        ids = np.empty(0, dtype=np.uint32)
        sizes = np.empty(0, dtype=np.int64)  # of the documents with ids in `ids`
        names, done = None, 0  # done: ids of the first one that are already placed

        def place(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal ids, sizes, names, done, sequence
            ends = np.cumsum(sizes) - done
            places, cost = cut_places(ids, ends, stops, (sentence_penalty, forced_penalty))
            windows = best_cuts(places, cost, length)
            if not last:
                windows = windows[:-1]  # the last window still has room
            cuts = np.union1d(windows, ends[ends <= windows[-1]])
            begins, window = cuts[:-1], np.searchsorted(windows, cuts[:-1], side="right") - 1
            owner = np.searchsorted(ends, begins, side="right")
            columns = {
                "doc_id": names.take(pa.array(owner)),
                "start": begins - (ends - sizes)[owner],
                "length": np.diff(cuts),
                "ids": id_slices(ids, cuts),
                "doc_tokens": sizes[owner],
                "sequence_id": sequence + window,
                "offset": begins - windows[window],
            }
            yield pa.RecordBatch.from_pydict(columns)
            sequence += len(windows) - 1
            first = int(np.searchsorted(ends, windows[-1], side="right"))
            done = int(windows[-1] - (ends - sizes)[first]) if first < len(sizes) else 0
            ids, sizes, names = ids[windows[-1] :], sizes[first:], names.slice(first)

        for batch in batches:
            for part in slices(batch):
                more, counts = encode.encode_documents(part.column("text"), end_id)
                ids, sizes = np.concatenate((ids, more)), np.concatenate((sizes, counts))
                names = pa.concat_arrays([names, part.column("doc_id")]) if names is not None else part.column("doc_id")
                if len(ids) >= BLOCK_IDS:
                    yield from place(last=False)
        if len(ids):
            yield from place(last=True)

    return documents.select("doc_id", "text").mapInArrow(pack, schema)
