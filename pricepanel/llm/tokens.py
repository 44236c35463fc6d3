"""Token ids of whole text columns, from a public tokenizer file."""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

T = TypeVar("T")
#: White space other than blank and newline, in RE2 notation.
UNUSUAL_SPACE = (
    r"[\x00\t\x0b\x0c\r\x1c-\x1f\x{85}\x{a0}\x{1680}\x{180e}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
#: Kinds of bytes: white space that begins a word, letters, and the marks that end a word after a letter.
SPACE, LETTER, MARK = 1, 2, 3
KINDS = np.array([SPACE if chr(b) in " \n" else LETTER if chr(b).isalpha() and b < 128 else MARK if chr(b) in ".,;:!?" else 0 for b in range(256)], dtype=np.uint8)
#: Words whose ids a worker remembers; at about 200 bytes each, this bounds the memory.
REMEMBERED_WORDS = 1_000_000
#: Bytes of text taken at a time; what a worker holds beside it is some twenty times as large.
SLICE_BYTES = 2 << 20


def tokenizer_source(name: str, folder: str | None = None) -> str:
    """The JSON text of tokenizer file `name` in `folder`, by default the one TOKENIZER_DIR names.

    It is read where the job starts and travels with the tasks, so workers need no such folder.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of `batch` in order, in parts of about `size` bytes of text (a longer text alone).

    Memory that earlier parts no longer use goes back to the system, as workers stay while others run.
    """
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for begin, end in zip(cuts, cuts[1:]):
        if end > begin:
            yield batch.slice(begin, end - begin)
            pa.default_memory_pool().release_unused()


class Encoder:
    """Encodes text columns with a tokenizer that never merges across the start of a white-space run.

    Nor does it merge a letter with a punctuation mark after it. So a text's ids are the ids of its
    words in order, each word with the white space before it, and of its marks. Each distinct word is
    encoded once and remembered. Texts with unusual white space are encoded whole, as are those that
    hold the string of a special token; that string gives the token's id, as in a plain call.
    """

    def __init__(self, source: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(source)
        special = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = "|".join([UNUSUAL_SPACE, *(f"(?i:{token})" for token in special)])
        self.known: dict[str, bytes] = {}
        # where the tokenizer lower-cases, words in capitals need no ids of their own
        self.lowers = "Lowercase" in str(json.loads(source).get("normalizer"))

    def _ids(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in encoded]

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """(all words and marks of the texts in a row, the place of each text's first one)."""
        texts = (pc.ascii_lower(texts) if self.lowers else texts).cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        kind = KINDS[data]
        first = kind == SPACE
        first[1:] = (first[1:] & ~first[:-1]) | ((kind[1:] == MARK) & (kind[:-1] == LETTER))
        first[offsets[:-1][np.diff(offsets) > 0]] = True
        begins = np.append(np.flatnonzero(first), len(data))
        words = pa.LargeStringArray.from_buffers(len(begins) - 1, pa.py_buffer(begins), pa.py_buffer(data))
        return words, np.searchsorted(begins, offsets)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in a row as uint32, number of ids of each text); null counts as empty."""
        texts = pc.fill_null(texts, "")
        words, places = self._words(texts)
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()  # far faster than to_pylist
        if len(self.known) + len(distinct) > REMEMBERED_WORDS:
            self.known.clear()
        new = [word for word in distinct if word not in self.known]
        self.known.update(zip(new, self._ids(new)))
        found = [self.known[word] for word in distinct]

        sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found)) // 4
        begins = np.cumsum(sizes) - sizes
        code = coded.indices.to_numpy()
        length = sizes[code]
        ends = np.concatenate(([0], np.cumsum(length)))
        ids = np.frombuffer(b"".join(found), dtype="<u4")
        ids = ids[np.arange(ends[-1]) + np.repeat(begins[code] - ends[:-1], length)]
        counts = np.diff(ends[places])

        whole = np.flatnonzero(pc.match_substring_regex(texts, self.whole).to_numpy(zero_copy_only=False))
        if len(whole):
            parts = np.split(ids, np.cumsum(counts)[:-1])
            for row, text in zip(whole, self._ids(texts.take(pa.array(whole)).to_pylist())):
                parts[row] = np.frombuffer(text, dtype="<u4")
                counts[row] = len(parts[row])
            ids = np.concatenate(parts)
        return ids, counts

    def encode_documents(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """As `encode`, with `end_id` after each text's ids."""
        ids, counts = self.encode(texts)
        return np.insert(ids, np.cumsum(counts), np.uint32(end_id)), counts + 1


@functools.lru_cache(maxsize=1)
def remembered(make: Callable[[Any], T], source: Any) -> T:
    """`make(source)`, kept from task to task until the worker needs another such object.

    What these objects know grows with the words they meet, so a worker holds one at a time.
    """
    return make(source)


def encoder(source: str) -> Encoder:
    """The worker's encoder for a tokenizer."""
    return remembered(Encoder, source)


def id_slices(ids: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """Binary values of little-endian 32-bit ids, one for each part of `ids` between two `cuts`."""
    data = np.ascontiguousarray(ids[cuts[0] : cuts[-1]], dtype="<u4")
    offsets = ((cuts - cuts[0]) * 4).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])
