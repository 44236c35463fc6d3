"""Token ids in Arrow files of equal-length sequences, readable in place by memory mapping.

Each file holds record batches with the columns
  ids        fixed-size list of unsigned 16- or 32-bit ids, one list per sequence,
  mask       fixed-size list of booleans, false on the padding after a file's last id,
  documents  the documents that begin in the sequence: their doc_id and the place of their first id.
The documents of all files, taken by file number, follow each other in ascending doc_id order.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs, ipc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.llm.storage import stored
from pricepanel.llm.tokens import encoder, id_slices, slices

#: Sequences in a record batch.
BATCH_SEQUENCES = 512


def _sequences(ids, begins, names, length: int, kind: np.dtype) -> pa.RecordBatch:
    """A record batch of `ids`, padded to whole sequences; documents `names` start at `begins`."""
    rows = -(-len(ids) // length)
    padded = np.zeros(rows * length, dtype=kind)
    padded[: len(ids)] = ids
    mask = np.arange(rows * length) < len(ids)
    first = np.searchsorted(begins, np.arange(rows + 1) * length).astype(np.int32)
    starts = pa.StructArray.from_arrays([names, pa.array((begins % length).astype(np.int32))], ["doc_id", "begin"])
    columns = {
        "ids": pa.FixedSizeListArray.from_arrays(pa.array(padded), length),
        "mask": pa.FixedSizeListArray.from_arrays(pa.array(mask), length),
        "documents": pa.ListArray.from_arrays(pa.array(first), starts),
    }
    return pa.RecordBatch.from_pydict(columns)


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int, length: int = 2048) -> DataFrame:
    """Write the ids of `documents` (doc_id, text) to Arrow files in `folder`; return the list of files.

    Every document's ids are those of `tokenizer` (a tokenizer file's JSON) and `end_id`; a null or
    empty text gives just `end_id`. Documents are range-partitioned and sorted by doc_id, null first;
    those that share a doc_id stay separate. Ids take 16 bits where the vocabulary allows.

    `folder` is a path or URI that all executors reach. A task names its file anew at each attempt
    and reports it when it is complete, so files of failed attempts are never listed.
    Columns: file (number in doc_id order), path, start (ids in the files before it), tokens.
    An empty table gives no file.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, number = encoder(tokenizer), TaskContext.get().partitionId()
        kind = np.dtype("<u2" if encode.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        path, writer, total = f"{folder}/part-{number:06d}-{uuid.uuid4().hex}.arrow", None, 0
        ids, begins, names = np.empty(0, dtype=kind), np.empty(0, dtype=np.int64), None
        for batch in batches:
            if names is None:
                store, place = fs.FileSystem.from_uri(path)
                store.create_dir(place.rpartition("/")[0])
                names = batch.column("doc_id").slice(0, 0)
                schema = _sequences(ids, begins, names, length, kind).schema
                sink = store.open_output_stream(place)
                writer = ipc.new_file(sink, schema)
            for part in slices(batch):
                more, counts = encode.encode_documents(part.column("text"), end_id)
                begins = np.concatenate((begins, len(ids) + np.cumsum(counts) - counts))
                ids, names = np.concatenate((ids, more.astype(kind))), pa.concat_arrays([names, part.column("doc_id")])
                while len(ids) >= BATCH_SEQUENCES * length:
                    full = BATCH_SEQUENCES * length
                    known = int(np.searchsorted(begins, full))
                    writer.write_batch(_sequences(ids[:full], begins[:known], names.slice(0, known), length, kind))
                    ids, begins, names, total = ids[full:], begins[known:] - full, names.slice(known), total + full
        if writer:
            if len(ids):
                writer.write_batch(_sequences(ids, begins, names, length, kind))
            writer.close()
            sink.close()
            yield pa.RecordBatch.from_pydict({"file": [number], "path": [path], "tokens": [total + len(ids)]})

    place = ["doc_id", F.xxhash64("text")]  # the hash spreads texts that share an id, or have none, over tasks
    ordered = documents.select("doc_id", "text").repartitionByRange(*place).sortWithinPartitions(*place)
    files = stored(ordered.mapInArrow(write, "file long, path string, tokens long"), "token-files")
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.select("file", "path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"), "tokens")


def read_token_files(files: DataFrame, id_type: str = "long") -> DataFrame:
    """The documents in `files` (path, start): doc_id, start (ids before it), ids (little-endian 32-bit).

    Files are read in parallel, batch by batch.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (row for batch in batches for row in batch.to_pylist()):
            store, place = fs.FileSystem.from_uri(file["path"])
            source = store.open_input_file(place)
            reader = ipc.open_file(source)
            ids, at, names, begins = np.empty(0, dtype="<u4"), file["start"], None, np.empty(0, dtype=np.int64)
            for number in range(reader.num_record_batches):
                batch = reader.get_batch(number)
                length = batch.schema.field("ids").type.list_size
                mask = batch.column("mask").flatten().to_numpy(zero_copy_only=False)
                starts = batch.column("documents")
                row = np.repeat(np.arange(batch.num_rows), np.diff(starts.offsets.to_numpy()))
                inside = starts.flatten()
                begins = np.concatenate((begins, len(ids) + row * length + inside.field("begin").to_numpy()))
                ids = np.concatenate((ids, batch.column("ids").flatten().to_numpy()[mask]))
                names = pa.concat_arrays([names, inside.field("doc_id")]) if names is not None else inside.field("doc_id")
                last = number == reader.num_record_batches - 1
                cuts = np.append(begins, len(ids)) if last else begins
                if len(cuts) > 1:  # the document after the last cut may go on in the next batch
                    whole = len(cuts) - 1
                    columns = {"doc_id": names.slice(0, whole), "start": at + cuts[:-1], "ids": id_slices(ids, cuts)}
                    yield pa.RecordBatch.from_pydict(columns)
                    ids, names, begins, at = ids[cuts[-1] :], names.slice(whole), begins[whole:] - cuts[-1], at + cuts[-1]
            source.close()

    listed = files.select("path", "start")
    return listed.repartition(max(1, listed.count())).mapInArrow(read, f"doc_id {id_type}, start long, ids binary")
