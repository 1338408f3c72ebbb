"""Packing documents into training sequences of several permitted lengths.

Documents are placed longest first, each into the open sequence it fills best.
A document that fits nowhere opens the permitted length that costs least per
token it can still be filled with, and at the end every sequence shrinks to the
shortest permitted length that holds its contents.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from seaway.llm.pieces import worker_encoder
from seaway.llm.text import byte_slices
from seaway.sources.tables import read_table

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096)
#: What a sequence costs beside its length: start-up, separators and bookkeeping, in tokens.
SEQUENCE_OVERHEAD = 32
#: Documents that one task packs together; bounds its memory, leaves a few partly filled sequences each.
PACKED_TOGETHER = 100_000


def best_fit(sizes: np.ndarray, lengths: Sequence[int], overhead: float = SEQUENCE_OVERHEAD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence number and offset of every size, and the length of each sequence.

    Sizes are at least 1 and at most the longest length.
    """
    lengths = sorted(lengths)
    bins, offsets = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    opened: list[int] = []
    used: list[int] = []
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set while some sequence has room for exactly r tokens
    left = int(sizes.sum())
    for i in np.argsort(-sizes, kind="stable").tolist():
        n = int(sizes[i])
        if fitting := rooms >> n:
            room = n + (fitting & -fitting).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room = min((c for c in lengths if c >= n), key=lambda c: (c + overhead) / min(c, left))
            b = len(opened)
            opened.append(room)
            used.append(0)
        bins[i], offsets[i] = b, used[b]
        used[b] += n
        left -= n
        if room > n:
            by_room.setdefault(room - n, []).append(b)
            rooms |= 1 << (room - n)
    shortest = np.asarray(lengths)[np.searchsorted(lengths, used)] if used else np.zeros(0, np.int64)
    return bins, offsets, shortest


def pack_documents(sizes: DataFrame, lengths: Sequence[int] = SEQUENCE_LENGTHS) -> DataFrame:
    """Place documents, given as ``doc_id`` and ``size``, into sequences.

    Returns ``doc_id``, ``first`` and ``size`` (the tokens of the document that
    the row places), ``sequence``, ``length`` of the sequence and ``offset`` in
    it.  A document longer than the longest sequence fills whole sequences
    first, one row each, and its rest is packed like a document.  Documents of
    NULL or no size keep one row without a sequence.  Repeated rows are placed
    one by one.  Every task packs the rows it reads, so nothing is shuffled.
    """
    return _pack_rows(sizes.select("doc_id", sizes["size"].cast("long").alias("size")), lambda batches: batches, lengths)


def _pack_rows(rows: DataFrame, with_sizes: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
               lengths: Sequence[int]) -> DataFrame:
    """Pack ``rows``, which ``with_sizes`` turns into batches of ``doc_id`` and ``size`` inside the same task."""
    longest = max(lengths)

    def place(ids: pa.Array, size: np.ndarray, task: int, number: int) -> tuple[pa.RecordBatch, int]:
        whole = size // longest
        rest = size - whole * longest
        parts = np.maximum(whole + (rest > 0), 1)
        row = np.repeat(np.arange(len(size)), parts)
        part = np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)
        n = np.minimum(size[row] - part * longest, longest)
        full, open_ = n == longest, (n > 0) & (n < longest)
        sequence, length, offset = np.zeros(len(row), np.int64), np.zeros(len(row), np.int64), np.zeros(len(row), np.int64)
        sequence[full], length[full] = np.arange(full.sum()), longest
        bins, offset[open_], chosen = best_fit(n[open_], lengths)
        sequence[open_], length[open_] = bins + full.sum(), chosen[bins]
        sequence += (task << 32) + number
        columns = [ids.take(pa.array(row)), pa.array(part * longest), pa.array(n),
                   *(pa.array(x, mask=n == 0) for x in (sequence, length, offset))]
        names = ["doc_id", "first", "size", "sequence", "length", "offset"]
        return pa.RecordBatch.from_arrays(columns, names), number + int(full.sum()) + len(chosen)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number, waiting, n = TaskContext.get().partitionId(), 0, [], 0
        for batch in with_sizes(batches):
            waiting.append(batch)
            n += batch.num_rows
            if n >= PACKED_TOGETHER:
                out, number = place(*_columns(waiting), task, number)
                yield out
                waiting, n = [], 0
        if n:
            yield place(*_columns(waiting), task, number)[0]

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(pack, f"doc_id {kind}, first long, size long, sequence long, length long, offset long")


def _columns(batches: list[pa.RecordBatch]) -> tuple[pa.Array, np.ndarray]:
    rows = pa.Table.from_batches(batches).combine_chunks()
    size = rows["size"].fill_null(0).to_numpy()
    ids = rows["doc_id"].combine_chunks()
    return ids, np.maximum(size, 0)


def pack_texts(docs: DataFrame, tokenizer_file: str, lengths: Sequence[int] = SEQUENCE_LENGTHS) -> DataFrame:
    """Pack documents by the tokens of their whole texts, each with one end token.

    Texts without tokens get no end token either and no place.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(definition.value)
        for batch in byte_slices(batches, "text"):
            tokens = encoder.lengths(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(tokens + (tokens > 0))], ["doc_id", "size"])
        encoder.forget()  # later stages of a pipeline run in the same workers

    return _pack_rows(docs.select("doc_id", "text"), count, lengths)


def pack_corpus(docs: DataFrame) -> DataFrame:
    """Pack documents by their tokens under the byte-level tokenizer in ``TOKENIZER_DIR``."""
    return pack_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 512 to 4096 tokens."""
    return pack_corpus(read_table(spark, tables_dir, "documents"))
