"""Corpora as packed token ids.

A token dataset is a Parquet folder whose rows are blocks of documents in
ascending id order.  A block holds the ids of its documents back to back, each
in the fewest bits the vocabulary needs, with the offset of every document in
the block, so any document can be unpacked alone.

Columns of a block:

=============  =====================================================
``shard``      the writer's partition; ascending in document id
``block``      number of the block within its shard
``start``      ids of all earlier blocks of the shard
``first_id``   smallest document id of the block
``last_id``    largest document id of the block
``n_ids``      ids in the block
``width``      bits of one token id
``doc_ids``    document ids, little-endian 64-bit
``nulls``      documents without an id; they lead their shard
``offsets``    where each document starts in the block, and the end; little-endian 64-bit
``packed``     the token ids
=============  =====================================================
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from seaway.llm.bit_packing import bits_for, pack, unpack
from seaway.llm.pieces import worker_encoder
from seaway.llm.text import byte_slices
from seaway.plans.workspace import run_folder
from seaway.sources.tables import read_table

_BLOCK = pa.schema([
    ("shard", pa.int32()), ("block", pa.int32()), ("start", pa.int64()), ("first_id", pa.int64()),
    ("last_id", pa.int64()), ("n_ids", pa.int64()), ("width", pa.int32()), ("doc_ids", pa.binary()), ("nulls", pa.int32()),
    ("offsets", pa.binary()), ("packed", pa.binary())])
_BLOCK_SQL = ("shard int, block int, start long, first_id long, last_id long, n_ids long, "
              "width int, doc_ids binary, nulls int, offsets binary, packed binary")


def _vocabulary(definition: str) -> int:
    tokenizer = json.loads(definition)
    ids = [*tokenizer["model"]["vocab"].values(), *(t["id"] for t in tokenizer["added_tokens"])]
    return max(ids) + 1


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0,
                      id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every text, add ``end_id`` and write the ids in ascending document order.

    ``path`` must not exist yet.  NULL and empty texts hold ``end_id`` alone.
    Documents without an id come first; rows that share an id stay together, in
    the order of their texts.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        text = f.read()
    width, definition = bits_for(max(_vocabulary(text), end_id + 1)), docs.sparkSession.sparkContext.broadcast(text)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, start = worker_encoder(definition.value), TaskContext.get().partitionId(), 0
        for block, batch in enumerate(byte_slices(batches, "text")):
            ids, offsets = encoder.ids(batch.column("text"))
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            doc_ids = batch.column("id")
            known = doc_ids.drop_null().to_numpy()
            yield pa.RecordBatch.from_pylist([{
                "shard": shard, "block": block, "start": start,
                "first_id": known[0] if len(known) else None, "last_id": known[-1] if len(known) else None,
                "n_ids": len(ids), "width": width, "doc_ids": known.astype("<i8").tobytes(), "nulls": doc_ids.null_count,
                "offsets": offsets.astype("<i8").tobytes(), "packed": pack(ids, width)}], _BLOCK)
            start += len(ids)

    rows = docs.select(docs[id_column].cast("long").alias("id"), docs[text_column].alias("text"))
    (rows.repartitionByRange("id").sortWithinPartitions("id", "text")
     .mapInArrow(encode, _BLOCK_SQL).write.option("compression", "zstd").parquet(path))


def _documents(block: dict) -> tuple[list[int | None], np.ndarray]:
    ids = [None] * block["nulls"] + np.frombuffer(block["doc_ids"], "<i8").tolist()
    return ids, np.frombuffer(block["offsets"], "<i8")


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """What a token dataset holds, read back from its packed ids.

    Returns per document ``doc_id``, ``start`` (ids of all documents before
    it), ``n_tokens`` and ``ids_crc32``, the CRC-32 of its ids as little-endian
    unsigned 32-bit integers.
    """
    blocks = spark.read.parquet(path)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = batch.slice(i, 1).to_pylist()[0]
                doc_ids, offsets = _documents(block)
                ids = unpack(block["packed"], block["width"], 0, int(offsets[-1])).astype("<u4", copy=False)
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(doc_ids), block["shard"], np.int32)), pa.array(doc_ids, pa.int64()),
                     pa.array(offsets[:-1] + block["start"]), pa.array(np.diff(offsets)), pa.array(sums, pa.int64())],
                    ["shard", "doc_id", "within", "n_tokens", "ids_crc32"])

    documents = blocks.mapInArrow(index, "shard int, doc_id long, within long, n_tokens long, ids_crc32 long")
    # One row per partition of the writer: small beside any corpus, so every task can hold it.
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("ids"))
    before = F.coalesce(F.sum("ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = shards.select("shard", before.alias("before"))
    return (documents.join(F.broadcast(shards), "shard")
            .select("doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32"))


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[np.ndarray]:
    """The token ids of the documents with one id, unpacking nothing else."""
    blocks = spark.read.parquet(path).where((F.col("first_id") <= doc_id) & (F.col("last_id") >= doc_id))
    found = []
    for row in blocks.orderBy("shard", "block").toLocalIterator():
        doc_ids, offsets = _documents(row.asDict())
        found += [unpack(row["packed"], row["width"], int(offsets[i]), int(offsets[i + 1]))
                  for i, d in enumerate(doc_ids) if d == doc_id]
    return found


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as packed ids of the byte-level tokenizer and describe what the files hold."""
    path = f"{run_folder(spark, 'token_files')}/tokens"
    write_token_files(read_table(spark, tables_dir, "documents"), path,
                      os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_index(spark, path)
