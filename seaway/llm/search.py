"""Ranked lexical search: the best documents for each of many texts by the terms they share.

Documents are read once into short rows that hold only the searched terms; the
counts that weigh terms come from these rows too.  A task then searches its
documents as one shard.  A term's list is packed in blocks of 64 documents with
the highest score that each block can add.  Lists are read in order of the
most they can add until the lists left could not lift a new document among the
best found; of those, only blocks are unpacked that hold a document which
their highest scores could still lift there.  The best of all shards are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from seaway.llm.bit_packing import bits_for, pack, unpack
from seaway.llm.text import byte_slices, find_words, text_bytes
from seaway.plans.workspace import run_folder
from seaway.sources.tables import read_table

BEST = 50
#: Texts searched for in one pass over the documents; more take further passes.
SEARCHED_TOGETHER = 5_000
#: Terms of documents that one shard holds; bounds a task's memory.
SHARD_TERMS = 8_000_000
_BLOCK = 64

# Terms are runs of ASCII letters and digits and all characters beyond ASCII; A-Z count as a-z.
_AS_TERM = np.arange(256, dtype=np.uint8)
_AS_TERM[[b for b in range(128) if not chr(b).isalnum()]] = ord(" ")
_AS_TERM[65:91] += 32


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the terms of all rows, end to end, and each row's range of terms."""
    data, offsets = text_bytes(texts)
    plain = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(offsets.copy()), pa.py_buffer(_AS_TERM[data])])
    words = find_words(plain)
    return words.hashes, words.rows


class Search(NamedTuple):
    """Searched terms by ascending hash, and for every searched text the places of its terms."""

    terms: np.ndarray
    texts: list[np.ndarray]


def _searched(texts: list[str | None]) -> Search:
    hashes, rows = term_hashes(pa.array(texts, pa.large_string()))
    terms, places = np.unique(hashes, return_inverse=True)
    return Search(terms, [np.unique(places[a:b]) for a, b in zip(rows[:-1], rows[1:], strict=True)])


def _term_rows(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """``doc_id``, ``n`` terms with repeats, and the searched ``terms`` of every document, each with its ``counts``."""
    held = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = held.value
        for batch in byte_slices(batches, "text"):
            hashes, rows = term_hashes(batch.column("text"))
            place = np.searchsorted(terms, hashes)
            known = np.flatnonzero(np.append(terms, 0)[place] == hashes) if len(terms) else np.zeros(0, np.int64)
            row = np.searchsorted(rows, known, "right") - 1
            pairs, counts = np.unique(row * len(terms) + place[known], return_counts=True)
            offsets = pa.array(np.searchsorted(pairs, np.arange(batch.num_rows + 1) * len(terms)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(rows)),
                 pa.ListArray.from_arrays(offsets, pa.array(pairs % max(len(terms), 1), pa.int32())),
                 pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int64()))], ["doc_id", "n", "terms", "counts"])

    return docs.mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<long>")


class TermList(NamedTuple):
    """Packed documents and counts of one term, with the last document and the highest score of each block."""

    size: int
    documents: bytes
    counts: bytes
    widths: tuple[int, int]
    last: np.ndarray
    highest: np.ndarray

    def read(self, blocks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Documents and counts of some blocks, or of all."""
        out = []
        for packed, width in zip((self.documents, self.counts), self.widths, strict=True):
            n = self.size
            if blocks is not None:
                packed = np.frombuffer(packed, "<u8").reshape(-1, width)[blocks].tobytes()
                n = len(blocks) * _BLOCK - (-self.size % _BLOCK if len(blocks) and blocks[-1] == len(self.last) - 1 else 0)
            out.append(unpack(packed, width, 0, n).astype(np.int64))
        return out[0], out[1]


class Shard:
    """Documents of one task with their term lists; ``weights`` has the weight of each term."""

    def __init__(self, rows: pa.Table, weights: np.ndarray, n_docs: int, n_terms: int):
        rows = rows.sort_by("doc_id").combine_chunks()
        self.ids, length = rows["doc_id"].to_numpy(), rows["n"].to_numpy()
        self.weights = weights
        self._damping = 20 * (50 + (50 * length * n_docs) // max(n_terms, 1))
        terms, counts = (rows[c].combine_chunks().flatten().to_numpy() for c in ("terms", "counts"))
        document = np.repeat(np.arange(len(length)), np.diff(rows["terms"].combine_chunks().offsets.to_numpy()))
        order = np.argsort(terms, kind="stable")
        terms, counts, document = terms[order], counts[order], document[order]
        cuts = np.flatnonzero(np.diff(terms, prepend=-1))
        self.lists = {int(terms[a]): self._list(int(terms[a]), document[a:b], counts[a:b])
                      for a, b in zip(cuts, [*cuts[1:], len(terms)], strict=True)}

    def scores(self, term: int, documents: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return self.weights[term] * ((1_000_000_000 * counts) // (1000 * counts + self._damping[documents]))

    def _list(self, term: int, documents: np.ndarray, counts: np.ndarray) -> TermList:
        widths = bits_for(len(self.ids)), bits_for(int(counts.max()) + 1)
        starts = np.arange(0, len(documents), _BLOCK)
        last = documents[np.minimum(starts + _BLOCK, len(documents)) - 1]
        return TermList(len(documents), pack(documents, widths[0]), pack(counts, widths[1]), widths, last,
                        np.maximum.reduceat(self.scores(term, documents, counts), starts))

    def best(self, terms: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` documents of highest score above 0 for some terms, ties to the smaller id, and their scores."""
        lists = sorted(((int(self.lists[t].highest.max()), t) for t in terms.tolist() if t in self.lists), reverse=True)
        # What the lists from each place on can add at most.
        left = np.cumsum([0, *(most for most, _ in lists[::-1])])[::-1]
        total, needed, read = np.zeros(len(self.ids), np.int64), 0, 0
        while read < len(lists) and left[read] >= needed:
            documents, counts = self.lists[lists[read][1]].read()
            total[documents] += self.scores(lists[read][1], documents, counts)
            read += 1
            if len(total) > k:
                needed = max(needed, int(np.partition(total, -k)[-k]))
        found = np.flatnonzero((total > 0) & (total + left[read] >= needed))
        others = [self.lists[t] for _, t in lists[read:]]
        blocks = [np.searchsorted(x.last, found) for x in others]
        bounds = [np.append(x.highest, 0)[b] for x, b in zip(others, blocks, strict=True)]
        open_ = sum(bounds, np.zeros(len(found), np.int64))
        for i, (_, term) in enumerate(lists[read:]):
            hopeful = np.flatnonzero((total[found] + open_ >= needed) & (bounds[i] > 0))
            documents, counts = others[i].read(np.unique(blocks[i][hopeful]))
            wanted = np.isin(documents, found[hopeful])
            total[documents[wanted]] += self.scores(term, documents[wanted], counts[wanted])
            open_ -= bounds[i]
        found = found[total[found] > 0]
        found = found[np.lexsort((found, -total[found]))][:k]
        return self.ids[found], total[found]


def _search_shards(rows: DataFrame, search: Search, weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> DataFrame:
    held = rows.sparkSession.sparkContext.broadcast((search.texts, weights))

    def answer(shard: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, weights = held.value
        documents = Shard(pa.Table.from_batches(shard), weights, n_docs, n_terms)
        for number, terms in enumerate(texts):
            ids, scores = documents.best(terms, k)
            if len(ids):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ids), number)), pa.array(ids), pa.array(scores)], ["number", "doc_id", "score"])

    def search_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, n = [], 0
        for batch in batches:
            shard.append(batch)
            n += len(batch.column("terms").flatten())
            if n >= SHARD_TERMS:
                yield from answer(shard)
                shard, n = [], 0
        if shard:
            yield from answer(shard)

    return rows.mapInArrow(search_all, "number long, doc_id long, score long")


def rank_documents(docs: DataFrame, texts: DataFrame, k: int = BEST, id_column: str = "doc_id", text_column: str = "text",
                   item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """The ``k`` documents of highest score for each searched text: the item's id, ``rank``, ``doc_id`` and ``score``.

    A term weighs more the fewer documents hold it, and counts more the more
    often a document repeats it and the shorter the document is.  Scores are
    whole numbers, equal ones rank by ascending id.  NULL and empty texts have
    no terms, find nothing and are never found; rows of ``texts`` that repeat
    an id are answered one by one, and a document without an id ranks behind
    equal ones.  Ids of documents are whole numbers.

    Searched texts pass through the driver, ``SEARCHED_TOGETHER`` at a time.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "search")
    no_id = F.lit(2**63 - 1)
    docs = docs.select(F.coalesce(docs[id_column].cast("long"), no_id).alias("doc_id"), docs[text_column].alias("text"))
    items = texts.select(texts[item_column].alias("item"), texts[item_text_column].alias("text"))
    kind = items.schema["item"].dataType

    def answer(block: list, path: str) -> None:
        search = _searched([r["text"] for r in block])
        _term_rows(docs, search.terms).write.parquet(f"{path}/terms")
        rows = spark.read.parquet(f"{path}/terms")
        n_docs, n_terms = rows.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
        holding = np.zeros(len(search.terms), np.int64)
        for r in rows.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # the searched terms only
            holding[r["term"]] = r["count"]
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in holding], np.int64)
        found = _search_shards(rows.where("size(terms) > 0"), search, weights, n_docs, n_terms, k)
        order = Window.partitionBy("number").orderBy(F.desc("score"), "doc_id")
        names = spark.createDataFrame([(i, r["item"]) for i, r in enumerate(block)], f"number long, item {kind.simpleString()}")
        (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).join(F.broadcast(names), "number")
         .select("item", "rank", F.nullif("doc_id", no_id).alias("doc_id"), "score").write.parquet(f"{path}/found"))

    block, paths = [], []
    for row in items.toLocalIterator():
        block.append(row)
        if len(block) == SEARCHED_TOGETHER:
            paths.append(f"{folder}/{len(paths)}")
            answer(block, paths[-1])
            block = []
    if block or not paths:
        paths.append(f"{folder}/{len(paths)}")
        answer(block, paths[-1])
    return spark.read.parquet(*(f"{p}/found" for p in paths)).withColumnRenamed("item", item_column)


def benchmark_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents most like each benchmark item, to find where benchmarks leaked into a corpus."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
