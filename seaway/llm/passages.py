"""Removal of long passages that occur more than once in a corpus.

A window is a run of 35 words.  In every window, the 8-word gram with the
smallest hash marks a place, so equal windows are marked alike, wherever they
occur.  Only windows around marks that occur again are hashed whole and
compared; the words of those that really repeat are removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seaway.llm.sharing import shared_keys
from seaway.llm.text import byte_slices, find_words, text_bytes, window_hashes
from seaway.plans.workspace import run_folder
from seaway.sources.tables import read_table

WINDOW_WORDS = 35
MARK_WORDS = 8


def window_marks(grams: np.ndarray, width: int) -> np.ndarray:
    """For every run of ``width`` grams, the place of its smallest, the first of equals."""
    n = len(grams) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    best = np.arange(len(grams))
    size = 1
    while size < width:  # runs of doubled length, then a last step that overlaps
        step = min(size, width - size)
        left, right = best[:-step], best[step:]
        best = np.where(grams[right] < grams[left], right, left)
        size += step
    return best[:n]


def _marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each run of windows with the same mark: its gram and the first window."""
    for batch in byte_slices(batches, "text"):
        words = find_words(batch.column("text"))
        grams, rows = window_hashes(words.hashes, MARK_WORDS), batch.column("row").to_numpy()
        out: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64),) * 3]
        for row, a, b in zip(rows, words.rows[:-1], words.rows[1:], strict=True):
            if b - a >= WINDOW_WORDS:
                own = grams[a : b - MARK_WORDS + 1]
                marks = window_marks(own, WINDOW_WORDS - MARK_WORDS + 1)
                first = np.flatnonzero(np.append(True, marks[1:] != marks[:-1]))
                out.append((own[marks[first]].view(np.int64), np.full(len(first), row), first))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out, strict=True)], ["key", "node", "at"])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The whole windows of the marked runs that begin at ``runs``."""
    for batch in byte_slices(batches, "text"):
        words = find_words(batch.column("text"))
        rows = batch.column("row").to_numpy()
        for row, a, b, runs in zip(rows, words.rows[:-1], words.rows[1:], batch.column("runs"), strict=True):
            own = words.hashes[a:b]
            marks = window_marks(window_hashes(own, MARK_WORDS), WINDOW_WORDS - MARK_WORDS + 1)
            run = np.cumsum(np.append(True, marks[1:] != marks[:-1])) - 1
            chosen = np.zeros(run[-1] + 1, bool)
            chosen[run[runs.values.to_numpy()]] = True
            at = np.flatnonzero(chosen[run])
            yield pa.RecordBatch.from_arrays([pa.array(window_hashes(own, WINDOW_WORDS)[at].view(np.int64)),
                                              pa.array(np.full(len(at), row)), pa.array(at)], ["key", "node", "at"])


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without the words that repeated windows cover; all else, white space included, stays as it is."""
    for batch in byte_slices(batches, "text"):
        words = find_words(batch.column("text"))
        kept, n_words, n_removed, offsets = [], np.diff(words.rows), [], text_bytes(batch.column("text"))[1]
        for a, b, windows in zip(words.rows[:-1], words.rows[1:], batch.column("windows"), strict=True):
            change = np.zeros(b - a + 1, np.int64)
            if windows.is_valid:
                at = np.unique(windows.values.to_numpy())
                change[at] += 1
                change[at + WINDOW_WORDS] -= 1
            gone = np.cumsum(change[:-1]) > 0
            n_removed.append(int(gone.sum()))
            # Runs of removed words go with the white space before them.
            edges = np.flatnonzero(np.diff(gone, prepend=False, append=False))
            first, end = a + edges[::2], a + edges[1::2]
            low, high = offsets[len(kept) : len(kept) + 2]
            begins = [low, *words.ends[end - 1]]
            ends = [*np.where(first > a, words.ends[first - 1], low), high]
            kept.append(b"".join([words.data[s:e].tobytes() for s, e in zip(begins, ends, strict=True)]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("others"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
             pa.array(kept, pa.binary()).cast(pa.string())], ["others", "n_words", "n_removed", "kept"])


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # bytes.split parts words at the same six separators.
        sums = [hashlib.sha256(b" ".join(t.encode().split())).hexdigest() for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.string())], ["doc_id", "n_words", "n_removed", "kept_sha256"])


def _repeated_windows(rows: DataFrame) -> DataFrame:
    """Per row with any, the first words of its windows that occur again."""
    spark, folder = rows.sparkSession, run_folder(rows.sparkSession, "passages")
    marks = shared_keys(rows.mapInArrow(_marks, "key long, node long, at long"))
    marks.groupBy("node").agg(F.collect_list("at").alias("runs")).write.parquet(f"{folder}/marks")
    marked = rows.join(spark.read.parquet(f"{folder}/marks"), rows["row"] == F.col("node")).select("row", "text", "runs")
    windows = shared_keys(marked.mapInArrow(_windows, "key long, node long, at long"))
    windows.groupBy("node").agg(F.collect_list("at").alias("windows")).write.parquet(f"{folder}/windows")
    return spark.read.parquet(f"{folder}/windows")


def remove_repeated_passages(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Take passages that occur more than once out of every text; adds ``n_words`` and ``n_removed``.

    A word goes if a window of 35 words that holds it also starts elsewhere,
    in the same text or another; the input decides, not what is left.  Removed
    words go with the white space before them and all else stays as it is;
    NULL becomes empty.  Rows that repeat a long text lose it in every copy.  Columns named like the
    added ones are replaced.
    """
    docs = docs.drop("n_words", "n_removed")
    others = [docs[c] for c in docs.columns if c != text_column]
    # Equal rows get numbers of their own, so that each is the other's repetition.
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.coalesce(docs[text_column], F.lit("")).alias("text"),
                           F.struct(F.lit(0).alias("_"), *others).alias("others"))
    folder = run_folder(docs.sparkSession, "passages")
    numbered.write.option("compression", "zstd").parquet(f"{folder}/rows")
    rows = docs.sparkSession.read.parquet(f"{folder}/rows")
    windows = _repeated_windows(rows.select("row", "text"))
    whole = rows.join(windows, rows["row"] == windows["node"], "left").select("others", "text", "windows")
    kind = rows.schema["others"].dataType.simpleString()
    out = whole.mapInArrow(_without, f"others {kind}, n_words long, n_removed long, kept string")
    return out.select(*[F.col("kept").alias(c) if c == text_column else F.col("others")[c].alias(c) for c in docs.columns],
                      "n_words", "n_removed")


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document, words removed as repeated passages, and a checksum of the rest."""
    docs = read_table(spark, tables_dir, "documents")
    left = remove_repeated_passages(docs.select("doc_id", "text")).select("doc_id", "n_words", "n_removed", "text")
    return left.mapInArrow(_digest, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_removed long, kept_sha256 string")
