"""Groups of spelling variants: words one edit apart, the rarer led to the more frequent.

Two words one edit apart agree on half of the shorter word, at the front or at
the back.  Words are dealt out by these halves, and within a half the rest of
each word is compared by scanning the sorted rests: a row of the edit matrix
belongs to a prefix, so neighbours reuse the rows of their common prefix, and
all words behind a prefix that is already more than one edit away are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seaway.plans.workspace import run_folder

SHORTEST_WORD = 5
FEWEST_OCCURRENCES = 3
#: A word's form must occur at least this many times as often as the word.
FORM_RATIO = 2
#: Words compared with a list at once; bounds the rows of edit matrices held in memory.
COMPARED_TOGETHER = 20_000
_FAR = np.int8(2)


def _one_edit_pairs(codes: np.ndarray, lengths: np.ndarray, groups: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of an ``asked`` row and any row of its group that are one edit apart.

    Rows are distinct in their group and sorted by group and code points;
    ``codes`` is zero behind each row's length and has two columns to spare.
    """
    n, width = codes.shape
    # Code points that each row shares with the row before; -1 where a group begins.
    shared = np.full(n, -1)
    shared[1:] = np.where(groups[1:] == groups[:-1], (codes[1:] != codes[:-1]).argmax(1), -1)
    begins = np.append(np.flatnonzero(shared < 0), n)
    at = np.searchsorted(begins, asked, "right")
    # A prefix is the range first to end of the rows that have it. near[k] is the distance of the
    # prefix to the asked word's first depth - 1 + k code points.
    first, end, word = begins[at - 1], begins[at], asked
    near = np.tile(np.array([_FAR, 0, 1], np.int8)[:, None], len(asked))
    found = []
    for depth in range(width - 2):
        starts = np.flatnonzero((shared <= depth) & (lengths > depth))
        breaks = np.append(np.flatnonzero(shared <= depth), n)
        low = np.searchsorted(starts, first)
        longer = np.searchsorted(starts, end) - low
        pair = np.repeat(np.arange(len(word)), longer)
        first = starts[np.arange(len(pair)) - np.repeat(np.cumsum(longer) - longer, longer) + low[pair]]
        end, word, near = breaks[np.searchsorted(breaks, first, "right")], word[pair], near[:, pair]
        letter = codes[first, depth]
        a = near[1] + np.int8(1)
        if depth:
            a = np.minimum(a, near[0] + (codes[word, depth - 1] != letter))
        b = np.minimum(np.minimum(near[1] + (codes[word, depth] != letter), near[2] + 1), a + 1)
        c = np.minimum(near[2] + (codes[word, depth + 1] != letter), b + 1)
        near = np.minimum(np.stack([a, b, c]), _FAR).astype(np.int8)
        kept = near.min(0) < _FAR
        first, end, word, near = first[kept], end[kept], word[kept], near[:, kept]
        step = lengths[word] - lengths[first] + 1
        whole = np.flatnonzero((lengths[first] == depth + 1) & (step >= 0) & (step <= 2))
        whole = whole[near[step[whole], whole] == 1]
        found.append((word[whole], first[whole]))
    return tuple(np.concatenate(x) if x else np.zeros(0, np.int64) for x in (list(zip(*found, strict=True)) or [(), ()]))


def _compare(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """Near words among complete groups of rows that share ``half``, ``back`` and the shorter ``length``."""
    length = rows["length"].to_numpy()
    for low, high in zip(cuts := np.flatnonzero(np.diff(length, prepend=-1)), [*cuts[1:], len(length)], strict=True):
        part = rows.slice(low, high - low)
        half, rest = int(length[low]) // 2, part["rest"].to_pylist()
        lengths = np.fromiter(map(len, rest), np.int64, len(rest))
        width = int(lengths.max())
        codes = np.zeros((len(rest), width + 2), np.uint32)
        codes[:, :width] = np.array(rest, f"U{width}").view(np.uint32).reshape(-1, width)
        back = part["back"].to_numpy()
        keys = part["half"].combine_chunks().dictionary_encode().indices.to_numpy()
        asked = np.flatnonzero(lengths == length[low] - half)
        for at in range(0, len(asked), COMPARED_TOGETHER):
            a, b = _one_edit_pairs(codes, lengths, keys * 2 + back, asked[at : at + COMPARED_TOGETHER])
            # Words that agree at the front too were found there.
            both = back[a].copy()
            for k in range(1, half + 1):
                both &= codes[a, lengths[a] - k] == codes[b, lengths[b] - k]
            a, b = a[~both], b[~both]
            other = lengths[b] != lengths[a]  # the longer word does not ask, so it is told
            a, b = np.concatenate([a, b[other]]), np.concatenate([b, a[other]])
            near = part.take(pa.array(b))
            yield from pa.table({"word": part["word"].take(pa.array(a)), "near": near["word"], "n": near["n"]}).combine_chunks().to_batches()


def near_words(vocabulary: DataFrame, shortest: int = SHORTEST_WORD) -> DataFrame:
    """Every ordered pair of different words one inserted, deleted or replaced code point apart.

    ``vocabulary`` has distinct ``word`` of at least ``shortest`` code points
    (2 or more) with a count ``n``.  Returns ``word``, ``near`` and the count
    ``n`` of ``near``.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last group waits for the next batch, which may go on with it.
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([*held, batch]).combine_chunks()
            names = ("length", "back", "half")
            last = [rows[c][-1] for c in names]
            same = np.ones(rows.num_rows, bool)
            for c, x in zip(names, last, strict=True):
                same &= np.asarray(pa.compute.equal(rows[c], x))
            cut = int(np.flatnonzero(~same)[-1]) + 1 if not same.all() else 0
            if cut:
                yield from _compare(rows.slice(0, cut))
            held = rows.slice(cut).to_batches()
        if held:
            yield from _compare(pa.Table.from_batches(held).combine_chunks())

    size, word = F.length("word"), F.col("word")
    # A word meets words of its own length and longer ones as the shorter, and shorter ones as the longer.
    places = vocabulary.select("word", "n", F.explode(F.array(size, size - 1)).alias("length")).where(F.col("length") >= shortest)
    half = F.floor(F.col("length") / 2).cast("int")
    sides = F.explode(F.array(
        F.struct(F.lit(False).alias("back"), F.left(word, half).alias("half"), F.substring(word, half + 1, size).alias("rest")),
        F.struct(F.lit(True).alias("back"), F.right(word, half).alias("half"), F.reverse(F.left(word, size - half)).alias("rest"))))
    places = places.select("word", "n", "length", sides.alias("side")).select("word", "n", "length", "side.*")
    return (places.repartition("length", "back", "half").sortWithinPartitions("length", "back", "half", "rest")
            .mapInArrow(compare, "word string, near string, n long"))


def _last_forms(forms: DataFrame, folder: str) -> DataFrame:
    """For every ``word``, ``form`` row the word that forms lead to in the end, as ``root``.

    Each round follows twice as many steps; counts at least double with every
    step, so chains and rounds are few.
    """
    spark = forms.sparkSession
    roots, step = forms.select("word", F.col("form").alias("root")), 0
    while True:
        path = f"{folder}/roots-{step}"
        beyond = roots.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        roots.join(beyond, "root", "left").select(
            "word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved")).write.parquet(path)
        after = spark.read.parquet(path)
        if after.where("moved").isEmpty():
            return after.select("word", "root")
        roots, step = after.select("word", "root"), step + 1


def spelling_groups(words: DataFrame, shortest: int = SHORTEST_WORD, fewest: int = FEWEST_OCCURRENCES) -> DataFrame:
    """Frequent words with their likely correct form.

    ``words`` has one row in ``word`` for each occurrence; NULL is skipped.
    Words of fewer than ``shortest`` code points or ``fewest`` occurrences take
    no part.  ``form`` is the most frequent word one edit away (ties: the
    smallest) if it occurs at least twice as often, else NULL; ``root`` is
    where forms lead in the end.  Also returns the counts ``n``, ``n_near``
    (words one edit away) and ``form_n``.
    """
    folder = run_folder(words.sparkSession, "spelling")
    (words.where(F.length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
     .where(F.col("n") >= fewest).write.parquet(f"{folder}/words"))
    vocabulary = words.sparkSession.read.parquet(f"{folder}/words")
    nearest = near_words(vocabulary, shortest).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("n")).alias("less"), "near")).alias("best"))
    leads = -F.col("best.less") >= FORM_RATIO * F.col("n")
    vocabulary.join(nearest, "word", "left").select(
        "word", F.when(leads, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(leads, -F.col("best.less")).alias("form_n"),
    ).write.parquet(f"{folder}/forms")
    forms = words.sparkSession.read.parquet(f"{folder}/forms")
    roots = _last_forms(forms.where(F.col("form").isNotNull()), folder)
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
