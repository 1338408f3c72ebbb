"""Language identification by the rank order of letter n-grams.

A profile lists the most frequent n-grams of one to three letters of a
language, most frequent first.  A document has the language whose profile its
own list is least out of place with.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seaway.llm.text import byte_slices
from seaway.sources.tables import read_table

PROFILE_LENGTH = 400
#: Documents that a language's profile is learned from, about; chosen by a hash of their ids.
TRAINING_DOCUMENTS = 3000
UNDETERMINED = "und"

Profiles = dict[str, tuple[np.ndarray, np.ndarray]]
_LETTER_BITS = 21


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of one to three characters and their counts; anything but letters reads as one space."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[codes]
    if not letter.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    c = np.concatenate([[32], np.where(letter, codes, 32)[keep].astype(np.int64), [32]])
    pairs = c[:-1] | c[1:] << _LETTER_BITS
    triples = pairs[:-1] | c[2:] << 2 * _LETTER_BITS
    return np.unique(np.concatenate([c[c != 32], pairs, triples]), return_counts=True)


def ranked(grams: np.ndarray, counts: np.ndarray, length: int = PROFILE_LENGTH) -> np.ndarray:
    """The most frequent n-grams, most frequent first, ties by n-gram."""
    if len(counts) > length:
        least = np.partition(counts, -length)[-length]
        grams, counts = grams[counts >= least], counts[counts >= least]
    return grams[np.argsort(-counts, kind="stable")][:length]


def learn_profiles(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS, length: int = PROFILE_LENGTH) -> Profiles:
    """Profiles of all languages in rows of ``id``, ``text`` and ``lang``.

    Each language is learned from about ``documents`` of its rows, so the
    n-grams counted here don't grow with the corpus.
    """
    named = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    rows = {r["lang"]: r["count"] for r in named.groupBy("lang").count().collect()}
    if not rows:
        return {}
    share = F.lit(0.0)
    for lang, n in rows.items():
        share = F.when(F.col("lang") == lang, min(1.0, documents / n)).otherwise(share)
    chosen = named.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, "text"):
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
                grams, counts = ngram_counts(text)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts)],
                                                 ["lang", "gram", "n"])

    counted = chosen.select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    best = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).withColumn("place", place).where(F.col("place") <= length)
    found: dict[str, list[tuple[int, int]]] = {}
    for r in best.select("lang", "gram", "place").collect():
        found.setdefault(r["lang"], []).append((r["gram"], r["place"] - 1))
    return {lang: tuple(np.array(sorted(found[lang]), np.int64).T) for lang in sorted(found)}


def nearest_profile(text: str | None, profiles: Profiles, length: int = PROFILE_LENGTH) -> tuple[str, float]:
    """The language whose profile is least out of place, and 1 less the mean distance as a share of the largest."""
    own = ranked(*ngram_counts(text), length)
    if not len(own) or not profiles:
        return UNDETERMINED, 0.0
    best, least = UNDETERMINED, np.inf
    places = np.arange(len(own))
    for lang, (grams, ranks) in profiles.items():
        at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
        distance = float(np.where(grams[at] == own, np.minimum(np.abs(ranks[at] - places), length), length).mean())
        if distance < least:
            best, least = lang, distance
    return best, 1.0 - least / length


def identify_languages(docs: DataFrame, profiles: Profiles, text_column: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row; ``und`` and 0 where a text is NULL or has no letters.

    Columns of those names are replaced.  Equally near languages go by name.
    """
    kept = docs.drop("lang_pred", "score")
    shape = F.struct(*[kept[c] for c in kept.columns])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, "text"):
            found = [nearest_profile(t, profiles) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                ["row", "lang_pred", "score"])

    rows = kept.select(shape.alias("row"), kept[text_column].alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    out = rows.mapInArrow(predict, f"row {kind}, lang_pred string, score double")
    return out.select("row.*", "lang_pred", "score")


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by a checksum of their ids, that no profile is learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_profiles(docs: DataFrame) -> Profiles:
    """Profiles learned from the labelled documents that are not held out."""
    return learn_profiles(docs.where(~held_out(docs["doc_id"])).select(docs["doc_id"].alias("id"), "text", "lang"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, and whether it was held out from training."""
    docs = read_table(spark, tables_dir, "documents")
    found = identify_languages(docs.select("doc_id", "text"), document_profiles(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
