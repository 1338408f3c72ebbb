"""Quality rules as one table of thresholds, compiled into Spark columns.

Every rule bounds a ratio of two counts of a text.  A document is kept when it
passes the base checks (enough words, little repetition) and every ratio lies
within its bounds.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seaway.llm.text import WORD_PATTERN
from seaway.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
FEWEST_WORDS = 20
REPEAT_WINDOW = 8
MOST_REPEATED_PERCENT = 30

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "a", "an", "and", "are", "as", "at", "be", "by", "for", "from", "in", "is", "it", "not", "of", "on", "or", "that",
    "the", "this", "to", "was", "with",
    "au", "avec", "ce", "dans", "des", "du", "elle", "est", "et", "il", "la", "le", "les", "par", "pas", "pour", "que",
    "qui", "sur", "un", "une",
    "als", "auf", "das", "dem", "den", "der", "die", "ein", "eine", "für", "ist", "mit", "nicht", "sich", "und", "von",
    "zu",
    "como", "con", "de", "del", "el", "en", "es", "los", "las", "más", "no", "para", "por", "se", "su", "una", "y",
)


class Rule(NamedTuple):
    """``low`` <= ``part`` / ``whole`` <= ``high``, both counts of a text."""

    part: str
    whole: str
    low: float
    high: float


RULES = (
    Rule("word_chars", "n_words", 2.0, 14.0),
    Rule("n_symbols", "n_words", 0.0, 0.1),
    Rule("n_stop_words", "n_words", 0.02, 1.0),
    Rule("n_dup_lines", "n_lines", 0.0, 0.3),
)


def _repeated_windows(hashes: Column) -> Column:
    """Windows ordered by hash, then place; NULL where no window repeats, which most texts need no sort to see."""
    ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), ordered)


def _covered_words(starts: Column) -> Column:
    """Words covered by windows that begin at ``starts``, in ascending order."""
    def add(acc: Column, at: Column) -> Column:
        return F.struct((acc["words"] + F.least(F.lit(REPEAT_WINDOW), at - acc["at"])).alias("words"), at.alias("at"))

    nothing = F.struct(F.lit(0).alias("words"), F.lit(-REPEAT_WINDOW).alias("at"))
    return F.aggregate(starts, nothing, add)["words"]


def text_counts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The counts that quality rules use, one row per input row.

    ``word_chars`` are the characters in words, ``n_dup_lines`` the lines with
    a word that repeat an earlier line, and ``n_repeat_words`` the words in
    8-word windows that occur more than once in the text.  NULL and empty texts
    count 0 throughout.
    """
    text = F.coalesce(docs[text_column], F.lit(""))
    rows = docs.select(docs[id_column].alias("id"), text.alias("text"),
                       F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0)).alias("words"),
                       F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias("lines"))
    bare = F.split(F.translate(F.lower("text"), ".,;:!?\t\n\r", "         "), " ")
    rows = rows.select(
        "id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.translate("text", " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.size(F.filter(bare, lambda w: w.isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("words"))
    windows = F.when(F.col("n_words") > REPEAT_WINDOW, F.transform(
        F.sequence(F.lit(1), (F.col("n_words") - REPEAT_WINDOW + 1).cast("int")),
        lambda i: F.xxhash64(F.slice("words", i, REPEAT_WINDOW))))
    rows = rows.withColumn("windows", windows).drop("words").withColumn("windows", _repeated_windows(F.col("windows")))

    def repeats(x: Column, i: Column) -> Column:
        before, after = F.get("windows", i - 1)["hash"], F.get("windows", i + 1)["hash"]
        return F.coalesce(x["hash"] == before, F.lit(False)) | F.coalesce(x["hash"] == after, F.lit(False))

    starts = F.sort_array(F.transform(F.filter("windows", repeats), lambda x: x["at"]))
    covered = F.coalesce(_covered_words(starts), F.lit(0)).cast("long")
    return rows.withColumn("n_repeat_words", covered).drop("windows").withColumnRenamed("id", id_column)


def passes(rules: tuple[Rule, ...] = RULES) -> Column:
    """Whether all ratios lie within their bounds; compared without division, so an empty whole passes only with 0."""
    verdict = F.lit(True)
    for r in rules:
        part, whole = F.col(r.part), F.col(r.whole)
        verdict &= (part >= whole * F.lit(r.low)) & (part <= whole * F.lit(r.high))
    return verdict


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Counts of every text with ``base_failed`` and ``kept``; texts without words fail."""
    counts = text_counts(docs, id_column, text_column)
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return counts.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & passes(rules))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    judged = judge_quality(read_table(spark, tables_dir, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, "n_stop_words", "n_lines")
