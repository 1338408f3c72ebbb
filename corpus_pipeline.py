"""From raw documents to packed training sequences, one written table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seaway.llm import language, mixing, packing, passages, similarity
from seaway.plans.workspace import run_folder
from seaway.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: NULL texts and those without letters.

    Without labelled documents no language can be learned, and texts with letters stay.
    """
    found = language.identify_languages(docs, language.document_profiles(docs))
    known = (F.col("lang_pred") != language.UNDETERMINED) | F.col("text").rlike(r"\p{L}")
    return found.where(known).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-copies: the one with the smallest id, rows without an id last.

    Rows are told apart by a hash of id and text, so repeated and missing ids
    name no other row; of rows that repeat both, one stays.
    """
    number = "_".join(["number", *docs.columns])  # longer than any column's name, so unlike all
    numbered = docs.withColumn(number, F.xxhash64("doc_id", "text"))
    groups = similarity.near_copies(numbered, number).distinct()
    ids = numbered.select(number, "doc_id").distinct()
    order = F.struct(F.col("doc_id").isNull(), "doc_id", number)
    kept = groups.join(ids, number).groupBy("component_id").agg(F.min(order)[number].alias(number))
    return numbered.dropDuplicates([number]).join(kept.select(number), number, "left_semi").select(docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take long passages that documents share out of their texts."""
    left = passages.remove_repeated_passages(docs)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents into training sequences of the permitted lengths."""
    return packing.pack_corpus(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near copies", drop_near_copies),
    ("repeated passages", remove_repeated_passages),
    ("mix sources", mix_sources),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages in order to the ``documents`` table of a folder."""
    folder, docs = run_folder(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
