"""Licence notices found by templates and a trained classifier.

Templates are licence names and sentences of the licences' own headers and
bodies.  A passage matches one when it holds most of the template's word pairs,
wherever lines break.  A logistic regression over hashed words and word pairs,
trained on notices and on a sample of the corpus, must name the same family,
with a probability that ordinary paragraphs, kept out of training, do not reach.
"""

from __future__ import annotations

import re

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seaway.sources.tables import read_table

# Licence families and the names that notices use for them.
FAMILIES = {
    "apache-2.0": ("Apache License, Version 2.0", "Apache License", "Apache-2.0", "Apache 2.0", "Apache Software License"),
    "bsd": ("BSD License", "BSD 2-Clause", "BSD 3-Clause", "BSD-style license", "under BSD", "under the BSD"),
    "cc-by": ("Creative Commons Attribution", "CC BY"),
    "cc-by-nc": ("Creative Commons Attribution-NonCommercial", "Creative Commons Attribution Non-Commercial", "CC BY-NC", "CC BY-NC-SA",
                 "CC BY-NC-ND", "Creative Commons Attribution-NonCommercial-ShareAlike"),
    "cc-by-sa": ("Creative Commons Attribution-ShareAlike", "Creative Commons Attribution Share-Alike", "CC BY-SA"),
    "cc0": ("CC0 1.0 Universal", "CC0 1.0", "under CC0", "CC0 Public Domain Dedication", "CC0 license"),
    "gpl": ("GNU General Public License", "GNU GPL", "GPL v3", "GPL v2", "GPL 3", "GPL 2", "GPL version", "GPL license", "under GPL", "under the GPL"),
    "lgpl": ("GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL", "LGPL v3", "LGPL v2", "LGPL 3", "LGPL 2",
             "LGPL version", "LGPL license", "under LGPL", "under the LGPL"),
    "mit": ("MIT License", "MIT licensed", "under MIT", "license MIT"),
    "mpl-2.0": ("Mozilla Public License", "MPL 2.0", "MPL v2", "MPL license", "under the MPL"),
}
# Sentences of the licences' headers and bodies, which need not name the licence.
SENTENCES = {
    "apache-2.0": (
        "Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license",
        "You may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses"),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "nor the names of its contributors may be used to endorse or promote products derived from this software"),
    "cc-by": (),
    "cc-by-nc": (),
    "cc-by-sa": (),
    "cc0": ("Affirmer hereby overtly, fully, permanently, irrevocably and unconditionally waives, abandons, and surrenders all of Affirmer's Copyright",),
    "gpl": (),
    "lgpl": (),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software"),
    "mpl-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License",),
}
# Sentences that notices put around a licence name.
NOTICES = (
    "{}", "Licensed under {}.", "Licensed under the {}.", "Released under the {}.", "Released under {}.",
    "This work is licensed under the {}.", "This work is licensed under {}.", "Distributed under the {}.",
    "This software is licensed under the {}.", "This project is made available under the {}.",
    "Published under the terms of the {}.", "See the {} for details.",
)
#: Percent of a template's word pairs that a matching passage holds.
MATCHED_PERCENT = 80
#: Words in the longest template, at most.
LONGEST = 32
# Words that say little about a pair; pairs of others are looked up first.
_COMMON = {"a", "and", "are", "be", "by", "for", "in", "is", "of", "or", "that", "the", "this", "to", "under", "with"}
_BREAK = r"[^\p{L}\p{N}]+"
NONE = "none"
#: Ordinary paragraphs that the classifier is trained and calibrated on, about.
SAMPLE_PARAGRAPHS = 6000
FEATURES = 1 << 14


def _templates() -> list[tuple[str, int, str, int, list[str]]]:
    """Rows of ``pair``, its ``place``, ``family``, ``length`` and all ``pairs`` of a template.

    A passage that holds enough of the pairs misses so few that it must hold
    one of those listed here.
    """
    rows = []
    for family in FAMILIES:
        for template in (*FAMILIES[family], *SENTENCES[family]):
            words = re.findall(r"[^\W_]+", template.lower())
            pairs = [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]
            different = sorted(set(pairs), key=lambda p: (len(_COMMON & set(p.split())), -len(p), p))
            missed = len(different) * (100 - MATCHED_PERCENT) // 100
            rows += [(p, at, family, len(words), different) for p in different[: missed + 1] for at, q in enumerate(pairs) if p == q]
    return rows


def _paragraphs(docs: DataFrame) -> DataFrame:
    lines = F.explode(F.split("text", "\n"))
    return docs.select("doc_id", lines.alias("paragraph")).where(F.col("paragraph").rlike(r"\w"))


def _pair(words: Column, at: Column) -> Column:
    return F.concat_ws(" ", F.get(words, at), F.get(words, at + 1))


def matching_passages(docs: DataFrame) -> DataFrame:
    """Passages that match a template: ``doc_id``, ``copy`` (a hash of the text), ``start``, ``end``, ``family``, ``paragraph``."""
    templates = _templates()
    looked_up = sorted({t[0] for t in templates})

    def hits(words: Column) -> Column:
        places = F.filter(F.sequence(F.lit(0), F.size(words) - 2), lambda i: _pair(words, i).isin(looked_up))
        return F.transform(places, lambda i: F.struct(
            i.alias("at"), _pair(words, i).alias("pair"), F.slice(words, F.greatest(i - LONGEST, F.lit(0)) + 1, 2 * LONGEST).alias("around")))

    # Inside a function of its own, the split text is made once and not again for every word.
    split = F.array(F.split(F.lower(F.coalesce("text", F.lit(""))), _BREAK))
    found = docs.select("doc_id", F.xxhash64("text").alias("copy"), F.inline(F.flatten(F.transform(split, hits))))
    table = docs.sparkSession.createDataFrame(templates, "pair string, place int, family string, length int, pairs array<string>")
    found = found.join(F.broadcast(table), "pair").withColumn("start", F.greatest(F.col("at") - F.col("place"), F.lit(0)))
    first = F.col("start") - F.greatest(F.col("at") - LONGEST, F.lit(0))
    found = found.withColumn("passage", F.slice("around", first + 1, F.col("length")))
    held = F.transform(F.sequence(F.lit(0), F.size("passage") - 1), lambda i: _pair(F.col("passage"), i))
    found = found.where(100 * F.size(F.array_intersect(held, "pairs")) >= MATCHED_PERCENT * F.size("pairs"))
    return found.select("doc_id", "copy", "start", (F.col("start") + F.size("passage")).alias("end"), "family",
                        F.concat_ws(" ", "passage").alias("paragraph")).distinct()


def _features() -> PipelineModel:
    return PipelineModel([
        RegexTokenizer(inputCol="paragraph", outputCol="words", pattern=_BREAK),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        HashingTF(inputCol="words", outputCol="word_counts", numFeatures=FEATURES, binary=True),
        HashingTF(inputCol="pairs", outputCol="pair_counts", numFeatures=FEATURES, binary=True),
        VectorAssembler(inputCols=["word_counts", "pair_counts"], outputCol="features"),
    ])


class LicenseModel:
    """A fitted classifier and the probability above which each prediction counts."""

    def __init__(self, docs: DataFrame, paragraphs: int = SAMPLE_PARAGRAPHS):
        spark, families = docs.sparkSession, sorted(FAMILIES)
        self._names = [NONE, *families]
        notices = spark.createDataFrame(
            [(n.format(name), float(k), 0) for k, f in enumerate(families, 1) for name in FAMILIES[f] for n in NOTICES]
            + [(sentence, float(k), 0) for k, f in enumerate(families, 1) for sentence in SENTENCES[f]],
            "paragraph string, label double, part int")
        # A document has some paragraphs, so this many documents give more than enough of them.
        share = min(1.0, paragraphs / max(1, docs.count()))
        chosen = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.lit(share * (1 << 20)))
        first = _paragraphs(chosen).groupBy("doc_id").agg(F.min("paragraph").alias("paragraph"))
        ordinary = _features().transform(first)
        looked_up = F.array(*map(F.lit, sorted({t[0] for t in _templates()})))
        ordinary = ordinary.where(~F.arrays_overlap("pairs", looked_up))
        ordinary = ordinary.select("paragraph", F.lit(0.0).alias("label"), F.pmod(F.hash("paragraph"), F.lit(2)).alias("part"))
        training = _features().transform(notices.unionByName(ordinary)).select("features", "label", "part")
        self._model = LogisticRegression(maxIter=40, regParam=1e-3, probabilityCol="probability").fit(training.where("part = 0"))
        likeliest = F.array_max(F.slice(vector_to_array("probability"), 2, len(families)))
        reached = self._model.transform(training.where("part = 1")).agg(F.max(likeliest)).first()[0]
        self.least = max(0.3, min(reached or 0.0, 0.5))

    def find(self, passages: DataFrame) -> DataFrame:
        """The matching passages whose family the classifier names too, with its ``probability``."""
        scored = self._model.transform(_features().transform(passages))
        p = F.slice(vector_to_array("probability"), 2, len(self._names) - 1)
        named = scored.select("doc_id", "copy", "start", "end", "family", p.alias("p")).withColumn("probability", F.array_max("p"))
        place = F.array_position("p", F.col("probability")).cast("int")
        agrees = F.element_at(F.array(*map(F.lit, self._names[1:])), place) == F.col("family")
        return named.where((F.col("probability") > self.least) & agrees).drop("p")


def _notices(passages: Column) -> Column:
    """The passages, ordered by start and longest first, that lie in no other and don't continue one of their family."""
    def add(acc: Column, x: Column) -> Column:
        inside = -x["before_end"] <= acc["end"]
        continues = (x["start"] < acc["end"]) & (x["family"] == acc["family"])
        return F.struct(F.greatest(acc["end"], -x["before_end"]).alias("end"), F.when(inside, acc["family"]).otherwise(x["family"]).alias("family"),
                        F.when(inside | continues, acc["found"]).otherwise(F.concat(acc["found"], F.array(x))).alias("found"))

    nothing = F.struct(F.lit(0).alias("end"), F.lit("").alias("family"), F.slice(passages, 1, 0).alias("found"))
    return F.aggregate(passages, nothing, add)["found"]


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence families that each document's notices name or quote.

    Returns one row per document: ``doc_id``, ``licenses`` (sorted, empty
    without notices), ``n_notices`` and ``confidence``, the least probability
    of a notice, NULL without any.  Documents that share an id share findings.
    """
    docs = docs.select("doc_id", "text")
    passage = F.struct("start", (-F.col("end")).alias("before_end"), "family", "probability")
    found = LicenseModel(docs).find(matching_passages(docs)).groupBy("doc_id", "copy").agg(F.array_sort(F.collect_list(passage)).alias("passages"))
    found = found.select("doc_id", F.inline(_notices(F.col("passages"))))
    notices = found.groupBy(F.col("doc_id").alias("found_in")).agg(
        F.array_sort(F.collect_set("family")).alias("licenses"), F.count("*").alias("n_notices"), F.min("probability").alias("confidence"))
    joined = docs.select("doc_id").join(notices, F.col("doc_id").eqNullSafe(F.col("found_in")), "left")
    return joined.select("doc_id", F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"),
                         F.coalesce("n_notices", F.lit(0).cast("long")).alias("n_notices"), "confidence")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence families named in every document."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))
