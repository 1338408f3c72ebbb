"""Mixing sources to target weights by pivotal dependent rounding.

Every source has a target share of words; the target over the source's words
is how many copies each of its documents should get on average.  The whole part
is given to every document.  The fractional parts are rounded in pairs: words
move from one document of a pair to the other, in a random direction, until one
of them has a whole number of copies.  The words of a source stay what they were
in every step, and each document keeps its expected number of copies.

Pairs are formed within small random groups of documents; what each group has
left, one document, meets the rest of other groups in the next level.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seaway.llm.text import WORD_PATTERN
from seaway.plans.workspace import run_folder
from seaway.sources.tables import read_table

SOURCE_WEIGHTS = (5, 2, 1)
SHARE_OF_ALL = 1.5
MOST_COPIES = 2
#: Documents that are rounded together at each level of the tree.
GROUP_SIZE = 128
#: Sources up to this number are sent to every task; more are joined by a shuffle.
BROADCAST_SOURCES = 50_000


def word_count(text: Column) -> Column:
    """Words of a text, 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long"), F.lit(0).cast("long"))


def source_targets(sizes: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, share: float = SHARE_OF_ALL,
                   most_copies: float = MOST_COPIES) -> DataFrame:
    """Words to take from each source: ``source``, ``source_size``, ``units``, ``target``.

    Sources take ``weights`` in turn, ordered by code point with NULL last, and
    share ``share`` times all words by weight.  None gets more than
    ``most_copies`` times its own words; what it can't use is shared again.
    Windows without a partition run over one row per source only.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("units"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = by_source.withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int")))
    most = F.col("source_size") * F.lit(float(most_copies))
    # Filling the sources that reach their limit first, the level of words per weight
    # rises while sources are full and falls after, so its peak is where it settles.
    fullest_first = Window.orderBy(most / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, everything = fullest_first.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum(most).over(earlier), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    levelled = weighted.withColumn("level", left / weight_left).withColumn("level", F.max("level").over(everything))
    return levelled.select("source", "source_size", "units", F.least(most, F.col("level") * F.col("weight")).alias("target"))


def _chance(seed: int, level: int, purpose: str) -> Column:
    return F.pmod(F.xxhash64(F.lit(purpose), F.lit(seed), F.lit(level), "source", "id"), F.lit(1 << 40)) / F.lit(float(1 << 40))


def _settle(acc: Column, x: Column) -> Column:
    """Move words between the open document and the next one until one of the two is whole."""
    a, b = acc["open"], x
    room_a, words_b = (1 - a["part"]) * a["size"], b["part"] * b["size"]
    words_a, room_b = a["part"] * a["size"], (1 - b["part"]) * b["size"]
    up, down = F.least(room_a, words_b), F.least(words_a, room_b)
    raise_a = b["chance"] * (up + down) <= down
    a_whole = F.when(raise_a, room_a <= words_b).otherwise(words_a <= room_b)
    extra = F.when(raise_a, F.lit(1)).otherwise(F.lit(0))
    done = F.struct(F.when(a_whole, a["id"]).otherwise(b["id"]).alias("id"),
                    F.when(a_whole, extra).otherwise(1 - extra).alias("extra"))
    part_b = b["part"] + F.when(raise_a, -room_a).otherwise(words_a) / b["size"]
    part_a = a["part"] + F.when(raise_a, words_b).otherwise(-room_b) / a["size"]

    def kept(field: str) -> Column:
        return F.when(a_whole, b[field]).otherwise(a[field])

    still_open = F.struct(kept("id").alias("id"), kept("size").alias("size"),
                          F.when(a_whole, part_b).otherwise(part_a).alias("part"), kept("chance").alias("chance"))
    return F.struct(still_open.alias("open"), F.concat(acc["done"], F.array(done)).alias("done"))


def _round_parts(parts: DataFrame, largest: int, seed: int, folder: str) -> DataFrame:
    """Round ``part`` of every (source, id) to 0 or 1; each level of the tree is written once."""
    kind = parts.schema["id"].dataType.simpleString()
    settled, level = [], 0
    while True:
        groups = -(-largest // GROUP_SIZE)
        # A source of n documents is dealt to about n / GROUP_SIZE groups, whatever its share of the rows.
        dealt = parts.withColumn("group", F.floor(_chance(seed, level, "group") * F.ceil(F.col("units") / GROUP_SIZE)))
        entry = F.struct(_chance(seed, level, "order").alias("turn"), "id", "size", "part",
                         _chance(seed, level, "move").alias("chance"))
        members = dealt.groupBy("source", "group").agg(
            F.array_sort(F.collect_list(entry)).alias("members"), F.first("units").alias("units"))
        first = F.element_at("members", 1)
        start = F.struct(F.struct(*[first[c].alias(c) for c in ("id", "size", "part", "chance")]).alias("open"),
                         F.array().cast(f"array<struct<id:{kind},extra:int>>").alias("done"))
        folded = members.select("source", "units", F.aggregate(F.slice("members", 2, F.size("members")), start, _settle).alias("s"))
        path = f"{folder}/level-{level}"
        folded.select("source", "units", "s.open", "s.done").write.parquet(path)
        folded = parts.sparkSession.read.parquet(path)
        settled.append(folded.select("source", F.explode("done").alias("d")).select("source", "d.id", "d.extra"))
        rest = folded.select("source", F.ceil(F.col("units") / GROUP_SIZE).alias("units"), "open.id", "open.size", "open.part")
        if groups <= 1:
            last = (_chance(seed, level, "last") < F.col("part")).cast("int")
            settled.append(rest.select("source", "id", last.alias("extra")))
            break
        parts, largest, level = rest, groups, level + 1
    out = settled[0]
    for s in settled[1:]:
        out = out.unionByName(s)
    return out


def copies_by_document(sizes: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """How often to take each document: ``source``, ``id``, ``source_size``, ``target``, ``copies``.

    ``sizes`` has ``id``, ``source`` and ``size``; rows that share an id and a
    source are taken together.  Documents without words get the whole part of
    their source's rate.
    """
    folder = run_folder(sizes.sparkSession, "mixing")
    units = sizes.groupBy("source", "id").agg(F.sum("size").alias("size"))
    bounds = targets.agg(F.count("*").alias("sources"), F.max("units").alias("largest")).first()
    if bounds["sources"] <= BROADCAST_SOURCES:
        targets = F.broadcast(targets)
    same_source = units["source"].eqNullSafe(targets["source"])
    rated = (units.join(targets, same_source).drop(targets["source"])
             .withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0)))
             .withColumn("part", F.col("rate") - F.floor("rate")))
    open_parts = rated.where((F.col("part") > 0) & (F.col("size") > 0))
    extra = _round_parts(open_parts.select("source", "id", "size", "part", "units"), bounds["largest"] or 1, seed, folder)
    extra = extra.select(F.col("source").alias("s"), F.col("id").alias("i"), "extra")
    matched = rated.join(extra, rated["source"].eqNullSafe(extra["s"]) & rated["id"].eqNullSafe(extra["i"]), "left")
    copies = (F.floor("rate") + F.coalesce("extra", F.lit(0))).cast("long")
    return matched.select("source", "id", "source_size", "target", copies.alias("copies"))


def _measured(docs: DataFrame, id_column: str, text_column: str, source_column: str) -> DataFrame:
    sizes = docs.select(docs[id_column].alias("id"), docs[source_column].alias("source"), word_count(docs[text_column]).alias("size"))
    path = f"{run_folder(docs.sparkSession, 'mixing')}/sizes"
    sizes.write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def mix_plan(docs: DataFrame, seed: int = 0, id_column: str = "doc_id", text_column: str = "text",
             source_column: str = "source") -> DataFrame:
    """Words taken from each document by the mix.

    Returns one row per input row: the id, ``size``, ``source_size``,
    ``target`` of its source and ``taken``, repeats counted.  NULL and empty
    texts have size 0; NULL is a source of its own.
    """
    sizes = _measured(docs, id_column, text_column, source_column)
    copies = copies_by_document(sizes, source_targets(sizes), seed).withColumnsRenamed({"source": "s", "id": "i"})
    mixed = sizes.join(copies, sizes["source"].eqNullSafe(copies["s"]) & sizes["id"].eqNullSafe(copies["i"]))
    return mixed.select(F.col("id").alias(id_column), "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"))


def mix_documents(docs: DataFrame, seed: int = 0, id_column: str = "doc_id", text_column: str = "text",
                  source_column: str = "source") -> DataFrame:
    """The mixed corpus: every document's row as often as the mix takes it, columns unchanged."""
    sizes = _measured(docs, id_column, text_column, source_column)
    copies = copies_by_document(sizes, source_targets(sizes), seed).where("copies > 0")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"),
                       docs[source_column].alias("s"), docs[id_column].alias("i"))
    taken = rows.join(copies, rows["s"].eqNullSafe(copies["source"]) & rows["i"].eqNullSafe(copies["id"]))
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")).select("row.*")


def mixed_document_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all documents: size, source size, target and words taken per document."""
    return mix_plan(read_table(spark, tables_dir, "documents"))
