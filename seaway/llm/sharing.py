"""Rows that share a key with other rows, and groups of linked nodes, without gathering a group anywhere."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CENTRE_ORDERS = 16


def shared_keys(rows: DataFrame) -> DataFrame:
    """Rows of ``key``, ``node``, ``at`` whose key more rows have, each with ``centre``, one node of its key.

    Equal rows count as one.  Keys choose centres by one of ``CENTRE_ORDERS``
    orders of the nodes, so a large group of similar nodes meets several centres,
    but not one for each key.  The rows of a key stream past in order and are
    never held together.
    """
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last row waits for the next batch, which tells whether its key goes on.
        held, held_centre, held_shares = None, 0, False
        for batch in batches:
            if not batch.num_rows:
                continue
            table = np.stack([batch.column(c).to_numpy() for c in ("key", "node", "at")])
            if held is not None:
                table = np.concatenate([held, table], axis=1)
            new = np.ones(table.shape[1], bool)
            new[1:] = (table[:, 1:] != table[:, :-1]).any(0)
            table = table[:, new]
            first = np.ones(table.shape[1], bool)
            first[1:] = table[0, 1:] != table[0, :-1]
            centres = table[1][np.maximum.accumulate(np.where(first, np.arange(len(first)), 0))]
            shares = ~first
            shares[:-1] |= ~first[1:]
            if held is not None:
                centres[: np.flatnonzero(np.append(first[1:], True))[0] + 1] = held_centre
                shares[0] |= held_shares
            held, held_centre, held_shares = table[:, -1:], centres[-1], shares[-1]
            out = np.flatnonzero(shares[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(x[out]) for x in (*table, centres)], ["key", "node", "at", "centre"])
        if held_shares:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (*held, np.array([held_centre]))], ["key", "node", "at", "centre"])

    dealt = rows.select("key", "node", rows["at"].cast("long").alias("at")).repartition("key")
    return (dealt.sortWithinPartitions("key", F.xxhash64(F.pmod("key", F.lit(CENTRE_ORDERS)), "node"), "node", "at")
            .mapInArrow(mark, "key long, node long, at long, centre long"))


def linked_groups(links: DataFrame, folder: str) -> DataFrame:
    """The smallest node that links lead to, for every node of ``a``, ``b`` links: ``node``, ``least``.

    Each round takes the least label among neighbours, then the label of that
    label, so the rounds grow slowly with the longest chain of links.  Every
    round is written below ``folder``.
    """
    spark = links.sparkSession
    links.select("a", "b").union(links.select("b", "a")).distinct().write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    labels, step = links.groupBy(F.col("a").alias("node")).agg(F.least(F.col("a"), F.min("b")).alias("least")), 0
    while True:
        labels.write.parquet(f"{folder}/labels-{step}")
        labels = spark.read.parquet(f"{folder}/labels-{step}")
        near = (links.join(labels, links["b"] == labels["node"]).groupBy("a").agg(F.min("least").alias("near")))
        nearer = labels.join(near, labels["node"] == near["a"]).select("node", F.least("least", "near").alias("next"), "least")
        jump = labels.select(F.col("node").alias("via"), F.col("least").alias("beyond"))
        after = (nearer.join(jump, nearer["next"] == jump["via"])
                 .select("node", F.least("next", "beyond").alias("least"), (F.least("next", "beyond") < F.col("least")).alias("moved")))
        step += 1
        after.write.parquet(f"{folder}/moves-{step}")
        after = spark.read.parquet(f"{folder}/moves-{step}")
        if after.where("moved").isEmpty():
            return after.select("node", "least")
        labels = after.select("node", "least")
