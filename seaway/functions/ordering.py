"""Deterministic choice of one row per group.

A survivor is the first row of its group by a list of columns, each ascending
with NULLs last.  Spark orders NaN above every number and compares text by
UTF-8 bytes, which is code point order.  Taking ``min`` of a struct that puts a
NULL flag before each column expresses that order as an ordinary aggregate, so
it gets partial aggregation before the shuffle: a key held by many rows is
reduced to one row per task before any data moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def order_struct(order_cols: Sequence[str], payload: Sequence[str] = ()) -> Column:
    """Struct whose ordering is the survivor order of ``order_cols``.

    ``payload`` columns ride along after the order fields; they never decide
    a comparison unless all order fields tie.
    """
    fields = []
    for i, c in enumerate(order_cols):
        fields.append(F.col(c).isNull().alias(f"n{i}"))
        fields.append(F.col(c).alias(f"v{i}"))
    for j, c in enumerate(payload):
        fields.append(F.col(c).alias(f"p{j}"))
    return F.struct(*fields)


def first_per_group(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """One row per ``keys`` group: the first by ``order_cols``; columns keep their order.

    NULL keys group together.  Every column not in ``keys`` must be in ``order_cols``.
    """
    rest = [c for c in df.columns if c not in keys]
    missing = [c for c in rest if c not in order_cols]
    if missing:
        raise ValueError(f"columns {missing} are neither keys nor order columns")
    picked = df.groupBy(*keys).agg(F.min(order_struct(order_cols)).alias("_first"))
    index = {c: i for i, c in enumerate(order_cols)}
    return picked.select(
        *[F.col(c) if c in keys else F.col(f"_first.v{index[c]}").alias(c) for c in df.columns]
    )
