"""Samples of report tables.

A keyed sample keeps a row when a hash of its key text falls in the first
``fraction`` of 10000 buckets, so the same rows are chosen whatever the
partitioning, run or engine.  A sample of fixed size takes the smallest hashes
instead, so small tables give as many rows as large ones.  A random sample is Spark's seeded Bernoulli
sample; it is cheaper but changes with partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seaway.functions import duckdb_sql as _sql
from seaway.functions.hashing import in_keyed_sample, sample_key

SAMPLE_SEED = 42
SAMPLE_FRACTION = 0.01
SAMPLE_SIZE = 1000
SAMPLE_KEYS = ("mmsi", "base_date_time", "source_file")


def keyed_sample(
    df: DataFrame,
    keys: Sequence[str] = SAMPLE_KEYS,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Rows whose key hash falls in the sample; rows are unchanged."""
    return df.where(in_keyed_sample(seed, keys, fraction))


def random_sample(df: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """Seeded Bernoulli sample without replacement."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def fixed_size_sample(df: DataFrame, size: int = SAMPLE_SIZE, keys: Sequence[str] = SAMPLE_KEYS,
                      seed: int = SAMPLE_SEED) -> DataFrame:
    """The ``size`` rows whose key text has the smallest digests, or all rows of a smaller table.

    Neither order nor partitioning of the input matters, and a row more in the
    table changes at most one row of the sample.
    """
    return df.orderBy(F.md5(sample_key(seed, keys)), *(F.asc_nulls_last(k) for k in keys)).limit(size)


# DuckDB statement of the keyed sample of the store, used by the tests.
KEYED_STORE_SAMPLE_SQL = (
    f"SELECT {_sql.STORE_COLUMNS_SQL} FROM position_store WHERE {_sql.KEYED_SAMPLE_CONDITION_SQL}"
)
FIXED_SIZE_STORE_SAMPLE_SQL = (
    f"SELECT {_sql.STORE_COLUMNS_SQL} FROM position_store ORDER BY "
    "md5('42|' || coalesce(mmsi, '') || '|' || coalesce(base_date_time, '') || '|' || coalesce(source_file, '')), "
    "mmsi NULLS LAST, base_date_time NULLS LAST, source_file NULLS LAST LIMIT 1000"
)
