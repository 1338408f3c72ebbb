"""Repeatable row selection by a hash of key text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SAMPLE_BUCKETS = 10000


def sample_key(seed: int, keys: Sequence[str]) -> Column:
    """Seed and key columns joined by '|', NULL written as empty text."""
    parts = [F.lit(str(seed))] + [F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys]
    return F.concat_ws("|", *parts)


def sample_bucket(seed: int, keys: Sequence[str]) -> Column:
    """First 8 hex digits of the key's MD5, read unsigned, modulo 10000."""
    h = F.conv(F.substring(F.md5(sample_key(seed, keys)), 1, 8), 16, 10).cast("bigint")
    return F.pmod(h, F.lit(SAMPLE_BUCKETS))


def in_keyed_sample(seed: int, keys: Sequence[str], fraction: float) -> Column:
    """True for the rows a keyed sample of ``fraction`` keeps."""
    return sample_bucket(seed, keys) < F.lit(int(round(fraction * SAMPLE_BUCKETS)))
