"""Exact rounded means against Python's Decimal arithmetic, on generated speeds."""

import math
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from seaway.functions.rounding import rounded_max, rounded_mean

speeds = st.one_of(st.none(), st.just(float("nan")),
                   st.integers(min_value=-1000, max_value=1000).map(lambda i: i / 10))
groups = st.lists(st.tuples(st.sampled_from(["a", "b"]), speeds), min_size=1, max_size=40)


def expected(values, digits):
    kept = [Decimal(repr(v)) for v in values if v is not None and not math.isnan(v)]
    if not kept:
        return None, None
    q = Decimal(1).scaleb(-digits)
    mean = (sum(kept) / len(kept)).quantize(q, rounding=ROUND_HALF_UP)
    return float(mean), float(max(kept).quantize(q, rounding=ROUND_HALF_UP))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=groups)
def test_rounded_mean_and_max_are_exact(spark, data):
    df = spark.createDataFrame(data, "k string, sog double")
    got = {r.k: (r.m, r.x) for r in
           df.groupBy("k").agg(rounded_mean("sog", 2).alias("m"), rounded_max("sog", 1).alias("x")).collect()}
    for k in {k for k, _ in data}:
        values = [v for kk, v in data if kk == k]
        mean, _ = expected(values, 2)
        _, top = expected(values, 1)
        assert got[k] == (mean, top), (k, values, got[k])


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(before=st.integers(min_value=1, max_value=400), kept=st.floats(min_value=0, max_value=1))
def test_percentage_removed_rounds_half_up(spark, before, kept):
    from pyspark.sql import functions as F

    from seaway.operators.audit import cleaning_audit_total

    after = int(before * kept)
    raw = spark.range(before).select(F.lit("ais-2025-05-01.csv").alias("source_file"))
    cleaned = spark.range(after).select(F.lit("ais-2025-05-01.csv").alias("source_file"))
    row = cleaning_audit_total(raw, cleaned).first()
    want = (Decimal(100) * (before - after) / Decimal(before)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    assert (row.rows_before, row.rows_after, row.rows_removed) == (before, after, before - after)
    assert row.pct_removed == float(want)
