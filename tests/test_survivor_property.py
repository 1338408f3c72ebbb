"""The survivor choice against a brute-force sort, on generated rows with NULLs, NaN and ties."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from seaway.functions.ordering import first_per_group

keys = st.sampled_from(["a", "b", None])
numbers = st.one_of(st.none(), st.just(float("nan")), st.sampled_from([-1.5, 0.0, 2.0, 2.5]))
texts = st.one_of(st.none(), st.sampled_from(["", " x", "X", "x", "É", "z"]))
rows = st.lists(st.tuples(keys, numbers, texts, numbers), min_size=1, max_size=25)


def order_key(value):
    """Ascending with NULLs last and NaN above every number; text by code point."""
    if value is None:
        return (2, 0)
    if isinstance(value, float) and math.isnan(value):
        return (1, 0)
    return (0, value)


def brute_force(data):
    best = {}
    for row in data:
        k = row[0]
        rank = tuple(order_key(v) for v in row[1:])
        if k not in best or rank < best[k][0]:
            best[k] = (rank, row)
    return {k: r for k, (_, r) in best.items()}


def same_value(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows)
def test_first_per_group_matches_brute_force(spark, data):
    df = spark.createDataFrame(data, "k string, x double, t string, y double")
    got = {r.k: tuple(r) for r in first_per_group(df, ["k"], ["x", "t", "y"]).collect()}
    want = brute_force(data)
    assert got.keys() == want.keys()
    for k in want:
        assert all(same_value(a, b) for a, b in zip(got[k], want[k])), (got[k], want[k])
