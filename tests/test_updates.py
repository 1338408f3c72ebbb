"""Marts updated load by load, refitted clusters and samples of fixed size."""

import datetime as dt
import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from seaway.operators import clustering, profiling, sampling, stored_marts, traffic
from seaway.plans import clustering as cluster_job
from seaway.plans import jobs, marts, profiles
from seaway.schema import STORE_COLUMNS
from seaway.sources.published import published_table
from seaway.sources.tables import read_table

KEYS = {"daily_traffic": ["date"], "hourly_traffic": ["hour"], "geographic_traffic": ["latitude_zone", "longitude_zone"]}


@pytest.fixture(scope="module")
def store(spark, tables_odd):
    return read_table(spark, tables_odd, "position_store").select(*STORE_COLUMNS)


@pytest.mark.parametrize("data", ["odd", "sf0.01"])
def test_updated_marts_equal_marts_of_all_reports(spark, tables_odd, tables_sf001, data):
    tables_dir = tables_odd if data == "odd" else tables_sf001
    got = jobs.update_traffic_marts(spark, tables_dir).collect()
    everything = read_table(spark, tables_dir, "position_store")
    for name, keys in KEYS.items():
        want = {tuple(r[k] for k in keys): r for r in getattr(traffic, name)(everything, exact=True).collect()}
        found = {tuple(r[k] for k in keys): r for r in got if r["mart"] == name}
        assert set(found) == set(want)
        for key, r in want.items():
            same = [(x["total_records"], x["avg_speed_knots"]) for x in (r, found[key])]
            assert same[0] == same[1]
            assert abs(found[key]["unique_vessels"] - r["unique_vessels"]) <= 0.15 * r["unique_vessels"]


def test_dividing_reports_into_loads_changes_nothing(spark, store, tmp_path):
    parts = [store.where(F.pmod(F.xxhash64("mmsi", "base_date_time"), F.lit(3)) == i) for i in range(3)]
    for i, part in enumerate(parts):
        several = marts.add_load_to_marts(spark, part, f"load {i}", f"{tmp_path}/several")
    again = marts.add_load_to_marts(spark, parts[0], "load 0", f"{tmp_path}/several")
    once = marts.add_load_to_marts(spark, store, "all", f"{tmp_path}/once")
    exact = [c for c in once.columns if c != "unique_vessels"]
    assert several.select(exact).exceptAll(once.select(exact)).isEmpty() and several.count() == once.count()
    assert again.exceptAll(several).isEmpty()
    assert published_table(spark, f"{tmp_path}/several", marts.LOADS).count() == 3


@pytest.mark.parametrize("data", ["odd", "sf0.01"])
def test_updated_profile_equals_distinct_counts_of_all_reports(spark, tables_odd, tables_sf001, data):
    tables_dir = tables_odd if data == "odd" else tables_sf001
    everything = read_table(spark, tables_dir, "position_store").select(*STORE_COLUMNS)
    want = everything.agg(*[f(c).alias(f"{c} {n}") for c in STORE_COLUMNS for n, f in
                            (("nulls", lambda c: F.count_if(F.col(c).isNull())), ("distinct", F.count_distinct))]).first().asDict()
    got = jobs.update_column_profile(spark, tables_dir).collect()
    assert {f"{r['column_name']} {n}": r[c] for r in got for n, c in (("nulls", "null_count"), ("distinct", "distinct_count"))} == want


def test_profile_knows_loads_that_repeat(spark, store, tmp_path):
    first = profiles.add_load_to_profile(spark, store, "one", str(tmp_path)).collect()
    assert sorted(profiles.add_load_to_profile(spark, store, "one", str(tmp_path)).collect()) == sorted(first)
    empty = profiling.exact_text_profile(store.limit(0)).collect()
    assert sorted(tuple(r) for r in empty) == sorted((c, 0, 0) for c in STORE_COLUMNS)


def test_empty_load_makes_empty_marts(spark, store):
    assert stored_marts.marts_from_parts(stored_marts.mart_parts(store.limit(0))).isEmpty()


def test_refit_equals_plain_rounds(spark, tables_odd, tmp_path):
    scaling, stored = jobs._stored_model(spark, tables_odd)
    everything = read_table(spark, tables_odd, "position_store").select(*STORE_COLUMNS)
    z = np.array(clustering.standardize_features(clustering.ml_eligible_reports(everything), scaling).collect())
    centres = np.array([v for _, v in stored])
    for _ in range(20):
        nearest = ((z[:, None] - centres) ** 2).sum(2).argmin(1)
        moved = np.array([z[nearest == i].mean(0) if (nearest == i).any() else centres[i] for i in range(len(centres))])
        done = np.sqrt(((moved - centres) ** 2).sum(1)).max() <= 1e-4
        centres = moved
        if done:
            break
    order = min(itertools.permutations(range(len(centres))),
                key=lambda p: sum(math.dist(centres[i], stored[j][1]) ** 2 for i, j in enumerate(p)))
    got = {r["cluster_id"]: r for r in cluster_job.refit_clusters(spark, everything, scaling, stored, str(tmp_path)).collect()}
    sizes = np.bincount(((z[:, None] - centres) ** 2).sum(2).argmin(1), minlength=len(centres))
    for i, j in enumerate(order):
        r = got[stored[j][0]]
        assert np.allclose([r["longitude"], r["latitude"], r["sog"], r["cog"]], centres[i]) and r["size"] == sizes[i]
        assert math.isclose(r["moved"], math.dist(centres[i], stored[j][1]), abs_tol=1e-9)
    assert published_table(spark, str(tmp_path), cluster_job.CENTRES).count() == len(stored)


def test_ids_follow_the_nearest_pairing():
    stored = [(3, [0.0, 0.0]), (5, [10.0, 0.0]), (9, [0.0, 10.0])]
    swapped = [(3, [9.0, 0.0]), (5, [0.0, 9.0]), (9, [1.0, 0.0])]
    assert clustering.keep_ids(swapped, stored) == [(3, [1.0, 0.0]), (5, [9.0, 0.0]), (9, [0.0, 9.0])]
    alike = [(3, [5.0, 5.0]), (5, [5.0, 5.0]), (9, [5.0, 5.0])]
    assert clustering.keep_ids(alike, stored) == alike


def test_fixed_sample_ignores_partitioning(spark, store):
    first, other = (sampling.fixed_size_sample(x, 100) for x in (store.repartition(7, "sog"), store.coalesce(1).orderBy("cog")))
    assert first.count() == 100 and first.exceptAll(other).isEmpty()
    late = store.limit(1).withColumn("base_date_time", F.lit("later")).withColumn("loaded_at", F.lit(dt.datetime(2030, 1, 1)))
    assert sampling.fixed_size_sample(store.union(late.select(store.columns)), 100).exceptAll(first).count() <= 1
    assert sampling.fixed_size_sample(store.limit(5)).count() == 5
