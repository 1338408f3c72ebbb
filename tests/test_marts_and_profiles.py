"""Approximate counts within bounds, published marts, exports and samples."""

import glob
import math
import os

from pyspark.sql import functions as F

from seaway.operators import profiling, sampling, traffic
from seaway.plans import jobs, marts
from seaway.schema import STORE_COLUMNS
from seaway.sources.published import current_locations, published_table
from seaway.sources.tables import read_table


def _store(spark, tables):
    return read_table(spark, tables, "position_store").select(*STORE_COLUMNS)


def test_estimated_vessels_within_bound(spark, tables_sf001):
    store = _store(spark, tables_sf001)
    for build, key in [(traffic.daily_traffic, "date"), (traffic.hourly_traffic, "hour")]:
        approx = {r[key]: r.unique_vessels for r in build(store).collect()}
        exact = {r[key]: r.unique_vessels for r in build(store, exact=True).collect()}
        assert approx.keys() == exact.keys()
        for k in exact:
            assert abs(approx[k] - exact[k]) <= 0.15 * exact[k], (k, approx[k], exact[k])


def test_raw_profile_within_bound(spark, tables_sf001):
    prof = {r.column_name: r for r in jobs.profile_raw_reports(spark, tables_sf001).collect()}
    typed = jobs.typed_reports(spark, tables_sf001)
    assert len(prof) == 17 and "source_file" not in prof
    total = typed.count()
    for c, r in prof.items():
        is_double = dict(typed.dtypes)[c] == "double"
        present = typed.where(F.col(c).isNotNull() & (~F.isnan(c) if is_double else F.lit(True)))
        assert r.total_records == total
        assert r.missing == total - present.count()
        exact = present.select(c).distinct().count()
        assert abs(r.approx_distinct - exact) <= 0.15 * exact, (c, r.approx_distinct, exact)


def test_daily_and_hourly_totals_agree(spark, tables_sf001):
    store = _store(spark, tables_sf001)
    timed = store.where(F.col("base_date_time").isNotNull()).count()
    for mart in (traffic.daily_traffic(store), traffic.hourly_traffic(store)):
        assert mart.agg(F.sum("total_records")).first()[0] == timed
    cells = traffic.geographic_traffic(store).agg(F.sum("total_records")).first()[0]
    assert cells == store.where(~F.isnan("latitude") & ~F.isnan("longitude")).count()
    activity = traffic.vessel_daily_activity(store).groupBy("date").agg(F.sum("reports").alias("n"))
    daily = traffic.daily_traffic(store, exact=True).select("date", F.col("total_records").alias("n"))
    assert activity.exceptAll(daily).count() == 0


def test_cell_rounding_uses_shortest_decimal(spark):
    df = spark.createDataFrame([(29.15, -88.05, "1", 1.0), (40.05, -74.05, "2", 1.0)],
                               "latitude double, longitude double, mmsi string, sog double")
    cells = {(r.latitude_zone, r.longitude_zone) for r in traffic.geographic_traffic(df).collect()}
    assert cells == {(29.2, -88.1), (40.1, -74.1)}


def test_rounded_mean_is_exact(spark):
    # Made-up speeds whose mean is exactly on a rounding boundary: 1.005 rounds up to 1.01.
    df = spark.createDataFrame([("1", "d", 1.0), ("1", "d", 1.01), ("1", "d", float("nan")),
                                ("1", "d", None)], "mmsi string, base_date_time string, sog double")
    row = traffic.daily_traffic(df, exact=True).first()
    assert row.avg_speed_knots == 1.01 and row.total_records == 4


def test_top_vessels_tie_break(spark):
    rows = [(m, 1.0, 1.0, 1.0) for m in ["b", "a", "c"] for _ in range(2)] + [("d", 1.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "mmsi string, sog double, latitude double, longitude double")
    assert [r.mmsi for r in traffic.top_vessels(df, n=2).collect()] == ["a", "b"]


def test_published_marts(spark, tables_sf001, tmp_path):
    out = str(tmp_path / "analytics")
    counts = {r.mart: r.row_count for r in
              marts.build_traffic_marts(spark, _store(spark, tables_sf001), out).collect()}
    assert set(counts) == set(marts.MART_NAMES)
    for name in marts.MART_NAMES:
        assert len(glob.glob(os.path.join(current_locations(spark, out)[name], "part-*.parquet"))) == 1
        assert spark.table(name).count() == counts[name]
    daily = [r.date for r in published_table(spark, out, "daily_traffic").collect()]
    assert daily == sorted(daily)
    cells = [r.total_records for r in published_table(spark, out, "geographic_traffic").collect()]
    assert cells == sorted(cells, reverse=True)
    assert counts["vessel_summary"] == min(20, _store(spark, tables_sf001).select("mmsi").distinct().count())


def test_csv_export_round_trip(spark, tables_sf001, tmp_path):
    src, dst = str(tmp_path / "analytics"), str(tmp_path / "exports")
    marts.build_traffic_marts(spark, _store(spark, tables_sf001), src)
    written = {r.mart: r.rows_written for r in marts.export_marts(spark, src, dst).collect()}
    for name in marts.MART_NAMES:
        files = glob.glob(os.path.join(dst, name, "part-*.csv"))
        assert len(files) == 1
        with open(files[0], encoding="utf-8") as fh:
            lines = fh.read().splitlines()
        mart = published_table(spark, src, name)
        assert lines[0].split(",") == mart.columns
        assert len(lines) - 1 == written[name] == mart.count()
        # An empty field is NULL and a quoted empty field is empty text.
        back = (spark.read.schema(mart.schema).option("header", True).option("nullValue", "\u0001")
                .csv(os.path.join(dst, name)))
        assert [tuple(r) for r in back.collect()] == [tuple(r) for r in mart.collect()]


def test_keyed_sample_is_repeatable(spark, tables_sf001):
    store = _store(spark, tables_sf001)
    a = sampling.keyed_sample(store)
    b = sampling.keyed_sample(store.repartition(7))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_random_sample_bounds(spark, tables_sf001):
    store = _store(spark, tables_sf001)
    n = store.count()
    got = sampling.random_sample(store)
    assert abs(got.count() - 0.01 * n) <= 4 * math.sqrt(0.0099 * n)
    assert got.exceptAll(store).count() == 0


def test_describe_on_made_up_rows(spark):
    df = spark.createDataFrame([(1.0,), (3.0,), (float("nan"),), (None,)], "x double")
    r = profiling.describe_measures(df, ["x"]).first()
    assert (r.n, r.mean, r.min, r.max) == (2, 2.0, 1.0, 3.0) and abs(r.stddev - math.sqrt(2)) < 1e-12
    one = profiling.describe_measures(df.limit(1), ["x"]).first()
    assert one.n == 1 and one.stddev is None


def test_layout_and_partitions(spark, tables_tiny):
    layout = jobs.table_layout(spark, tables_tiny).collect()
    assert [r.ordinal for r in layout] == list(range(1, 21)) and all(r.nullable for r in layout)
    store = read_table(spark, tables_tiny, "position_store")
    assert 1 <= profiling.non_empty_partitions(store) <= store.rdd.getNumPartitions()
