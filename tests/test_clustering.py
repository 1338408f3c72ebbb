"""K-Means fitting laws, nearest-centre scoring and silhouette against brute force."""

import itertools

import pytest
from pyspark.sql import functions as F

from seaway.operators import clustering as ml
from seaway.plans import clustering as cluster_job
from seaway.plans import jobs
from seaway.schema import MOVEMENT_FEATURES, STORE_COLUMNS
from seaway.sources.tables import read_table

Z = [ml.z_name(c) for c in MOVEMENT_FEATURES]


def _store(spark, tables):
    return read_table(spark, tables, "position_store").select(*STORE_COLUMNS)


def test_fitted_centres_laws(spark, tables_sf001):
    centres = jobs.fit_kmeans_centres(spark, tables_sf001).orderBy("cluster_id").collect()
    train = ml.training_reports(_store(spark, tables_sf001))
    assert [c.cluster_id for c in centres] == [0, 1, 2, 3]
    assert all(c.size > 0 for c in centres) and sum(c.size for c in centres) == train.count()
    lons = [c.longitude for c in centres]
    assert lons == sorted(lons)


def test_labelled_reports_laws(spark, tables_sf001):
    store = _store(spark, tables_sf001)
    out = jobs.cluster_reports_kmeans(spark, tables_sf001)
    eligible = ml.ml_eligible_reports(store)
    assert out.drop("vessel_cluster").exceptAll(eligible).count() == 0
    assert out.count() == eligible.count()
    # Rows with equal features share a cluster.
    assert out.groupBy(*MOVEMENT_FEATURES).agg(F.countDistinct("vessel_cluster").alias("k")) \
        .where("k > 1").count() == 0
    assert out.select("vessel_cluster").distinct().count() <= 4


def test_too_few_points_fail_clearly(spark):
    # Made-up training set with only two distinct points.
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 0.0)] * 5 + [(1.0, 1.0, 1.0, 1.0)] * 5,
                               ", ".join(f"{z} double" for z in Z))
    with pytest.raises(ValueError, match="fewer than 4 distinct points"):
        ml.fit_kmeans(df, k=4)


def test_nearest_centre_ties_go_to_smaller_id(spark):
    centres = [(0, [1.0, 0.0, 0.0, 0.0]), (1, [-1.0, 0.0, 0.0, 0.0]), (2, [5.0, 5.0, 5.0, 5.0])]
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 0.0), (-0.9, 0.0, 0.0, 0.0), (4.0, 4.0, 4.0, 4.0)],
                               ", ".join(f"{z} double" for z in Z))
    got = [r[0] for r in df.select(ml.nearest_centre(centres)).collect()]
    assert got == [0, 1, 2]


def test_zero_deviation_standardises_to_zero(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0, 4.0)], "longitude double, latitude double, sog double, cog double")
    scaling = ml.load_scaling(ml.fit_feature_scaling(df))
    assert all(std == 0.0 for _, std in scaling.values())
    row = ml.standardize_features(df, scaling).first()
    assert tuple(row) == (0.0, 0.0, 0.0, 0.0)


def brute_silhouette(points):
    """Mean silhouette by the definition, with squared Euclidean distance."""
    def d(p, q):
        return sum((a - b) ** 2 for a, b in zip(p[0], q[0]))
    labels = {p[1] for p in points}
    if len(labels) < 2:
        return None
    total = 0.0
    for i, p in enumerate(points):
        own = [q for j, q in enumerate(points) if j != i and q[1] == p[1]]
        if not own:
            continue
        a = sum(d(p, q) for q in own) / len(own)
        b = min(sum(d(p, q) for q in points if q[1] == lab) / sum(1 for q in points if q[1] == lab)
                for lab in labels if lab != p[1])
        total += 0.0 if a == 0 and b == 0 else (b - a) / max(a, b)
    return total / len(points)


def test_silhouette_matches_brute_force(spark):
    # Made-up points in three groups, one of them a single point.
    coords = [(x, y, 0.5 * x, -y) for x, y in itertools.product([0.0, 0.3, 4.0], [0.0, 1.0])]
    points = [(c, 0 if c[0] < 1 else 1) for c in coords] + [((10.0, 10.0, 10.0, 10.0), 2)]
    df = spark.createDataFrame([(*c, lab) for c, lab in points],
                               ", ".join(f"{z} double" for z in Z) + ", vessel_cluster long")
    got = ml.silhouette(df).first()
    assert got.points == len(points)
    assert abs(got.silhouette - brute_silhouette(points)) < 1e-9


def test_single_cluster_silhouette_is_null(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 0.0, 1), (1.0, 0.0, 0.0, 0.0, 1)],
                               ", ".join(f"{z} double" for z in Z) + ", vessel_cluster long")
    assert ml.silhouette(df).first().silhouette is None


def test_stored_model_scoring_counts(spark, tables_sf001):
    scored = jobs.score_reports_stored_model(spark, tables_sf001)
    summary = jobs.cluster_summary(spark, tables_sf001)
    assert summary.agg(F.sum("observation_count")).first()[0] == scored.count()
    assert scored.count() == jobs.ml_eligible_reports(spark, tables_sf001).count()


def test_planted_groups_recovered(spark):
    # Made-up movement with four well separated groups: each fitted cluster holds one group.
    rows = []
    for g, (lon, lat, sog, cog) in enumerate([(-95.0, 27.0, 2.0, 45.0), (-90.0, 30.0, 20.0, 135.0), (-85.0, 25.0, 35.0, 225.0),
                                                (-80.0, 28.0, 10.0, 315.0)]):
        for i in range(60):
            rows.append((f"36600{g}{i:03d}", "2025-05-01 00:00:00", lon + (i % 7) * 0.01,
                         lat + (i % 5) * 0.01, sog + (i % 3) * 0.1, cog + (i % 4) * 1.0, f"f{g}"))
    df = spark.createDataFrame(rows, "mmsi string, base_date_time string, longitude double, latitude double, "
                                     "sog double, cog double, source_file string") \
        .withColumn("base_date_time_ts", F.col("base_date_time").cast("timestamp_ntz"))
    scaling = ml.load_scaling(ml.fit_feature_scaling(df))
    z = ml.standardize_features(df, scaling, ["source_file"])
    centres = ml.fit_kmeans(z)
    labelled = z.withColumn("c", ml.nearest_centre(centres))
    assert labelled.groupBy("source_file").agg(F.countDistinct("c").alias("k")).where("k > 1").count() == 0
    assert labelled.select("c").distinct().count() == 4


def test_clustering_job_writes_outputs(spark, tables_tiny, tmp_path):
    out = str(tmp_path / "ml")
    labelled = cluster_job.cluster_reports_kmeans(spark, _store(spark, tables_tiny), out)
    counts = spark.read.option("header", True).option("inferSchema", True).csv(f"{out}/kmeans_summary")
    assert counts.agg(F.sum("observation_count")).first()[0] == labelled.count()
