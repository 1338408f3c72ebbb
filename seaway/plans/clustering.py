"""The clustering job: fit on a keyed 1% sample, evaluate, label every eligible report."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seaway.operators import clustering as ml
from seaway.plans.reports import report
from seaway.sources.published import publish_table
from seaway.sources.sinks import register_views, write_csv

RESULTS = "kmeans_results"
CENTRES = "cluster_centres"


def fit_model(store: DataFrame, k: int = ml.K):
    """Scaling and centres fitted on the training sample, plus the persisted sample."""
    train = ml.training_reports(store).persist()
    scaling = ml.load_scaling(ml.fit_feature_scaling(train))
    train_z = ml.standardize_features(train, scaling, train.columns)
    centres = ml.fit_kmeans(train_z, k=k)
    return train, train_z, scaling, centres


def fit_kmeans_centres(spark: SparkSession, store: DataFrame, k: int = ml.K) -> DataFrame:
    """Fitted centres in standardised units with the training rows nearest to each."""
    train, train_z, scaling, centres = fit_model(store, k)
    try:
        sizes = {
            r["cluster_id"]: r["size"]
            for r in train_z.select(ml.nearest_centre(centres).alias("cluster_id"))
            .groupBy("cluster_id").agg(F.count(F.lit(1)).alias("size")).collect()
        }
    finally:
        train.unpersist()
    rows = [(int(i), *map(float, v), int(sizes.get(i, 0))) for i, v in centres]
    return spark.createDataFrame(
        rows, "cluster_id int, longitude double, latitude double, sog double, cog double, size bigint")


def cluster_reports_kmeans(spark: SparkSession, store: DataFrame, out_root: str,
                           k: int = ml.K) -> DataFrame:
    """Fit K-Means, report its quality and label every eligible report.

    Writes the labelled reports as Parquet and the per-cluster counts as a
    header CSV below ``out_root``; returns the labelled reports as written.
    """
    train, train_z, scaling, centres = fit_model(store, k)
    try:
        labelled_train = train_z.withColumn("vessel_cluster", ml.nearest_centre(centres))
        quality = ml.silhouette(labelled_train).first()
        report(f"silhouette {quality['silhouette']} over {quality['points']} training rows")
        for r in ml.cluster_counts(labelled_train, name="observations").orderBy("vessel_cluster").collect():
            report(f"training cluster {r['vessel_cluster']}: {r['observations']} rows")
        for r in ml.cluster_profiles(labelled_train).orderBy("vessel_cluster").collect():
            report(f"cluster profile {r.asDict()}")
    finally:
        train.unpersist()
    labelled = ml.score_reports(ml.ml_eligible_reports(store), scaling, centres).withColumn(
        "vessel_cluster", F.col("vessel_cluster").cast("int"))
    written = publish_table(labelled, out_root, RESULTS)
    write_csv(ml.cluster_counts(written), f"{out_root}/kmeans_summary")
    return written


def publish_cluster_datasets(spark: SparkSession, labelled: DataFrame, out_root: str) -> DataFrame:
    """Publish labelled reports, cluster sizes and each vessel's main cluster as files and SQL views.

    Labelled reports become Parquet, the two small datasets header CSV, all
    below ``out_root``, replacing earlier ones.  Returns per dataset its rows
    and the labelled reports they stand for.
    """
    results = publish_table(labelled, out_root, RESULTS)
    datasets = {RESULTS: results}
    for name, rows in {"kmeans_summary": ml.cluster_counts(results), "vessel_clusters": ml.vessel_main_cluster(results)}.items():
        write_csv(rows, f"{out_root}/{name}")
        datasets[name] = spark.read.schema(rows.schema).option("header", True).option("escape", '"').csv(f"{out_root}/{name}")
    register_views(spark, datasets)
    n = F.count(F.lit(1))
    reports = {RESULTS: n, "kmeans_summary": F.sum("observation_count"), "vessel_clusters": F.sum("reports")}
    counted = [df.agg(F.lit(name).alias("dataset"), n.alias("row_count"), F.coalesce(reports[name], F.lit(0)).alias("reports"))
               for name, df in datasets.items()]
    return counted[0].union(counted[1]).union(counted[2])


def refit_clusters(spark: SparkSession, store: DataFrame, scaling: ml.Scaling, stored: ml.Centres, root: str) -> DataFrame:
    """Move the stored centres to where today's reports lie; groups that persist keep their ids.

    Every eligible report counts.  The features are standardised and stored
    once, and each round sends one sum per cluster and task.  The new centres
    are published below ``root`` as the start of the next refit, and only once
    the fit is complete.
    """
    rows = publish_table(ml.standardize_features(ml.ml_eligible_reports(store), scaling), root, "refit_features")
    centres = ml.moved_centres(rows, stored)
    named = ml.keep_ids(centres, stored)
    sizes = {r["id"]: r["count"] for r in rows.groupBy(ml.nearest_centre(named).alias("id")).count().collect()}
    start = dict(stored)
    out = [(i, *v, sizes.get(i, 0), math.dist(v, start[i])) for i, v in named]
    return publish_table(spark.createDataFrame(
        out, "cluster_id bigint, longitude double, latitude double, sog double, cog double, size bigint, moved double"), root, CENTRES)
