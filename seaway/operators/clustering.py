"""Movement clustering: eligible reports, standardisation, K-Means, scoring, silhouette.

Models stay small (four means, four deviations, k centres), so they are held
on the driver and applied as column expressions: scoring every report is a
map-only projection inside whole-stage code generation, with no join and no
Python in the data path.  Fitting uses MLlib's K-Means on the training sample.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seaway.functions import duckdb_sql as _sql
from seaway.operators.sampling import SAMPLE_FRACTION, SAMPLE_KEYS, SAMPLE_SEED, keyed_sample
from seaway.schema import MOVEMENT_FEATURES

# Highest speed over ground that counts as plausible movement, in knots.
MAX_MOVEMENT_SOG = 50.0
K = 4
KMEANS_SEED = 42
KMEANS_MAX_ITER = 20
KMEANS_TOL = 1e-4

Scaling = Mapping[str, tuple[float, float]]
Centres = Sequence[tuple[int, Sequence[float]]]


def z_name(feature: str) -> str:
    return f"{feature}_z"


def complete_condition(cols: Sequence[str] = MOVEMENT_FEATURES) -> Column:
    """No NULL or NaN in any of ``cols``."""
    ok = F.lit(True)
    for c in cols:
        ok = ok & F.col(c).isNotNull() & ~F.isnan(c)
    return ok


def plausible_condition(max_sog: float = MAX_MOVEMENT_SOG) -> Column:
    """Speed in [0, max_sog], course in [0, 360] and a valid position, bounds included."""
    return (
        F.col("sog").between(0.0, max_sog)
        & F.col("cog").between(0.0, 360.0)
        & F.col("latitude").between(-90.0, 90.0)
        & F.col("longitude").between(-180.0, 180.0)
    )


def eligible_condition() -> Column:
    """Complete and plausible movement.

    A plain conjunction of comparisons, so the NULL checks and ranges reach
    the Parquet reader and skip row groups.
    """
    return plausible_condition() & complete_condition()


def select_movement(df: DataFrame) -> DataFrame:
    """The movement columns: mmsi, timestamp (the parsed report time) and the four features."""
    return df.select(*movement_columns())


def drop_incomplete(df: DataFrame, cols: Sequence[str] = MOVEMENT_FEATURES) -> DataFrame:
    """Rows with no NULL or NaN feature; a NULL timestamp is kept."""
    return df.where(complete_condition(cols))


def filter_plausible_movement(df: DataFrame, max_sog: float = MAX_MOVEMENT_SOG) -> DataFrame:
    """Rows whose speed, course and position are plausible for clustering."""
    return df.where(plausible_condition(max_sog))


def movement_columns() -> list[Column]:
    return [F.col("mmsi"), F.col("base_date_time_ts").alias("timestamp")] + [
        F.col(c) for c in MOVEMENT_FEATURES
    ]


def ml_eligible_reports(store: DataFrame) -> DataFrame:
    """Movement columns of the cleaned rows fit for clustering; NULL times are kept."""
    return select_movement(filter_plausible_movement(drop_incomplete(store)))


def assemble_features(df: DataFrame, cols: Sequence[str] = MOVEMENT_FEATURES,
                      output: str = "features") -> DataFrame:
    """Pack feature columns into one ML vector column, skipping rows with a missing value."""
    from pyspark.ml.feature import VectorAssembler

    return VectorAssembler(inputCols=list(cols), outputCol=output, handleInvalid="skip").transform(df)


def training_reports(store: DataFrame, fraction: float = SAMPLE_FRACTION,
                     seed: int = SAMPLE_SEED) -> DataFrame:
    """Eligible rows whose store row falls in the keyed sample."""
    return ml_eligible_reports(keyed_sample(store, SAMPLE_KEYS, fraction, seed))


def fit_feature_scaling(train: DataFrame) -> DataFrame:
    """Mean and sample deviation of each feature (deviation 0 for a single row)."""
    aggs = []
    for i, c in enumerate(MOVEMENT_FEATURES):
        aggs += [F.avg(c).alias(f"m{i}"), F.coalesce(F.stddev_samp(c), F.lit(0.0)).alias(f"s{i}")]
    wide = train.agg(*aggs)
    rows = [
        F.struct(F.lit(c).alias("feature"), F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("std"))
        for i, c in enumerate(MOVEMENT_FEATURES)
    ]
    return wide.select(F.inline(F.array(*rows)))


def load_scaling(scaling: DataFrame) -> dict[str, tuple[float, float]]:
    """The scaling table as {feature: (mean, std)}; it holds one row per feature."""
    rows = scaling.where(F.col("feature").isin(*MOVEMENT_FEATURES)).collect()
    model = {r["feature"]: (r["mean"], r["std"]) for r in rows}
    lacking = [c for c in MOVEMENT_FEATURES if c not in model]
    if lacking:
        raise ValueError(f"feature scaling lacks {lacking}")
    return model


def load_centres(centres: DataFrame) -> list[tuple[int, list[float]]]:
    """Stored centres as [(cluster_id, [longitude, latitude, sog, cog])], by cluster_id."""
    rows = centres.collect()
    if len({r["cluster_id"] for r in rows}) < len(rows):
        raise ValueError("centre table repeats a cluster id")
    return sorted((int(r["cluster_id"]), [float(r[c]) for c in MOVEMENT_FEATURES]) for r in rows)


def standardized(feature: str, scaling: Scaling) -> Column:
    mean, std = scaling[feature]
    if std == 0:
        return F.lit(0.0)
    return (F.col(feature) - F.lit(mean)) / F.lit(std)


def standardize_features(df: DataFrame, scaling: Scaling, keep: Sequence[str] = ()) -> DataFrame:
    """Add z-scores of the features; ``keep`` lists the other columns to carry."""
    return df.select(*keep, *[standardized(c, scaling).alias(z_name(c)) for c in MOVEMENT_FEATURES])


def squared_distance(centre: Sequence[float]) -> Column:
    d = F.lit(0.0)
    for c, v in zip(MOVEMENT_FEATURES, centre):
        diff = F.col(z_name(c)) - F.lit(float(v))
        d = d + diff * diff
    return d


def nearest_centre(centres: Centres) -> Column:
    """cluster_id of the nearest centre in Euclidean distance; ties go to the smaller id."""
    if not centres:
        raise ValueError("no centres")
    if len(centres) == 1:
        return F.lit(int(centres[0][0])).cast("bigint")
    candidates = [F.struct(squared_distance(v).alias("d"), F.lit(int(i)).cast("bigint").alias("id"))
                  for i, v in centres]
    return F.least(*candidates)["id"]


def score_reports(eligible: DataFrame, scaling: Scaling, centres: Centres,
                  label: str = "vessel_cluster") -> DataFrame:
    """Eligible rows with the id of their nearest centre in standardised space."""
    keep = eligible.columns
    z = standardize_features(eligible, scaling, keep)
    return z.select(*keep, nearest_centre(centres).alias(label))


def cluster_counts(labelled: DataFrame, label: str = "vessel_cluster",
                   name: str = "observation_count") -> DataFrame:
    return labelled.groupBy(label).agg(F.count(F.lit(1)).alias(name))


def cluster_profiles(labelled: DataFrame, label: str = "vessel_cluster") -> DataFrame:
    """Mean speed, course and position per cluster, in original units."""
    return labelled.groupBy(label).agg(
        F.avg("sog").alias("avg_sog"), F.avg("cog").alias("avg_cog"),
        F.avg("latitude").alias("avg_latitude"), F.avg("longitude").alias("avg_longitude"),
    )


def silhouette(z: DataFrame, label: str = "vessel_cluster") -> DataFrame:
    """Mean silhouette with squared Euclidean distance, computed exactly without pairs.

    For squared Euclidean distance the summed distance from a point x to a
    cluster C is n_C |x|^2 - 2 x.S_C + Q_C, with S_C the sum of C's points and
    Q_C the sum of their squared norms.  So one aggregation gives the k
    cluster summaries and a second, map-side pass scores every point.
    """
    zc = [z_name(c) for c in MOVEMENT_FEATURES]
    norm = sum((F.col(c) * F.col(c) for c in zc[1:]), F.col(zc[0]) * F.col(zc[0]))
    stats_rows = (
        z.groupBy(label)
        .agg(F.count(F.lit(1)).alias("n"), F.sum(norm).alias("q"), *[F.sum(c).alias(c) for c in zc])
        .collect()  # one row per cluster
    )
    if len(stats_rows) < 2:
        return z.agg(F.count(F.lit(1)).alias("points"), F.lit(None).cast("double").alias("silhouette"))
    stats = {r[label]: r for r in stats_rows}

    def summed(r) -> Column:
        dot = sum((F.col(c) * F.lit(float(r[c])) for c in zc[1:]), F.col(zc[0]) * F.lit(float(r[zc[0]])))
        return F.lit(float(r["n"])) * norm - F.lit(2.0) * dot + F.lit(float(r["q"]))

    own_n = F.lit(None).cast("double")
    a = F.lit(None).cast("double")
    for cid, r in stats.items():
        is_own = F.col(label) == F.lit(cid)
        own_n = F.when(is_own, F.lit(float(r["n"]))).otherwise(own_n)
        a = F.when(is_own, summed(r) / F.lit(max(float(r["n"]) - 1.0, 1.0))).otherwise(a)
    b = None
    for cid, r in stats.items():
        mean_d = F.when(F.col(label) != F.lit(cid), summed(r) / F.lit(float(r["n"])))
        b = mean_d if b is None else F.least(b, mean_d)
    scored = z.select(own_n.alias("_n"), F.greatest(a, F.lit(0.0)).alias("_a"),
                      F.greatest(b, F.lit(0.0)).alias("_b"))
    scored = scored.select(
        F.when(F.col("_n") <= 1, F.lit(0.0))
        .when((F.col("_a") == 0) & (F.col("_b") == 0), F.lit(0.0))
        .otherwise((F.col("_b") - F.col("_a")) / F.greatest(F.col("_a"), F.col("_b")))
        .alias("s")
    )
    return scored.agg(F.count(F.lit(1)).alias("points"), F.avg("s").alias("silhouette"))


def distinct_points_at_least(df: DataFrame, columns: Sequence[str], k: int) -> bool:
    """True when ``df`` holds at least ``k`` distinct points; reads only until it finds them."""
    return df.select(*columns).distinct().limit(k).count() >= k


def fit_kmeans(train_z: DataFrame, k: int = K, seed: int = KMEANS_SEED,
               max_iter: int = KMEANS_MAX_ITER, tol: float = KMEANS_TOL) -> list[tuple[int, list[float]]]:
    """Fit K-Means on standardised features; centres numbered by ascending longitude_z.

    Raises ValueError when the training set has fewer than ``k`` distinct points.
    """
    from pyspark.ml.clustering import KMeans

    zc = [z_name(c) for c in MOVEMENT_FEATURES]
    if not distinct_points_at_least(train_z, zc, k):
        raise ValueError(f"training set has fewer than {k} distinct points; cannot fit {k} clusters")
    vectors = assemble_features(train_z.select(*zc), zc).select("features").persist()
    try:
        model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol,
                       distanceMeasure="euclidean", featuresCol="features").fit(vectors)
        centres = [list(map(float, c)) for c in model.clusterCenters()]
    finally:
        vectors.unpersist()
    centres.sort(key=lambda v: tuple(v))
    return [(i, v) for i, v in enumerate(centres)]


def moved_centres(train_z: DataFrame, centres: Centres, max_iter: int = KMEANS_MAX_ITER, tol: float = KMEANS_TOL) -> Centres:
    """Centres after moving each to the mean of its nearest rows until none moves more than ``tol``.

    A centre without rows stays where it is.
    """
    means = [F.avg(z_name(c)) for c in MOVEMENT_FEATURES]
    for _ in range(max_iter):
        found = {r[0]: list(r[1:]) for r in train_z.groupBy(nearest_centre(centres).alias("id")).agg(*means).collect()}
        after = [(i, found.get(i, list(v))) for i, v in centres]
        still = all(math.dist(v, w) <= tol for (_, v), (_, w) in zip(centres, after, strict=True))
        centres = after
        if still:
            break
    return centres


def keep_ids(centres: Centres, stored: Centres) -> Centres:
    """Give ``centres`` the ids of ``stored`` by the pairing with the smallest sum of squared distances.

    On a tie every centre keeps its own id.  The work doubles with every
    cluster, which is no matter for the few that movement has.
    """
    ids = [i for i, _ in stored]
    cost = [[math.dist(v, w) ** 2 for _, w in stored] for _, v in centres]
    # Cheapest way to pair the first centres with each set of stored ones, a bit for each.
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for row in cost:
        after: dict[int, tuple[float, list[int]]] = {}
        for used, (total, pairs) in best.items():
            for j, c in enumerate(row):
                new = used | 1 << j
                if new != used and (new not in after or total + c < after[new][0]):
                    after[new] = (total + c, [*pairs, j])
        best = after
    total, pairs = best[(1 << len(ids)) - 1]
    if sum(cost[j][j] for j in range(len(ids))) <= total:
        pairs = list(range(len(ids)))
    return sorted((ids[j], v) for j, (_, v) in zip(pairs, centres, strict=True))



def cluster_daily_mix(labelled: DataFrame, label: str = "vessel_cluster") -> DataFrame:
    """Per report date and cluster: reports and their share of the date's labelled reports.

    Reports without a time have no date and are left out.  The share is a
    window over the small per-date aggregate, not over the reports.
    """
    counts = (labelled.where(F.col("timestamp").isNotNull())
              .groupBy(F.to_date("timestamp").alias("date"), label)
              .agg(F.count(F.lit(1)).alias("reports")))
    per_date = Window.partitionBy("date")
    return counts.withColumn("share", F.col("reports") / F.sum("reports").over(per_date))


def vessel_main_cluster(labelled: DataFrame, label: str = "vessel_cluster") -> DataFrame:
    """Per vessel the cluster that holds most of its reports, the smaller id on a tie, and its share of them."""
    counts = labelled.groupBy("mmsi", label).agg(F.count(F.lit(1)).alias("n"))
    most = F.max(F.struct("n", (-F.col(label)).alias("smaller")))
    return counts.groupBy("mmsi").agg(most.alias("most"), F.sum("n").alias("reports")).select(
        "mmsi", (-F.col("most.smaller")).alias(label), "reports", (F.col("most.n") / F.col("reports")).alias("share"))


# DuckDB statements of the clustering results over stored models, used by the tests.
ELIGIBLE_CONDITION_SQL = (
    "longitude IS NOT NULL AND latitude IS NOT NULL AND sog IS NOT NULL AND cog IS NOT NULL "
    "AND NOT isnan(longitude) AND NOT isnan(latitude) AND NOT isnan(sog) AND NOT isnan(cog) "
    "AND sog BETWEEN 0 AND 50 AND cog BETWEEN 0 AND 360 AND latitude BETWEEN -90 AND 90 "
    "AND longitude BETWEEN -180 AND 180"
)
ELIGIBLE_REPORTS_SQL = (
    "SELECT mmsi, base_date_time_ts AS timestamp, longitude, latitude, sog, cog FROM position_store "
    f"WHERE {ELIGIBLE_CONDITION_SQL}"
)
TRAINING_REPORTS_SQL = f"{ELIGIBLE_REPORTS_SQL} AND {_sql.KEYED_SAMPLE_CONDITION_SQL}"
TRAINING_SCALING_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, avg({c}) AS mean, coalesce(stddev_samp({c}), 0) AS std "
    f"FROM ({TRAINING_REPORTS_SQL}) t"
    for c in MOVEMENT_FEATURES
)


def _z_sql(c: str) -> str:
    mean = f"(SELECT mean FROM feature_scaling WHERE feature = '{c}')"
    std = f"(SELECT std FROM feature_scaling WHERE feature = '{c}')"
    return f"CASE WHEN {std} = 0 THEN 0.0 ELSE ({c} - {mean}) / {std} END"


def _z_select(source: str) -> str:
    return (f"SELECT *, {_z_sql('longitude')} AS longitude_z, {_z_sql('latitude')} AS latitude_z, "
            f"{_z_sql('sog')} AS sog_z, {_z_sql('cog')} AS cog_z FROM ({source}) e")


def _labelled_sql(source: str) -> str:
    dist = ("(z.longitude_z - c.longitude) ^ 2 + (z.latitude_z - c.latitude) ^ 2 "
            "+ (z.sog_z - c.sog) ^ 2 + (z.cog_z - c.cog) ^ 2")
    return f"""
SELECT z.* EXCLUDE (rid), (SELECT c.cluster_id FROM cluster_centres c
                           ORDER BY {dist}, c.cluster_id LIMIT 1) AS vessel_cluster
FROM (SELECT *, row_number() OVER () AS rid FROM ({_z_select(source)}) s) z
"""


STANDARDIZED_FEATURES_SQL = (
    f"SELECT mmsi, timestamp, longitude_z, latitude_z, sog_z, cog_z FROM ({_z_select(ELIGIBLE_REPORTS_SQL)}) z"
)
STORED_MODEL_LABELS_SQL = (
    "SELECT mmsi, timestamp, longitude, latitude, sog, cog, vessel_cluster "
    f"FROM ({_labelled_sql(ELIGIBLE_REPORTS_SQL)}) l"
)
STORED_MODEL_COUNTS_SQL = (
    f"SELECT vessel_cluster, count(*) AS observation_count FROM ({STORED_MODEL_LABELS_SQL}) l GROUP BY 1"
)
TRAINING_LABELS_SQL = _labelled_sql(TRAINING_REPORTS_SQL)
TRAINING_CLUSTER_SIZES_SQL = (
    f"SELECT vessel_cluster, count(*) AS observations FROM ({TRAINING_LABELS_SQL}) l GROUP BY 1 ORDER BY 1"
)
TRAINING_CLUSTER_PROFILES_SQL = (
    "SELECT vessel_cluster, avg(sog) AS avg_sog, avg(cog) AS avg_cog, avg(latitude) AS avg_latitude, "
    f"avg(longitude) AS avg_longitude FROM ({TRAINING_LABELS_SQL}) l GROUP BY 1"
)
TRAINING_SILHOUETTE_SQL = f"""
WITH l AS (SELECT row_number() OVER () AS pid, * FROM ({TRAINING_LABELS_SQL}) x),
d AS (
  SELECT p.pid, p.vessel_cluster AS own, q.vessel_cluster AS other,
         sum((p.longitude_z - q.longitude_z) ^ 2 + (p.latitude_z - q.latitude_z) ^ 2
             + (p.sog_z - q.sog_z) ^ 2 + (p.cog_z - q.cog_z) ^ 2) AS total,
         count(*) FILTER (WHERE p.pid <> q.pid) AS n
  FROM l p JOIN l q ON true GROUP BY 1, 2, 3
),
s AS (
  SELECT pid,
         max(CASE WHEN other = own THEN n END) AS own_n,
         max(CASE WHEN other = own AND n > 0 THEN total / n END) AS a,
         min(CASE WHEN other <> own THEN total / n END) AS b
  FROM d GROUP BY pid
)
SELECT count(*) AS points,
       CASE WHEN (SELECT count(DISTINCT vessel_cluster) FROM l) < 2 THEN NULL ELSE
       avg(CASE WHEN own_n = 0 THEN 0.0 WHEN a = 0 AND b = 0 THEN 0.0
                ELSE (b - a) / greatest(a, b) END) END AS silhouette
FROM s
"""
VESSEL_MAIN_CLUSTER_SQL = f"""
SELECT mmsi, vessel_cluster, CAST(total AS BIGINT) AS reports, n / total AS share FROM (
  SELECT mmsi, vessel_cluster, count(*) AS n, sum(count(*)) OVER (PARTITION BY mmsi) AS total
  FROM ({STORED_MODEL_LABELS_SQL}) l GROUP BY mmsi, vessel_cluster
) c QUALIFY row_number() OVER (PARTITION BY mmsi ORDER BY n DESC, vessel_cluster) = 1
"""
PUBLISHED_CLUSTERS_SQL = f"""
WITH l AS ({STORED_MODEL_LABELS_SQL})
SELECT 'kmeans_results' AS dataset, count(*) AS row_count, count(*) AS reports FROM l
UNION ALL SELECT 'kmeans_summary', count(DISTINCT vessel_cluster), count(*) FROM l
UNION ALL SELECT 'vessel_clusters', count(DISTINCT mmsi), count(*) FROM l
"""
CLUSTER_DAILY_MIX_SQL = (
    "SELECT date, vessel_cluster, reports, reports / sum(reports) OVER (PARTITION BY date) AS share FROM ("
    "SELECT CAST(timestamp AS DATE) AS date, vessel_cluster, count(*) AS reports "
    f"FROM ({STORED_MODEL_LABELS_SQL}) l WHERE timestamp IS NOT NULL GROUP BY 1, 2) c"
)
