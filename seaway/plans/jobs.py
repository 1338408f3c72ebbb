"""Jobs over a folder of stored tables.

Each function takes the session and the folder holding the tables
(``ais_reports``, ``position_store``, ``landing_files``, ``ingest_ledger``,
``feature_scaling``, ``cluster_centres``, one Parquet dataset each) and returns
the job's result as a DataFrame.  Jobs that publish files write them below a
fresh folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from seaway.operators import audit, cleaning, clustering as ml, profiling, sampling, store as store_ops
from seaway.operators import legs, ports, register, tracks, traffic, voyages
from seaway.plans import clustering as cluster_job
from seaway.plans import batch, ingest, marts, profiles
from seaway.plans import store as store_plan
from seaway.plans.reports import report
from seaway.plans.workspace import run_folder
from seaway.schema import DOUBLE_FIELDS, FEED_FIELDS, RAW_COLUMNS, STORE_COLUMNS
from seaway.sources import landing
from seaway.sources.published import name_tables, publish_table, publish_tables
from seaway.sources.sinks import single_part, write_csv
from seaway.sources.tables import read_table

# Date range and run time of the incremental jobs over the stored feed.
FEED_START = "2025-05-01"
FEED_END = "2025-05-28"
STORE_RUN_TIME = "2025-05-29 06:00:00"


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ais_reports").select(*RAW_COLUMNS)


def _store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "position_store").select(*STORE_COLUMNS)


# Loading and planning

def select_report_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily CSV files to read from the landing listing: plain CSVs directly in the folder, any case."""
    return landing.select_report_files(read_table(spark, tables_dir, "landing_files"))


def plan_incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days in the feed's range whose file has landed but never committed a load."""
    return ingest.plan_incremental_load(
        read_table(spark, tables_dir, "landing_files"), read_table(spark, tables_dir, "ingest_ledger"),
        FEED_START, FEED_END)


def resume_interrupted_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days whose every load attempt failed or stopped, with their latest attempt, for a restart."""
    return ingest.resume_interrupted_ingest(read_table(spark, tables_dir, "ingest_ledger"))


def ingest_new_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the uncommitted landed days of the feed's range into a fresh raw table.

    The stored feed stands for the decoded landed files.  The ledger is copied
    into the run folder first, so the load can append its committed rows.
    """
    out = run_folder(spark, "ingest")
    ledger_table = f"{out}/ledger"
    read_table(spark, tables_dir, "ingest_ledger").write.parquet(ledger_table)
    return ingest.ingest_new_days(
        spark, _raw(spark, tables_dir), read_table(spark, tables_dir, "landing_files"),
        spark.read.parquet(ledger_table), f"{out}/raw", ledger_table, FEED_START, FEED_END,
        dt.datetime.fromisoformat(STORE_RUN_TIME))


def run_daily_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole batch over the stored tables; returns one row per step."""
    return batch.run_daily_batch(
        spark,
        feed=_raw(spark, tables_dir),
        listing=read_table(spark, tables_dir, "landing_files"),
        ledger=read_table(spark, tables_dir, "ingest_ledger"),
        store=_store(spark, tables_dir),
        out_root=run_folder(spark, "daily_batch"),
        start=FEED_START, end=FEED_END, run_time=STORE_RUN_TIME,
    )


# Typing, validation and cleaning of the raw feed

def typed_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw feed with measurements as doubles and codes as ints, unreadable text as NULL."""
    return cleaning.typed_reports(_raw(spark, tables_dir))


def parse_report_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report times parsed beside their text; rows with unreadable times are kept."""
    raw = _raw(spark, tables_dir).select("mmsi", "base_date_time", "source_file")
    return cleaning.with_report_time(raw)


def filter_valid_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows with a readable position inside the degree ranges."""
    return cleaning.filter_valid_position(_raw(spark, tables_dir))


def filter_valid_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows whose speed is missing or below the not-available code."""
    return cleaning.filter_valid_speed(_raw(spark, tables_dir))


def filter_valid_mmsi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows whose vessel identifier has nine characters."""
    return cleaning.filter_valid_mmsi(_raw(spark, tables_dir))


def fill_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every report's navigation status, -1 where it is missing or unreadable."""
    raw = _raw(spark, tables_dir).select("mmsi", "base_date_time", "source_file", "status")
    return cleaning.fill_status(raw)


def normalize_identity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vessel names and call signs upper-cased and trimmed."""
    raw = _raw(spark, tables_dir).select("mmsi", "base_date_time", "source_file", "vessel_name", "call_sign")
    return cleaning.normalize_identity(raw)


def dedupe_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored reports with re-delivered copies removed: one per vessel and report time."""
    return cleaning.dedupe_reports(_store(spark, tables_dir))


def dedupe_reports_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed raw reports, one per vessel, report time and file, as a per-file load keeps them."""
    return cleaning.dedupe_reports_per_file(_raw(spark, tables_dir))


def clean_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the feed, write the cleaned table in one commit and return it as written."""
    raw = _raw(spark, tables_dir)
    out = run_folder(spark, "clean_reports")
    return publish_cleaned(spark, raw, out)


def publish_cleaned(spark: SparkSession, raw: DataFrame, out_root: str) -> DataFrame:
    """Write the cleaned table in one commit, replacing the previous one, and return it.

    An empty feed is an error, so an old cleaned table is never silently
    replaced by nothing.  Row totals before and after are observed during the
    write itself, with no extra pass, and reported; ``cleaning_audit_by_file``
    breaks them down per file.
    """
    if raw.limit(1).count() == 0:
        raise ValueError("no raw reports to clean; the previous cleaned table is kept")
    before, after = Observation("feed"), Observation("cleaned")
    counted = raw.observe(before, F.count(F.lit(1)).alias("rows"))
    cleaned = cleaning.clean_reports(counted).observe(after, F.count(F.lit(1)).alias("rows"))
    written = publish_table(cleaned, out_root, "cleaned")
    n_before, n_after = before.get["rows"], after.get["rows"]
    report(f"cleaning kept {n_after} of {n_before} rows ({100.0 * (n_before - n_after) / n_before:.2f}% removed)")
    return written


def quarantine_rejected_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the feed, write the rejected raw rows as their own table beside it, return them."""
    out = run_folder(spark, "clean_reports")
    raw = _raw(spark, tables_dir)
    publish_cleaned(spark, raw, out)
    return publish_table(cleaning.quarantine_rejected_reports(raw), out, "quarantine")


def rejection_reasons_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected raw rows per file and first failed rule, to find files with bad data."""
    return audit.rejection_reasons_by_file(_raw(spark, tables_dir))


def cleaning_audit_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows before and after cleaning per daily file."""
    raw = _raw(spark, tables_dir)
    return audit.cleaning_audit_by_file(raw, cleaning.clean_reports(raw))


def cleaning_audit_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows before and after cleaning in total, with the share removed."""
    raw = _raw(spark, tables_dir)
    return audit.cleaning_audit_total(raw, cleaning.clean_reports(raw))


def duplicate_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report keys held by several stored rows, and whether those copies disagree."""
    return audit.duplicate_key_report(_store(spark, tables_dir))


def late_reports_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many reports each daily file delivers late, and how late."""
    return audit.late_reports_by_file(_raw(spark, tables_dir))


# Profiles

def profile_raw_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, missing values and estimated distinct values per column of the typed feed."""
    typed = cleaning.typed_reports(_raw(spark, tables_dir))
    return profiling.profile_table(typed, FEED_FIELDS)


def profile_reports_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact NULL and distinct counts per column of the raw text feed."""
    return profiling.exact_text_profile(_raw(spark, tables_dir))


def _report_layout(store: DataFrame) -> None:
    report(f"cleaned table schema: {store.schema.simpleString()}")
    report(f"non-empty scan partitions: {profiling.non_empty_partitions(store)}")


def inspect_cleaned_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each store column's type, exact NULL count and exact distinct count."""
    store = read_table(spark, tables_dir, "position_store")
    _report_layout(store)
    return profiling.inspect_table(store)


def null_columns_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of the store that hold NULLs, with exact counts."""
    return profiling.columns_with_nulls(read_table(spark, tables_dir, "position_store"))


def describe_sampled_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics of the eight measurements on the keyed 1% sample of the feed."""
    typed = cleaning.typed_reports(_raw(spark, tables_dir))
    return profiling.describe_measures(sampling.keyed_sample(typed), DOUBLE_FIELDS)


def describe_measures_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics of the eight measurements over the whole feed."""
    return profiling.describe_measures(cleaning.typed_reports(_raw(spark, tables_dir)), DOUBLE_FIELDS)


def table_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store's column order, names, types and nullability."""
    store = read_table(spark, tables_dir, "position_store")
    _report_layout(store)
    return profiling.table_layout(spark, store)


def preview_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten stored reports in key order, for a quick look."""
    return profiling.preview(
        _store(spark, tables_dir), 10,
        ["mmsi", "base_date_time", "longitude", "latitude", "sog", "source_file"],
        ["mmsi", "base_date_time", "source_file"])


# Samples

def sample_reports_keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed 1% sample of the store: the same rows whatever the partitioning or run."""
    return sampling.keyed_sample(_store(spark, tables_dir))


def sample_reports_random(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A seeded Bernoulli 1% sample of the store."""
    return sampling.random_sample(_store(spark, tables_dir))


def sample_reports_fixed_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A repeatable sample of exactly 1000 stored reports, or all of fewer."""
    return sampling.fixed_size_sample(_store(spark, tables_dir))


# Traffic marts

def daily_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports, estimated vessels and mean speed per report date."""
    return traffic.daily_traffic(_store(spark, tables_dir))


def daily_traffic_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports, exact vessels and mean speed per report date."""
    return traffic.daily_traffic(_store(spark, tables_dir), exact=True)


def hourly_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports, estimated vessels and mean speed per hour of day, pooled over days."""
    return traffic.hourly_traffic(_store(spark, tables_dir))


def hourly_traffic_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports, exact vessels and mean speed per hour of day, pooled over days."""
    return traffic.hourly_traffic(_store(spark, tables_dir), exact=True)


def vessel_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vessel: reports, mean and top speed, mean position."""
    return traffic.vessel_summary(_store(spark, tables_dir))


def top_vessels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vessels with most reports, as stored in the vessel mart."""
    return traffic.top_vessels(_store(spark, tables_dir))


def geographic_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports, estimated vessels and mean speed per 0.1-degree map cell, busiest first."""
    return traffic.geographic_traffic(_store(spark, tables_dir), exact=True)


def geographic_traffic_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports, exact vessels and mean speed per 0.1-degree map cell, busiest first."""
    return traffic.geographic_traffic(_store(spark, tables_dir), exact=True)


def busiest_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 busiest 0.1-degree map cells."""
    return traffic.busiest_cells(_store(spark, tables_dir))


def vessel_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vessel and report date: reports, mean and top speed."""
    return traffic.vessel_daily_activity(_store(spark, tables_dir))


def build_traffic_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build, write and register the four marts; one row per mart with its row count."""
    out = run_folder(spark, "traffic_marts")
    return marts.build_traffic_marts(spark, _store(spark, tables_dir), out)


def export_marts_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the marts and export each as one header CSV; one row per exported mart."""
    out = run_folder(spark, "mart_exports")
    marts.build_traffic_marts(spark, _store(spark, tables_dir), f"{out}/analytics")
    return marts.export_marts(spark, f"{out}/analytics", f"{out}/exports")


def _before_and_latest(store: DataFrame) -> tuple[DataFrame, DataFrame, str]:
    """Stored reports of all loads but the latest, those of the latest, and its time."""
    latest = store.agg(F.max("loaded_at").alias("latest")).first()["latest"]
    is_new = F.col("loaded_at").eqNullSafe(F.lit(latest).cast("timestamp_ntz"))
    return store.where(~is_new), store.where(is_new), str(latest)


def update_traffic_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the marts of all loads but the latest, then add the latest load to them from its own reports."""
    before, new, latest = _before_and_latest(_store(spark, tables_dir))
    root = run_folder(spark, "updated_marts")
    marts.add_load_to_marts(spark, before, f"before {latest}", root)
    return marts.add_load_to_marts(spark, new, latest, root)


def update_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the values of all loads but the latest, then bring the exact column profile up to date from the latest alone."""
    before, new, latest = _before_and_latest(_store(spark, tables_dir))
    root = run_folder(spark, "updated_profile")
    profiles.add_load_to_profile(spark, before, f"before {latest}", root)
    return profiles.add_load_to_profile(spark, new, latest, root)


# Clustering

def ml_eligible_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movement columns of stored reports complete and plausible enough to cluster."""
    return ml.ml_eligible_reports(_store(spark, tables_dir))


def fit_feature_scaling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and deviation of the four features on the keyed 1% training sample."""
    return ml.fit_feature_scaling(ml.training_reports(_store(spark, tables_dir)))


def _stored_model(spark: SparkSession, tables_dir: str):
    scaling = ml.load_scaling(read_table(spark, tables_dir, "feature_scaling"))
    centres = ml.load_centres(read_table(spark, tables_dir, "cluster_centres"))
    return scaling, centres


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible reports' features standardised with the stored scaling."""
    scaling = ml.load_scaling(read_table(spark, tables_dir, "feature_scaling"))
    eligible = ml.ml_eligible_reports(_store(spark, tables_dir))
    return ml.standardize_features(eligible, scaling, ["mmsi", "timestamp"])


def fit_kmeans_centres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four K-Means centres fitted on the standardised training sample, with their sizes."""
    return cluster_job.fit_kmeans_centres(spark, _store(spark, tables_dir))


def cluster_reports_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit K-Means on the training sample and label every eligible report."""
    out = run_folder(spark, "kmeans")
    return cluster_job.cluster_reports_kmeans(spark, _store(spark, tables_dir), out)


def refit_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refit the stored centres on all eligible reports, keeping the ids of groups that persist."""
    scaling, centres = _stored_model(spark, tables_dir)
    return cluster_job.refit_clusters(spark, _store(spark, tables_dir), scaling, centres, run_folder(spark, "refit"))


def score_reports_stored_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every eligible report labelled with its nearest stored centre, written as Parquet."""
    scaling, centres = _stored_model(spark, tables_dir)
    scored = ml.score_reports(ml.ml_eligible_reports(_store(spark, tables_dir)), scaling, centres)
    return publish_table(scored, run_folder(spark, "clusters"), "scored_reports")


def cluster_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports per stored cluster over all eligible reports, written as a header CSV."""
    scaling, centres = _stored_model(spark, tables_dir)
    scored = ml.score_reports(ml.ml_eligible_reports(_store(spark, tables_dir)), scaling, centres)
    summary = ml.cluster_counts(scored)
    out = run_folder(spark, "cluster_summary")
    write_csv(summary, out)
    return spark.read.schema("vessel_cluster bigint, observation_count bigint").option("header", True).csv(out)


def _labelled_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    scaling, centres = _stored_model(spark, tables_dir)
    train = ml.training_reports(_store(spark, tables_dir))
    z = ml.standardize_features(train, scaling, train.columns)
    return z.withColumn("vessel_cluster", ml.nearest_centre(centres))


def training_cluster_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training-sample reports per stored cluster."""
    labelled = _labelled_training(spark, tables_dir)
    return ml.cluster_counts(labelled, name="observations").orderBy("vessel_cluster")


def cluster_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean speed, course and position per stored cluster on the training sample."""
    return ml.cluster_profiles(_labelled_training(spark, tables_dir))


def silhouette_fixed_centres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean silhouette of the training sample labelled by the stored centres."""
    return ml.silhouette(_labelled_training(spark, tables_dir))


# Store maintenance

def _new_store_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_ops.stamp_loaded(cleaning.clean_reports(_raw(spark, tables_dir)), STORE_RUN_TIME)


def upsert_store_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge newly cleaned reports into the store by key, new rows replacing stored ones.

    The store is laid out in buckets of the report key, as batches keep it, so
    the merge shuffles the new rows alone.
    """
    out = run_folder(spark, "store_upsert")
    # The merge needs the new rows twice; written first, they are cleaned once.
    _new_store_rows(spark, tables_dir).write.parquet(f"{out}/new")
    new_rows = spark.read.parquet(f"{out}/new")
    store_plan.publish_store(_store(spark, tables_dir), out, "store", new_rows.count())
    return store_plan.merge_into_store(new_rows, out, "store").select(*STORE_COLUMNS)


def rebuild_store_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lay the store out by report date, then replace the dates the new batch touches."""
    out = run_folder(spark, "store_by_date")
    store_plan.layout_by_report_date(_store(spark, tables_dir), out)
    store_plan.replace_report_dates(_new_store_rows(spark, tables_dir), out)
    return spark.read.parquet(out).select(*STORE_COLUMNS)


def feed_daily_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the raw feed and summarise it by report date, with exact vessel counts."""
    return traffic.daily_traffic(cleaning.clean_reports(_raw(spark, tables_dir)), exact=True)


def vessel_track_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of an hour or more with no report from a vessel, with the positions either side."""
    return tracks.vessel_track_gaps(_store(spark, tables_dir))


def implied_speed_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive reports of a vessel too far apart for the time between them (over 50 knots)."""
    return tracks.implied_speed_outliers(_store(spark, tables_dir))


def cluster_daily_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each stored movement cluster among the labelled reports of every report date."""
    scaling, centres = _stored_model(spark, tables_dir)
    scored = ml.score_reports(ml.ml_eligible_reports(_store(spark, tables_dir)), scaling, centres)
    return ml.cluster_daily_mix(scored)


def port_dwell_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches where a vessel stayed stationary in one map cell: start, end, reports, minutes."""
    return tracks.port_dwell_times(_store(spark, tables_dir))


def vessel_voyages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vessel's trips between two stays: from where to where, how far and how long."""
    return voyages.vessel_voyages(read_table(spark, tables_dir, "voyage_reports"))


def hourly_vessel_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every vessel was at each full hour, for maps of all traffic at one moment."""
    return voyages.hourly_vessel_positions(read_table(spark, tables_dir, "voyage_reports"))


def port_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ports where vessels lie and the voyages between them, as a traffic network."""
    return ports.port_connections(vessel_voyages(spark, tables_dir))


def traffic_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hours that vessels spend in each map cell, whatever their reporting intervals."""
    return legs.traffic_density(read_table(spark, tables_dir, "voyage_reports"))


def vessel_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When, where and how closely vessels under way met."""
    return legs.vessel_encounters(read_table(spark, tables_dir, "voyage_reports"))


def vessel_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vessel's latest known identity, type and size, and when it was first and last seen."""
    return register.vessel_register(_store(spark, tables_dir))


def vessel_main_cluster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored movement cluster that holds most of each vessel's reports."""
    scaling, centres = _stored_model(spark, tables_dir)
    return ml.vessel_main_cluster(ml.score_reports(ml.ml_eligible_reports(_store(spark, tables_dir)), scaling, centres))


def publish_cluster_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label all eligible reports with the stored model and publish them, their summary and each vessel's cluster."""
    scaling, centres = _stored_model(spark, tables_dir)
    labelled = ml.score_reports(ml.ml_eligible_reports(_store(spark, tables_dir)), scaling, centres)
    return cluster_job.publish_cluster_datasets(spark, labelled, run_folder(spark, "cluster_datasets"))


def publish_sql_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the store, its marts and the stored model's clusters as lasting tables that SQL finds by name.

    Returns per table its rows and the reports they stand for, as a new session reads them.
    """
    scaling, centres = _stored_model(spark, tables_dir)
    root = run_folder(spark, "sql_tables")
    store = publish_table(_store(spark, tables_dir), root, "ais")
    labelled = publish_table(ml.score_reports(ml.ml_eligible_reports(store), scaling, centres), root, cluster_job.RESULTS)
    tables = {name: single_part(df, marts.mart_order(name)) for name, df in marts.mart_frames(store).items()}
    tables |= {"kmeans_summary": ml.cluster_counts(labelled), "vessel_clusters": ml.vessel_main_cluster(labelled)}
    publish_tables(spark, root, tables)
    session, n = spark.newSession(), F.count(F.lit(1))
    reports = {name: marts.reports_in(name) for name in marts.MART_NAMES}
    reports |= {"kmeans_summary": F.sum("observation_count"), "vessel_clusters": F.sum("reports")}
    counted = [(name, *session.table(name).agg(n, F.coalesce(reports.get(name, n), F.lit(0))).first())
               for name in name_tables(spark, root)]
    return spark.createDataFrame(counted, "table_name string, row_count bigint, reports bigint")
