"""Incremental loading of daily files, driven by the load ledger.

The ledger tells of every load attempt of a daily file: that it started, and
whether it committed or failed.  Each attempt writes its rows to a partition of
its own in the raw table, and only rows of committed attempts are read, so what
a failed or interrupted attempt left behind never counts, and its day is loaded
again.  Planning is a pair of small aggregations and an anti-join, so a rerun
plans nothing and loads nothing.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seaway.schema import RAW_COLUMNS, raw_text_schema
from seaway.sources.feed import read_text_csv
from seaway.sources.landing import LANDING_PREFIX, daily_name_date, landed_daily_files, list_folder

STARTED, COMMITTED, FAILED = "started", "committed", "failed"
ALL_DAYS = ("0001-01-01", "9999-12-31")


def committed_dates(ledger: DataFrame) -> DataFrame:
    """Days with at least one committed load attempt."""
    return (
        ledger.where(F.col("state") == COMMITTED)
        .select(daily_name_date("file_name").alias("file_date"))
        .where(F.col("file_date").isNotNull())
        .distinct()
    )


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger stored at ``path``; an empty one before the first load."""
    try:
        return spark.read.schema(ledger_schema()).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], ledger_schema())


def load_attempts(ledger: DataFrame) -> DataFrame:
    """One row per attempt: its outcome if the ledger has one, else its start."""
    ended = F.struct((F.col("state") != STARTED).alias("ended"), F.col("finished_at").isNotNull().alias("finished"))
    latest = F.max_by(F.struct(*ledger.columns), ended)
    return ledger.groupBy(F.col("run_id").alias("attempt")).agg(latest.alias("row")).select("row.*")


def plan_incremental_load(listing: DataFrame, ledger: DataFrame, start: str | dt.date,
                          end: str | dt.date, prefix: str = LANDING_PREFIX) -> DataFrame:
    """Dates in [start, end] whose daily file has landed but never committed."""
    landed = (
        landed_daily_files(listing, prefix)
        .where(F.col("file_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
        .groupBy("file_date")
        .agg(F.count(F.lit(1)).alias("landed_files"))
    )
    return landed.join(committed_dates(ledger), "file_date", "left_anti")


def resume_interrupted_ingest(ledger: DataFrame) -> DataFrame:
    """Days whose attempts all failed or stopped midway, with their latest attempt.

    A 'started' attempt that never finished counts as interrupted.
    """
    attempts = load_attempts(ledger).withColumn("file_date", daily_name_date("file_name")).where(
        F.col("file_date").isNotNull()
    )
    latest = F.max_by(
        F.struct("state", "started_at"), F.struct("started_at", "run_id")
    )
    per_day = attempts.groupBy("file_date").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max((F.col("state") == COMMITTED).cast("int")).alias("any_committed"),
        latest.alias("last"),
    )
    return per_day.where(F.col("any_committed") == 0).select(
        "file_date",
        "attempts",
        F.col("last.state").alias("last_state"),
        F.col("last.started_at").alias("last_started_at"),
    )


def ledger_schema() -> str:
    return ("run_id bigint, file_name string, started_at timestamp_ntz, finished_at timestamp_ntz, "
            "state string, rows_in bigint, rows_out bigint, message string")


def planned_paths(listing: DataFrame, planned: DataFrame, prefix: str = LANDING_PREFIX) -> DataFrame:
    """One landed file per planned day: the compressed original, else the plain copy, which can be incomplete."""
    candidates = landed_daily_files(listing, prefix).join(
        F.broadcast(planned.select("file_date")), "file_date", "left_semi")
    preference = F.struct((~F.lower("file_name").endswith(".zst")).alias("plain"), F.col("path"))
    return candidates.groupBy("file_date").agg(F.min(preference)["path"].alias("path"))


def convert_daily_files(spark: SparkSession, paths: list[str], raw_table: str) -> DataFrame:
    """Turn daily files (plain or zstd CSV) into the raw Parquet table, one partition per file date.

    A compressed file is read by a single task, so converting it once makes
    every later scan splittable.  Dates already in the table are replaced,
    others stay.  Returns rows written per file date.
    """
    rows = read_text_csv(spark, paths).withColumn("file_date", daily_name_date("source_file"))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("file_date").parquet(raw_table))
    names = spark.createDataFrame([(p.rsplit("/", 1)[-1],) for p in paths], "name string")
    dates = names.select(daily_name_date("name").alias("file_date")).distinct()
    return (spark.read.parquet(raw_table).join(F.broadcast(dates), "file_date", "left_semi")
            .groupBy("file_date").agg(F.count(F.lit(1)).alias("rows_written")))


def load_landed_days(spark: SparkSession, storage_root: str, listing: DataFrame, ledger: DataFrame,
                     raw_table: str, ledger_table: str, start: str, end: str) -> DataFrame:
    """Read the planned days' landed files, decoding each compressed one once, and load them."""
    plan = plan_incremental_load(listing, ledger, start, end).select("file_date")
    paths = [f"{storage_root.rstrip('/')}/{r.path}" for r in planned_paths(listing, plan).collect()]
    if not paths:
        return spark.createDataFrame([], LOADED_SCHEMA)
    return ingest_new_days(spark, read_text_csv(spark, paths), listing, ledger, raw_table, ledger_table, start, end)


def daily_files_in(spark: SparkSession, folder: str, planned: DataFrame | None = None) -> list[str]:
    """Paths of the daily files directly in ``folder``, one per day, of all days or the planned ones."""
    prefix = folder.rstrip("/") + "/"
    listing = list_folder(spark, folder)
    if planned is None:
        planned = landed_daily_files(listing, prefix).select("file_date").distinct()
    return [r["path"] for r in planned_paths(listing, planned, prefix).orderBy("file_date").collect()]


def load_report_folder(spark: SparkSession, folder: str) -> DataFrame:
    """All raw rows of the daily files directly in ``folder``, by their file's name without ``.zst``."""
    paths = daily_files_in(spark, folder)
    rows = read_text_csv(spark, paths) if paths else spark.createDataFrame([], raw_text_schema())
    return rows.withColumn("source_file", F.regexp_replace("source_file", r"(?i)\.zst$", ""))


def load_new_files(spark: SparkSession, folder: str, raw_table: str, ledger_table: str,
                   run_time: dt.datetime | None = None) -> DataFrame:
    """Load the daily files in ``folder`` whose days have no committed load yet."""
    prefix, ledger = folder.rstrip("/") + "/", read_ledger(spark, ledger_table)
    listing = list_folder(spark, folder)
    planned = plan_incremental_load(listing, ledger, *ALL_DAYS, prefix).select("file_date")
    paths = daily_files_in(spark, folder, planned)
    if not paths:
        return spark.createDataFrame([], LOADED_SCHEMA)
    feed = read_text_csv(spark, paths).withColumn("source_file", F.regexp_replace("source_file", r"(?i)\.zst$", ""))
    return ingest_new_days(spark, feed, listing, ledger, raw_table, ledger_table, *ALL_DAYS, run_time, prefix)


LOADED_SCHEMA = "file_date date, rows_loaded bigint"
_RAW_TABLE = "file_date date, run_id bigint"


def _read_raw(spark: SparkSession, raw_table: str) -> DataFrame:
    columns = ", ".join(f"{c} string" for c in RAW_COLUMNS)
    return spark.read.schema(f"{columns}, {_RAW_TABLE}").parquet(raw_table)


def loaded_reports(spark: SparkSession, raw_table: str, ledger_table: str) -> DataFrame:
    """Raw rows of all committed loads, with their ``file_date``."""
    committed = read_ledger(spark, ledger_table).where(F.col("state") == COMMITTED).select("run_id").distinct()
    return _read_raw(spark, raw_table).join(committed, "run_id", "left_semi").select(*RAW_COLUMNS, "file_date")


def ingest_new_days(spark: SparkSession, feed: DataFrame, listing: DataFrame, ledger: DataFrame,
                    raw_table: str, ledger_table: str, start: str, end: str,
                    run_time: dt.datetime | None = None, prefix: str = LANDING_PREFIX) -> DataFrame:
    """Append each planned day's rows to the raw table as a partition of its own.

    ``feed`` is the decoded content of the landed files (``read_text_csv`` over
    ``planned_paths`` decodes compressed files).  The ledger gets a row per day
    when the load starts and another when it has committed or failed; an error
    is recorded and raised again.  Returns the rows loaded per planned date (0
    when the feed holds none).
    """
    started = run_time or dt.datetime.now()
    plan = plan_incremental_load(listing, ledger, start, end, prefix).select("file_date")
    days = sorted(r.file_date for r in plan.collect())  # at most one row per day of the range
    if not days:
        return spark.createDataFrame([], LOADED_SCHEMA)
    attempts = {d: time.time_ns() + i for i, d in enumerate(days)}

    def record(state: str, rows: dict | None = None, message: str | None = None) -> None:
        finished = None if state == STARTED else run_time or dt.datetime.now()
        count = {d: None if rows is None else rows.get(d, 0) for d in days}
        entries = [(attempts[d], f"ais-{d.isoformat()}.csv", started, finished, state, count[d], count[d], message) for d in days]
        spark.createDataFrame(entries, ledger_schema()).coalesce(1).write.mode("append").parquet(ledger_table)

    record(STARTED)
    try:
        planned = spark.createDataFrame(list(attempts.items()), _RAW_TABLE)
        named = feed.select(*RAW_COLUMNS).withColumn("file_date", daily_name_date("source_file"))
        (named.join(F.broadcast(planned), "file_date").write.mode("append")
         .partitionBy("file_date", "run_id").parquet(raw_table))
        written = _read_raw(spark, raw_table).join(F.broadcast(planned), ["file_date", "run_id"], "left_semi")
        loaded = {r.file_date: r["count"] for r in written.groupBy("file_date").count().collect()}
    except Exception as error:
        record(FAILED, message=str(error))
        raise
    record(COMMITTED, loaded)
    return spark.createDataFrame([(d, loaded.get(d, 0)) for d in days], LOADED_SCHEMA)


# DuckDB statements of the planning results for 2025-05-01 to 2025-05-28, used by the tests.
_DAILY_NAME_DATE_SQL = (
    "CASE WHEN regexp_full_match(lower({c}), 'ais-[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}\\.csv(\\.zst)?') "
    "THEN TRY_CAST(substr(lower({c}), 5, 10) AS DATE) END"
)
_LANDED_SQL = (
    "SELECT " + _DAILY_NAME_DATE_SQL.format(c="file_name") + " AS file_date FROM landing_files "
    "WHERE NOT is_dir AND path = 'landing/ais/' || file_name AND strpos(file_name, '/') = 0"
)
_COMMITTED_SQL = (
    "SELECT DISTINCT " + _DAILY_NAME_DATE_SQL.format(c="file_name") + " AS file_date FROM ingest_ledger "
    "WHERE state = 'committed'"
)
INCREMENTAL_PLAN_SQL = f"""
SELECT file_date, count(*) AS landed_files FROM ({_LANDED_SQL}) l
WHERE file_date BETWEEN DATE '2025-05-01' AND DATE '2025-05-28'
  AND file_date NOT IN (SELECT file_date FROM ({_COMMITTED_SQL}) c WHERE file_date IS NOT NULL)
GROUP BY 1
"""
INTERRUPTED_DAYS_SQL = f"""
SELECT file_date, count(*) AS attempts,
       arg_max(state, (started_at, run_id)) AS last_state,
       arg_max(started_at, (started_at, run_id)) AS last_started_at
FROM (SELECT *, {_DAILY_NAME_DATE_SQL.format(c="file_name")} AS file_date FROM ingest_ledger) l
WHERE file_date IS NOT NULL
GROUP BY file_date
HAVING count(*) FILTER (WHERE state = 'committed') = 0
"""
INGESTED_DAYS_SQL = f"""
SELECT p.file_date, count(r.source_file) AS rows_loaded
FROM ({INCREMENTAL_PLAN_SQL}) p
LEFT JOIN ais_reports r ON lower(r.source_file) = 'ais-' || strftime(p.file_date, '%Y-%m-%d') || '.csv'
GROUP BY p.file_date
"""
