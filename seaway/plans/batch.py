"""The daily batch: load, profile, clean, merge into the store, cluster, build and export marts.

Steps run in order and the batch fails at the first failing step, so no step
ever reads a half-built input.  Every step reads what earlier ones stored:
only days loaded in this run are profiled and cleaned, and they are merged by
report key into the reports of earlier runs.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seaway.operators import cleaning, profiling
from seaway.operators.store import stamp_loaded
from seaway.plans import clustering, ingest, marts
from seaway.plans.reports import report
from seaway.plans.store import merge_into_store, publish_store
from seaway.schema import FEED_FIELDS, RAW_COLUMNS, STORE_COLUMNS, store_schema
from seaway.sources.published import publish_table, publish_tables, published_table

LOG_SCHEMA = "step string, status string, output string, rows bigint, seconds double, error string"
STORE = "cleaned"


def run_batch(spark: SparkSession, load: Callable[[str, str], DataFrame], root: str, run_time: str,
              store: DataFrame | None = None, raise_on_failure: bool = True) -> DataFrame:
    """Run every step on the days that ``load`` adds; returns one log row per step run.

    ``load`` gets the paths of the raw table and the ledger and returns the
    rows loaded per ``file_date``.  Cleaned reports are merged into the ones
    published below ``root``, at first into ``store`` if given.  A run without
    new days rebuilds clusters, marts and exports from the stored reports.
    ``raise_on_failure`` set to false returns the log up to the failed step
    instead of raising its error.
    """
    raw, ledger, tables = f"{root}/raw", f"{root}/ledger", f"{root}/tables"
    days: list[dt.date] = []

    def new_reports() -> DataFrame:
        return ingest.loaded_reports(spark, raw, ledger).where(F.col("file_date").isin(days)).select(*RAW_COLUMNS)

    def stored_reports() -> DataFrame:
        earlier = published_table(spark, tables, STORE)
        if earlier is None:
            earlier = spark.createDataFrame([], store_schema()) if store is None else store
        return earlier.select(*STORE_COLUMNS)

    def do_ingest() -> int:
        loaded = load(raw, ledger).collect()  # one row per day
        days.extend(r["file_date"] for r in loaded)
        return sum(r["rows_loaded"] for r in loaded)

    def do_profile() -> int:
        if not days:
            return 0
        profile = publish_table(profiling.profile_table(cleaning.typed_reports(new_reports()), FEED_FIELDS), tables, "profile")
        report(profile.toPandas().to_string(index=False))  # one row per column of the feed
        return profile.count()

    def do_clean() -> int:
        if not days:
            return 0
        if new_reports().isEmpty():
            raise ValueError("no raw reports to clean in the loaded days")
        written = publish_tables(spark, tables, {
            "new_reports": stamp_loaded(cleaning.clean_reports(new_reports()), run_time),
            "quarantine": cleaning.quarantine_rejected_reports(new_reports())})
        return written["new_reports"].count()

    def do_store() -> int:
        if not days:
            return stored_reports().count()
        if published_table(spark, tables, STORE) is None:
            publish_store(stored_reports(), tables, STORE)
        return merge_into_store(published_table(spark, tables, "new_reports"), tables, STORE).count()

    def do_cluster() -> int:
        return clustering.cluster_reports_kmeans(spark, stored_reports(), tables).count()

    def do_marts() -> int:
        return sum(r.row_count for r in marts.build_traffic_marts(spark, stored_reports(), tables).collect())

    def do_export() -> int:
        return sum(r.rows_written for r in marts.export_marts(spark, tables, f"{root}/exports").collect())

    steps = [
        ("ingest", do_ingest, raw), ("profile", do_profile, f"{tables}/profile"), ("clean", do_clean, f"{tables}/new_reports"),
        ("store", do_store, f"{tables}/{STORE}"), ("cluster", do_cluster, f"{tables}/{clustering.RESULTS}"),
        ("marts", do_marts, tables), ("export", do_export, f"{root}/exports"),
    ]
    entries: list[tuple] = []
    for name, step, output in steps:
        begun = time.time()
        try:
            rows = step()
        except Exception as error:
            report(f"batch step {name} failed: {error}")
            if raise_on_failure:
                raise
            entries.append((name, "failed", output, None, round(time.time() - begun, 3), str(error)))
            break
        entries.append((name, "succeeded", output, int(rows), round(time.time() - begun, 3), None))
        report(f"batch step {name}: {rows} rows in {entries[-1][4]} s")
    return spark.createDataFrame(entries, LOG_SCHEMA)


def run_daily_batch(spark: SparkSession, feed: DataFrame, listing: DataFrame, ledger: DataFrame,
                    store: DataFrame, out_root: str, start: str, end: str, run_time: str,
                    raise_on_failure: bool = True) -> DataFrame:
    """The batch over a decoded feed: load the landed days of a range that ``ledger`` doesn't know as loaded."""
    def load(raw: str, ledger_table: str) -> DataFrame:
        ledger.write.parquet(ledger_table)
        return ingest.ingest_new_days(spark, feed, listing, ingest.read_ledger(spark, ledger_table), raw, ledger_table,
                                      start, end, dt.datetime.fromisoformat(run_time))

    return run_batch(spark, load, out_root, run_time, store, raise_on_failure)


def run_folder_batch(spark: SparkSession, folder: str, root: str, run_time: str) -> DataFrame:
    """The batch from a landing folder of daily files; a later run loads only days that are new by then.

    Returns the datasets written: ``dataset``, ``row_count`` and ``reports``,
    the position reports that its rows stand for.
    """
    run_batch(spark, lambda raw, ledger: ingest.load_new_files(
        spark, folder, raw, ledger, dt.datetime.fromisoformat(run_time)), root, run_time)
    one = F.count(F.lit(1))
    datasets = {"raw": (ingest.loaded_reports(spark, f"{root}/raw", f"{root}/ledger"), one)}
    datasets |= {name: (published_table(spark, f"{root}/tables", stored), one)
                 for name, stored in (("cleaned", STORE), ("clusters", clustering.RESULTS))}
    datasets |= {name: (published_table(spark, f"{root}/tables", name), marts.reports_in(name)) for name in marts.MART_NAMES}
    counted = [df.agg(F.lit(name).alias("dataset"), one.alias("row_count"), F.coalesce(reports, F.lit(0)).alias("reports"))
               for name, (df, reports) in datasets.items()]
    out = counted[0]
    for df in counted[1:]:
        out = out.union(df)
    return out
