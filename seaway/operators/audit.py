"""Audits of a cleaning run: what each file lost, why, and how late it was."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seaway.functions.parsing import file_date, report_date, report_time
from seaway.functions.duckdb_sql import CLEANED_REPORTS_SQL as _CLEANED
from seaway.functions.duckdb_sql import REPORT_TIME_SQL as _TS
from seaway.operators.cleaning import REJECTED_REPORTS_SQL as _REJECTED
from seaway.operators.cleaning import quarantine_rejected_reports
from seaway.schema import REPORT_KEY


def cleaning_audit_by_file(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Rows before and after cleaning for each daily file.

    Both sides are tagged and unioned, so one aggregation (partial on every
    task, one small shuffle of per-file counts) replaces two counts and a join.
    """
    before = raw.select("source_file", F.lit(1).alias("b"), F.lit(0).alias("a"))
    after = cleaned.select("source_file", F.lit(0).alias("b"), F.lit(1).alias("a"))
    return (
        before.unionByName(after)
        .groupBy("source_file")
        .agg(F.sum("b").cast("bigint").alias("rows_before"), F.sum("a").cast("bigint").alias("rows_after"))
    )


def cleaning_audit_total(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Totals before and after cleaning, rows removed and the percentage removed (2 dp)."""
    per_file = cleaning_audit_by_file(raw, cleaned)
    totals = per_file.agg(
        F.coalesce(F.sum("rows_before"), F.lit(0)).cast("bigint").alias("rows_before"),
        F.coalesce(F.sum("rows_after"), F.lit(0)).cast("bigint").alias("rows_after"),
    ).withColumn("rows_removed", F.col("rows_before") - F.col("rows_after"))
    # 100 * removed / before, rounded half away from zero in whole-number arithmetic.
    before, removed = F.col("rows_before"), F.col("rows_removed")
    hundredths = F.floor((F.abs(removed) * 20000 + before) / (before * 2)) * F.signum(removed)
    pct = F.when(before > 0, (hundredths / 100.0).cast("double"))
    return totals.withColumn("pct_removed", pct)


def rejection_reasons_by_file(raw: DataFrame) -> DataFrame:
    """Rejected raw rows per daily file and first failed rule."""
    return (
        quarantine_rejected_reports(raw)
        .groupBy("source_file", "reject_reason")
        .agg(F.count(F.lit(1)).alias("rejected_rows"))
    )


def duplicate_key_report(store: DataFrame) -> DataFrame:
    """Report keys held by more than one row, with copy and file counts.

    ``conflicting`` is true when two copies differ in a column other than the
    file and load time.  A column agrees across a group when its minimum and
    maximum are equal (NaN equals NaN) and it is either always or never NULL,
    so the check is a plain partial aggregate with no per-group lists.
    """
    compare = [c for c in store.columns if c not in REPORT_KEY + ["source_file", "loaded_at"]]
    aggs = [F.count(F.lit(1)).alias("copies"), F.count_distinct("source_file").alias("files")]
    for i, c in enumerate(compare):
        aggs += [F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}"), F.count(c).alias(f"n{i}")]
    grouped = store.groupBy(*REPORT_KEY).agg(*aggs).where(F.col("copies") > 1)
    differs = F.lit(False)
    for i, _ in enumerate(compare):
        agree = F.col(f"lo{i}").eqNullSafe(F.col(f"hi{i}")) & (
            (F.col(f"n{i}") == 0) | (F.col(f"n{i}") == F.col("copies"))
        )
        differs = differs | ~agree
    return grouped.select(*REPORT_KEY, "copies", "files", differs.alias("conflicting"))


def late_reports_by_file(raw: DataFrame) -> DataFrame:
    """Per daily file: reports older than the file's date, the largest lag and unreadable times."""
    rows = raw.select(
        "source_file",
        file_date("source_file").alias("file_date"),
        report_date(report_time("base_date_time")).alias("report_date"),
    )
    lag = F.datediff("file_date", "report_date")
    return rows.groupBy("source_file").agg(
        F.first("file_date").alias("file_date"),
        F.count_if(F.col("report_date") < F.col("file_date")).alias("late_rows"),
        F.max(F.when(lag > 0, lag)).cast("int").alias("max_days_late"),
        F.count_if(F.col("report_date").isNull()).alias("unparsed_rows"),
    )


# DuckDB statements of what the audits return, used by the tests.

REJECTIONS_BY_FILE_SQL = (
    f"SELECT source_file, reject_reason, count(*) AS rejected_rows FROM ({_REJECTED}) q GROUP BY 1, 2"
)
CLEANING_AUDIT_BY_FILE_SQL = f"""
SELECT b.source_file, b.n AS rows_before, coalesce(a.n, 0) AS rows_after
FROM (SELECT source_file, count(*) AS n FROM ais_reports GROUP BY 1) b
LEFT JOIN (SELECT source_file, count(*) AS n FROM ({_CLEANED}) c GROUP BY 1) a
  ON a.source_file IS NOT DISTINCT FROM b.source_file
"""
CLEANING_AUDIT_TOTAL_SQL = f"""
SELECT rows_before, rows_after, rows_before - rows_after AS rows_removed,
       CASE WHEN rows_before > 0 THEN
         CAST((20000 * (rows_before - rows_after) + rows_before) // (2 * rows_before) AS DOUBLE) / 100 END
         AS pct_removed
FROM (SELECT (SELECT count(*) FROM ais_reports) AS rows_before,
             (SELECT count(*) FROM ({_CLEANED}) c) AS rows_after) t
"""
DUPLICATE_KEYS_SQL = """
SELECT mmsi, base_date_time, count(*) AS copies, count(DISTINCT source_file) AS files,
       count(DISTINCT struct_pack(longitude, latitude, sog, cog, heading, vessel_name, imo, call_sign,
             vessel_type, status, length, width, draft, cargo, transceiver, base_date_time_ts)) > 1
         AS conflicting
FROM position_store GROUP BY mmsi, base_date_time HAVING count(*) > 1
"""
LATE_REPORTS_BY_FILE_SQL = f"""
SELECT source_file, any_value(file_date) AS file_date,
       count(*) FILTER (WHERE report_date < file_date) AS late_rows,
       CAST(max(file_date - report_date) FILTER (WHERE report_date < file_date) AS INTEGER) AS max_days_late,
       count(*) FILTER (WHERE report_date IS NULL) AS unparsed_rows
FROM (SELECT source_file,
             TRY_CAST(regexp_extract(lower(source_file), '^ais-([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) AS DATE)
               AS file_date,
             CAST({_TS} AS DATE) AS report_date
      FROM ais_reports) r
GROUP BY source_file
"""
