"""Merging newly cleaned reports into the cleaned store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seaway.functions import duckdb_sql as _sql
from seaway.schema import REPORT_KEY, STORE_COLUMNS



def stamp_loaded(cleaned: DataFrame, loaded_at: dt.datetime | str) -> DataFrame:
    """Cleaned rows with the time their batch is written."""
    return cleaned.withColumn("loaded_at", F.lit(loaded_at).cast("timestamp_ntz")).select(*STORE_COLUMNS)


def _key_match(left: DataFrame, right: DataFrame) -> Column:
    return (left["mmsi"] == right["mmsi"]) & left["base_date_time"].eqNullSafe(right["base_date_time"])


def upsert_reports(store: DataFrame, new_rows: DataFrame) -> DataFrame:
    """New rows, plus every stored row whose key no new row has.

    The anti-join shuffles both sides on the key; a key is a vessel and a
    report time, so even the busiest vessel spreads over many partitions.
    """
    store = store.select(*STORE_COLUMNS)
    new_rows = new_rows.select(*STORE_COLUMNS)
    keys = new_rows.select(*REPORT_KEY).alias("k")
    kept = store.alias("s").join(keys, _key_match(store.alias("s"), keys), "left_anti")
    return kept.select(*STORE_COLUMNS).unionByName(new_rows)


def report_date_of(c: str = "base_date_time_ts") -> Column:
    return F.to_date(F.col(c))


def rebuild_store_dates(store: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Stored rows of report dates the batch does not touch, plus all new rows.

    A report date is the date of ``base_date_time_ts`` (NULL for unreadable
    times, and NULL matches NULL).
    """
    store = store.select(*STORE_COLUMNS)
    new_rows = new_rows.select(*STORE_COLUMNS)
    touched = new_rows.select(report_date_of().alias("report_date")).distinct()
    stored = store.withColumn("report_date", report_date_of())
    kept = stored.join(touched, stored["report_date"].eqNullSafe(touched["report_date"]), "left_anti")
    return kept.select(*STORE_COLUMNS).unionByName(new_rows)


# DuckDB statements of the store merges for a batch written at 2025-05-29 06:00:00, used by the tests.
_NEW_ROWS_SQL = f"SELECT *, TIMESTAMP '2025-05-29 06:00:00' AS loaded_at FROM ({_sql.CLEANED_REPORTS_SQL}) c"
UPSERTED_STORE_SQL = f"""
SELECT {_sql.STORE_COLUMNS_SQL} FROM ({_NEW_ROWS_SQL}) n
UNION ALL
SELECT {_sql.STORE_COLUMNS_SQL} FROM position_store s
WHERE NOT EXISTS (SELECT 1 FROM ({_NEW_ROWS_SQL}) n
                  WHERE n.mmsi = s.mmsi AND n.base_date_time IS NOT DISTINCT FROM s.base_date_time)
"""
REBUILT_STORE_DATES_SQL = f"""
SELECT {_sql.STORE_COLUMNS_SQL} FROM ({_NEW_ROWS_SQL}) n
UNION ALL
SELECT {_sql.STORE_COLUMNS_SQL} FROM position_store s
WHERE NOT EXISTS (SELECT 1 FROM ({_NEW_ROWS_SQL}) n
                  WHERE CAST(n.base_date_time_ts AS DATE) IS NOT DISTINCT FROM CAST(s.base_date_time_ts AS DATE))
"""
