"""Validation, normalisation and de-duplication of position reports.

The raw feed holds every field as text.  Values are typed once, at the
boundary (``typed_reports``); the validation rules then compare numbers with
numbers.  Cleaning keeps a report when its identifier, position and speed are
valid, fills the navigation status, normalises names and keeps one report per
vessel and report time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seaway.functions import duckdb_sql as _sql
from seaway.functions.ordering import first_per_group
from seaway.functions.parsing import report_time, to_double, to_int
from seaway.schema import (
    CLEANED_COLUMNS, DOUBLE_FIELDS, INT_FIELDS, RAW_COLUMNS, REPORT_KEY, STORE_COLUMNS,
)

# Speed over ground of 102.3 knots is the AIS code for "not available".
SPEED_NOT_AVAILABLE = 102.3
# Navigation status used when a report carries none.
UNKNOWN_STATUS = -1
MMSI_LENGTH = 9

# Names of the rules, in the order cleaning applies them.
REJECT_POSITION = "position"
REJECT_SPEED = "speed"
REJECT_MMSI = "mmsi"


def typed_reports(raw: DataFrame) -> DataFrame:
    """Cast measurements to double and codes to int; text columns stay as they are."""
    cols = []
    for c in raw.columns:
        if c in DOUBLE_FIELDS:
            cols.append(to_double(c).alias(c))
        elif c in INT_FIELDS:
            cols.append(to_int(c).alias(c))
        else:
            cols.append(F.col(c))
    return raw.select(*cols)


def with_report_time(df: DataFrame) -> DataFrame:
    """Add ``base_date_time_ts``, the parsed report time; unreadable times give NULL."""
    return df.withColumn("base_date_time_ts", report_time("base_date_time"))


parse_report_time = with_report_time


# Rule predicates over typed values.  Each is False (never NULL) for a failing row.

def valid_position(lat: Column, lon: Column) -> Column:
    """Latitude in [-90, 90] and longitude in [-180, 180]; NULL and NaN fail."""
    ok = lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0) & ~F.isnan(lat) & ~F.isnan(lon)
    return F.coalesce(ok, F.lit(False))


def valid_speed(sog: Column, limit: float = SPEED_NOT_AVAILABLE) -> Column:
    """Speed missing, or in [0, limit); NaN fails."""
    return sog.isNull() | F.coalesce((sog >= 0.0) & (sog < limit) & ~F.isnan(sog), F.lit(False))


def valid_mmsi(mmsi: Column) -> Column:
    """Identifier of exactly nine characters as stored; NULL fails."""
    return F.coalesce(F.length(mmsi) == MMSI_LENGTH, F.lit(False))


def reject_reason(df: DataFrame) -> Column:
    """The first rule a raw row fails, or NULL when it passes all of them."""
    lat, lon, sog = to_double(df["latitude"]), to_double(df["longitude"]), to_double(df["sog"])
    return (
        F.when(~valid_position(lat, lon), F.lit(REJECT_POSITION))
        .when(~valid_speed(sog), F.lit(REJECT_SPEED))
        .when(~valid_mmsi(df["mmsi"]), F.lit(REJECT_MMSI))
    )


def filter_valid_position(raw: DataFrame) -> DataFrame:
    """Raw rows with a readable position inside the degree ranges, unchanged."""
    return raw.where(valid_position(to_double("latitude"), to_double("longitude")))


def filter_valid_speed(raw: DataFrame, limit: float = SPEED_NOT_AVAILABLE) -> DataFrame:
    """Raw rows whose speed is missing or plausible, unchanged."""
    return raw.where(valid_speed(to_double("sog"), limit))


def filter_valid_mmsi(raw: DataFrame) -> DataFrame:
    """Raw rows whose identifier has exactly nine characters, unchanged."""
    return raw.where(valid_mmsi(F.col("mmsi")))


def fill_status(df: DataFrame, default: int = UNKNOWN_STATUS) -> DataFrame:
    """Replace a missing or unreadable status with ``default``."""
    status = F.col("status") if dict(df.dtypes)["status"] == "int" else to_int("status")
    return df.withColumn("status", F.coalesce(status, F.lit(default)))


def normalize_identity(df: DataFrame) -> DataFrame:
    """Upper-case vessel names and call signs, then trim surrounding spaces."""
    return df.withColumns({
        "vessel_name": F.trim(F.upper("vessel_name")),
        "call_sign": F.trim(F.upper("call_sign")),
    })


def survivor_order(df: DataFrame, keys: list[str]) -> list[str]:
    """Columns that decide the survivor: all non-key columns in table order."""
    return [c for c in df.columns if c not in keys]


def deduplicate(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per key (NULLs equal): the first by the other columns, ascending, NULLs last."""
    keys = list(keys or REPORT_KEY)
    return first_per_group(df, keys, survivor_order(df, keys))


def dedupe_reports(store: DataFrame) -> DataFrame:
    """One stored report per (mmsi, base_date_time) over all files."""
    return deduplicate(store.select(*STORE_COLUMNS), REPORT_KEY)


def dedupe_reports_per_file(raw: DataFrame) -> DataFrame:
    """One typed report per (mmsi, base_date_time, source_file), without validation."""
    return deduplicate(typed_reports(raw.select(*RAW_COLUMNS)), REPORT_KEY + ["source_file"])


def validated_reports(raw: DataFrame) -> DataFrame:
    """Typed, validated and normalised reports, before de-duplication."""
    typed = typed_reports(raw.select(*RAW_COLUMNS))
    kept = typed.where(
        valid_position(F.col("latitude"), F.col("longitude"))
        & valid_speed(F.col("sog"))
        & valid_mmsi(F.col("mmsi"))
    )
    return with_report_time(normalize_identity(fill_status(kept))).select(*CLEANED_COLUMNS)


def clean_reports(raw: DataFrame) -> DataFrame:
    """The cleaned table: validated reports, one per (mmsi, base_date_time) over all files."""
    return deduplicate(validated_reports(raw), REPORT_KEY)


def quarantine_rejected_reports(raw: DataFrame) -> DataFrame:
    """Raw rows that cleaning rejects, unchanged, with the first rule each fails."""
    raw = raw.select(*RAW_COLUMNS)
    return raw.withColumn("reject_reason", reject_reason(raw)).where(F.col("reject_reason").isNotNull())


# DuckDB statements of what the cleaning jobs return, used by the tests.

RAW_WITH_POSITION_SQL = (
    f"SELECT {_sql.RAW_COLUMNS_SQL} FROM (SELECT *, {_sql.sql_double('latitude')} AS lat_d, "
    f"{_sql.sql_double('longitude')} AS lon_d FROM ais_reports) r "
    "WHERE coalesce(lat_d BETWEEN -90 AND 90 AND lon_d BETWEEN -180 AND 180 "
    "AND NOT isnan(lat_d) AND NOT isnan(lon_d), false)"
)
VALID_SPEED_ROWS_SQL = (
    f"SELECT {_sql.RAW_COLUMNS_SQL} FROM (SELECT *, {_sql.sql_double('sog')} AS sog_d FROM ais_reports) r "
    "WHERE sog_d IS NULL OR coalesce(sog_d >= 0 AND sog_d < 102.3 AND NOT isnan(sog_d), false)"
)
VALID_MMSI_ROWS_SQL = f"SELECT {_sql.RAW_COLUMNS_SQL} FROM ais_reports WHERE coalesce(length(mmsi) = 9, false)"
TYPED_REPORTS_SQL = _sql.TYPED_REPORTS_SQL
REPORT_TIMES_SQL = (
    f"SELECT mmsi, base_date_time, source_file, {_sql.REPORT_TIME_SQL} AS base_date_time_ts FROM ais_reports"
)
FILLED_STATUS_SQL = (
    f"SELECT mmsi, base_date_time, source_file, coalesce({_sql.sql_int('status')}, -1) AS status FROM ais_reports"
)
NORMALIZED_IDENTITY_SQL = (
    "SELECT mmsi, base_date_time, source_file, trim(upper(vessel_name)) AS vessel_name, "
    "trim(upper(call_sign)) AS call_sign FROM ais_reports"
)
CLEANED_REPORTS_SQL = _sql.CLEANED_REPORTS_SQL
STORE_SURVIVORS_SQL = f"""
SELECT {_sql.STORE_COLUMNS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY mmsi, base_date_time ORDER BY
    longitude ASC NULLS LAST, latitude ASC NULLS LAST, sog ASC NULLS LAST, cog ASC NULLS LAST,
    heading ASC NULLS LAST, vessel_name ASC NULLS LAST, imo ASC NULLS LAST, call_sign ASC NULLS LAST,
    vessel_type ASC NULLS LAST, status ASC NULLS LAST, length ASC NULLS LAST, width ASC NULLS LAST,
    draft ASC NULLS LAST, cargo ASC NULLS LAST, transceiver ASC NULLS LAST, source_file ASC NULLS LAST,
    base_date_time_ts ASC NULLS LAST, loaded_at ASC NULLS LAST) AS rn
  FROM position_store
) WHERE rn = 1
"""
PER_FILE_SURVIVORS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY mmsi, base_date_time, source_file ORDER BY
    longitude ASC NULLS LAST, latitude ASC NULLS LAST, sog ASC NULLS LAST, cog ASC NULLS LAST,
    heading ASC NULLS LAST, vessel_name ASC NULLS LAST, imo ASC NULLS LAST, call_sign ASC NULLS LAST,
    vessel_type ASC NULLS LAST, status ASC NULLS LAST, length ASC NULLS LAST, width ASC NULLS LAST,
    draft ASC NULLS LAST, cargo ASC NULLS LAST, transceiver ASC NULLS LAST) AS rn
  FROM ({_sql.TYPED_REPORTS_SQL}) t
) WHERE rn = 1
"""
REJECTED_REPORTS_SQL = f"""
SELECT {_sql.RAW_COLUMNS_SQL}, reason AS reject_reason FROM (
  SELECT r.*, CASE
    WHEN NOT coalesce(t.latitude BETWEEN -90 AND 90 AND t.longitude BETWEEN -180 AND 180
                      AND NOT isnan(t.latitude) AND NOT isnan(t.longitude), false) THEN 'position'
    WHEN NOT (t.sog IS NULL OR coalesce(t.sog >= 0 AND t.sog < 102.3 AND NOT isnan(t.sog), false)) THEN 'speed'
    WHEN NOT coalesce(length(r.mmsi) = 9, false) THEN 'mmsi' END AS reason
  FROM ais_reports r, LATERAL (SELECT {_sql.sql_double('r.latitude')} AS latitude,
                                      {_sql.sql_double('r.longitude')} AS longitude,
                                      {_sql.sql_double('r.sog')} AS sog) t
) WHERE reason IS NOT NULL
"""
