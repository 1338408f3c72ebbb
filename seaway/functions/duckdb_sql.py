"""DuckDB SQL fragments that restate the typing and cleaning rules.

Tests run these over the same tables, registered as views under their names,
and compare the results with the Spark jobs.  Means are computed in exact
integer arithmetic so that both engines round the same way.
"""

from __future__ import annotations

# Text to double and to whole number, as typed_reports reads them.
def sql_double(c: str) -> str:
    return f"TRY_CAST(trim({c}) AS DOUBLE)"


def sql_int(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS INTEGER) END"


REPORT_TIME_SQL = (
    "CASE WHEN regexp_full_match(trim(base_date_time), "
    "'[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN TRY_CAST(replace(trim(base_date_time), 'T', ' ') AS TIMESTAMP) END"
)


def exact_round_mean(c: str, digits: int) -> str:
    """Mean of non-NULL, non-NaN values, exact, rounded half away from zero."""
    v = f"CASE WHEN NOT isnan({c}) THEN CAST({c} AS DECIMAL(28,10)) END"
    t = f"CAST(sum({v}) * 10000000000 AS HUGEINT)"
    n = f"count({v})"
    scale = 10 ** digits
    return (
        f"CASE WHEN {n} > 0 THEN CAST(sign({t}) * ((2 * abs({t}) * {scale} + {n} * 10000000000) "
        f"// (2 * {n} * 10000000000)) AS DOUBLE) / {scale} END"
    )


def exact_round_max(c: str, digits: int) -> str:
    return f"CAST(round(max(CASE WHEN NOT isnan({c}) THEN CAST({c} AS DECIMAL(28,10)) END), {digits}) AS DOUBLE)"


def cell_zone(c: str) -> str:
    return f"CAST(round(CAST({c} AS DECIMAL(28,10)), 1) AS DOUBLE)"


TYPED_COLUMNS_SQL = ", ".join(
    ["mmsi", "base_date_time"]
    + [f"{sql_double(c)} AS {c}" for c in ("longitude", "latitude", "sog", "cog", "heading")]
    + ["vessel_name", "imo", "call_sign"]
    + [f"{sql_int(c)} AS {c}" for c in ("vessel_type", "status")]
    + [f"{sql_double(c)} AS {c}" for c in ("length", "width", "draft")]
    + [f"{sql_int('cargo')} AS cargo", "transceiver", "source_file"]
)

TYPED_REPORTS_SQL = f"SELECT {TYPED_COLUMNS_SQL} FROM ais_reports"

POSITION_OK_SQL = (
    "coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 "
    "AND NOT isnan(latitude) AND NOT isnan(longitude), false)"
)
SPEED_OK_SQL = "(sog IS NULL OR coalesce(sog >= 0 AND sog < 102.3 AND NOT isnan(sog), false))"
MMSI_OK_SQL = "coalesce(length(mmsi) = 9, false)"

CLEANED_ORDER_SQL = ", ".join(
    f"{c} ASC NULLS LAST" for c in (
        "longitude", "latitude", "sog", "cog", "heading", "vessel_name", "imo", "call_sign",
        "vessel_type", "status", "length", "width", "draft", "cargo", "transceiver",
        "source_file", "base_date_time_ts")
)

VALIDATED_REPORTS_SQL = f"""
SELECT mmsi, base_date_time, longitude, latitude, sog, cog, heading,
       trim(upper(vessel_name)) AS vessel_name, imo, trim(upper(call_sign)) AS call_sign,
       vessel_type, coalesce(status, -1) AS status, length, width, draft, cargo, transceiver,
       source_file, {REPORT_TIME_SQL} AS base_date_time_ts
FROM ({TYPED_REPORTS_SQL}) t
WHERE {POSITION_OK_SQL} AND {SPEED_OK_SQL} AND {MMSI_OK_SQL}
"""

CLEANED_REPORTS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY mmsi, base_date_time ORDER BY {CLEANED_ORDER_SQL}) AS rn
  FROM ({VALIDATED_REPORTS_SQL}) v
) WHERE rn = 1
"""

STORE_COLUMNS_SQL = (
    "mmsi, base_date_time, longitude, latitude, sog, cog, heading, vessel_name, imo, call_sign, "
    "vessel_type, status, length, width, draft, cargo, transceiver, source_file, base_date_time_ts, loaded_at"
)

RAW_COLUMNS_SQL = (
    "mmsi, base_date_time, longitude, latitude, sog, cog, heading, vessel_name, imo, call_sign, "
    "vessel_type, status, length, width, draft, cargo, transceiver, source_file"
)

# The keyed 1% rule over (mmsi, base_date_time, source_file) with seed 42.
KEYED_SAMPLE_CONDITION_SQL = (
    "(('0x' || substr(md5('42|' || coalesce(mmsi, '') || '|' || coalesce(base_date_time, '') || '|' "
    "|| coalesce(source_file, '')), 1, 8))::BIGINT) % 10000 < 100"
)
