"""The vessel register: what each vessel last said about itself, and when it was seen."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters that pad names in the feed.
PADDING = " @"
TEXT_DETAILS = ["vessel_name", "call_sign", "imo"]
NUMBER_DETAILS = ["vessel_type", "length", "width"]


def _known_text(name: str) -> Column:
    return F.nullif(F.btrim(F.col(name), F.lit(PADDING)), F.lit(""))


def _known_number(name: str) -> Column:
    return F.when((F.col(name) != 0) & ~F.isnan(F.col(name).cast("double")), F.col(name))


def vessel_register(store: DataFrame) -> DataFrame:
    """Per vessel its latest known name, call sign, IMO number, type and size, and first and last report times.

    Each detail is the latest known on its own, the smallest of those sent at
    one time; reports without a time count as the earliest.  ``names`` counts
    different names: more than one hints at a shared identifier.
    """
    details = {c: _known_text(c) for c in TEXT_DETAILS} | {c: _known_number(c) for c in NUMBER_DETAILS}
    known = store.select("mmsi", F.col("base_date_time_ts").alias("ts"), *[v.alias(c) for c, v in details.items()])
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    age = F.coalesce(-F.timestamp_diff("MICROSECOND", epoch, F.col("ts")), F.lit(2**63 - 1))

    def latest(name: str) -> Column:
        return F.min(F.when(F.col(name).isNotNull(), F.struct(age.alias("age"), F.col(name).alias("value"))))["value"].alias(name)

    return known.groupBy("mmsi").agg(
        F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"), *map(latest, details),
        F.count_distinct("vessel_name").alias("names"))


def _latest_sql(name: str, known: str) -> str:
    return (f"(SELECT {known} FROM position_store s WHERE s.mmsi = v.mmsi AND {known} IS NOT NULL "
            f"ORDER BY base_date_time_ts DESC NULLS LAST, {known} LIMIT 1) AS {name}")


# DuckDB statement of the register, used by the tests.
VESSEL_REGISTER_SQL = f"""
SELECT mmsi, first_seen, last_seen,
       {", ".join(_latest_sql(c, f"nullif(trim({c}, ' @'), '')") for c in TEXT_DETAILS)},
       {", ".join(_latest_sql(c, f"CASE WHEN {c} <> 0 AND NOT isnan(CAST({c} AS DOUBLE)) THEN {c} END") for c in NUMBER_DETAILS)},
       names
FROM (SELECT mmsi, min(base_date_time_ts) AS first_seen, max(base_date_time_ts) AS last_seen,
             count(DISTINCT nullif(trim(vessel_name, ' @'), '')) AS names
      FROM position_store GROUP BY mmsi) v
"""
