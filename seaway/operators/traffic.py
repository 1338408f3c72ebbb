"""Traffic marts over the cleaned table: by day, hour of day, vessel and map cell.

The day, hour and cell marts share three measures: reports, distinct vessels
(a HyperLogLog++ estimate by default, exact on request) and the mean speed
rounded to 2 decimals.  A report with no speed counts as a report but not
towards the mean.  Each mart is one partial-plus-final aggregation, so a busy
key (a port cell, the placeholder vessel id) is combined on every task before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seaway.functions import duckdb_sql as _sql
from seaway.functions.parsing import not_nan
from seaway.functions.rounding import round_half_up, rounded_max, rounded_mean

DISTINCT_RSD = 0.05
TOP_N = 20
# Map cells are 10^-CELL_DIGITS degrees wide.
CELL_DIGITS = 1


def _vessels(exact: bool) -> Column:
    if exact:
        return F.count_distinct("mmsi").alias("unique_vessels")
    return F.approx_count_distinct("mmsi", DISTINCT_RSD).alias("unique_vessels")


def _shared_measures(exact: bool) -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_records"),
        _vessels(exact),
        rounded_mean("sog", 2).alias("avg_speed_knots"),
    ]


def report_day(c: str = "base_date_time") -> Column:
    """The first 10 characters of the report-time text."""
    return F.substring(F.col(c), 1, 10)


def report_hour(c: str = "base_date_time") -> Column:
    """Characters 12 and 13 of the report-time text: the hour of day."""
    return F.substring(F.col(c), 12, 2)


def daily_traffic(df: DataFrame, exact: bool = False) -> DataFrame:
    """Reports, vessels and mean speed per report date, ascending; NULL times skipped."""
    return (
        df.where(F.col("base_date_time").isNotNull())
        .groupBy(report_day().alias("date"))
        .agg(*_shared_measures(exact))
        .orderBy("date")
    )


def hourly_traffic(df: DataFrame, exact: bool = False) -> DataFrame:
    """Reports, vessels and mean speed per hour of day pooled over all days, ascending."""
    return (
        df.where(F.col("base_date_time").isNotNull())
        .groupBy(report_hour().alias("hour"))
        .agg(*_shared_measures(exact))
        .orderBy("hour")
    )


def vessel_summary(df: DataFrame) -> DataFrame:
    """Per vessel: reports, mean and top speed (2 dp), mean position (4 dp)."""
    return (
        df.where(F.col("mmsi").isNotNull())
        .groupBy("mmsi")
        .agg(
            F.count(F.lit(1)).alias("observation_count"),
            rounded_mean("sog", 2).alias("avg_speed_knots"),
            rounded_max("sog", 2).alias("max_speed_knots"),
            rounded_mean("latitude", 4).alias("avg_latitude"),
            rounded_mean("longitude", 4).alias("avg_longitude"),
        )
    )


def top_vessels(df: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` vessels with most reports; ties broken by mmsi."""
    return vessel_summary(df).orderBy(F.desc("observation_count"), F.asc("mmsi")).limit(n)


def with_cell(df: DataFrame, digits: int = CELL_DIGITS) -> DataFrame:
    """Add the map cell: latitude and longitude rounded half away from zero."""
    return df.withColumns({
        "latitude_zone": round_half_up("latitude", digits),
        "longitude_zone": round_half_up("longitude", digits),
    })


def _has_position(df: DataFrame) -> DataFrame:
    return df.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                    & ~F.isnan("latitude") & ~F.isnan("longitude"))


def geographic_traffic(df: DataFrame, exact: bool = False, digits: int = CELL_DIGITS) -> DataFrame:
    """Reports, vessels and mean speed per map cell, busiest first; every cell kept."""
    return (
        with_cell(_has_position(df), digits)
        .groupBy("latitude_zone", "longitude_zone")
        .agg(*_shared_measures(exact))
        .orderBy(F.desc("total_records"), "latitude_zone", "longitude_zone")
    )


def busiest_cells(df: DataFrame, n: int = TOP_N, digits: int = CELL_DIGITS) -> DataFrame:
    """The ``n`` map cells with most reports, exact vessel counts; ties broken by the zones."""
    return geographic_traffic(df, exact=True, digits=digits).limit(n)


def vessel_daily_activity(df: DataFrame) -> DataFrame:
    """Per vessel and report date: reports, mean and top speed."""
    return (
        df.where(F.col("base_date_time").isNotNull())
        .groupBy("mmsi", report_day().alias("date"))
        .agg(
            F.count(F.lit(1)).alias("reports"),
            rounded_mean("sog", 2).alias("avg_speed_knots"),
            rounded_max("sog", 2).alias("max_speed_knots"),
        )
    )


# DuckDB statements of the exact marts, used by the tests.
def _shared_sql() -> str:
    return (f"count(*) AS total_records, count(DISTINCT mmsi) AS unique_vessels, "
            f"{_sql.exact_round_mean('sog', 2)} AS avg_speed_knots")


DAILY_TRAFFIC_EXACT_SQL = (
    f"SELECT substr(base_date_time, 1, 10) AS date, {_shared_sql()} FROM position_store "
    "WHERE base_date_time IS NOT NULL GROUP BY 1 ORDER BY 1"
)
HOURLY_TRAFFIC_EXACT_SQL = (
    f"SELECT substr(base_date_time, 12, 2) AS hour, {_shared_sql()} FROM position_store "
    "WHERE base_date_time IS NOT NULL GROUP BY 1 ORDER BY 1"
)
VESSEL_SUMMARY_SQL = f"""
SELECT mmsi, count(*) AS observation_count, {_sql.exact_round_mean('sog', 2)} AS avg_speed_knots,
       {_sql.exact_round_max('sog', 2)} AS max_speed_knots,
       {_sql.exact_round_mean('latitude', 4)} AS avg_latitude,
       {_sql.exact_round_mean('longitude', 4)} AS avg_longitude
FROM position_store WHERE mmsi IS NOT NULL GROUP BY mmsi
"""
TOP_VESSELS_SQL = f"SELECT * FROM ({VESSEL_SUMMARY_SQL}) v ORDER BY observation_count DESC, mmsi ASC LIMIT 20"
GEOGRAPHIC_TRAFFIC_EXACT_SQL = f"""
SELECT {_sql.cell_zone('latitude')} AS latitude_zone, {_sql.cell_zone('longitude')} AS longitude_zone,
       {_shared_sql()}
FROM position_store
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
GROUP BY 1, 2 ORDER BY total_records DESC, latitude_zone, longitude_zone
"""
BUSIEST_CELLS_SQL = f"SELECT * FROM ({GEOGRAPHIC_TRAFFIC_EXACT_SQL}) g ORDER BY total_records DESC, latitude_zone, longitude_zone LIMIT 20"
VESSEL_DAILY_ACTIVITY_SQL = f"""
SELECT mmsi, substr(base_date_time, 1, 10) AS date, count(*) AS reports,
       {_sql.exact_round_mean('sog', 2)} AS avg_speed_knots, {_sql.exact_round_max('sog', 2)} AS max_speed_knots
FROM position_store WHERE base_date_time IS NOT NULL GROUP BY 1, 2
"""
CLEANED_FEED_DAILY_TRAFFIC_SQL = (
    f"SELECT substr(base_date_time, 1, 10) AS date, {_shared_sql()} FROM ({_sql.CLEANED_REPORTS_SQL}) c "
    "WHERE base_date_time IS NOT NULL GROUP BY 1 ORDER BY 1"
)
