"""Traffic marts kept as parts that later loads can be added to.

A part holds, per mart and group, the number of reports, the exact sum and
number of speeds, and a sketch of the vessels seen.  Parts of different loads
merge into the part of all their reports, so a mart is brought up to date from
the new reports alone, and a vessel seen in several loads counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seaway.functions.rounding import exact_value
from seaway.operators.traffic import report_day, report_hour, with_cell

GROUP = ["mart", "date", "hour", "latitude_zone", "longitude_zone"]
#: Vessel sketches of 2**10 registers are off by about 3%.
SKETCH_SIZE = 10
SUM_TYPE = "decimal(38,10)"


def mart_parts(reports: DataFrame) -> DataFrame:
    """Parts of the daily, hourly and map-cell marts over ``reports``; each mart reads only its own columns."""
    timed = reports.where(F.col("base_date_time").isNotNull())
    placed = with_cell(reports.where(F.coalesce(~F.isnan("latitude") & ~F.isnan("longitude"), F.lit(False))
                                     & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()))
    text, number = F.lit(None).cast("string"), F.lit(None).cast("double")
    marts = [("daily_traffic", timed, {"date": report_day()}), ("hourly_traffic", timed, {"hour": report_hour()}),
             ("geographic_traffic", placed, {c: F.col(c) for c in ("latitude_zone", "longitude_zone")})]
    parts = []
    for name, rows, keys in marts:
        unused = {"date": text, "hour": text, "latitude_zone": number, "longitude_zone": number}
        group = {"mart": F.lit(name)} | unused | keys
        parts.append(rows.groupBy(*(group[c].alias(c) for c in GROUP)).agg(
            F.count(F.lit(1)).alias("total_records"),
            F.sum(exact_value("sog")).cast(SUM_TYPE).alias("speed_sum"), F.count(exact_value("sog")).alias("speeds"),
            F.hll_sketch_agg("mmsi", F.lit(SKETCH_SIZE)).alias("vessels")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def merge_parts(parts: DataFrame) -> DataFrame:
    """One part per mart and group out of several."""
    return parts.groupBy(*GROUP).agg(
        F.sum("total_records").alias("total_records"), F.sum("speed_sum").cast(SUM_TYPE).alias("speed_sum"),
        F.sum("speeds").alias("speeds"), F.hll_union_agg("vessels").alias("vessels"))


def marts_from_parts(parts: DataFrame) -> DataFrame:
    """The marts' rows: reports, estimated vessels and the mean speed, rounded only here."""
    mean = F.when(F.col("speeds") > 0, F.col("speed_sum") / F.col("speeds"))
    return parts.select(*GROUP, "total_records", F.hll_sketch_estimate("vessels").alias("unique_vessels"),
                        F.round(mean, 2).cast("double").alias("avg_speed_knots"))
