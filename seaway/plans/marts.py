"""Building, publishing and exporting the four traffic marts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seaway.operators import stored_marts, traffic
from seaway.plans.reports import report
from seaway.sources.published import publish_tables, published_table
from seaway.sources.sinks import register_views, single_part, write_csv

MART_NAMES = ("daily_traffic", "hourly_traffic", "vessel_summary", "geographic_traffic")
PREVIEW_ROWS = 5
# Stored parts of the marts that loads are added to, and the loads they hold.
PARTS, LOADS = "traffic_parts", "traffic_loads"


def mart_order(name: str) -> list[Column]:
    """Row order of a mart as stored and exported; other datasets keep their order."""
    orders = {
        "daily_traffic": lambda: [F.col("date").asc_nulls_last()],
        "hourly_traffic": lambda: [F.col("hour").asc_nulls_last()],
        "vessel_summary": lambda: [F.desc("observation_count"), F.asc("mmsi")],
        "geographic_traffic": lambda: [F.desc("total_records"), F.asc("latitude_zone"),
                                       F.asc("longitude_zone")],
    }
    return orders[name]() if name in orders else []


def mart_frames(cleaned: DataFrame, exact: bool = False) -> dict[str, DataFrame]:
    """The defining query of each mart over the cleaned table."""
    return {
        "daily_traffic": traffic.daily_traffic(cleaned, exact),
        "hourly_traffic": traffic.hourly_traffic(cleaned, exact),
        "vessel_summary": traffic.top_vessels(cleaned),
        # Cells hold few vessels, where an estimate is easily a fifth off.
        "geographic_traffic": traffic.geographic_traffic(cleaned, exact=True),
    }


def reports_in(name: str) -> Column:
    """The reports that all rows of a mart stand for."""
    return F.sum("observation_count" if name == "vessel_summary" else "total_records")


def build_traffic_marts(spark: SparkSession, cleaned: DataFrame, out_root: str, exact: bool = False) -> DataFrame:
    """Publish each mart as one ordered Parquet file, register it as a view, report row counts and first rows.

    Each mart reads only its own columns of the cleaned table and combines
    them on every task before its shuffle.  All four become current together.
    """
    frames = {name: single_part(df, mart_order(name)) for name, df in mart_frames(cleaned, exact).items()}
    published = publish_tables(spark, out_root, frames)
    counts = []
    for name, stored in published.items():
        counts.append((name, stored.count()))
        report(f"{name}: {counts[-1][1]} rows\n{stored.limit(PREVIEW_ROWS).toPandas().to_string(index=False)}")
    register_views(spark, published)
    return spark.createDataFrame(counts, "mart string, row_count bigint")


def export_marts(spark: SparkSession, src_root: str, dst_root: str,
                 names: Sequence[str] = MART_NAMES) -> DataFrame:
    """Write each table published below ``src_root`` as a folder holding one header CSV, rows in mart order."""
    written = []
    for name in names:
        df = published_table(spark, src_root, name)
        order = mart_order(name)
        path = f"{dst_root}/{name}"
        write_csv(df, path, single=True, order=order)
        written.append((name, spark.read.option("header", True).csv(path).count()))
    return spark.createDataFrame(written, "mart string, rows_written bigint")


def add_load_to_marts(spark: SparkSession, reports: DataFrame, load: str, root: str) -> DataFrame:
    """Add the reports of one load to the daily, hourly and map-cell marts stored below ``root``.

    Earlier reports are not read again.  The marts and the list of loads in
    them change together, so a load that is added again changes nothing.
    Returns the updated marts.
    """
    parts, loads = published_table(spark, root, PARTS), published_table(spark, root, LOADS)
    if loads is None or loads.where(F.col("load") == load).isEmpty():
        new, name = stored_marts.mart_parts(reports), spark.createDataFrame([(load,)], "load string")
        merged = new if parts is None else stored_marts.merge_parts(parts.unionByName(new))
        parts = publish_tables(spark, root, {PARTS: merged, LOADS: name if loads is None else loads.union(name)})[PARTS]
    return stored_marts.marts_from_parts(parts)
