"""Ports as groups of map cells where vessels lie, and the traffic between them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seaway.operators.voyages import VESSEL_VOYAGES_SQL
from seaway.plans.workspace import run_folder, shared_root

# Columns and offsets of the grid of 0.1-degree cells.
ROUND_THE_WORLD = 3600
ROW_WIDTH = 10_000


def _cell(latitude: str, longitude: str) -> Column:
    """A cell's number, in order of latitude, then longitude."""
    tenths = [(F.round(F.col(c) * 10) + half).cast("long") for c, half in ((latitude, 900), (longitude, 1800))]
    return tenths[0] * ROW_WIDTH + tenths[1]


def port_cells(cells: DataFrame) -> DataFrame:
    """The port, named by its smallest cell, of every distinct ``cell``; cells that touch belong to one port.

    Each round takes the smallest name among a cell's neighbours, then the name
    which that cell has itself, so long chains of cells need few rounds.  Every
    round is written, so a lost executor repeats one round at most.
    """
    spark, folder = cells.sparkSession, run_folder(cells.sparkSession, "ports")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    # -180 and 180 degrees are the same column.
    row, column = F.floor(F.col("cell") / ROW_WIDTH), F.pmod(F.col("cell") % ROW_WIDTH, F.lit(ROUND_THE_WORLD))
    placed = cells.select("cell").distinct().select("cell", row.alias("row"), column.alias("column"))
    steps = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    around = (placed.select(F.col("cell").alias("near"), "row", "column").withColumn("up", F.explode(steps)).withColumn("right", F.explode(steps))
              .select("near", (F.col("row") + F.col("up")).alias("row"), F.pmod(F.col("column") + F.col("right"), F.lit(ROUND_THE_WORLD)).alias("column")))
    touching = written(placed.join(around, ["row", "column"]).select("cell", "near"), "touching")
    names, number = written(touching.groupBy("cell").agg(F.min("near").alias("port")), "names-0"), 0
    while True:
        number += 1
        of_near = names.select(F.col("cell").alias("near"), F.col("port").alias("near_port"))
        least = touching.join(of_near, "near").groupBy("cell").agg(F.min("near_port").alias("least"))
        beyond = names.select(F.col("cell").alias("least"), F.col("port").alias("next"))
        moved = written(names.join(least, "cell").join(beyond, "least").select("cell", F.col("next").alias("port"), (F.col("next") != F.col("port")).alias("moved")),
                        f"names-{number}")
        names = moved.select("cell", "port")
        if moved.where("moved").isEmpty():
            return names


def exact_medians(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The median of ``value`` per group, the mean of the two middle ones if their number is even.

    Rows are dealt out by group and value, so that a large group is ranked by many tasks.
    """
    n = rows.sparkSession.sparkContext.defaultParallelism
    # The slices depend on a sample, so they are stored before they are read twice.
    ranged = rows.select(*keys, value).repartitionByRange(n, *keys, value).withColumn("slice", F.spark_partition_id()).checkpoint()
    group = Window.partitionBy(*keys)
    sizes = ranged.groupBy("slice", *keys).agg(F.count("*").alias("n")).select(
        "slice", *keys, F.sum("n").over(group).alias("total"),
        (F.sum("n").over(group.orderBy("slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("n")).alias("before"))
    place = F.row_number().over(Window.partitionBy("slice", *keys).orderBy(value))
    ranked = ranged.withColumn("place", place).join(sizes, ["slice", *keys]).withColumn("place", F.col("place") + F.col("before"))
    middle = F.col("place").between(F.floor((F.col("total") + 1) / 2), F.floor((F.col("total") + 2) / 2))
    return ranked.where(middle).groupBy(*keys).agg(F.avg(value).alias(f"median_{value}"))


def port_connections(voyages: DataFrame) -> DataFrame:
    """Voyages between different ports: their number, vessels, and median distance and duration per pair of ports.

    A port is named by the latitude and longitude zone of its smallest cell.
    """
    shared_root(voyages.sparkSession)
    ends = ("departure", "arrival")
    # Voyages are read for the cells, the pairs and both medians.
    trips = voyages.select("mmsi", "distance_nm", "duration_minutes",
                           *[_cell(f"{e}_latitude_zone", f"{e}_longitude_zone").alias(e) for e in ends]).checkpoint()
    ports = port_cells(trips.select(F.explode(F.array(*ends)).alias("cell")))
    named = trips
    for end, port in zip(ends, ("from_port", "to_port"), strict=True):
        named = named.join(ports.select(F.col("cell").alias(end), F.col("port").alias(port)), end)
    pair = ["from_port", "to_port"]
    between = named.where("from_port != to_port")
    counted = between.groupBy(*pair, "mmsi").agg(F.count("*").alias("n")).groupBy(*pair).agg(F.sum("n").alias("voyages"), F.count("*").alias("vessels"))
    for value in ("distance_nm", "duration_minutes"):
        counted = counted.join(exact_medians(between, pair, value), pair)

    def zones(port: str, prefix: str) -> list[Column]:
        return [((F.floor(F.col(port) / ROW_WIDTH) - 900) / 10).alias(f"{prefix}_latitude_zone"),
                ((F.col(port) % ROW_WIDTH - 1800) / 10).alias(f"{prefix}_longitude_zone")]

    return counted.select(*zones("from_port", "from"), *zones("to_port", "to"), "voyages", "vessels", "median_distance_nm", "median_duration_minutes")


# DuckDB statement of the connections in ``voyage_reports``, used by the tests: every cell with all cells it can reach.
PORT_CONNECTIONS_SQL = f"""
WITH RECURSIVE v AS MATERIALIZED ({VESSEL_VOYAGES_SQL}),
c AS MATERIALIZED (SELECT departure_latitude_zone AS lat, departure_longitude_zone AS lon FROM v
                   UNION SELECT arrival_latitude_zone, arrival_longitude_zone FROM v),
near AS MATERIALIZED (
  SELECT a.lat, a.lon, b.lat AS lat2, b.lon AS lon2 FROM c a JOIN c b
  ON abs(a.lat - b.lat) < 0.15 AND least(abs(a.lon - b.lon), 360 - abs(a.lon - b.lon)) < 0.15
),
reach AS (SELECT * FROM near UNION SELECT r.lat, r.lon, n.lat2, n.lon2 FROM reach r JOIN near n ON r.lat2 = n.lat AND r.lon2 = n.lon),
port AS (SELECT lat, lon, min({{'lat': lat2, 'lon': lon2}}) AS port FROM reach GROUP BY lat, lon)
SELECT a.port.lat AS from_latitude_zone, a.port.lon AS from_longitude_zone, b.port.lat AS to_latitude_zone, b.port.lon AS to_longitude_zone,
       count(*) AS voyages, count(DISTINCT mmsi) AS vessels, median(distance_nm) AS median_distance_nm,
       median(duration_minutes) AS median_duration_minutes
FROM v JOIN port a ON a.lat = departure_latitude_zone AND a.lon = departure_longitude_zone
JOIN port b ON b.lat = arrival_latitude_zone AND b.lon = arrival_longitude_zone
WHERE a.port <> b.port GROUP BY ALL
"""
