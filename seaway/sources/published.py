"""Published tables: every version in a folder of its own, and a name for the newest complete one.

A version is written once.  Only when all its rows are stored does one line in
the list of versions make it the current one, so readers see the old table or
the new one whatever happens in between, and a table can be replaced by rows
read from it.  Replaced versions stay where they are, as queries may still
read them; remove them when no one does.

A table can be stored in buckets of a key.  Joins on this key then read it
bucket by bucket and never shuffle it.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

VERSIONS = "versions"
VERSION_SCHEMA = "table string, version long, location string, buckets int, bucket_key string"


def _versions(spark: SparkSession, root: str) -> DataFrame:
    try:
        return spark.read.schema(VERSION_SCHEMA).parquet(f"{root}/{VERSIONS}")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], VERSION_SCHEMA)


def _add_versions(spark: SparkSession, root: str, lines: list[tuple]) -> None:
    spark.createDataFrame(lines, VERSION_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/{VERSIONS}")


def _current(spark: SparkSession, root: str) -> dict[str, Row]:
    newest = _versions(spark, root).groupBy("table").agg(F.max(F.struct("version", "location", "buckets", "bucket_key")).alias("newest"))
    return {r["table"]: r["newest"] for r in newest.collect()}


def current_locations(spark: SparkSession, root: str) -> dict[str, str]:
    """The folder of the newest version of every table published below ``root``."""
    return {name: f"{root}/{newest['location']}" for name, newest in _current(spark, root).items()}


def published_table(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The newest version of a published table; None if there is none yet."""
    newest = _current(spark, root).get(name)
    if newest is None:
        return None
    location = f"{root}/{newest['location']}"
    return _read_buckets(spark, location, newest["bucket_key"], newest["buckets"]) if newest["buckets"] else spark.read.parquet(location)


def bucket_count(spark: SparkSession, root: str, name: str) -> int:
    """The number of buckets that a published table is stored in; 0 for other tables."""
    newest = _current(spark, root).get(name)
    return newest["buckets"] or 0 if newest else 0


def _bucket_table(location: str) -> str:
    return f"buckets_{hashlib.md5(location.encode()).hexdigest()}"


def _read_buckets(spark: SparkSession, location: str, key: str, buckets: int) -> DataFrame:
    # Only the catalog can tell Spark that files are buckets, so each session's catalog gets an entry for the folder.
    table = _bucket_table(location)
    if not spark.catalog.tableExists(table):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(location).schema)
        spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet CLUSTERED BY (`{key}`) INTO {buckets} BUCKETS LOCATION :location",
                  args={"location": location})
    return spark.table(table)


def publish_buckets(rows: DataFrame, root: str, name: str, key: str, buckets: int) -> DataFrame:
    """Replace one published table by rows stored in buckets of ``key`` and return it as written.

    Rows that already lie in as many partitions by ``key`` make the fewest files.
    """
    spark, version = rows.sparkSession, time.time_ns()
    location = f"{name}/{version}-{uuid.uuid4().hex[:8]}"
    (rows.write.format("parquet").bucketBy(buckets, key).option("path", f"{root}/{location}")
     .saveAsTable(_bucket_table(f"{root}/{location}")))
    _add_versions(spark, root, [(name, version, location, buckets, key)])
    return _read_buckets(spark, f"{root}/{location}", key, buckets)


def publish_tables(spark: SparkSession, root: str, tables: dict[str, DataFrame], partition_by: Sequence[str] = ()) -> dict[str, DataFrame]:
    """Write a new version of each table and make all of them current together.

    Returns the tables as written.
    """
    version, locations = time.time_ns(), {}
    for name, rows in tables.items():
        locations[name] = f"{name}/{version}-{uuid.uuid4().hex[:8]}"
        rows.write.partitionBy(*partition_by).parquet(f"{root}/{locations[name]}")
    _add_versions(spark, root, [(name, version, location, None, None) for name, location in locations.items()])
    return {name: spark.read.schema(tables[name].schema).parquet(f"{root}/{location}").select(tables[name].columns)
            for name, location in locations.items()}


def publish_table(rows: DataFrame, root: str, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace one published table and return it as written."""
    return publish_tables(rows.sparkSession, root, {name: rows}, partition_by)[name]


def name_tables(spark: SparkSession, root: str, names: Sequence[str] | None = None) -> list[str]:
    """Let SQL find the newest versions of the tables published below ``root``, or of some of them, by name.

    The names are entries of the session's catalog: with a metastore they last
    for all later sessions, and a catalog kept in memory gets them back by this
    call.  Each name moves to its new version in one step.
    """
    found = {n: path for n, path in current_locations(spark, root).items() if names is None or n in names}
    for name, path in found.items():
        spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT * FROM parquet.`{path}`")
    return sorted(found)
