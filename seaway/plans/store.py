"""The cleaned store on disk: by report date, or in buckets of the report key.

Laid out by report date, it is refreshed a few dates at a time.

Global de-duplication must see every copy of a key, and every copy of a key
shares its report time, hence its report date.  So a batch of newly cleaned
reports (built from all raw rows of the dates it touches) can replace exactly
those date partitions; all other dates stay as they are.  Dynamic partition
overwrite does this in one job commit.

Laid out in buckets of the report key, batches of reports are merged into it
by key.  Only a batch's own rows are shuffled, to the buckets they belong to;
stored rows stay in theirs.  A key is a vessel and a report time, so even a
vessel with a third of all reports fills the buckets evenly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seaway.schema import STORE_COLUMNS
from seaway.sources.published import bucket_count, publish_buckets, published_table

DATE_PARTITION = "report_date"
KEY_BUCKET = "report_key"
# One task sorts and joins a whole bucket, so its memory grows with these rows.
ROWS_PER_BUCKET = 500_000


def _with_date(df: DataFrame) -> DataFrame:
    # Rebalance lets adaptive execution split a busy date and merge quiet ones,
    # so each date gets files of a sensible size whatever its volume.
    return (df.select(*STORE_COLUMNS)
            .withColumn(DATE_PARTITION, F.to_date("base_date_time_ts"))
            .hint("rebalance", DATE_PARTITION))


def layout_by_report_date(store: DataFrame, path: str) -> None:
    """Write the store partitioned by report date (NULL times in their own partition)."""
    _with_date(store).write.mode("overwrite").partitionBy(DATE_PARTITION).parquet(path)


def replace_report_dates(new_rows: DataFrame, path: str) -> None:
    """Replace every report-date partition ``new_rows`` touches with those rows, in one commit."""
    (_with_date(new_rows).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(DATE_PARTITION).parquet(path))


def _with_key(rows: DataFrame) -> DataFrame:
    """Rows with their report key as one text, in which a missing time differs from an empty one."""
    time = F.coalesce(F.concat(F.lit("@"), "base_date_time"), F.lit(""))
    return rows.select(*STORE_COLUMNS, F.concat(F.length("mmsi"), F.lit(":"), "mmsi", time).alias(KEY_BUCKET))


def _buckets_for(spark: SparkSession, rows: int) -> int:
    most = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return min(max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_BUCKET)), most)


def publish_store(store: DataFrame, root: str, name: str, room_for: int = 0) -> DataFrame:
    """Publish reports below ``root`` in buckets of the report key, with room for as many more by merges."""
    buckets = _buckets_for(store.sparkSession, store.count() + room_for)
    return publish_buckets(_with_key(store).repartition(buckets, KEY_BUCKET), root, name, KEY_BUCKET, buckets)


def unmatched_reports(stored: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Reports of the published store whose key no new row has."""
    return stored.join(new_rows.select(KEY_BUCKET), KEY_BUCKET, "left_anti").select(stored.columns)


def merge_into_store(new_rows: DataFrame, root: str, name: str) -> DataFrame:
    """Merge reports into the store published below ``root`` by key, new rows replacing stored ones.

    The merged store becomes current in one step.  A store whose buckets would
    hold over twice their rows with the new ones is first dealt into more of them.
    """
    spark = new_rows.sparkSession
    stored, buckets = published_table(spark, root, name), bucket_count(spark, root, name)
    more = new_rows.count()
    if _buckets_for(spark, stored.count() + more) > 2 * buckets:
        stored = publish_store(stored, root, name, more)
        buckets = bucket_count(spark, root, name)
    new_rows = _with_key(new_rows).repartition(buckets, KEY_BUCKET)
    return publish_buckets(unmatched_reports(stored, new_rows).unionByName(new_rows), root, name, KEY_BUCKET, buckets)
