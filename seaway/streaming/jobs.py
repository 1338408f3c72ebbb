"""Streaming jobs: raw landing, cleaning, the daily mart, hourly cells and latest positions.

Inside ``foreachBatch`` the micro-batch's rows (one file's changed keys) are
persisted while they are merged, so the stateful part of the batch runs once.

Each ``start_*`` function starts a query over a landing folder and returns the
``StreamingQuery``.  With ``available_now`` the query processes what has
landed and stops, the usual mode for scheduled runs; without it the query runs
continuously.  Progress and state live in ``checkpoint``, so stopping and
restarting never loses or repeats a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from seaway.functions.ordering import first_per_group, order_struct
from seaway.operators.cleaning import validated_reports
from seaway.operators.traffic import daily_traffic, report_day, with_cell
from seaway.schema import CLEANED_COLUMNS, REPORT_KEY, cleaned_schema
from seaway.streaming.sources import as_event_time, as_wall_clock, epoch_ntz, report_file_stream
from seaway.streaming.tables import merge_survivors, read_partitioned, replace_partitions, upsert_partitions

# Reports more than this much older than the newest counted report are dropped.
LATE_LIMIT = "24 hours"
CELL_WINDOW = "1 hour"
VESSEL_BUCKETS = 16
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# Late reports are told by the newest watermark, so no batch without rows has to run after each file to
# move it; the next file's batch releases the state of closed windows.
WATERMARK_WITH_NEXT_FILE = {
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
}

DAY_PARTITION = "report_day"


def _start(spark: SparkSession, writer: DataStreamWriter, available_now: bool,
           settings: dict[str, str] | None = None) -> StreamingQuery:
    """Start the query with ``settings``, its keyed state in two partitions for each task that runs at once.

    Every state partition writes files in every micro-batch, however few rows it
    has, so state follows the cluster's size and not the setting for shuffles.
    A checkpoint keeps the number of partitions that it began with.
    """
    if available_now:
        writer = writer.trigger(availableNow=True)
    partitions = min(int(spark.conf.get(SHUFFLE_PARTITIONS)), 2 * spark.sparkContext.defaultParallelism)
    settings = {SHUFFLE_PARTITIONS: str(partitions)} | (settings or {})
    before = {name: spark.conf.get(name, None) for name in settings}
    # A query copies the session's settings when it starts.
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        return writer.start()
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def start_raw_ingest(spark: SparkSession, landing: str, raw_table: str, checkpoint: str,
                     fmt: str = "csv", available_now: bool = True, files_per_batch: int | None = 1) -> StreamingQuery:
    """Land each arriving daily file into the raw table once, partitioned by file.

    The file sink records committed files in its own log, and the checkpoint
    records which landed files were read, so a restart neither repeats nor
    skips a file.
    """
    stream = report_file_stream(spark, landing, fmt, files_per_batch)
    writer = (stream.writeStream.format("parquet").option("checkpointLocation", checkpoint)
              .option("path", raw_table).partitionBy("source_file").outputMode("append"))
    return _start(spark, writer, available_now)


def cleaned_table_schema() -> T.StructType:
    return T.StructType(cleaned_schema().fields + [T.StructField(DAY_PARTITION, T.StringType(), True)])


def daily_mart_schema() -> T.StructType:
    return T.StructType.fromDDL(
        "total_records bigint, unique_vessels bigint, avg_speed_knots double, date string")


def read_cleaned(spark: SparkSession, cleaned_table: str) -> DataFrame:
    return read_partitioned(spark, cleaned_table, cleaned_table_schema()).select(*CLEANED_COLUMNS)


def read_daily_mart(spark: SparkSession, mart_table: str) -> DataFrame:
    return (read_partitioned(spark, mart_table, daily_mart_schema())
            .select("date", "total_records", "unique_vessels", "avg_speed_knots").orderBy("date"))


def refresh_daily_mart(spark: SparkSession, cleaned_table: str, mart_table: str, days: list) -> None:
    """Recompute the daily mart rows of ``days`` from the cleaned table and replace them."""
    days = [d for d in days if d is not None]
    if not days:
        return
    cleaned = read_partitioned(spark, cleaned_table, cleaned_table_schema()).where(
        F.col(DAY_PARTITION).isin(days))
    # A day is a partition of its own, so its row is replaced without reading the mart.
    replace_partitions(spark, daily_traffic(cleaned, exact=True), mart_table, daily_mart_schema(), "date")


def start_clean_stream(spark: SparkSession, landing: str, cleaned_table: str, checkpoint: str,
                       fmt: str = "csv", daily_mart: str | None = None,
                       available_now: bool = True, state: str = "checkpoint",
                       files_per_batch: int | None = 1) -> StreamingQuery:
    """Clean arriving files and keep the cleaned table de-duplicated across all files.

    Every copy of a report key shares its report time, hence its report day,
    and the cleaned table is partitioned by that day, so only the days a file
    touches are rewritten.  The survivor is the one ``clean_reports`` picks.

    With ``state="checkpoint"`` a streaming aggregation keeps each key's
    survivor in the checkpoint's state store; each micro-batch emits only the
    keys it changed and those replace their rows.  With ``state="table"`` no
    state store is used: each file's rows are merged into the touched day
    partitions and reduced to one survivor per key there, so memory does not
    grow with the number of keys (at the price of rereading touched days).
    With ``daily_mart`` the mart rows of the touched days are recomputed after
    each file.
    """
    validated = validated_reports(report_file_stream(spark, landing, fmt, files_per_batch))
    order = [c for c in CLEANED_COLUMNS if c not in REPORT_KEY]
    if state not in ("checkpoint", "table"):
        raise ValueError("state must be 'checkpoint' or 'table'")

    def merge(batch: DataFrame, batch_id: int) -> None:
        # Partition folders don't tell empty text from NULL, so both are one day here.
        rows = batch.withColumn(DAY_PARTITION, F.nullif(report_day(), F.lit(""))).persist()
        try:
            if state == "table":
                days = merge_survivors(spark, rows, cleaned_table, cleaned_table_schema(), REPORT_KEY,
                                       DAY_PARTITION, order)
            else:
                days = upsert_partitions(spark, rows, cleaned_table, cleaned_table_schema(), REPORT_KEY,
                                         DAY_PARTITION)
        finally:
            rows.unpersist()
        if daily_mart:
            refresh_daily_mart(spark, cleaned_table, daily_mart, days)

    if state == "table":
        writer = validated.writeStream.outputMode("append")
    else:
        writer = first_per_group(validated, REPORT_KEY, order).writeStream.outputMode("update")
    writer = writer.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return _start(spark, writer, available_now)


def cell_hourly_schema() -> T.StructType:
    return T.StructType.fromDDL(
        "window_start timestamp_ntz, latitude_zone double, longitude_zone double, reports bigint, "
        "vessels bigint, window_day date")


def read_cell_hourly(spark: SparkSession, table: str) -> DataFrame:
    return read_partitioned(spark, table, cell_hourly_schema()).drop("window_day")


def start_cell_hourly_stream(spark: SparkSession, landing: str, table: str, checkpoint: str,
                             fmt: str = "csv", available_now: bool = True,
                             files_per_batch: int | None = 1) -> StreamingQuery:
    """Reports and distinct vessels per hour and map cell, in event time.

    Validated reports (not de-duplicated) with a readable time are counted in
    hour windows.  The watermark trails the newest counted report by a day: a
    report whose window ended at or before it is dropped, and a window's state
    is released by the first file after the watermark passed its end.  Vessel sets are kept per
    window and cell only, so the state stays bounded.
    """
    rows = validated_reports(report_file_stream(spark, landing, fmt, files_per_batch)).where(
        F.col("base_date_time_ts").isNotNull())
    timed = with_cell(rows.withColumn("event_time", as_event_time(F.col("base_date_time_ts"))))
    counts = (
        timed.withWatermark("event_time", LATE_LIMIT)
        .groupBy(F.window("event_time", CELL_WINDOW).alias("w"), "latitude_zone", "longitude_zone")
        .agg(F.count(F.lit(1)).alias("reports"), F.collect_set("mmsi").alias("vessel_set"))
        .select(as_wall_clock(F.col("w.start")).alias("window_start"), "latitude_zone", "longitude_zone",
                "reports", F.size("vessel_set").cast("bigint").alias("vessels"))
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("window_day", F.to_date("window_start")).persist()
        try:
            upsert_partitions(spark, rows, table, cell_hourly_schema(),
                              ["window_start", "latitude_zone", "longitude_zone"], "window_day")
        finally:
            rows.unpersist()

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(merge)
    return _start(spark, writer, available_now, WATERMARK_WITH_NEXT_FILE)


def latest_position_schema() -> T.StructType:
    return T.StructType.fromDDL(
        "mmsi string, base_date_time_ts timestamp_ntz, longitude double, latitude double, sog double, "
        "cog double, source_file string, bucket int")


def read_latest_positions(spark: SparkSession, table: str) -> DataFrame:
    return read_partitioned(spark, table, latest_position_schema()).drop("bucket")


def start_latest_position_stream(spark: SparkSession, landing: str, table: str, checkpoint: str,
                                 fmt: str = "csv", available_now: bool = True,
                                 files_per_batch: int | None = 1) -> StreamingQuery:
    """Each vessel's most recent validated report, updated as files arrive.

    State holds one row per vessel: the report with the latest time, ties
    going to the first in cleaning's survivor order, so a late report never
    replaces a newer one.
    """
    rows = validated_reports(report_file_stream(spark, landing, fmt, files_per_batch)).where(
        F.col("base_date_time_ts").isNotNull())
    order = [c for c in CLEANED_COLUMNS if c not in REPORT_KEY]
    newest_first = -F.timestamp_diff("MICROSECOND", epoch_ntz(), F.col("base_date_time_ts"))
    best = F.min(F.struct(newest_first.alias("age"), order_struct(order).alias("o")))
    index = {c: i for i, c in enumerate(order)}
    latest = rows.groupBy("mmsi").agg(best.alias("b")).select(
        "mmsi",
        *[F.col(f"b.o.v{index[c]}").alias(c) for c in
          ("base_date_time_ts", "longitude", "latitude", "sog", "cog", "source_file")],
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("bucket", F.pmod(F.xxhash64("mmsi"), F.lit(VESSEL_BUCKETS)).cast("int"))
        rows = rows.persist()
        try:
            upsert_partitions(spark, rows, table, latest_position_schema(), ["mmsi"], "bucket")
        finally:
            rows.unpersist()

    writer = latest.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(merge)
    return _start(spark, writer, available_now)
