"""The landing folder listing: which daily files have arrived.

The listing is a small table (path, file_name, size_bytes, modified_at,
is_dir), supplied or read from the folder itself.  Selecting files is a filter
over it, so the same code works on a listing of millions of entries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LANDING_PREFIX = "landing/ais/"
# A daily file name: 'ais-YYYY-MM-DD.csv' or '.csv.zst', letter case ignored.
DAILY_NAME_PATTERN = r"^ais-([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv(\.zst)?$"


def direct_child(prefix: str = LANDING_PREFIX) -> Column:
    """The entry lies directly in ``prefix``: its path is the prefix plus its name."""
    return (F.col("path") == F.concat(F.lit(prefix), F.col("file_name"))) & ~F.col("file_name").contains("/")


def daily_name_date(c: str | Column) -> Column:
    """The calendar date a daily file name carries, or NULL for any other name."""
    c = F.col(c) if isinstance(c, str) else c
    day = F.regexp_extract(F.lower(c), DAILY_NAME_PATTERN, 1)
    return F.when(day != "", day.try_cast("date"))


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The files directly in ``folder``, with paths that begin as ``folder`` is written.

    Only names, sizes and times are read, never contents.  Hidden names
    (beginning with a dot or underscore) and sub-folders are left out.
    """
    name = F.substring_index("path", "/", -1)
    return spark.read.format("binaryFile").load(folder).select(
        F.concat(F.lit(folder.rstrip("/") + "/"), name).alias("path"), name.alias("file_name"),
        F.col("length").alias("size_bytes"), F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        F.lit(False).alias("is_dir"))


def select_report_files(listing: DataFrame, prefix: str = LANDING_PREFIX) -> DataFrame:
    """Plain CSV files directly in the landing folder, any letter case."""
    return listing.where(
        ~F.col("is_dir") & direct_child(prefix) & F.lower("file_name").endswith(".csv")
    ).select("path", "file_name", "size_bytes")


def landed_daily_files(listing: DataFrame, prefix: str = LANDING_PREFIX) -> DataFrame:
    """Daily files (plain or compressed) directly in the landing folder, with their date."""
    return (
        listing.where(~F.col("is_dir") & direct_child(prefix))
        .withColumn("file_date", daily_name_date("file_name"))
        .where(F.col("file_date").isNotNull())
    )


# DuckDB statement of the selected report files, used by the tests.
REPORT_FILES_SQL = (
    "SELECT path, file_name, size_bytes FROM landing_files WHERE NOT is_dir "
    "AND path = 'landing/ais/' || file_name AND strpos(file_name, '/') = 0 "
    "AND lower(file_name) LIKE '%.csv'"
)
