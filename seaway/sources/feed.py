"""Reading daily report files.

A daily file is a header CSV named ``ais-YYYY-MM-DD.csv``, possibly zstd
compressed.  Files are read together; each row records the name of the
file it came from (``source_file``), so per-file audits and incremental loads
need no driver-side loop over files.  Compressed files cannot be split, so
ingestion converts them to Parquet once.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seaway.operators.cleaning import typed_reports
from seaway.schema import FEED_FIELDS, raw_text_schema

# Direct children of a folder whose names end in '.csv', in any letter case.
CSV_GLOB = "*.[cC][sS][vV]"
HEADERS_AT_ONCE = 16


def _files_by_header(spark: SparkSession, paths: Sequence[str]) -> dict[tuple[str, ...], list[str]]:
    """Files grouped by the column names in their first line, of which no more than that line is read."""
    files = [r["path"] for r in spark.read.format("binaryFile").load(list(paths)).select("path").orderBy("path").collect()]
    with ThreadPoolExecutor(HEADERS_AT_ONCE) as pool:
        headers = pool.map(lambda f: tuple(spark.read.option("header", True).option("escape", '"').csv(f).columns), files)
        groups: dict[tuple[str, ...], list[str]] = {}
        for file, header in zip(files, headers, strict=True):
            groups.setdefault(header, []).append(file)
    return groups


def read_text_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Header CSV files with every field as text; empty fields are NULL.

    Each file binds its columns by the names in its own header, whatever their
    order or letter case; a field that the header lacks is NULL.  Files with
    the same header share one scan.  ``paths`` may be files, folders or
    patterns.
    """
    scans = []
    for header, files in _files_by_header(spark, [paths] if isinstance(paths, str) else paths).items():
        places = {name.lower().strip(): f"c{i}" for i, name in reversed(list(enumerate(header)))}
        if not places:  # an empty file
            continue
        rows = (spark.read.schema(", ".join(f"c{i} string" for i in range(len(header))))
                .option("header", True).option("enforceSchema", True).option("escape", '"').csv(files))
        scans.append(rows.select(
            *(F.nullif(F.col(places[f]), F.lit("")).alias(f) if f in places else F.lit(None).cast("string").alias(f)
              for f in FEED_FIELDS), F.col("_metadata.file_name").alias("source_file")))
    return reduce(DataFrame.unionByName, scans) if scans else spark.createDataFrame([], raw_text_schema())


def read_typed_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Daily files with the feed's declared types; unreadable values are NULL."""
    return typed_reports(read_text_csv(spark, paths))


def scan_directory(spark: SparkSession, folder: str) -> DataFrame:
    """All daily CSV files directly in ``folder`` (nested folders are not read)."""
    return read_text_csv(spark, f"{folder.rstrip('/')}/{CSV_GLOB}")

