"""Profiles of any table: missing values, distinct values, summary statistics, layout.

Most profiles are one aggregation over the table, however many columns it has,
then reshaped from one wide row to one row per column with ``inline``.  Exact
distinct counts come from the counted values of each column, which can be
stored and added to when data arrives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seaway.functions import duckdb_sql as _sql
from seaway.functions.parsing import missing, not_nan
from seaway.schema import DOUBLE_FIELDS, RAW_COLUMNS, STORE_COLUMNS, field_type

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.05


def _long_form(wide: DataFrame, rows: list[Column]) -> DataFrame:
    """Turn one wide aggregate row into one row per column via ``inline``."""
    return wide.select(F.inline(F.array(*rows)))


def _is_double(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))


def profile_table(df: DataFrame, columns: Sequence[str] | None = None, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Rows, missing values (NULL, or NaN in doubles) and estimated distinct values per column."""
    columns = list(columns or df.columns)
    aggs = [F.count(F.lit(1)).alias("total")]
    for i, c in enumerate(columns):
        miss = missing(c, _is_double(df, c))
        aggs.append(F.count_if(miss).alias(f"m{i}"))
        aggs.append(F.approx_count_distinct(F.when(~miss, F.col(c)), rsd).alias(f"d{i}"))
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("total").alias("total_records"),
            F.col(f"m{i}").alias("missing"),
            F.col(f"d{i}").alias("approx_distinct"),
        )
        for i, c in enumerate(columns)
    ]
    return _long_form(wide, rows)


def value_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Every distinct value of every column as text, with its rows: ``column_name``, ``value``, ``n``.

    Each column is counted by a scan of its own that reads nothing else, so no
    row is copied per column and a frequent value is combined before the
    shuffle.  Every column has a row for NULL, with ``n`` 0 if it holds none.
    """
    columns = list(columns or df.columns)
    counts = df.sparkSession.createDataFrame([(c, None, 0) for c in columns], "column_name string, value string, n bigint")
    for c in columns:
        found = df.groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        counts = counts.unionByName(found.select(F.lit(c).alias("column_name"), F.col("value").cast("string").alias("value"), "n"))
    return counts


def merge_value_counts(counts: DataFrame) -> DataFrame:
    """The counts of several loads as those of all their rows."""
    return counts.groupBy("column_name", "value").agg(F.sum("n").alias("n"))


def profile_from_values(counts: DataFrame) -> DataFrame:
    """Exact NULL and distinct counts per column, from merged value counts or those of one table."""
    return counts.groupBy("column_name").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_count"), F.count("value").alias("distinct_count"))


def exact_text_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Exact NULL and distinct counts per column, values compared as stored."""
    return profile_from_values(value_counts(df, columns))


def inspect_table(df: DataFrame) -> DataFrame:
    """Each column's Spark SQL type, exact NULL count and exact distinct count.

    Counting errors are not caught: a column that cannot be counted fails the job.
    """
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    profile = exact_text_profile(df)
    mapping = F.create_map(*[x for c in df.columns for x in (F.lit(c), F.lit(types[c]))])
    return profile.select(
        "column_name",
        mapping[F.col("column_name")].alias("data_type"),
        "null_count",
        "distinct_count",
    )


def columns_with_nulls(df: DataFrame) -> DataFrame:
    """Columns holding at least one NULL, with exact counts; NaN is not NULL."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)])
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count"))
            for i, c in enumerate(df.columns)]
    return _long_form(wide, rows).where(F.col("null_count") > 0)


def describe_measures(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, min and max of each measure; NULL and NaN are missing."""
    aggs = []
    for i, c in enumerate(measures):
        v = not_nan(c)
        aggs += [
            F.count(v).alias(f"n{i}"), F.avg(v).alias(f"a{i}"), F.stddev_samp(v).alias(f"s{i}"),
            F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("measure"),
            F.col(f"n{i}").alias("n"),
            F.col(f"a{i}").alias("mean"),
            F.when(F.col(f"n{i}") >= 2, F.col(f"s{i}")).alias("stddev"),
            F.col(f"lo{i}").alias("min"),
            F.col(f"hi{i}").alias("max"),
        )
        for i, c in enumerate(measures)
    ]
    return _long_form(wide, rows)


def table_layout(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Column order, names, Spark SQL types and nullability, from the schema alone.

    Stored files do not promise filled values, so every column is reported nullable.
    """
    rows = [(i + 1, f.name, f.dataType.simpleString(), True) for i, f in enumerate(df.schema.fields)]
    schema = "ordinal int, column_name string, data_type string, nullable boolean"
    return spark.createDataFrame(rows, schema)


def non_empty_partitions(df: DataFrame) -> int:
    """Number of scan partitions that hold at least one row."""
    return df.select(F.spark_partition_id().alias("p")).distinct().count()


def preview(df: DataFrame, n: int, columns: Sequence[str] | None = None,
            order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows, optionally of chosen columns and in a chosen order (NULLs last)."""
    if order_by:
        df = df.orderBy(*[F.col(c).asc_nulls_last() for c in order_by])
    if columns:
        df = df.select(*columns)
    return df.limit(n)


# DuckDB statements of what the profiles return, used by the tests.
RAW_TEXT_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) - count({c}) AS null_count, count(DISTINCT {c}) AS distinct_count "
    "FROM ais_reports"
    for c in RAW_COLUMNS
)
STORE_INSPECTION_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{field_type(c).simpleString()}' AS data_type, "
    f"count(*) - count({c}) AS null_count, count(DISTINCT {c}) AS distinct_count FROM position_store"
    for c in STORE_COLUMNS
)
STORE_NULL_COLUMNS_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) - count({c}) AS null_count FROM position_store"
    for c in STORE_COLUMNS
) + ") WHERE null_count > 0"


def _describe_sql(source: str) -> str:
    parts = []
    for c in DOUBLE_FIELDS:
        v = f"CASE WHEN NOT isnan({c}) THEN {c} END"
        parts.append(
            f"SELECT '{c}' AS measure, count({v}) AS n, avg({v}) AS mean, "
            f"CASE WHEN count({v}) >= 2 THEN stddev_samp({v}) END AS stddev, "
            f"min({v}) AS min, max({v}) AS max FROM ({source}) t"
        )
    return " UNION ALL ".join(parts)


FEED_MEASURES_SQL = _describe_sql(_sql.TYPED_REPORTS_SQL)
SAMPLED_FEED_MEASURES_SQL = _describe_sql(
    f"{_sql.TYPED_REPORTS_SQL} WHERE {_sql.KEYED_SAMPLE_CONDITION_SQL}"
)
STORE_LAYOUT_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"({i + 1}, '{c}', '{field_type(c).simpleString()}', true)" for i, c in enumerate(
        ["mmsi", "base_date_time", "longitude", "latitude", "sog", "cog", "heading", "vessel_name", "imo",
         "call_sign", "vessel_type", "status", "length", "width", "draft", "cargo", "transceiver",
         "base_date_time_ts", "source_file", "loaded_at"])
) + ") t(ordinal, column_name, data_type, nullable)"
STORE_PREVIEW_SQL = (
    "SELECT mmsi, base_date_time, longitude, latitude, sog, source_file FROM position_store "
    "ORDER BY mmsi ASC NULLS LAST, base_date_time ASC NULLS LAST, source_file ASC NULLS LAST LIMIT 10"
)
