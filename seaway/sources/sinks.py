"""Writers of header CSV and names for SQL; ``published`` writes the Parquet tables.

Rows are computed and stored in a folder of their own before a CSV export is
replaced, so a job that fails while computing leaves the earlier one whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from seaway.plans.workspace import run_folder


def _computed(df: DataFrame) -> DataFrame:
    """The rows of ``df``, stored, so that reading them again can't fail in their computation."""
    folder = run_folder(df.sparkSession, "replacement")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def single_part(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """All rows of a small table in one task, sorted there, so that they are written as one file in this order."""
    one = df.repartition(1)
    return one.sortWithinPartitions(*order) if order else one


def write_csv(df: DataFrame, path: str, single: bool = False, order: Sequence[str | Column] = ()) -> None:
    """Replace a header CSV dataset; ``single`` gathers it into one file.

    Surrounding spaces are kept and quotes inside a field are doubled.
    """
    df = _computed(df)
    out = single_part(df, order) if single else df
    (out.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Name tables for SQL queries in this session."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
