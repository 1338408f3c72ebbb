"""Exact column profiles kept up to date load by load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seaway.operators import profiling
from seaway.sources.published import publish_tables, published_table

VALUES, LOADS = "column_values", "profiled_loads"


def add_load_to_profile(spark: SparkSession, rows: DataFrame, load: str, root: str) -> DataFrame:
    """Add one load's values to those stored below ``root`` and return the exact profile of all loads.

    Rows of earlier loads are not read again, only their distinct values.  The
    values and the list of loads change together, so a load that is added
    again changes nothing.
    """
    values, loads = published_table(spark, root, VALUES), published_table(spark, root, LOADS)
    if loads is None or loads.where(F.col("load") == load).isEmpty():
        new, name = profiling.value_counts(rows), spark.createDataFrame([(load,)], "load string")
        merged = profiling.merge_value_counts(new if values is None else values.unionByName(new))
        values = publish_tables(spark, root, {VALUES: merged, LOADS: name if loads is None else loads.union(name)})[VALUES]
    return profiling.profile_from_values(values)
