"""seaway: Spark jobs for AIS vessel position reports.

The package loads daily report feeds, profiles and validates them, cleans and
de-duplicates them into a typed table, summarises traffic by day, hour, vessel
and map cell, clusters movement patterns with K-Means and publishes the results
as SQL views, Parquet and CSV.  Every job is a composition of DataFrame
operations, so Catalyst plans it and the work scales with the cluster.
"""

__version__ = "0.1.0"
