"""Column layout of the raw feed, the cleaned table and the cleaned store."""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 fields of a daily feed line, in file order.
FEED_FIELDS = [
    "mmsi", "base_date_time", "longitude", "latitude", "sog", "cog", "heading",
    "vessel_name", "imo", "call_sign", "vessel_type", "status", "length",
    "width", "draft", "cargo", "transceiver",
]

# Measurements read as doubles and codes read as whole numbers.
DOUBLE_FIELDS = ["longitude", "latitude", "sog", "cog", "heading", "length", "width", "draft"]
INT_FIELDS = ["vessel_type", "status", "cargo"]
TEXT_FIELDS = [c for c in FEED_FIELDS if c not in DOUBLE_FIELDS and c not in INT_FIELDS]

# Raw rows carry the name of the daily file they came from.
RAW_COLUMNS = FEED_FIELDS + ["source_file"]

# Cleaned table: the typed feed fields, the file name and the parsed time.
CLEANED_COLUMNS = RAW_COLUMNS + ["base_date_time_ts"]

# The cleaned store adds the time each batch was written.
STORE_COLUMNS = CLEANED_COLUMNS + ["loaded_at"]

REPORT_KEY = ["mmsi", "base_date_time"]

# The four movement features used for clustering, in vector order.
MOVEMENT_FEATURES = ["longitude", "latitude", "sog", "cog"]


def field_type(name: str) -> T.DataType:
    if name in DOUBLE_FIELDS:
        return T.DoubleType()
    if name in INT_FIELDS:
        return T.IntegerType()
    if name in ("base_date_time_ts", "loaded_at"):
        return T.TimestampNTZType()
    return T.StringType()


def raw_text_schema() -> T.StructType:
    """Every raw column as text, as a daily CSV holds it."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])


def cleaned_schema() -> T.StructType:
    return T.StructType([T.StructField(c, field_type(c), True) for c in CLEANED_COLUMNS])


def store_schema() -> T.StructType:
    return T.StructType([T.StructField(c, field_type(c), True) for c in STORE_COLUMNS])
