"""Schemas of the readings as they travel: message bodies, landed files, flat rows."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Location block nested inside a message body.
GEO_SCHEMA = StructType(
    [
        StructField("PostalCode", StringType()),
        StructField("StateProvince", StringType()),
        StructField("city", StringType()),
        StructField("country", StringType()),
    ]
)

# The declared schema of one reading as a JSON message body.  Every field is
# nullable; the consumer never infers it from the data.
READING_SCHEMA = StructType(
    [
        StructField("Arrival_Time", LongType()),  # epoch milliseconds
        StructField("Creation_Time", LongType()),  # epoch nanoseconds
        StructField("Device", StringType()),
        StructField("Index", LongType()),
        StructField("Model", StringType()),
        StructField("User", StringType()),
        StructField("geolocation", GEO_SCHEMA),
        StructField("gt", StringType()),
        StructField("id", StringType()),
        StructField("x", DoubleType()),
        StructField("y", DoubleType()),
        StructField("z", DoubleType()),
    ]
)

READING_FIELDS = tuple(f.name for f in READING_SCHEMA.fields)

# Leaves of the flat reading table, in output order, with their source path in
# the parsed body.  The location fields follow ``id`` in this order.
FLAT_PATHS = (
    ("Arrival_Time", "Arrival_Time"),
    ("Creation_Time", "Creation_Time"),
    ("Device", "Device"),
    ("Index", "Index"),
    ("Model", "Model"),
    ("User", "User"),
    ("gt", "gt"),
    ("x", "x"),
    ("y", "y"),
    ("z", "z"),
    ("id", "id"),
    ("country", "geolocation.country"),
    ("city", "geolocation.city"),
    ("PostalCode", "geolocation.PostalCode"),
    ("StateProvince", "geolocation.StateProvince"),
)
FLAT_COLUMNS = tuple(name for name, _ in FLAT_PATHS)

FLAT_SCHEMA = StructType(
    [
        StructField("Arrival_Time", TimestampType()),
        StructField("Creation_Time", TimestampType()),
        StructField("Device", StringType()),
        StructField("Index", LongType()),
        StructField("Model", StringType()),
        StructField("User", StringType()),
        StructField("gt", StringType()),
        StructField("x", DoubleType()),
        StructField("y", DoubleType()),
        StructField("z", DoubleType()),
        StructField("id", StringType()),
        StructField("country", StringType()),
        StructField("city", StringType()),
        StructField("PostalCode", StringType()),
        StructField("StateProvince", StringType()),
    ]
)

# Name of the column that captures the text of a line that failed parsing.
CORRUPT_COLUMN = "_corrupt_record"

# Declared schema of one landed activity line, with the capture column placed
# after User as the landing job declares it.
ACTIVITY_DDL = (
    "Recorded_At timestamp, Device string, Index long, Model string, User string, "
    "_corrupt_record string, gt string, x double, y double, z double"
)
ACTIVITY_COLUMNS = ("Recorded_At", "Device", "Index", "Model", "User", "gt", "x", "y", "z")
LANDED_COLUMNS = ("Recorded_At", "Device", "User_ID", "Model", "User", "gt", "x", "y", "z")

# A message as the log holds it.
LOG_SCHEMA = StructType(
    [
        StructField("body", BinaryType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("sequence_number", LongType()),
        StructField("enqueued_time", TimestampType()),
        StructField("partition_key", StringType()),
    ]
)
