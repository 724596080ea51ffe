"""Named tables of a data folder: ``<folder>/<name>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The project's tables: the broker topic as read by a consumer, landed
# activity lines, the static geo dataset, and the warehouse's flat table.
HUB_MESSAGES = "hub_messages"
ACTIVITY_LINES = "activity_lines"
GEO_LINES = "geo_lines"
FLAT_READINGS = "flat_readings"


def path_of(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one named table (column pruning and filters reach the scan)."""
    return spark.read.parquet(path_of(folder, name))
