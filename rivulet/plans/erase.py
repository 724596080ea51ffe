"""Deletion requests: one user's readings leave the warehouse table, the log and the activity files.

All three are kept as snapshots (see ``streaming.snapshots``).  Earlier snapshots
still hold the user until whoever operates the tables expires them.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions import codec
from rivulet.functions.jsonlines import read_line
from rivulet.operators.privacy import is_user, mentions
from rivulet.streaming import snapshots

LOG_ORDER = ("enqueued_time", "partition", "offset")


class Stores(NamedTuple):
    """The snapshot folders of the tables that hold readings."""

    warehouse: str
    log: str
    files: str


def store_files(lines: DataFrame, root: str) -> None:
    """Write ``lines`` (file_name, line_no, line) as the next snapshot of JSON-lines files, a folder for each file."""
    order = ("file_name", "line_no")
    _write_files(lines.repartitionByRange(*order).sortWithinPartitions(*order), root)


def read_files(spark: SparkSession, root: str) -> DataFrame:
    """line and file_name of the newest snapshot."""
    return spark.read.schema("line string, file_name string").option("lineSep", "\n").text(snapshots.current_path(spark, root))


def _write_files(lines: DataFrame, root: str) -> None:
    path = snapshots.next_path(lines.sparkSession, root)
    lines.select("file_name", "line").write.partitionBy("file_name").option("lineSep", "\n").text(path)


def erase_user(spark: SparkSession, name: str, stores: Stores, request: str) -> dict[str, int]:
    """Erase the user called ``name`` and return how many rows each table lost.

    Messages and lines go if their user is ``name`` or their text mentions it.  The
    ids of such messages, and of the user's warehouse rows, are the user's: messages
    and warehouse rows with those ids go too, named or not.

    The ids are first written to the folder ``request``.  A run that was cut short is
    repeated with the same folder, and still finds rows that only an id gives away.
    """
    flat, log = snapshots.read_current(spark, stores.warehouse), snapshots.read_current(spark, stores.log)
    text = codec.decode_body("body")
    log = log.withColumn("_r", codec.parse_body(text, "id string, User string"))
    named = is_user(F.col("_r.User"), name) | mentions(text, name)
    ids = log.where(named).select("_r.id").union(flat.where(is_user(F.col("User"), name)).select("id"))
    snapshots.commit_folder(ids.where("id is not null").distinct(), f"{request}/ids")
    ids = spark.read.parquet(f"{request}/ids").withColumnRenamed("id", "_id")

    files = read_files(spark, stores.files).withColumn("_row", F.monotonically_increasing_id())
    in_line = mentions(F.col("line"), name) | F.exists(read_line(F.col("line"), "User string"), lambda r: is_user(r["User"], name))
    before = _sizes(spark, stores)
    left = log.where(~named).join(ids, F.col("_r.id") == F.col("_id"), "left_anti").drop("_r")
    snapshots.write_next(left.repartitionByRange(*LOG_ORDER).sortWithinPartitions(*LOG_ORDER), stores.log)
    snapshots.write_next(flat.where(~is_user(F.col("User"), name)).join(ids, F.col("id") == F.col("_id"), "left_anti"), stores.warehouse)
    # Lines keep their order: those of a file are written by the task that read them.
    _write_files(files.where(~in_line).sortWithinPartitions("file_name", "_row"), stores.files)
    after = _sizes(spark, stores)
    return {table: before[table] - after[table] for table in before}


def _sizes(spark: SparkSession, stores: Stores) -> dict[str, int]:
    return {
        "warehouse": snapshots.read_current(spark, stores.warehouse).count(),
        "log": snapshots.read_current(spark, stores.log).count(),
        "files": read_files(spark, stores.files).count(),
    }
