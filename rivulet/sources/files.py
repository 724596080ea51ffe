"""JSON-lines folders and stored tables, read in batch or as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rivulet.functions import jsonlines
from rivulet.functions.codec import STRICT_JSON
from rivulet.functions.schemas import ACTIVITY_DDL, CORRUPT_COLUMN


def json_scan(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Batch read of a JSON-lines folder, one row per object.

    Without ``schema`` the schema is inferred from the data (one extra pass), nested
    fields included, columns in name order with ``_corrupt_record`` among them.
    Declaring the schema skips the inference pass.  Lines are read as in ``json_stream``.
    """
    if schema is None:
        reader = spark.read.option("columnNameOfCorruptRecord", CORRUPT_COLUMN).options(**STRICT_JSON)
        found = {f.name: f for f in reader.json(path).schema} | {CORRUPT_COLUMN: StructField(CORRUPT_COLUMN, StringType())}
        schema = StructType([found[name] for name in sorted(found)])
    return _rows(spark.read.text(path), schema)


def json_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str = ACTIVITY_DDL,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the JSON-lines files arriving in a folder, under a declared schema.

    An array line gives a row for each of its objects, and a blank line none.  A field
    that is absent or of another type is null, and so is every field of a line that
    isn't an object.  ``_corrupt_record``, if declared, keeps the text of lines with a
    wrongly typed field and of those that aren't valid JSON.  ``max_files_per_trigger``
    caps how many new files one micro-batch admits; leave it unset at scale so a batch
    takes all files that have arrived.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return _rows(reader.text(path), schema)


def _rows(lines: DataFrame, schema: StructType | str) -> DataFrame:
    line = F.col("value")
    return lines.where(~jsonlines.is_blank(line)).select(F.inline(jsonlines.rows_of(line, schema)))


def table_scan(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Batch read of the committed snapshot of a stored table.

    A folder written by a streaming file sink is read through its manifest, so
    files of an unfinished micro-batch are never seen.
    """
    return spark.read.format(fmt).load(path)


def table_stream(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = 1,
    schema: StructType | None = None,
) -> DataFrame:
    """Open a stored table as a stream, so a static dataset can be replayed.

    The schema is taken from a batch read of the table unless given.
    """
    if schema is None:
        schema = spark.read.format(fmt).load(path).schema
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(path)
