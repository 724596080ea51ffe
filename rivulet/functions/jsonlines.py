"""JSON lines under a declared schema, each field on its own.

One reading of a line serves the landing, its audit and its quarantine, so they
never disagree about what a line holds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from rivulet.functions import codec
from rivulet.functions.schemas import CORRUPT_COLUMN

# ISO-8601 date-time: date, 'T', time, optional fraction, Z or ±HH:MM.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"


def _struct(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def is_blank(line: Column) -> Column:
    """A line that holds no row."""
    return ~line.rlike(r"\S")


def read_line(line: Column, schema: StructType | str) -> Column:
    """The rows of one line: its object, or each object of its JSON array.

    An array of structs: the fields of ``schema``; ``bad_time`` and ``bad_type``, which
    tell whether a timestamp or another field is present, not null, and not of its
    declared type; and ``unread``, which marks a line that isn't valid JSON.  Such a field is null and the others are kept.  Names are
    case-sensitive, and a number given for a string is its text.  A line that is
    neither object nor array gives one row of nulls.
    """
    schema = _struct(schema)
    times = [f.name for f in schema if isinstance(f.dataType, TimestampType)]
    fields = [StructField(f.name, StringType()) if f.name in times else f for f in schema if f.name != CORRUPT_COLUMN]
    read = StructType([*fields, StructField(CORRUPT_COLUMN, StringType())])
    options = codec.STRICT_JSON | {"columnNameOfCorruptRecord": CORRUPT_COLUMN}

    def row(r: Column) -> Column:
        instant = {c: F.when(r[c].rlike(ISO_DATETIME), r[c].try_cast("timestamp")) for c in times}
        bad_time = F.lit(False)
        for c in times:
            bad_time |= r[c].isNotNull() & instant[c].isNull()
        return F.struct(
            *(instant.get(f.name, r[f.name]).alias(f.name) for f in fields),
            F.coalesce(bad_time, F.lit(False)).alias("bad_time"), F.coalesce(r[CORRUPT_COLUMN].isNotNull(), F.lit(False)).alias("bad_type"),
            (r.isNull() & ~codec.is_json(line)).alias("unread"),
        )

    objects = F.coalesce(codec.json_objects(line), F.array(F.lit(None).cast("string")))
    return F.transform(F.transform(objects, lambda o: F.from_json(o, read, options)), row)


def rows_of(line: Column, schema: StructType | str) -> Column:
    """``read_line`` as structs of exactly ``schema``, whose capture column, if any, gets the line.

    The line is captured if it isn't valid JSON or any of its objects has a field of a
    wrong type.
    """
    schema = _struct(schema)

    def rows(found: Column) -> Column:
        captured = F.when(F.exists(found, lambda r: r["bad_time"] | r["bad_type"] | r["unread"]), line)
        return F.transform(found, lambda r: F.struct(*((captured if f.name == CORRUPT_COLUMN else r[f.name]).alias(f.name) for f in schema)))

    return F.transform(F.array(read_line(line, schema)), rows)[0]  # reads the line once
