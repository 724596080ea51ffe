"""From log messages to flat readings, and the canonical reading sets.

``flatten_messages`` is the consumer job's projection: one row per message,
body decoded, parsed under the declared schema and flattened into 15 typed
columns.  It is a narrow projection (no shuffle) and works unchanged on a
stream.  ``readings`` keeps one row per reading id; ``warehouse_readings`` is
the cleaned view of the warehouse table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions import codec
from rivulet.functions.schemas import FLAT_COLUMNS, FLAT_PATHS, READING_SCHEMA
from rivulet.functions.flatten import leaf

# Position columns of a message in the log.
POSITION_COLUMNS = ("partition", "offset", "sequence_number", "enqueued_time")


def parse_messages(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode and parse each body into a struct column ``r``; ``keep`` columns ride along."""
    return messages.select(
        *[F.col(c) for c in keep],
        codec.parse_body(codec.decode_body("body"), READING_SCHEMA).alias("r"),
    )


def flatten_parsed(parsed: DataFrame, exact_times: bool = False, keep: tuple[str, ...] = (), raw: bool = False) -> DataFrame:
    """Flatten the parsed struct ``r`` into the 15 flat reading columns.

    By default the times follow the consumer job: arrival truncated to whole
    seconds, creation through a double.  ``exact_times`` keeps milliseconds and
    converts nanoseconds exactly.  ``raw`` adds ``arrival_ms`` and
    ``creation_ns`` (the epoch integers) for exact arithmetic downstream.
    """
    cols = []
    for name, path in FLAT_PATHS:
        c = leaf("r", path)
        if name == "Arrival_Time":
            c = codec.millis_exact(c) if exact_times else codec.millis_to_whole_seconds(c)
        elif name == "Creation_Time":
            c = codec.nanos_exact(c) if exact_times else codec.nanos_via_double(c)
        cols.append(c.alias(name))
    extra = [F.col(k) for k in keep]
    if raw:
        extra += [
            leaf("r", "Arrival_Time").alias("arrival_ms"),
            leaf("r", "Creation_Time").alias("creation_ns"),
            leaf("r", "geolocation").isNotNull().alias("has_geo"),
        ]
    return parsed.select(*cols, *extra)


def flatten_messages(messages: DataFrame, exact_times: bool = False, keep: tuple[str, ...] = (), raw: bool = False) -> DataFrame:
    """Messages (``body`` plus any position columns) to flat readings, one per message."""
    return flatten_parsed(parse_messages(messages, keep=keep), exact_times=exact_times, keep=keep, raw=raw)


def first_copy_per_id(flat: DataFrame) -> DataFrame:
    """One row per non-null ``id``: the copy with the smallest (enqueued_time, partition, offset).

    A shuffle by ``id`` and a per-id top-1; Spark inserts a partial group limit
    before the shuffle, so map-side copies are already pruned.  Ids spread
    evenly, so no task gets a hot key.
    """
    w = Window.partitionBy("id").orderBy("enqueued_time", "partition", "offset")
    return (
        flat.where(F.col("id").isNotNull())
        .withColumn("_copy", F.row_number().over(w))
        .where(F.col("_copy") == 1)
        .drop("_copy")
    )


def readings(messages: DataFrame) -> DataFrame:
    """The canonical reading set of a log: flat readings, one per id.

    Carries the flat columns plus ``arrival_ms``, ``creation_ns`` (epoch
    integers) and the kept message's position columns.
    """
    flat = flatten_messages(messages, keep=POSITION_COLUMNS, raw=True)
    return first_copy_per_id(flat)


def distinct_rows(flat: DataFrame) -> DataFrame:
    """Rows equal in all 15 flat columns collapse to one (null equals null)."""
    return flat.select(*FLAT_COLUMNS).distinct()


def warehouse_readings(flat: DataFrame) -> DataFrame:
    """The warehouse's readings: its distinct rows that carry an id."""
    return distinct_rows(flat.where(F.col("id").isNotNull()))


def created_instant(df: DataFrame, name: str = "created") -> DataFrame:
    """Add the exact creation instant (nanoseconds integer-divided by 1000)."""
    return df.withColumn(name, codec.nanos_exact("creation_ns"))
