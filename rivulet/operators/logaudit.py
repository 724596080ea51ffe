"""Audits of the message log itself: key skew, throughput, gaps, lateness, drift, bad messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions import codec
from rivulet.functions.flatten import with_once
from rivulet.functions.schemas import READING_FIELDS, READING_SCHEMA
from rivulet.operators.readings import flatten_messages
from rivulet.operators.sequences import with_previous, with_running

LATE_NS = 10 * 60 * 1_000_000_000
# Sequence numbers per scan bucket when ordering a partition's history.
SEQUENCE_BUCKET = 1 << 16


def partition_key_skew(messages: DataFrame) -> DataFrame:
    """Per sender key (null a key of its own): messages, share of all, distinct partitions."""
    per_key = messages.groupBy("partition_key").agg(
        F.count(F.lit(1)).alias("messages"), F.countDistinct("partition").alias("partitions")
    )
    total = per_key.agg(F.sum("messages").alias("_all"))  # from the counts: one scan
    return per_key.crossJoin(F.broadcast(total)).select(
        "partition_key", "messages", (F.col("messages") / F.col("_all")).alias("share"), "partitions"
    )


def partition_throughput_hourly(messages: DataFrame) -> DataFrame:
    """Per partition and UTC hour of enqueue: messages, bytes, largest body, distinct keys."""
    return messages.groupBy("partition", codec.utc_hour("enqueued_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.octet_length("body")).cast("long").alias("bytes"),
        F.max(F.octet_length("body")).cast("long").alias("max_bytes"),
        F.countDistinct("partition_key").alias("keys"),
    )


def offset_sequence_gaps(messages: DataFrame) -> DataFrame:
    """Missing runs of sequence numbers inside each partition."""
    seqs = messages.select("partition", "sequence_number").where(F.col("sequence_number").isNotNull()).distinct()
    prev = with_previous(
        seqs, ["partition"], ["sequence_number"], codec.floor_div("sequence_number", SEQUENCE_BUCKET), ["sequence_number"]
    )
    gaps = prev.where(codec.exact_diff("sequence_number", "prev_sequence_number") > 1)
    return gaps.select(
        "partition",
        (F.col("prev_sequence_number") + 1).alias("gap_start"),
        (F.col("sequence_number") - 1).alias("gap_end"),
        (F.col("sequence_number") - F.col("prev_sequence_number") - 1).alias("missing"),
    )


def late_readings_report(messages: DataFrame, late_ns: int = LATE_NS) -> DataFrame:
    """Messages whose reading is much older than a newer one already seen in the partition.

    ``seen_max`` is the greatest creation time of the earlier messages (by
    sequence number) of the same partition: an exclusive running max computed
    per (partition, block of sequence numbers).
    """
    flat = flatten_messages(messages, keep=("partition", "offset", "sequence_number"), raw=True).where(
        F.col("creation_ns").isNotNull()
    )
    rows = flat.select("partition", "offset", "sequence_number", "id", "Device", "creation_ns")
    order = ["sequence_number", "offset"]
    seen = with_running(
        rows,
        ["partition"],
        order,
        codec.floor_div("sequence_number", SEQUENCE_BUCKET),
        "creation_ns",
        "_seen_max",
        how="max",
        inclusive=False,
    )
    late = seen.where(codec.exact_diff("_seen_max", "creation_ns") > late_ns)
    return late.select(
        "partition",
        "offset",
        "id",
        "Device",
        codec.nanos_exact("creation_ns").alias("created"),
        codec.nanos_exact("_seen_max").alias("seen_max"),
        F.call_function("div", codec.exact_diff("_seen_max", "creation_ns"), F.lit(1_000_000_000).cast("decimal(38,0)")).cast("long").alias("lateness_seconds"),
    )


def schema_drift_fields(messages: DataFrame, declared=READING_FIELDS) -> DataFrame:
    """Top-level body fields outside the declared schema: messages carrying them, first and last seen."""
    text = codec.decode_body("body")
    keys = F.when(codec.is_json_object(text), F.json_object_keys(text))
    fields = messages.select(F.explode(F.array_distinct(keys)).alias("field"), "enqueued_time")
    return (
        fields.where(~F.col("field").isin(list(declared)))
        .groupBy("field")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min("enqueued_time").alias("first_seen"),
            F.max("enqueued_time").alias("last_seen"),
        )
    )


_INTEGER_FIELDS = ("Arrival_Time", "Creation_Time", "Index")
_NUMBER_FIELDS = ("x", "y", "z")


def _present(text: Column, name: str) -> Column:
    """The field is present with a non-null JSON value."""
    return F.get_json_object(text, f"$.{name}").isNotNull()


def bad_message_reason(body: Column | str = "body") -> Column:
    """Why a message is bad (first match wins), or null for a good one.

    ``empty``; ``invalid_utf8``; ``not_json_object`` (broken, an array, the
    text null); ``bad_type`` (a typed field present but not parseable as its
    declared type, or a non-object location); ``missing_id``.
    """
    b = F.col(body) if isinstance(body, str) else body
    text = codec.decode_body(b)
    is_object = codec.is_json_object(text)

    def fault(parsed: Column) -> Column:
        wrong = F.lit(False)
        for f in _INTEGER_FIELDS + _NUMBER_FIELDS + ("geolocation",):
            wrong = wrong | (_present(text, f) & parsed.getField(f).isNull())
        id_ = parsed.getField("id")
        return F.when(wrong, "bad_type").when(id_.isNull() | (id_ == ""), "missing_id")

    return (
        F.when(F.octet_length(b) == 0, "empty")
        .when(~F.is_valid_utf8(text), "invalid_utf8")
        .when(~is_object, "not_json_object")
        .otherwise(F.transform(F.array(F.from_json(text, READING_SCHEMA, codec.STRICT_JSON)), fault)[0])  # parses it once
    )


def quarantine_messages(messages: DataFrame) -> DataFrame:
    """Bad messages with their reason: partition, offset, reason, body (bytes unchanged)."""
    return (
        with_once(messages.select("partition", "offset", "body"), reason=bad_message_reason("body"))
        .where(F.col("reason").isNotNull())
        .select("partition", "offset", "reason", "body")
    )


def good_messages(messages: DataFrame) -> DataFrame:
    """Messages that pass every check."""
    return with_once(messages, reason=bad_message_reason("body")).where(F.col("reason").isNull()).drop("reason")


def start_quarantine(spark, messages: DataFrame, folder: str, name: str):
    """Split a message stream into two checkpointed tables under ``folder``.

    ``good``: flat readings of the messages that pass every check;
    ``quarantine``: the others with their reason.  Two independent
    queries on the same source, each with its own checkpoint, so neither
    caches or re-reads the other's input.  Each judges its messages on all cores.
    """
    import os

    from rivulet.sources.eventlog import spread
    from rivulet.streaming.sinks import start_file_sink

    messages = spread(messages, "partition", "offset")
    good = start_file_sink(
        flatten_messages(good_messages(messages)),
        os.path.join(folder, "good"),
        os.path.join(folder, "good_cp"),
        query_name=f"{name}_good",
    )
    bad = start_file_sink(
        quarantine_messages(messages),
        os.path.join(folder, "quarantine"),
        os.path.join(folder, "quarantine_cp"),
        query_name=f"{name}_quarantine",
    )
    return good, bad


# Reference SQL (DuckDB dialect) over the log registered as ``hub_messages``.
PARTITION_KEY_SKEW_SQL = """
SELECT partition_key, count(*) AS messages,
       count(*) / (SELECT count(*) FROM hub_messages) AS share,
       count(DISTINCT "partition") AS partitions
FROM hub_messages GROUP BY partition_key
"""

PARTITION_THROUGHPUT_HOURLY_SQL = """
SELECT "partition", date_trunc('hour', enqueued_time) AS hour, count(*) AS messages,
       sum(octet_length(body)) AS bytes, max(octet_length(body)) AS max_bytes,
       count(DISTINCT partition_key) AS keys
FROM hub_messages GROUP BY 1, 2
"""

OFFSET_SEQUENCE_GAPS_SQL = """
WITH s AS (SELECT DISTINCT "partition", sequence_number FROM hub_messages WHERE sequence_number IS NOT NULL),
p AS (SELECT "partition", sequence_number AS b,
             lag(sequence_number) OVER (PARTITION BY "partition" ORDER BY sequence_number) AS a FROM s)
SELECT "partition", a + 1 AS gap_start, b - 1 AS gap_end, b - a - 1 AS missing FROM p WHERE b > a + 1
"""

READ_HUB_FROM_TIME_SQL = """
SELECT "partition", "offset", sequence_number, enqueued_time, body FROM hub_messages
WHERE enqueued_time >= TIMESTAMPTZ '2024-03-11 00:00:00+00'
"""

READ_HUB_FROM_POSITION_SQL = """
WITH s AS (SELECT "partition", quantile_disc("offset", 0.5) AS start FROM hub_messages GROUP BY 1)
SELECT h."partition", h."offset", h.sequence_number, h.enqueued_time, h.body
FROM hub_messages h JOIN s ON h."partition" = s."partition" WHERE h."offset" >= s.start
"""

QUARANTINE_BAD_MESSAGES_SQL = """
WITH m AS (
  SELECT "partition", "offset", body, octet_length(body) AS n, try(decode(body)) AS t FROM hub_messages
), j AS (
  SELECT *, CASE WHEN t IS NOT NULL AND json_valid(t) AND json_type(t::JSON) = 'OBJECT' THEN t::JSON END AS o FROM m
), r AS (
  SELECT "partition", "offset", body,
    CASE
      WHEN n = 0 THEN 'empty'
      WHEN t IS NULL THEN 'invalid_utf8'
      WHEN o IS NULL THEN 'not_json_object'
      WHEN coalesce(json_type(o -> 'Arrival_Time'), 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
        OR coalesce(json_type(o -> 'Creation_Time'), 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
        OR coalesce(json_type(o -> 'Index'), 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
        OR coalesce(json_type(o -> 'x'), 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
        OR coalesce(json_type(o -> 'y'), 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
        OR coalesce(json_type(o -> 'z'), 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
        OR coalesce(json_type(o -> 'geolocation'), 'NULL') NOT IN ('NULL', 'OBJECT') THEN 'bad_type'
      WHEN json_type(o -> 'id') IS NULL OR json_type(o -> 'id') = 'NULL' OR (o ->> 'id') = '' THEN 'missing_id'
    END AS reason
  FROM j
)
SELECT "partition", "offset", reason, body FROM r WHERE reason IS NOT NULL
"""
