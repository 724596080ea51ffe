"""Stateful streaming plans: deduplication, running aggregates and upserted state.

All state lives in Spark's checkpointed state store, keyed by the grouping or
deduplication key, so it is spread over tasks by key and survives restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions import codec
from rivulet.functions.flatten import with_once
from rivulet.functions.schemas import READING_SCHEMA
from rivulet.operators import devices
from rivulet.operators.readings import POSITION_COLUMNS, flatten_messages, flatten_parsed
from rivulet.sources.eventlog import read_log, spread
from rivulet.streaming.snapshots import commit_folder


def _parsed_once(messages: DataFrame) -> DataFrame:
    return with_once(messages, r=codec.parse_body(codec.decode_body("body"), READING_SCHEMA))


def flat_with_positions(messages: DataFrame) -> DataFrame:
    """Flattened messages that keep their log position and raw epoch integers.

    They are parsed on all cores.  Copies of one reading stay in log order.
    """
    text = codec.decode_body("body")
    shared = spread(messages, F.coalesce(F.get_json_object(text, "$.id"), text))
    return flatten_parsed(_parsed_once(shared), keep=POSITION_COLUMNS, raw=True)


def dedupe_by_id(flat: DataFrame) -> DataFrame:
    """Drop every later copy of a reading id, however late it arrives (streaming or batch).

    On a stream the seen ids are held in the state store without a watermark,
    so no copy is ever admitted twice.  Within one micro-batch the copy with
    the smallest (enqueued_time, partition, offset) is kept when the batch is
    processed in log order.
    """
    return flat.where(F.col("id").isNotNull()).dropDuplicates(["id"])


def first_positions(messages: DataFrame) -> DataFrame:
    """Streaming per-id aggregate: the smallest (enqueued_time, partition, offset) of each reading id.

    Run in update mode, each micro-batch emits the ids it touched with the first and last
    batch times they were seen; an id is new in this batch exactly when both times equal.
    The state holds the position and these times only, without a watermark, so a copy
    arriving any later is recognised and dropped.
    """
    parsed = _parsed_once(spread(messages, "partition", "offset"))
    seen = parsed.select(F.col("r.id").alias("id"), F.struct("enqueued_time", "partition", "offset").alias("at"))
    seen = seen.where(F.col("id").isNotNull()).withColumn("seen", F.current_timestamp())
    return seen.groupBy("id").agg(F.min("at").alias("at"), F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen"))


class FirstCopyWriter:
    """``foreachBatch`` function for ``first_positions``: appends the readings first seen in each micro-batch.

    The messages at the new positions are read from the log again, by their enqueue
    times, so only segments of about this batch are opened.  Each batch is committed to
    its own folder; a replayed batch finds it already committed and adds nothing.
    """

    def __init__(self, path: str, log_path: str):
        self.path, self.log_path = path, log_path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("first_seen") == F.col("last_seen")).select("at.*").persist()
        try:
            span = new.agg(F.min("enqueued_time").alias("first"), F.max("enqueued_time").alias("last"))
            first, last = span.select(F.unix_micros("first"), F.unix_micros("last")).first()
            log = read_log(batch.sparkSession, self.log_path)
            if first is None:
                log = log.limit(0)
            else:
                log = log.where(F.col("enqueued_time").between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last))))
            found = log.join(new.select("partition", "offset"), ["partition", "offset"], "left_semi")
            flat = flatten_messages(found, keep=("partition", "offset"))
            commit_folder(flat.withColumnsRenamed({"partition": "source_partition", "offset": "source_offset"}), f"{self.path}/batch={batch_id}")
        finally:
            new.unpersist()


def running_label_counts(readings: DataFrame) -> DataFrame:
    """Readings per label, sorted by count (descending) then label (nulls last).

    On a stream this is a complete-mode aggregate, the only kind a stream may be sorted on.
    """
    counts = readings.groupBy("gt").agg(F.count(F.lit(1)).alias("readings"))
    return counts.orderBy(F.col("readings").desc(), F.col("gt").asc_nulls_last())


def minute_counts(readings: DataFrame) -> DataFrame:
    """Readings and mean magnitude per one-minute event-time window, device and label."""
    rows = readings.where(F.col("creation_ns").isNotNull()).withColumn(
        "created", codec.nanos_exact("creation_ns")
    ).withColumn("magnitude", codec.magnitude())
    return rows.groupBy(F.window("created", "1 minute").alias("w"), "Device", "gt").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("magnitude").alias("mean_magnitude")
    ).select(F.col("w.start").alias("window_start"), "Device", "gt", "readings", "mean_magnitude")


def watermarked_minute_counts(readings: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """Per-minute reading counts finalised once the event-time watermark passes the window.

    Readings older than the watermark (``delay`` behind the newest event
    time seen) are dropped; in append mode a window is emitted once, final.
    """
    rows = readings.where(F.col("creation_ns").isNotNull()).withColumn("created", codec.nanos_exact("creation_ns"))
    return (
        rows.withWatermark("created", delay)
        .groupBy(F.window("created", "1 minute").alias("w"))
        .agg(F.count(F.lit(1)).alias("readings"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "readings")
    )


def latest_per_device(readings: DataFrame) -> DataFrame:
    """Per device: the newest reading (as ``devices.device_latest_state``) as a streaming aggregate."""
    return devices.device_latest_state(readings)


class KeyedUpsert:
    """``foreachBatch`` function recording each micro-batch's updated groups in a change log.

    An update-mode aggregate emits the new values of every group it changed
    in the batch.  Those rows are committed to ``<root>/batch=<id>`` (a
    replayed batch finds its folder committed and writes nothing), so each batch costs a
    write of the batch's own rows, never a rewrite of the whole table.
    ``read_upserted`` gives the current table: for each key, its row from
    the latest batch that touched it.
    """

    def __init__(self, root: str, keys: list[str], fold_every: int = 100):
        self.root = root
        self.keys = keys
        self.fold_every = fold_every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        commit_folder(batch, f"{self.root.rstrip('/')}/batch={int(batch_id)}")
        if self.fold_every and batch_id > 0 and batch_id % self.fold_every == 0:
            fold_change_log(batch.sparkSession, self.root, self.keys)


_BASE = "_base"


def _folded_upto(spark, root: str) -> int | None:
    """The last batch folded into the change log's base snapshot, if any."""
    from rivulet.streaming import snapshots

    vs = snapshots.versions(spark, f"{root.rstrip('/')}/{_BASE}")
    return vs[-1] if vs else None


def read_upserted(spark, root: str, keys: list[str]) -> DataFrame:
    """The current rows of a change log written by ``KeyedUpsert`` (null keys are keys too).

    Reads the folded base (if any) plus the batches written after it; the
    base folder starts with an underscore, so partition discovery of the
    batch folders never sees it.
    """
    from rivulet.streaming import snapshots

    changes = spark.read.parquet(root)
    upto = _folded_upto(spark, root)
    if upto is not None:
        base = snapshots.read_current(spark, f"{root.rstrip('/')}/{_BASE}").withColumn("batch", F.lit(upto))
        changes = base.unionByName(changes.where(F.col("batch") > upto))
    values = [c for c in changes.columns if c not in keys and c != "batch"]
    latest = changes.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in values]), F.col("batch")).alias("_row")
    )
    ordered = [c for c in changes.columns if c != "batch"]
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values]).select(*ordered)


def fold_change_log(spark, root: str, keys: list[str]) -> int:
    """Fold every batch written so far into a base snapshot; returns the last folded batch.

    Later reads combine the base with newer batches only, so the read cost
    stays bounded by the table size plus recent changes however long the
    stream runs.  Old batch folders are left for readers still using them.
    """
    from rivulet.streaming import snapshots

    last = int(spark.read.parquet(root).agg(F.max("batch")).first()[0])
    if _folded_upto(spark, root) == last:
        return last  # already folded (a replayed batch)
    base_root = f"{root.rstrip('/')}/{_BASE}"
    target = snapshots.snapshot_path(base_root, last)
    snapshots.commit_folder(read_upserted(spark, root, keys), target)
    return last
