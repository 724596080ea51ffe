"""The message log as a Parquet table.

A log is a folder of Parquet segment files whose rows are messages:
``body`` (binary), ``partition``, ``offset``, ``sequence_number``,
``enqueued_time`` and ``partition_key``.  ``(partition, offset)`` identifies a
message.  Consumers read the folder as a file stream; a cap on messages per
micro-batch is a cap on segment size (``maxRecordsPerFile``) combined with a
cap on files per trigger.  With a real broker installed, the same consumer
plans read ``format("kafka")`` instead and map ``value`` to ``body``.

Start positions are predicates on the position columns, applied before any
parsing so that Parquet row-group statistics skip what precedes the start.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.schemas import LOG_SCHEMA
from rivulet.streaming import snapshots

# Messages in a segment file, and in a consumer's micro-batch, unless stated otherwise.
SEGMENT_MESSAGES = 10_000
BATCH_MESSAGES = 100_000


@dataclass(frozen=True)
class StartPosition:
    """Where a consumer starts reading.

    ``kind`` is ``"offset"`` or ``"sequence_number"`` (per-partition values in
    ``per_partition``; ``-1`` means the partition's beginning; partitions not
    listed are skipped unless ``default`` is given), or ``"enqueued_time"``
    with ``instant`` applying to every partition.
    """

    kind: str = "offset"
    per_partition: Mapping[int, int] = field(default_factory=dict)
    default: int | None = -1
    instant: object = None
    inclusive: bool = True

    @staticmethod
    def earliest() -> "StartPosition":
        return StartPosition(kind="offset", per_partition={}, default=-1, inclusive=True)

    @staticmethod
    def at_time(instant, inclusive: bool = True) -> "StartPosition":
        return StartPosition(kind="enqueued_time", instant=instant, inclusive=inclusive, default=None)

    def after(self, value: Column) -> Column:
        """Whether a row lies at or behind ``value``; -1 is the partition's beginning, null skips it."""
        position = F.col(self.kind)
        return (value == -1) | (position >= value if self.inclusive else position > value)


def _apply_start(df: DataFrame, start: StartPosition | None) -> DataFrame:
    """Keep what lies behind the start position, for any number of listed partitions."""
    if start is None:
        return df
    if start.kind == "enqueued_time":
        instant = F.lit(start.instant).cast("timestamp")
        return df.where(F.col("enqueued_time") >= instant if start.inclusive else F.col("enqueued_time") > instant)
    if start.kind not in ("offset", "sequence_number"):
        raise ValueError(f"unknown start kind {start.kind!r}")
    default = F.lit(start.default).cast("long")
    if not start.per_partition:
        return df if start.default == -1 else df.where(start.after(default))
    # Nothing before the smallest start is wanted, which the scan can skip.
    smallest = min(start.per_partition.values()) if start.default is None else min(start.default, *start.per_partition.values())
    if smallest != -1:
        df = df.where(F.col(start.kind) >= smallest)
    starts = df.sparkSession.createDataFrame(
        [(int(p), int(v)) for p, v in start.per_partition.items()], "_listed int, _start long"
    )
    found = df.join(starts, F.col("partition") == F.col("_listed"), "left")
    value = F.when(F.col("_listed").isNull(), default).otherwise(F.col("_start"))
    return found.where(start.after(value)).drop("_listed", "_start")


def read_log(spark: SparkSession, path: str, start: StartPosition | None = None) -> DataFrame:
    """Batch read of a log folder from a start position."""
    return _apply_start(spark.read.schema(LOG_SCHEMA).option("recursiveFileLookup", "true").parquet(path), start)


def stream_log(
    spark: SparkSession,
    path: str,
    start: StartPosition | None = None,
    max_files_per_trigger: int | None = 1,
) -> DataFrame:
    """Streaming read of a log folder.

    Each micro-batch admits at most ``max_files_per_trigger`` new segment
    files, so at most that many times the segment size in messages.  The
    checkpoint records which files were committed; a restart continues after
    them with nothing lost or repeated.
    """
    reader = spark.readStream.schema(LOG_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return _apply_start(reader.parquet(path), start)


def spread(messages: DataFrame, *by: Column | str) -> DataFrame:
    """Share out the messages of a micro-batch to all cores, by the hash of ``by``.

    One task reads a whole segment, so a stream that parses right after reading keeps one
    core busy per segment.  Messages that are equal in ``by`` keep their order in the segment.
    """
    return messages.repartition(*by)


def files_for(messages: int, per_file: int) -> int:
    """How many segments of ``per_file`` messages a micro-batch of ``messages`` may take."""
    if messages < per_file:
        raise ValueError(f"segments of {per_file} messages exceed a batch of {messages}")
    return messages // per_file


def write_log(
    messages: DataFrame,
    path: str,
    max_messages_per_file: int,
    mode: str = "append",
    segments: int | None = None,
    order: tuple[str, ...] = ("partition", "offset"),
) -> None:
    """Append messages (with their positions) to a log folder in capped segments.

    Rows are range-partitioned on ``(partition, offset)`` (into ``segments``
    ranges when given, about one per cap's worth of messages) so that a hot
    log partition is split over several writers, and each segment file holds
    at most ``max_messages_per_file`` messages in offset order.
    """
    cols = [f.name for f in LOG_SCHEMA.fields]
    ranged = messages.select(*cols)
    ranged = ranged.repartitionByRange(segments, *order) if segments else ranged.repartitionByRange(*order)
    (
        ranged
        .sortWithinPartitions(*order)
        .write.mode(mode)
        .option("maxRecordsPerFile", int(max_messages_per_file))
        .parquet(path)
    )


def envelope(df: DataFrame, body: Column, key: Column | None, num_partitions: int) -> DataFrame:
    """Project rows into log messages: body, key and the partition chosen from the key.

    Messages with equal non-null keys get the same partition (a hash of the
    key); keyless messages are spread by a hash of the body.  Offsets are
    assigned per micro-batch at publish time.
    """
    key_col = key if key is not None else F.lit(None).cast("string")
    spread = F.coalesce(key_col.cast("string"), F.sha2(body.cast("binary"), 256))
    return df.select(
        body.cast("binary").alias("body"),
        key_col.cast("string").alias("partition_key"),
        F.pmod(F.xxhash64(spread), F.lit(num_partitions)).cast("int").alias("partition"),
    )


_ENDS = "_ends"  # beside each published batch: where every log partition goes on
_ENDS_SCHEMA = "partition int, next_offset long"


def _small_table(spark: SparkSession, **columns: list[int]) -> DataFrame:
    """Numbers that the driver has, as a table: 32 bits for partitions and tasks, 64 for offsets."""
    types = {"partition": pa.int32(), "_task": pa.int32()}
    return spark.createDataFrame(pa.table({name: pa.array(values, types.get(name, pa.int64())) for name, values in columns.items()}))


def _partition_ends(spark: SparkSession, path: str) -> DataFrame:
    """partition and next_offset, from the batch published last; a log without one is read through."""
    last = snapshots.newest_child(spark, path, _ENDS)
    if last is not None:
        return spark.read.schema(_ENDS_SCHEMA).parquet(f"{last}/{_ENDS}")
    if not snapshots.exists(spark, path):
        return spark.createDataFrame([], _ENDS_SCHEMA)
    return read_log(spark, path).groupBy("partition").agg((F.max("offset") + 1).alias("next_offset"))


def published_messages(spark: SparkSession, path: str) -> int:
    """How many messages a log holds that only publishers wrote to, without reading them."""
    return _partition_ends(spark, path).agg(F.coalesce(F.sum("next_offset"), F.lit(0))).first()[0]


def publish_batch(batch: DataFrame, batch_id: int, path: str, max_messages_per_file: int, publisher: str) -> None:
    """Append one micro-batch of enveloped messages to the log, once.

    The batch becomes the folder ``<publisher>-<batch_id>`` of the log in one rename,
    so a replayed batch finds it there and writes nothing.  The folder also records the
    end of every log partition, where the next batch goes on whoever publishes it, so
    no earlier message is read again.  One publisher may write to a log at a time, and
    once one has, messages with positions of their own no longer belong there.
    Sequence numbers equal offsets, and the enqueue time is the publish time.

    Messages keep the order of the batch.  They are numbered within the task that read
    them, behind those of earlier tasks, so a busy log partition needs no single task.
    """
    spark = batch.sparkSession
    target = f"{path.rstrip('/')}/{publisher}-{int(batch_id)}"
    if snapshots.exists(spark, target):
        return
    rows = batch.withColumn("_task", F.spark_partition_id()).withColumn("_arrival", F.monotonically_increasing_id()).persist()
    try:
        # The driver adds up one number for each log partition and task; as tables, they would cost a job for every step.
        counts = rows.groupBy("partition", "_task").count().collect()
        ends = {partition: end for partition, end in _partition_ends(spark, path).collect()}
        partitions, tasks, starts = [], [], []
        for partition, task, messages in sorted(counts):
            partitions.append(partition)
            tasks.append(task)
            starts.append(ends.get(partition, 0))
            ends[partition] = starts[-1] + messages
        starts = F.broadcast(_small_table(spark, partition=partitions, _task=tasks, _start=starts))
        place = F.row_number().over(Window.partitionBy("partition", "_task").orderBy("_arrival"))
        positioned = rows.withColumn("_place", place).join(starts, ["partition", "_task"]).select(
            "body",
            "partition",
            (F.col("_start") + F.col("_place") - 1).alias("offset"),
            (F.col("_start") + F.col("_place") - 1).alias("sequence_number"),
            F.current_timestamp().alias("enqueued_time"),
            "partition_key",
        )
        moved = _small_table(spark, partition=list(ends), next_offset=list(ends.values())).coalesce(1)
        snapshots.commit_folder(positioned, target, max_messages_per_file, beside={_ENDS: moved})
    finally:
        rows.unpersist()
