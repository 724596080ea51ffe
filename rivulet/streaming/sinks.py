"""Sinks for streams and batches.

* ``start_file_sink``: append-only Parquet (or other file format) folder with a
  checkpoint; exactly-once through the sink's manifest.
* ``start_memory_sink``: a named, growing in-memory table for previews and SQL
  on a live stream.  It lives on the driver, so it is for small results only.
* ``start_preview``: the same for streams of any size, held by the executors.
* ``overwrite_table``: a batch write of a whole table.
* ``append_to_warehouse``: the export entry point (JDBC or a catalog table).
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rivulet.streaming import batchtable


_PARTITIONS = "spark.sql.shuffle.partitions"


@contextmanager
def _state_for_cores(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in at most two partitions per core (16 at least).

    Every partition of state opens a store and writes checkpoint files in every
    micro-batch, however few rows it gets.  A stream copies the session's settings when it
    starts, and a restarted one keeps the number of its checkpoint.
    """
    before = spark.conf.get(_PARTITIONS, None)
    usual = int(spark.conf.get(_PARTITIONS))
    spark.conf.set(_PARTITIONS, min(usual, max(16, 2 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_PARTITIONS)
        else:
            spark.conf.set(_PARTITIONS, before)


def _start(stream: DataFrame, writer, trigger: Mapping | None, *path: str) -> StreamingQuery:
    if trigger:
        writer = writer.trigger(**trigger)
    with _state_for_cores(stream.sparkSession):
        return writer.start(*path)


def start_file_sink(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    fmt: str = "parquet",
    query_name: str | None = None,
    trigger: Mapping | None = None,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append a stream to a file-format folder, checkpointed.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (for example
    ``{"processingTime": "3 seconds"}`` or ``{"availableNow": True}``); none
    means each micro-batch starts as soon as the previous one ends.
    """
    w = stream.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    if query_name:
        w = w.queryName(query_name)
    if partition_by:
        w = w.partitionBy(*partition_by)
    return _start(stream, w, trigger, path)


def start_memory_sink(
    stream: DataFrame,
    name: str,
    output_mode: str = "append",
    trigger: Mapping | None = None,
    checkpoint: str | None = None,
) -> StreamingQuery:
    """Expose a stream as the in-memory table ``name``, queryable with SQL while it runs."""
    w = stream.writeStream.format("memory").queryName(name).outputMode(output_mode)
    if checkpoint:
        w = w.option("checkpointLocation", checkpoint)
    return _start(stream, w, trigger)


def start_batch_sink(
    stream: DataFrame,
    func,
    checkpoint: str,
    query_name: str | None = None,
    output_mode: str = "append",
    trigger: Mapping | None = None,
) -> StreamingQuery:
    """Run ``func(batch_df, batch_id)`` on every committed micro-batch."""
    w = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(func)
    if query_name:
        w = w.queryName(query_name)
    return _start(stream, w, trigger)


class Preview:
    """``foreachBatch`` function showing a stream's rows so far as the temporary view ``name``.

    Each micro-batch is committed to its own folder under ``root`` and cached by the
    executors, in memory as far as it fits.  The driver holds no rows.  Made for few,
    large micro-batches, as the view is a union of them.
    """

    def __init__(self, stream: DataFrame, name: str, root: str):
        self.spark, self.schema, self.name, self.root = stream.sparkSession, stream.schema, name, root.rstrip("/")
        self.batches = {b: self._cached(b) for b in batchtable.batch_ids(self.spark, self.root)}
        self._show()

    def _cached(self, batch_id: int) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/batch={batch_id}").persist()

    def _show(self) -> None:
        rows = self.spark.createDataFrame([], self.schema)
        for batch in self.batches.values():
            rows = rows.unionAll(batch)
        rows.createOrReplaceTempView(self.name)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batchtable.BatchAppender(self.root)(batch, batch_id)
        if batch_id not in self.batches:
            self.batches[batch_id] = self._cached(batch_id)
            self._show()


def start_preview(stream: DataFrame, name: str, root: str, checkpoint: str) -> StreamingQuery:
    """Expose a stream of any size as the view ``name``, queryable with SQL while it runs."""
    return start_batch_sink(stream, Preview(stream, name, root), checkpoint, name)


def overwrite_table(df: DataFrame, root: str, max_records_per_file: int | None = None) -> str:
    """Replace a stored table's contents with ``df``; returns the folder of the new contents.

    The table is a snapshot root: the new contents become its newest
    snapshot, which readers take, so the old
    contents are replaced for readers at once and nothing is deleted.
    """
    from rivulet.streaming import snapshots

    version = snapshots.write_next(df, root, max_records_per_file=max_records_per_file)
    return snapshots.snapshot_path(root, version)
