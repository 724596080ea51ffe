"""The consumer job: message log to a flat, checkpointed reading table.

The plan is one narrow stage per micro-batch: scan the new log segments (the
start position is a pushed-down filter), decode and parse each body under the
declared schema, flatten, and append to the table through the file sink's
manifest.  There is no shuffle and no Python in the streaming plan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rivulet.operators.readings import flatten_messages
from rivulet.sources.eventlog import BATCH_MESSAGES, SEGMENT_MESSAGES, StartPosition, files_for, stream_log
from rivulet.sources.files import table_scan
from rivulet.streaming.running import drain
from rivulet.streaming.sinks import start_file_sink


@dataclass
class ConsumerRun:
    """Where one consumer writes: its table and its checkpoint."""

    table: str
    checkpoint: str

    @staticmethod
    def under(folder: str) -> "ConsumerRun":
        return ConsumerRun(os.path.join(folder, "table"), os.path.join(folder, "checkpoint"))


def flat_stream(
    spark: SparkSession,
    log_path: str,
    start: StartPosition | None = None,
    max_files_per_trigger: int | None = None,
    exact_times: bool = False,
) -> DataFrame:
    """The log as a stream of flat 15-column readings, one row per message."""
    start = start or StartPosition.earliest()
    return flatten_messages(stream_log(spark, log_path, start, max_files_per_trigger), exact_times=exact_times)


def start_consumer(
    spark: SparkSession,
    log_path: str,
    run: ConsumerRun,
    query_name: str | None = None,
    start: StartPosition | None = None,
    messages_per_batch: int = BATCH_MESSAGES,
    messages_per_file: int = SEGMENT_MESSAGES,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start appending the flattened log to ``run.table``, checkpointed in ``run.checkpoint``.

    Restarting with the same ``run`` continues after the last committed segment: no
    message is lost or written twice.  A micro-batch takes ``messages_per_batch``
    messages at most, given that the log's writers put up to ``messages_per_file``
    into a segment.
    """
    stream = flat_stream(spark, log_path, start, files_for(messages_per_batch, messages_per_file))
    return start_file_sink(stream, run.table, run.checkpoint, query_name=query_name, trigger=trigger)


def consume_log(spark: SparkSession, log_path: str, run: ConsumerRun, **options) -> DataFrame:
    """Consume the log until drained, then return the table's committed snapshot.

    ``options`` are those of ``start_consumer``.
    """
    drain(start_consumer(spark, log_path, run, **options))
    return table_scan(spark, run.table)
