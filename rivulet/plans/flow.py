"""The whole flow at once: dataset to log to flat table to warehouse."""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from rivulet.functions.schemas import FLAT_COLUMNS
from rivulet.plans import consume, export, replay
from rivulet.sources.eventlog import published_messages
from rivulet.streaming import snapshots
from rivulet.streaming.running import drain


def replay_to_warehouse(spark: SparkSession, source_dir: str, folder: str, table: str, rows_per_file: int = 10_000) -> DataFrame:
    """Replay a JSON dataset into a new log, consume the log while it grows, and load warehouse ``table``.

    Producer and consumer run at the same time, each with a checkpoint of its own below
    ``folder``.  The producer is drained first, so the log is complete when the consumer
    is.  Only the committed flat table is exported, and only if it has a row for every
    message published; so the result doesn't depend on how far the consumer lags.
    """
    log = snapshots.make_folder(spark, os.path.join(folder, "log"))
    name = sha256(folder.encode()).hexdigest()[:12]
    staged = replay.stage_bodies(spark, source_dir, os.path.join(folder, "staging"), rows_per_file=rows_per_file)
    run = consume.ConsumerRun.under(os.path.join(folder, "consumer"))
    consumer = consume.start_consumer(spark, log, run, query_name=f"consumer_{name}")
    try:
        drain(replay.start_replay(spark, staged, log, os.path.join(folder, "producer"), query_name=f"producer_{name}"))
        drain(consumer)
    finally:
        consumer.stop()
    flat = consume.table_scan(spark, run.table)
    published, consumed = published_messages(spark, log), flat.count()
    if published != consumed:
        raise RuntimeError(f"{published} messages were published but {consumed} consumed")
    export.append_to_warehouse(flat, table, location=os.path.join(folder, "warehouse"))
    return export.read_warehouse(spark, table).select(*FLAT_COLUMNS)
