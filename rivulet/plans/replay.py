"""The producer job: replay a static JSON dataset into the message log.

1. Read the dataset in batch with its schema inferred (nested fields too).
2. Encode each row as one JSON text (``to_json`` of the whole row, JVM-side).
3. Overwrite a staging table with those texts (column ``body``).
4. Open the staging table as a stream, a bounded number of files per batch.
5. Publish each text as a message (no key unless one is given).

Progress is checkpointed, so a rerun resumes; replaying everything again is an
explicit choice (a new checkpoint), never a side effect.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.functions import codec
from rivulet.sources.eventlog import SEGMENT_MESSAGES, envelope, publish_batch
from rivulet.sources.files import json_scan, table_stream
from rivulet.streaming.sinks import overwrite_table, start_batch_sink


def encode_rows(df: DataFrame) -> DataFrame:
    """Each row as one JSON object in column ``body`` (null fields omitted)."""
    return df.select(codec.encode_row().alias("body"))


def stage_bodies(spark: SparkSession, source_dir: str, staging_root: str, rows_per_file: int | None = None) -> str:
    """Infer, encode and overwrite the staging table (several files, for a paced replay).

    Returns the folder holding the staged contents, which the replay streams.
    """
    return overwrite_table(encode_rows(json_scan(spark, source_dir)), staging_root, max_records_per_file=rows_per_file)


class Publisher:
    """``foreachBatch`` function appending enveloped rows to a log folder."""

    def __init__(self, log_path: str, num_partitions: int, key: str | None, body: str, max_messages_per_file: int, name: str):
        self.log_path = log_path
        self.num_partitions = num_partitions
        self.key = key
        self.body = body
        self.max_messages_per_file = max_messages_per_file
        self.name = name

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        key = F.col(self.key) if self.key else None
        msgs = envelope(batch, F.col(self.body), key, self.num_partitions)
        publish_batch(msgs, batch_id, self.log_path, self.max_messages_per_file, self.name)


def start_publisher(
    spark: SparkSession,
    stream: DataFrame,
    log_path: str,
    checkpoint: str,
    key: str | None = None,
    body: str = "body",
    num_partitions: int = 8,
    max_messages_per_file: int = SEGMENT_MESSAGES,
    query_name: str | None = None,
) -> StreamingQuery:
    """Publish a stream of rows (``body`` plus an optional key column) to the log."""
    # The checkpoint numbers the batches, so it names the publisher too.
    name = f"publisher-{sha256(checkpoint.encode()).hexdigest()[:16]}"
    pub = Publisher(log_path, num_partitions, key, body, max_messages_per_file, name)
    return start_batch_sink(stream, pub, checkpoint, query_name=query_name)


def start_replay(
    spark: SparkSession,
    staging_path: str,
    log_path: str,
    checkpoint: str,
    files_per_trigger: int = 1,
    query_name: str | None = None,
) -> StreamingQuery:
    """Stream the staging table into the log, ``files_per_trigger`` files per micro-batch."""
    stream = table_stream(spark, staging_path, max_files_per_trigger=files_per_trigger)
    return start_publisher(spark, stream, log_path, checkpoint, query_name=query_name)
