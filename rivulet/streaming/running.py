"""Starting, draining, bounding and stopping streaming queries."""

from __future__ import annotations

import json
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from rivulet.streaming import snapshots


def drain(query: StreamingQuery, stop: bool = True) -> StreamingQuery:
    """Process everything available to the query's sources, then (optionally) stop it.

    A query started with an ``availableNow`` or ``once`` trigger stops by
    itself; it is awaited instead.
    """
    try:
        query.processAllAvailable()
    finally:
        if stop:
            query.stop()
    if query.exception() is not None:
        raise query.exception()
    return query


def await_self_stop(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait for a query whose trigger ends it (``availableNow``), failing on error."""
    done = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    if done is False:
        query.stop()
        raise TimeoutError(f"query {query.name} did not finish in {timeout_s} s")
    return query


def run_for(query: StreamingQuery, seconds: float) -> bool:
    """Let a query run for ``seconds`` of wall-clock time, then stop it.

    What was committed stays committed.  Returns True when the query ended on
    its own before the time ran out.
    """
    try:
        ended = bool(query.awaitTermination(seconds))
    finally:
        query.stop()
    return ended


def active_names(spark: SparkSession) -> list[str]:
    """Names of the session's active streaming queries (unnamed ones omitted)."""
    return sorted(q.name for q in spark.streams.active if q.name)


def stop_by_name(spark: SparkSession, name: str, only: set[str] | None = None) -> bool:
    """Stop the active query called ``name``; returns whether one was found.

    ``only`` restricts stopping to query ids the caller started, since the
    session may be shared with other jobs.
    """
    for q in spark.streams.active:
        if q.name == name and (only is None or q.id in only):
            q.stop()
            return True
    return False


def batch_progress(query: StreamingQuery) -> list[dict]:
    """Per-micro-batch progress records kept by the query (batch id, input rows, metrics).

    The number kept is ``spark.sql.streaming.numRecentProgressUpdates``.
    """
    out = []
    for p in query.recentProgress:
        out.append(
            {
                "batch_id": int(p.batchId),
                "input_rows": int(p.numInputRows),
                "metrics": {k: v.asDict() for k, v in (p.observedMetrics or {}).items()},
            }
        )
    return out


def start_continuous(stream, query_name: str, checkpoint: str, interval: str = "1 second", fmt: str = "memory"):
    """Low-latency continuous-mode copy of a stream, checkpointing every ``interval``.

    Continuous processing supports map-like plans only (projections and
    filters) and sources that can be read continuously (Kafka, ``rate``); a
    file source is refused by Spark when the query starts.
    """
    w = stream.writeStream.format(fmt).queryName(query_name).option("checkpointLocation", checkpoint)
    return w.trigger(continuous=interval).start()


PROGRESS = "query_id string, batch_id long, input_rows long, metrics string"


class ProgressAudit:
    """Writes the progress of every micro-batch to a table as the batches finish.

    A ``StreamingQueryListener`` receives one progress event per batch, so nothing is
    lost however many batches run (``recentProgress`` keeps the last few), and what is
    written outlives the session.  Each batch is one small file below ``path``, named by
    query and batch, so an event that comes twice counts once.  ``metrics`` holds what
    was observed with ``DataFrame.observe``, as JSON by name.
    """

    def __init__(self, spark: SparkSession, path: str):
        audit = self
        self.spark, self.path = spark, path.rstrip("/")

        class _Listener(StreamingQueryListener):
            def onQueryStarted(self, event):
                pass

            def onQueryProgress(self, event):
                audit._write(event.progress)

            def onQueryIdle(self, event):
                pass

            def onQueryTerminated(self, event):
                pass

        self._listener = _Listener()
        spark.streams.addListener(self._listener)

    def _file(self, query: str, batch: int) -> str:
        return f"{self.path}/{query}-{batch}.json"

    def _write(self, progress) -> None:
        metrics = {k: v.asDict() for k, v in (progress.observedMetrics or {}).items()}
        row = {"query_id": str(progress.id), "batch_id": int(progress.batchId), "input_rows": int(progress.numInputRows), "metrics": json.dumps(metrics, default=str)}
        snapshots.write_file(self.spark, self._file(row["query_id"], row["batch_id"]), json.dumps(row).encode())

    def wait_for(self, query: StreamingQuery, timeout_s: float = 60.0) -> None:
        """Wait until the query's last completed batch is in the table."""
        last = query.lastProgress
        deadline = time.monotonic() + timeout_s
        while last is not None and not snapshots.exists(self.spark, self._file(str(query.id), int(last["batchId"]))):
            if time.monotonic() > deadline:
                raise TimeoutError("progress events did not arrive")
            time.sleep(0.05)

    def close(self) -> None:
        self.spark.streams.removeListener(self._listener)


def read_progress(spark: SparkSession, path: str) -> DataFrame:
    """The rows that a ``ProgressAudit`` of this or an earlier session wrote to ``path``."""
    return spark.read.schema(PROGRESS).json(path)
