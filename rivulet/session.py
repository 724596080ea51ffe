"""Session settings and the shared working folder.

Every job that checkpoints, stages or lands data does so under the folder the
cluster names in ``spark.checkpoint.dir``.  That folder must be on shared
storage (HDFS, object store, NFS) so that a lost executor, or a restarted
driver, finds the same files.  Only when the setting is absent (unit tests, a
laptop) is a private folder created and registered.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"
_CHECKPOINT_WRITER = "spark.sql.streaming.checkpointFileManagerClass"
_FILE_LOGS = ("spark.sql.streaming.fileSource.log", "spark.sql.streaming.fileSink.log")


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every rivulet job relies on.

    * UTC session time zone, so instants and calendar days never depend on the
      machine running the job.
    * Adaptive query execution with partition coalescing and skew-join
      splitting, so shuffle sizes follow the data at run time.
    """
    conf = spark.conf
    conf.set("spark.sql.session.timeZone", "UTC")
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    # Streaming state beyond an executor's heap, written as changes.
    conf.set("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    # Progress of long landings is audited from the listener, but keep enough
    # recent updates for callers that read query.recentProgress directly.
    conf.set("spark.sql.streaming.numRecentProgressUpdates", "1000")
    # File sources and sinks list their own log several times in every micro-batch.  By default
    # each batch of the last 10 minutes stays in it, so short batches slow down as they go on.
    # Spark still keeps the last 100, and a compacted log names all files.
    for log in _FILE_LOGS:
        for setting, value in (("cleanupDelay", "10s"), ("compactInterval", "30")):
            if conf.get(f"{log}.{setting}", None) is None:
                conf.set(f"{log}.{setting}", value)
    # On a mounted folder the default checkpoint writer starts a shell command or two for
    # every file it renames, several a micro-batch and more for each partition of state.
    # This one renames directly.  Stores with an atomic rename of their own keep the default.
    if conf.get(_CHECKPOINT_WRITER, None) is None and _is_mounted(shared_dir(spark)):
        conf.set(_CHECKPOINT_WRITER, "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager")
    return spark


def _is_mounted(path: str) -> bool:
    """Whether ``path`` is a folder of the machine's own file tree, network mounts included."""
    return "://" not in path or path.startswith("file://")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir`` (session conf or SparkContext).  If it
    is unset, a private folder is created and registered; that fallback is for
    single-machine use only.
    """
    value = spark.conf.get(_CONF_KEY, None)
    if not value:
        # A checkpoint folder set on the SparkContext is a random child of
        # the configured one; it is shared storage all the same.
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rivulet-"))
        value = spark.sparkContext.getCheckpointDir()
    if value.startswith("file:") and not value.startswith("file://"):
        value = value[len("file:"):]
    return value.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the shared folder."""
    path = os.path.join(shared_dir(spark), f"{job}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:
        os.makedirs(path, exist_ok=False)
    return path


def materialize(df):
    """Compute ``df`` once into a Parquet table in the shared folder and read it back.

    Used where a plan reads the same intermediate result from several
    branches (a parse-and-dedupe feeding a window and its bucket summary):
    the branches then scan the written table, pruned to the columns each
    needs, instead of recomputing the whole lineage, and a lost executor
    recovers from the shared files rather than from the source.
    """
    spark = df.sparkSession
    path = os.path.join(run_dir(spark, "materialized"), "rows")
    df.write.parquet(path)
    return spark.read.parquet(path)
