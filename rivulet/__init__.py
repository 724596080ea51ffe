"""rivulet: streaming ingestion of device-activity readings on Spark.

The library reads JSON files, stored tables and a partitioned message log as
(rate-limited) streams, parses nested JSON payloads into a flat typed reading
table, lands it in checkpointed sinks that survive restarts, and runs the batch
analytics a data team asks of such readings (latency, gaps, sessions, rollups,
sketches, clustering and activity models), all as DataFrame / Structured
Streaming plans.
"""

from rivulet.session import configure, shared_dir, run_dir

__all__ = ["configure", "shared_dir", "run_dir"]
