"""Export to the warehouse: a plain append of a table to a named warehouse table.

With a JDBC ``url`` the rows go through Spark's JDBC writer (credentials in
``properties``, never logged).  Without one, the warehouse is the session
catalog and the table is an external Parquet table at ``location``.
The export is not idempotent: appending the same rows twice stores them twice.
``BatchExporter`` is the idempotent per-micro-batch variant for streams.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.streaming import snapshots


def append_to_warehouse(
    df: DataFrame,
    table: str,
    url: str | None = None,
    properties: Mapping[str, str] | None = None,
    location: str | None = None,
) -> int:
    """Append ``df`` to the warehouse table ``table``; returns the rows written.

    The count is taken from the written data (one pass over ``df`` for the
    write, and the row count from an observation of the same pass).
    """
    from pyspark.sql import Observation

    obs = Observation(f"export_{table}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if url:
        observed.write.mode("append").jdbc(url, table, properties=dict(properties or {}))
    else:
        w = observed.write.mode("append").format("parquet")
        if location:
            w = w.option("path", location)
        w.saveAsTable(table)
    return int(obs.get["rows"])


def read_warehouse(spark: SparkSession, table: str, url: str | None = None, properties: Mapping[str, str] | None = None) -> DataFrame:
    if url:
        return spark.read.jdbc(url, table, properties=dict(properties or {}))
    return spark.table(table)


class BatchExporter:
    """``foreachBatch`` function exporting each micro-batch once.

    A batch becomes the folder ``batch=<id>`` of the warehouse table in one
    rename, so a batch that is replayed after a failure or restart finds its
    rows there and writes nothing.
    """

    def __init__(self, table: str, location: str, columns: list[str]):
        self.table = table
        self.location = location
        self.columns = columns

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, rows = batch.sparkSession, batch.select(*self.columns)
        snapshots.commit_folder(rows, f"{self.location.rstrip('/')}/batch={int(batch_id)}")
        if not spark.catalog.tableExists(self.table):
            spark.catalog.createTable(
                self.table, path=self.location, source="parquet", schema=rows.schema, recursiveFileLookup="true"
            )
        spark.catalog.refreshTable(self.table)
