"""Connected components of links, by smallest labels and pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.session import materialize


def components(links: DataFrame) -> DataFrame:
    """``links`` (a, b) as node, component: the smallest node reachable from it.

    Each round moves every node to the smallest label among its neighbours and
    then to that label's own label, so chains halve in length; the number of
    rounds grows with the logarithm of the longest one.  Rounds are written to
    the shared folder, so a lost executor repeats at most one.
    """
    both = links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct()
    edges = materialize(both)
    labels = edges.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("component"))
    labels = materialize(labels)
    while True:
        near = edges.join(labels.select(F.col("node").alias("b"), "component"), "b")
        near = near.groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        closer = labels.join(near, "node").select("node", "component", F.least("component", "near").alias("near"))
        own = labels.select(F.col("node").alias("near"), F.col("component").alias("far"))
        moved = materialize(closer.join(own, "near").select("node", "component", "far"))
        labels = moved.select("node", F.col("far").alias("component"))
        if moved.where("component <> far").isEmpty():
            return labels
