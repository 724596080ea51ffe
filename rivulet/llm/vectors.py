"""Near-duplicate vectors by a pivot-permutation index.

A vector is described by the pivots nearest to it, in order.  Inverted lists hold
the vectors of each pivot.  Two vectors of one list are compared when their
orders share enough pivots, and the cosine decides.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.graph import components
from rivulet.session import materialize


def choose_pivots(vectors: DataFrame, pivots: int) -> np.ndarray:
    """``pivots`` unit vectors out of a sample some four times as large.

    No two are closer than a cosine of 0.7, so a group of near copies doesn't take
    several.  Where vectors are too much alike for that, closer ones fill up.
    """
    rows = vectors.orderBy(F.xxhash64("node"), "node").limit(4 * pivots + 1024).select("unit").collect()
    sample = np.array([r.unit for r in rows])
    chosen: list[int] = []
    nearest = np.full(len(sample), -1.0)  # cosine of the closest pivot
    for apart in (0.7, 0.8, 0.9):
        for i in range(len(sample)):
            if len(chosen) < pivots and nearest[i] < apart:
                chosen.append(i)
                nearest = np.maximum(nearest, sample @ sample[i])
    return sample[chosen]


def pivot_count(vectors: int) -> int:
    """Pivots for an index of so many vectors.

    They grow with the square root, and pairs in lists thus with the power of 1.5, up
    to 2048 pivots, whose sample still fits the session.
    """
    return min(2048, max(128, math.isqrt(16 * vectors)))


def _units(vectors: DataFrame) -> DataFrame:
    """vec_id, label, node (a hash of label and vector, null if it can't be compared) and unit vector."""
    valid = F.col("label").isNotNull() & (F.size("embedding") > 0) & F.exists("embedding", lambda x: x != 0)
    valid &= ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    # Adding zero makes -0.0 and 0.0 one value.
    doubles = F.transform("embedding", lambda x: x.cast("double") + F.lit(0.0))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), F.when(valid, doubles).alias("x"))
    # Scaled by the largest component first, so that no square overflows.
    rows = rows.withColumn("top", F.array_max(F.transform("x", F.abs)))
    rows = rows.withColumn("scaled", F.transform("x", lambda x: x / F.col("top")))
    rows = rows.withColumn("norm", F.sqrt(F.aggregate("scaled", F.lit(0.0), lambda a, x: a + x * x)))
    unit = F.transform("scaled", lambda x: x / F.col("norm")).alias("unit")
    return rows.select("vec_id", "label", F.when(F.col("x").isNotNull(), F.xxhash64("label", "x")).alias("node"), unit)


def inverted_lists(nodes: DataFrame, nearest: int = 8) -> DataFrame:
    """``nodes`` (node, unit, dim) once for each of their ``nearest`` pivots, with ``pivot`` and all ``pivots`` in order."""
    sizes = nodes.groupBy("dim").count().collect()
    points = {r.dim: choose_pivots(nodes.where(F.col("dim") == r.dim), pivot_count(r["count"])) for r in sizes}

    @F.pandas_udf("array<int>")
    def order(units: pd.Series) -> pd.Series:
        out = []
        for u in units:
            near = points[len(u)] @ u
            out.append(np.argsort(-near, kind="stable")[:nearest].astype(np.int32))
        return pd.Series(out)

    return nodes.withColumn("pivots", order("unit")).withColumn("pivot", F.explode("pivots"))


def link_vectors(vectors: DataFrame, least: float = 0.93, nearest: int = 8, shared: int = 2, part: int = 1024) -> DataFrame:
    """vec_id, n_links, component_id and kept of ``vectors`` (vec_id, embedding, label).

    Vectors of the same label link at a cosine of ``least`` or more.  Those with a
    null label, no direction, or null or non-finite components link with nothing.
    An empty table gives no rows, and other columns are ignored.
    Copies of a vector are compared once and counted.  Candidates share ``shared``
    of their ``nearest`` pivots, or all of them where vectors are too much alike to
    give that many.  Lists longer than ``part`` are split, and each pair of parts is
    compared in a task of its own.
    """
    rows = materialize(_units(vectors))
    nodes = rows.where("node is not null").groupBy("node").agg(
        F.first("label").alias("label"), F.first("unit").alias("unit"), F.count("*").alias("copies")
    )
    nodes = materialize(nodes.withColumn("dim", F.size("unit")))
    listed = materialize(inverted_lists(nodes, nearest))
    key = ["label", "dim", "pivot"]
    parts = listed.groupBy(key).agg(F.ceil(F.count("*") / part).cast("int").alias("parts"), F.count("*").alias("size"))
    placed = listed.join(parts.where("size > 1"), key).withColumn("own", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    # Part i meets part j in the task (smaller, larger).
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    placed = placed.withColumn("other", other).withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
    key += ["low", "high"]
    columns = [*key, "own", "node", "copies", "unit", "pivots"]

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if held and held[-1][:5] != row[:5]:
                    yield _compare(held, least, shared)
                    held = []
                held.append(row)
        if held:
            yield _compare(held, least, shared)

    dealt = placed.select(columns).repartition(*key).sortWithinPartitions(*key)
    found = materialize(dealt.mapInArrow(links, "a long, b long, links long"))
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    groups = components(found.select("a", "b"))
    own = rows.select("vec_id", "node").join(nodes.select("node", "copies"), "node", "left")
    own = own.join(counts, "node", "left").join(groups, "node", "left").select(
        "vec_id", F.coalesce("component", "node").alias("component"),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
    )
    smallest = own.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("component_id"))
    own = own.join(smallest, "component", "left").withColumn("component_id", F.coalesce("component_id", "vec_id"))
    return own.select("vec_id", "n_links", "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))


def _compare(rows: list[tuple], least: float, shared: int) -> pa.RecordBatch:
    """Links of one list, or of two of its parts: a vector, its smallest neighbour in each group, and its number of links."""
    _, _, pivot, low, high, own, node, copies, unit, orders = zip(*rows)
    unit, node, copies, own = np.array(unit), np.array(node), np.array(copies), np.array(own)
    orders = np.array(orders)
    linked = unit @ unit.T >= least
    if low[0] != high[0]:
        linked &= own[:, None] != own[None, :]
    np.fill_diagonal(linked, False)
    # The product is the cheapest first test; the pivots of the few pairs left are counted one by one.
    left, right = np.nonzero(linked)
    for at in range(0, len(left), 1 << 18):
        a, b = left[at : at + (1 << 18)], right[at : at + (1 << 18)]
        common, first = np.zeros(len(a), np.int8), np.full(len(a), pivot[0])
        for i in range(orders.shape[1]):
            both = (orders[b] == orders[a, i][:, None]).any(axis=1)
            common += both
            first = np.where(both, np.minimum(first, orders[a, i]), first)
        # Each pair counts in the first list that both are in.
        linked[a, b] = (common >= min(shared, orders.shape[1])) & (first == pivot[0])
    label = np.arange(len(rows))
    while True:  # the smallest index that links reach
        near = np.minimum(label, np.where(linked, label[None, :], len(rows)).min(axis=1, initial=len(rows)))
        near = near[near]
        if (near == label).all():
            break
        label = near
    some = linked.any(axis=1)
    return pa.RecordBatch.from_pydict({
        "a": pa.array(node[some], pa.int64()), "b": pa.array(node[label[some]], pa.int64()),
        "links": pa.array((linked @ copies)[some], pa.int64()),
    })
