"""Exact top-k search by inner product, with a uniform threshold in three phases.

The dimensions are cut into a few groups; each group orders the vectors by their
part of the score, which makes it one local score list.

1. Every list names its best vectors for a query.  Their whole scores give a
   cutoff: k vectors reach it, so no lower score belongs to the answer.
2. A vector that reaches the cutoff has at least one part of cutoff / lists or
   more.  Each list hands over the entries from that threshold on.
3. The other parts of these entries are added, and the k best scores stay.

Queries meet vectors block by block: a task holds one block of each, and returns
k rows for each of its queries at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.session import materialize

_FOUND = "query_id long, vec_id long, score long"
_EXACT = 2.0**53  # doubles hold every integer up to here


def _scaled(rows: pd.Series, scale: int) -> np.ndarray:
    """floor(scale * x) of equally long vectors; Python integers where doubles can't hold them."""
    x = np.array([np.asarray(r, np.float64) for r in rows])
    if np.abs(x).max(initial=0) * scale < _EXACT:
        return np.floor(x * scale)
    big = [int(v) * scale if abs(v) >= _EXACT else int(np.floor(v * scale)) for v in x.ravel()]
    return np.array(big, object).reshape(x.shape)


def _parts(queries: np.ndarray, vectors: np.ndarray, lists: int) -> np.ndarray:
    """Partial scores by list, query and vector."""
    largest = [int(np.abs(m).max(initial=0)) for m in (queries, vectors)]
    if largest[0] * largest[1] * queries.shape[1] * lists >= _EXACT:
        queries, vectors = (np.array([[int(v) for v in row] for row in m], object).reshape(m.shape) for m in (queries, vectors))
    groups = np.array_split(np.arange(queries.shape[1]), lists)
    return np.array([queries[:, g] @ vectors[:, g].T for g in groups])


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k best scores, ties to smaller ids."""
    if len(scores) > k:
        last = np.partition(scores, len(scores) - k)[len(scores) - k]
        above, level = np.flatnonzero(scores > last), np.flatnonzero(scores == last)
        return np.append(above, level[np.argsort(ids[level], kind="stable")[: k - len(above)]])
    return np.arange(len(scores))


def _search(queries: pd.DataFrame, vectors: pd.DataFrame, k: int, lists: int, scale: int) -> Iterator[tuple]:
    """(query_id, vec_id, score) of a block: its best entries, by the cutoff where one is known."""
    if queries.empty or vectors.empty:
        return
    every, ids = _scaled(vectors["x"], scale), vectors["vec_id"].to_numpy()
    rows = 1 + 1_000_000 // len(ids)  # queries whose scores are held at a time
    for start in range(0, len(queries), rows):
        some = queries.iloc[start : start + rows]
        parts = _parts(_scaled(some["query"], scale), every, lists)
        for i, (query, cutoff) in enumerate(zip(some["query_id"], some["cutoff"])):
            own = parts[:, i]
            if pd.isna(cutoff):
                # One more than k, since the query itself may be among them.
                at = np.unique(np.concatenate([_best(part, ids, k + 1) for part in own]))
            else:
                at = np.flatnonzero((own * lists >= int(cutoff)).any(axis=0))
            at = at[ids[at] != query]
            scores = own[:, at].sum(axis=0)
            if not pd.isna(cutoff):
                at, scores = at[scores >= int(cutoff)], scores[scores >= int(cutoff)]
            for j in _best(scores, ids[at], k):
                yield query, ids[at[j]], min(max(int(scores[j]), -(2**63)), 2**63 - 1)


def nearest(
    vectors: DataFrame, asks: Column, k: int = 10, scale: int = 1024, lists: int = 4, block: int = 4_000_000
) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` best rows for each row that ``asks``.

    ``vectors`` has vec_id and embedding.  The score is the inner product of
    floor(``scale`` * x) over all components x, an exact integer (held at the ends of
    64 bits beyond them); ties go to the smaller vec_id.  Rows that share the query's
    vec_id are not its neighbours.  Only vectors of equal length are compared.  Rows
    without an id or a vector, or with null or non-finite components, take no part.
    A repeated row is found as often as it occurs and asks once.  A table with fewer
    rows gives what it has, an empty one nothing; other columns are ignored.

    A task compares vectors of about ``block`` components with as many of queries.
    """
    finite = ~F.exists("x", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").alias("x"), F.coalesce(asks, F.lit(False)).alias("asks"))
    rows = materialize(rows.where(F.col("vec_id").isNotNull() & F.col("x").isNotNull() & finite).withColumn("dim", F.size("x")))
    asked = rows.where("asks").dropDuplicates(["vec_id"]).select("vec_id", "x", "dim").toDF("query_id", "query", "dim")

    # Both sides are cut into blocks by a hash, and each block goes to all blocks of the other side.
    room = F.col("dim") + 16  # an array takes some room of its own
    size = rows.agg(F.sum(room).alias("all"), F.sum(F.when(F.col("asks"), room)).alias("asks")).first()
    blocks, groups = (1 + (size[c] or 0) // block for c in ("all", "asks"))
    blocks = max(blocks, int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def side(df: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        df = df.withColumn(own, F.pmod(F.xxhash64(df.columns[0]), F.lit(count)).cast("int"))
        return df.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    key = ["dim", "block", "group"]
    held = side(rows.drop("asks"), "block", blocks, "group", groups).groupBy(key)

    def found(asked: DataFrame) -> DataFrame:
        def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame(_search(left, right, k, lists, scale), columns=["query_id", "vec_id", "score"])

        return side(asked, "group", groups, "block", blocks).groupBy(key).cogroup(held).applyInPandas(search, _FOUND)

    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    first = found(asked.withColumn("cutoff", F.lit(None).cast("long"))).withColumn("rank", place)
    cutoffs = first.where(F.col("rank") == k).select("query_id", F.col("score").alias("cutoff"))
    last = found(asked.join(cutoffs, "query_id", "left")).withColumn("rank", place)
    return last.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
