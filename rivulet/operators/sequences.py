"""Ordered scans over a key's whole history, computed in bounded groups.

A window partitioned by a key alone puts every row of that key into one task;
a device or log partition that sends a third of all rows would then be one
enormous task.  These helpers split each key into buckets (for example the
hour of the reading, or a block of sequence numbers), run the window inside
``(key, bucket)`` groups, and stitch buckets together through a small table
with one row per ``(key, bucket)``.  The result is exact and equals the
single-window answer, while no task holds more than one bucket of one key.

``bucket`` must be non-decreasing in the order, so that every row of an
earlier bucket precedes every row of a later one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "_bucket"


def _keys(keys: Sequence[str]) -> list[Column]:
    return [F.col(k) for k in keys]


def _join_on(keys: Sequence[str]) -> list[str]:
    return list(keys) + [_B]


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    carry: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<c>`` for each ``c`` in ``carry``: its value on the previous row of the key.

    The previous row is by ``order`` (which must be a total order inside a
    key); the first row of a key gets nulls.
    """
    packed = F.struct(*[F.col(c).alias(c) for c in carry])
    order_struct = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)])
    b = df.withColumn(_B, bucket)
    w = Window.partitionBy(*_keys(keys), F.col(_B)).orderBy(*[F.col(c) for c in order])
    local = b.withColumn("_prev", F.lag(packed).over(w))
    # Last row of every (key, bucket), then the last row of the previous
    # non-empty bucket of the same key: one row per bucket, a small table.
    tails = b.groupBy(*_keys(keys), F.col(_B)).agg(F.max_by(packed, order_struct).alias("_tail"))
    wb = Window.partitionBy(*_keys(keys)).orderBy(F.col(_B))
    tails = tails.select(*_keys(keys), F.col(_B), F.lag("_tail").over(wb).alias("_prev_bucket"))
    joined = local.join(tails, on=_join_on(keys), how="left")
    prev = F.coalesce(F.col("_prev"), F.col("_prev_bucket"))
    out = joined.select(
        *[F.col(c) for c in df.columns],
        *[prev.getField(c).alias(prefix + c) for c in carry],
    )
    return out


def with_running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    value: str,
    out: str,
    how: str = "sum",
    inclusive: bool = True,
) -> DataFrame:
    """Add ``out``: the running ``sum`` or ``max`` of ``value`` over the key's earlier rows.

    ``inclusive`` counts the current row too.  Computed as a window inside
    each ``(key, bucket)`` plus the total of all earlier buckets of the key.
    """
    agg = {"sum": F.sum, "max": F.max}[how]
    b = df.withColumn(_B, bucket)
    frame_end = Window.currentRow if inclusive else -1
    w = (
        Window.partitionBy(*_keys(keys), F.col(_B))
        .orderBy(*[F.col(c) for c in order])
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    local = b.withColumn("_local", agg(F.col(value)).over(w))
    totals = b.groupBy(*_keys(keys), F.col(_B)).agg(agg(F.col(value)).alias("_total"))
    wb = Window.partitionBy(*_keys(keys)).orderBy(F.col(_B)).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*_keys(keys), F.col(_B), agg(F.col("_total")).over(wb).alias("_before"))
    joined = local.join(totals, on=_join_on(keys), how="left")
    if how == "sum":
        combined = F.coalesce(F.col("_before"), F.lit(0)) + F.coalesce(F.col("_local"), F.lit(0))
    else:
        combined = F.greatest(F.col("_before"), F.col("_local"))
    return joined.select(*[F.col(c) for c in df.columns], combined.alias(out))


# Rows per (key, bucket) group that adaptive buckets aim for.
TARGET_BUCKET_ROWS = 1_000_000
# Per-key statistics are broadcast only below this many keys.
BROADCAST_KEYS = 2_000_000


def add_adaptive_bucket(
    df: DataFrame,
    keys: Sequence[str],
    t: str,
    target_rows: int = TARGET_BUCKET_ROWS,
    name: str = "_abucket",
    min_width: int = 1,
    keep_geometry: bool = False,
) -> DataFrame:
    """Add ``name``: a bucket number non-decreasing in ``t`` within each key.

    Each key's time is cut into pieces expected to hold about ``target_rows``
    of its rows, so a key with a third of all rows gets proportionally more,
    narrower buckets and every group stays bounded.  The width follows the span
    of the middle half of the rows, which a few wild clocks don't stretch.  The per-key statistics have one row per key; they
    are broadcast only when their row count is under ``BROADCAST_KEYS``,
    otherwise joined normally (adaptive execution splits a skewed key).
    ``keep_geometry`` keeps each row's bucket origin ``_t0`` and width ``_w``.
    """
    span = F.col("_q")[1].cast("double") - F.col("_q")[0].cast("double") + F.lit(1.0)
    width = F.greatest(F.lit(int(min_width)).cast("long"), F.ceil(span * F.lit(2.0 * target_rows) / F.col("_n")).cast("long"))
    stats = (
        df.groupBy(*keys)
        .agg(F.min(t).alias("_t0"), F.percentile_approx(t, [0.25, 0.75], 1000).alias("_q"), F.count(F.lit(1)).alias("_n"))
        .select(*keys, "_t0", width.alias("_w"))
    )
    side = F.broadcast(stats) if stats.count() <= BROADCAST_KEYS else stats
    out = df.join(side, list(keys))
    offset = F.col(t).cast("decimal(38,0)") - F.col("_t0").cast("decimal(38,0)")
    bucket = F.call_function("div", offset, F.col("_w").cast("decimal(38,0)")).cast("long")
    out = out.withColumn(name, bucket)
    return out if keep_geometry else out.drop("_t0", "_w")
