"""Readings of devices that sample at different rates, brought onto one clock."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions import codec
from rivulet.operators.sequences import TARGET_BUCKET_ROWS, add_adaptive_bucket, with_previous
from rivulet.session import materialize

AXES = ("x", "y", "z")


def resample(readings: DataFrame, step_ms: int = 20, gap_ms: int = 1000, target_rows: int = TARGET_BUCKET_ROWS) -> DataFrame:
    """Device, at, x, y, z and gt at every whole multiple of ``step_ms`` since the epoch.

    An instant lies on the straight line between the readings around it, if they are
    at most ``gap_ms`` apart; its label is theirs if both have the same.  A reading
    exactly at an instant keeps its values.  Readings without device, creation time or
    any axis don't count; of several at one time the one with the smallest id does.
    """
    step, gap = step_ms * 1_000_000, gap_ms * 1_000_000
    values = F.min_by(F.struct(*AXES, "gt"), "id").alias("r")
    rows = readings.dropna(subset=["Device", "creation_ns", *AXES]).groupBy("Device", "creation_ns").agg(values)
    rows = materialize(rows.select("Device", "creation_ns", "r.*"))
    rows = add_adaptive_bucket(rows, ["Device"], "creation_ns", target_rows)
    rows = with_previous(rows, ["Device"], ["creation_ns"], F.col("_abucket"), ["creation_ns", *AXES, "gt"])

    # Each reading gives the instants after the previous one, up to its own time.
    t, before = F.col("creation_ns"), F.col("prev_creation_ns")
    near = F.coalesce(F.try_subtract(t, before) <= gap, F.lit(False))
    last = _steps(t, step)
    first = F.when(near, _steps(before, step) + 1).when(t % step == 0, last)
    rows = rows.withColumn("n", F.explode(F.when(first <= last, F.sequence(first, last)))).withColumn("ns", F.col("n") * step)
    own = F.col("ns") == t
    share = (F.col("ns") - before) / (t - before)
    line = lambda a: F.when(own, F.col(a)).otherwise(F.col(f"prev_{a}") + (F.col(a) - F.col(f"prev_{a}")) * share)
    return rows.select(
        "Device", codec.nanos_exact("ns").alias("at"), *(line(a).alias(a) for a in AXES),
        F.when(own | (F.col("gt") == F.col("prev_gt")), F.col("gt")).alias("gt"),
    )


def _steps(t: Column, step: int) -> Column:
    """Whole steps up to ``t``, rounded down, for any 64-bit time."""
    return codec.int_div(t, step) - F.when(t % step < 0, 1).otherwise(0)
