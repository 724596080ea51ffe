"""Motion analytics: per-device outliers and k-means clustering of the three axes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from rivulet.functions import codec

OUTLIER_MIN_READINGS = 30
OUTLIER_SIGMAS = 4.0


def motion_outliers(readings: DataFrame, min_readings: int = OUTLIER_MIN_READINGS, sigmas: float = OUTLIER_SIGMAS) -> DataFrame:
    """Readings whose magnitude is more than ``sigmas`` population stddevs from their device's mean.

    Device statistics are a partial aggregate (one row per device); the join
    back lets adaptive execution broadcast that side when it is small at run
    time and split a hot device's partition otherwise.
    """
    rows = readings.where(F.col("Device").isNotNull()).withColumn("magnitude", codec.magnitude()).where(
        F.col("magnitude").isNotNull()
    )
    stats = (
        rows.groupBy("Device")
        .agg(F.count(F.lit(1)).alias("_n"), F.avg("magnitude").alias("_m"), F.stddev_pop("magnitude").alias("_s"))
        .where((F.col("_n") >= min_readings) & (F.col("_s") > 0))
    )
    joined = rows.select("id", "Device", "magnitude").join(stats, "Device")
    return joined.where(F.abs(F.col("magnitude") - F.col("_m")) > F.lit(sigmas) * F.col("_s")).select(
        "id", "Device", "magnitude", ((F.col("magnitude") - F.col("_m")) / F.col("_s")).alias("z_score")
    )


def kmeans_points(wh: DataFrame) -> DataFrame:
    """The (id, x, y, z) points of warehouse readings with all three axes."""
    return wh.where(F.col("x").isNotNull() & F.col("y").isNotNull() & F.col("z").isNotNull()).select("id", "x", "y", "z")


def _nearest(centres: list[tuple[float, float, float]]):
    """Nearest centre (ties to the lower number) as a column expression.

    The k centres are literals in the plan, so assignment is a narrow,
    code-generated projection: no join, no broadcast that grows with data.
    """
    best = None
    for i, (cx, cy, cz) in enumerate(centres):
        d = (F.col("x") - cx) ** 2 + (F.col("y") - cy) ** 2 + (F.col("z") - cz) ** 2
        cand = F.struct(d.alias("d"), F.lit(i).alias("c"))
        best = cand if best is None else F.least(best, cand)
    return best.getField("c")


_DECIMAL = "decimal(38,12)"
_DECIMAL_LIMIT = 1e20


def _fits_decimal(points: DataFrame) -> bool:
    """Whether every coordinate is finite and small enough for exact decimal sums."""
    big = F.lit(False)
    for a in ("x", "y", "z"):
        big = big | F.isnan(a) | (F.abs(F.col(a)) >= _DECIMAL_LIMIT)
    return points.where(big).limit(1).count() == 0


def _mean(axis: str, exact: bool):
    """Mean of a coordinate; with ``exact`` the sum is a decimal, so the result
    does not depend on the order in which partial sums are merged."""
    if not exact:
        return F.avg(axis)
    return (F.sum(F.col(axis).cast(_DECIMAL)) / F.count(F.lit(1))).cast("double")


def kmeans(points: DataFrame, k: int = 7, max_rounds: int = 100) -> DataFrame:
    """Lloyd's k-means seeded with the points of the ``k`` smallest ids.

    Each round is one aggregation job over the (persisted) points that
    assigns every point, counts the points whose assignment differs from the
    previous round's (both centre sets are literals in the same projection),
    and averages each cluster; only k rows return to the driver.  The loop
    stops when no assignment changed, or after ``max_rounds`` rounds.  A
    centre without points stays where it is.  Sums are exact decimals, so
    the centres do not jitter with the order in which tasks finish.
    """
    spark = points.sparkSession
    pts = points.persist(StorageLevel.MEMORY_AND_DISK)
    seeds = pts.orderBy("id").limit(k).select("x", "y", "z").collect()
    centres = [(float(r.x), float(r.y), float(r.z)) for r in seeds]
    exact = _fits_decimal(pts)
    previous = None
    sizes = [0] * len(centres)
    try:
        for _ in range(max_rounds):
            assigned = pts.withColumn("cluster", _nearest(centres))
            changed = (F.col("cluster") != _nearest(previous)).cast("long") if previous else F.lit(1).cast("long")
            stats = (
                assigned.groupBy("cluster")
                .agg(
                    *[_mean(a, exact).alias(a) for a in ("x", "y", "z")],
                    F.count(F.lit(1)).alias("n"),
                    F.sum(changed).alias("changed"),
                )
                .collect()
            )
            new = list(centres)
            sizes = [0] * len(centres)
            moved = 0
            for r in stats:
                new[r.cluster] = (float(r.x), float(r.y), float(r.z))
                sizes[r.cluster] = int(r.n)
                moved += int(r.changed)
            previous, centres = centres, new
            if moved == 0:
                break
    finally:
        pts.unpersist()
    rows = [(i, c[0], c[1], c[2], sizes[i]) for i, c in enumerate(centres)]
    return spark.createDataFrame(rows, "cluster int, center_x double, center_y double, center_z double, size bigint")
