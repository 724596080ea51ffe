"""Activity models: per-reading and per-window classifiers on acceleration.

Features are built with DataFrame expressions (and, for a reading's
neighbourhood, a time-range window split into bounded (device, bucket) groups), then
a Spark ML random forest is trained.  The fitted pipeline is saved so later
jobs (labelling unlabelled readings) reuse it without retraining.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions import codec
from rivulet.operators.sequences import TARGET_BUCKET_ROWS, add_adaptive_bucket

NEIGHBOUR_RADIUS_NS = 1_000_000_000
WINDOW_NS = 2 * 1_000_000_000
MIN_WINDOW_READINGS = 5


def neighbourhood(
    df: DataFrame,
    key: str,
    t: str,
    radius: int,
    aggs: dict[str, Column],
    target_rows: int = TARGET_BUCKET_ROWS,
) -> DataFrame:
    """Add aggregates over the rows of the same ``key`` within ``radius`` of each row's ``t``.

    Rows are grouped by ``(key, bucket)`` with buckets sized per key (at
    least ``2 x radius`` wide, about ``target_rows`` rows); a row within
    ``radius`` of a bucket edge is also copied into the neighbouring bucket
    as context, so every row's full neighbourhood lies inside its home bucket
    and the range window never spans more than one bucket of one key.
    """
    b = add_adaptive_bucket(df, [key], t, target_rows, name="_home", min_width=2 * radius + 1, keep_geometry=True)
    dec = "decimal(38,0)"
    start = F.col("_t0").cast(dec) + F.col("_home").cast(dec) * F.col("_w").cast(dec)
    here = F.col(t).cast(dec)
    copies = F.array(
        F.struct(F.col("_home").alias("b"), F.lit(True).alias("own")),
        F.when(here - start < radius, F.struct((F.col("_home") - 1).alias("b"), F.lit(False).alias("own"))),
        F.when(start + F.col("_w").cast(dec) - here <= radius, F.struct((F.col("_home") + 1).alias("b"), F.lit(False).alias("own"))),
    )
    exploded = b.select("*", F.explode(F.filter(copies, lambda c: c.isNotNull())).alias("_copy"))
    w = Window.partitionBy(F.col(key), F.col("_copy.b")).orderBy(F.col(t)).rangeBetween(-radius, radius)
    out = exploded.select("*", *[a.over(w).alias(n) for n, a in aggs.items()]).where(F.col("_copy.own"))
    return out.drop("_home", "_copy", "_t0", "_w")


def reading_features(readings: DataFrame) -> DataFrame:
    """Per reading with all three axes: own axes and magnitude, plus its device's ±1 s neighbourhood."""
    rows = readings.where(
        F.col("x").isNotNull() & F.col("y").isNotNull() & F.col("z").isNotNull()
    ).withColumn("magnitude", codec.magnitude())
    rows = rows.select("id", "Device", "gt", "creation_ns", "x", "y", "z", "magnitude")
    with_dev = rows.where(F.col("Device").isNotNull() & F.col("creation_ns").isNotNull())
    no_dev = rows.where(F.col("Device").isNull() | F.col("creation_ns").isNull())
    aggs = {
        "n_mean": F.avg("magnitude"),
        "n_std": F.stddev_pop("magnitude"),
        "n_min": F.min("magnitude"),
        "n_max": F.max("magnitude"),
        "n_x": F.avg("x"),
        "n_y": F.avg("y"),
        "n_z": F.avg("z"),
        "n_sx": F.stddev_pop("x"),
        "n_sy": F.stddev_pop("y"),
        "n_sz": F.stddev_pop("z"),
        "n_count": F.count(F.lit(1)),
    }
    near = neighbourhood(with_dev, "Device", "creation_ns", NEIGHBOUR_RADIUS_NS, aggs)
    alone = no_dev.select(
        *rows.columns,
        F.col("magnitude").alias("n_mean"),
        F.lit(0.0).alias("n_std"),
        F.col("magnitude").alias("n_min"),
        F.col("magnitude").alias("n_max"),
        F.col("x").alias("n_x"),
        F.col("y").alias("n_y"),
        F.col("z").alias("n_z"),
        F.lit(0.0).alias("n_sx"),
        F.lit(0.0).alias("n_sy"),
        F.lit(0.0).alias("n_sz"),
        F.lit(1).cast("long").alias("n_count"),
    )
    return near.unionByName(alone).fillna(0.0, subset=["n_std", "n_sx", "n_sy", "n_sz"])


READING_FEATURES = ("x", "y", "z", "magnitude", "n_mean", "n_std", "n_min", "n_max", "n_x", "n_y", "n_z", "n_sx", "n_sy", "n_sz", "n_count")


def window_features(readings: DataFrame, width_ns: int = WINDOW_NS, min_readings: int = MIN_WINDOW_READINGS) -> DataFrame:
    """Two-second tumbling windows per device with summary features and their majority label."""
    rows = readings.where(
        F.col("Device").isNotNull() & F.col("creation_ns").isNotNull()
        & F.col("x").isNotNull() & F.col("y").isNotNull() & F.col("z").isNotNull()
    ).withColumn("magnitude", codec.magnitude()).withColumn("_w", codec.floor_div("creation_ns", width_ns))
    feats = rows.groupBy("Device", "_w").agg(
        F.count(F.lit(1)).alias("w_count"),
        *[f(c).alias(f"w_{n}_{c}") for c in ("x", "y", "z", "magnitude") for n, f in (("mean", F.avg), ("std", F.stddev_pop), ("min", F.min), ("max", F.max))],
    )
    labels = (
        rows.where(F.col("gt").isNotNull())
        .groupBy("Device", "_w", "gt")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("Device", "_w")
        .agg(F.min(F.struct((-F.col("_n")).alias("n"), F.col("gt").alias("gt"))).alias("_top"))
    )
    out = feats.join(labels, ["Device", "_w"], "left").where(F.col("w_count") >= min_readings)
    out = out.select(
        "Device",
        F.timestamp_micros(F.col("_w") * F.lit(width_ns // 1000)).alias("window_start"),
        F.col("_top.gt").alias("gt"),
        *[c for c in feats.columns if c.startswith("w_")],
        # Shape of the motion, independent of a device's calibration:
        # spread of the magnitude, its relative variation, and the tilt of
        # the mean acceleration against the vertical axis.
        (F.col("w_max_magnitude") - F.col("w_min_magnitude")).alias("w_range_magnitude"),
        F.try_divide("w_std_magnitude", "w_mean_magnitude").alias("w_cv_magnitude"),
        F.try_divide("w_mean_z", "w_mean_magnitude").alias("w_tilt"),
    ).fillna(0.0)
    return out


def window_feature_names(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.startswith("w_")]


def train(labelled: DataFrame, features: Sequence[str], seed: int = 7, trees: int = 60, depth: int = 12) -> PipelineModel:
    """Fit a random forest on ``features`` to predict ``gt``.

    The returned pipeline (assemble features, forest, index back to label
    names) does not need ``gt`` to predict, so it applies to unlabelled rows.
    """
    indexer = StringIndexer(inputCol="gt", outputCol="label", handleInvalid="skip").fit(labelled)
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")
    forest = RandomForestClassifier(
        labelCol="label", featuresCol="features", numTrees=trees, maxDepth=depth, seed=seed, subsamplingRate=0.8
    )
    fitted = Pipeline(stages=[assembler, forest]).fit(indexer.transform(labelled))
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_gt", labels=indexer.labels)
    return PipelineModel(stages=[*fitted.stages, to_label])


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Predicted activity for each row (the ``gt`` column is not used)."""
    return model.transform(rows)


def held_out_reading(id_col: Column) -> Column:
    """Readings held out of training: ids ending in the hex digit f."""
    return F.substring(id_col, -1, 1) == F.lit("f")


def held_out_device(device: Column) -> Column:
    """Devices held out of training: names ending in 0, 1 or 2."""
    return F.substring(device, -1, 1).isin("0", "1", "2")
