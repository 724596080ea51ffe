"""Landed activity readings: one clean row each, and where their device was."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.schemas import LANDED_COLUMNS
from rivulet.operators.readings import created_instant
from rivulet.operators.sequences import add_adaptive_bucket, with_running
from rivulet.session import materialize

PLACE = ("country", "city", "PostalCode", "StateProvince")


def clean_readings(landed: DataFrame) -> DataFrame:
    """One row per landed reading, with ``copies``, the number of rows it stands for.

    Labels and models are compared without letter case and outer spaces; an
    empty one is null.  Rows without any value, left by unreadable lines, go.
    """
    tidy = {c: F.nullif(F.lower(F.trim(c)), F.lit("")) for c in ("gt", "Model")}
    rows = landed.withColumns(tidy).dropna("all", subset=list(LANDED_COLUMNS))
    return rows.groupBy(*LANDED_COLUMNS).agg(F.count("*").alias("copies"))


def with_last_location(landed: DataFrame, readings: DataFrame) -> DataFrame:
    """Landed rows with the place their device had last reported when they were recorded.

    ``readings`` are the log's readings, one per id.  Of readings created at the
    same instant the one with the greatest Index counts, then the smallest id.
    ``located_at`` and the place are null where the device or time is unknown,
    or nothing was reported before.
    """
    created = created_instant(readings.where("has_geo and Device is not null")).where("created is not null")
    best = Window.partitionBy("Device", "created").orderBy(F.col("Index").desc_nulls_last(), "id")
    known = created.withColumn("n", F.row_number().over(best)).where("n = 1").select(
        "Device", F.unix_micros("created").alias("t"), F.lit(0).alias("kind"),
        F.struct(F.col("created").alias("located_at"), *PLACE).alias("place"),
    )
    placeable = F.col("Device").isNotNull() & F.col("Recorded_At").isNotNull()
    asked = landed.where(placeable).select(
        "Device", F.unix_micros("Recorded_At").alias("t"), F.lit(1).alias("kind"), F.struct(*LANDED_COLUMNS).alias("row")
    )
    # A place reported at the very instant of a row sorts before that row.
    events = materialize(known.unionByName(asked, allowMissingColumns=True))
    events = add_adaptive_bucket(events, ["Device"], "t")
    found = with_running(events, ["Device"], ["t", "kind"], F.col("_abucket"), "place", "last", how="max").where("kind = 1")
    rest = landed.where(~placeable).select(*LANDED_COLUMNS)
    return found.select("row.*", "last.*").unionByName(rest, allowMissingColumns=True)
