"""Clean activity readings, last known places and the warehouse check, on made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from rivulet.operators import activity
from tests.helpers import rows_of, tuples

LANDED = "Recorded_At timestamp, Device string, User_ID long, Model string, User string, gt string, x double, y double, z double"


def at(second: int) -> dt.datetime:
    return dt.datetime(2024, 3, 5, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=second)


def landed_row(second, device, gt="idle", model="m"):
    return (None if second is None else at(second), device, 1, model, "u", gt, 1.0, None, 0.0)


def test_clean_readings(spark):
    rows = [landed_row(1, "a", " Idle", "M "), landed_row(1, "a"), landed_row(1, "A"), landed_row(2, "a", "  "), (None,) * 9]
    found = activity.clean_readings(spark.createDataFrame(rows, LANDED))
    assert rows_of(found) == tuples([(*landed_row(1, "a"), 2), (*landed_row(1, "A"), 1), (*landed_row(2, "a", None), 1)])
    assert activity.clean_readings(spark.createDataFrame([], LANDED)).isEmpty()


def test_last_location_equals_a_search_through_all_readings(spark):
    places = [(f"r{i}", "ab"[i % 2], i * 7 % 40, i % 3 or None, i % 5 > 0, f"city{i}") for i in range(40)]
    rows = [landed_row(s, d) for s in range(-2, 45, 3) for d in "abc"] + [landed_row(None, "a"), landed_row(3, None)] * 2
    known = spark.createDataFrame(places, "id string, Device string, s long, Index long, has_geo boolean, city string")
    known = known.withColumn("creation_ns", (F.col("s") + int(at(0).timestamp())) * 1_000_000_000)
    known = known.withColumns({c: F.lit(None).cast("string") for c in ("country", "PostalCode", "StateProvince")})

    def expected(row):
        fits = [p for p in places if p[4] and row[0] and p[1] == row[1] and at(p[2]) <= row[0]]
        best = min(fits, key=lambda p: (-p[2], -(p[3] or -1), p[0]), default=None)
        return (*row, at(best[2]), None, best[5], None, None) if best else (*row, *[None] * 5)

    found = activity.with_last_location(spark.createDataFrame(rows, LANDED), known)
    assert rows_of(found) == tuples(map(expected, rows))
