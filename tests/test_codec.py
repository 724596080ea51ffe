"""Column codecs: JSON parsing rules, body decoding and time conversions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rivulet.functions import codec
from rivulet.functions.schemas import FLAT_COLUMNS, READING_SCHEMA

SMALL = "A long, s string, g struct<c: string>, _corrupt_record string"


def _parse(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return df.select("t", F.from_json("t", SMALL).alias("p")).collect()


def test_from_json_field_rules(spark):
    rows = {r.t: r.p for r in _parse(spark, [
        '{"A":1,"s":"x","g":{"c":"y"}}',
        "{}",
        '{"A":"oops","s":"x"}',
        '{"A":1,"s":123,"extra":2}',
        '{"a":1,"s":"x"}',
        '{"A":1,"g":"flat","s":"x"}',
    ])}
    assert rows['{"A":1,"s":"x","g":{"c":"y"}}'].A == 1
    assert rows["{}"].A is None and rows["{}"].s is None
    bad = rows['{"A":"oops","s":"x"}']
    assert bad.A is None and bad.s == "x" and bad._corrupt_record is not None
    assert rows['{"A":1,"s":123,"extra":2}'].s == "123"
    assert rows['{"a":1,"s":"x"}'].A is None  # names are case-sensitive
    flat = rows['{"A":1,"g":"flat","s":"x"}']
    assert flat.g is None and flat.A == 1


def test_unparseable_text(spark):
    rows = {r.t: r.p for r in _parse(spark, ["{bad", "null", '[{"A":1}]', ""])}
    for t in ("{bad", "null", '[{"A":1}]'):
        assert rows[t].A is None and rows[t]._corrupt_record == t
    assert rows[""] is None


def test_decode_keeps_invalid_utf8(spark):
    df = spark.createDataFrame([(bytearray(b"a\xff"),), (bytearray(b""),)], "body binary")
    out = df.select(codec.decode_body("body").alias("s")).select(F.encode("s", "UTF-8").alias("b"), F.col("s").cast("binary").alias("raw")).collect()
    assert bytes(out[0].raw) == b"a\xff"
    assert bytes(out[1].raw) == b""


def _ts(spark, expr, value, kind="long"):
    df = spark.createDataFrame([(value,)], f"v {kind}")
    return df.select(expr(F.col("v")).alias("t")).first().t


def test_millis_to_whole_seconds(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert _ts(spark, codec.millis_to_whole_seconds, 1704067207999) == dt.datetime(2024, 1, 1, 0, 0, 7)
    assert _ts(spark, codec.millis_to_whole_seconds, -1500) == dt.datetime(1969, 12, 31, 23, 59, 59)
    assert _ts(spark, codec.millis_to_whole_seconds, 0) == dt.datetime(1970, 1, 1)
    assert _ts(spark, codec.millis_to_whole_seconds, None) is None
    assert _ts(spark, codec.millis_to_whole_seconds, 2**63 - 1) is None
    assert _ts(spark, codec.millis_exact, 1704067207999) == dt.datetime(2024, 1, 1, 0, 0, 7, 999000)


def test_millis_ignore_session_zone(spark):
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([(1730611800000,), (1730615400000,)], "v long")
        got = df.select(F.unix_micros(codec.millis_to_whole_seconds("v")).alias("u")).collect()
        assert [r.u for r in got] == [1730611800000000, 1730615400000000]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_nanos_conversions(spark):
    df = spark.createDataFrame([(1704067589165275000,)], "v long")
    r = df.select(
        F.unix_micros(codec.nanos_via_double("v")).alias("d"), F.unix_micros(codec.nanos_exact("v")).alias("e")
    ).first()
    assert r.d == 1704067589165274
    assert r.e == 1704067589165275
    big = spark.createDataFrame([(2**63 - 1,)], "v long").select(codec.nanos_exact("v").alias("t")).first()
    assert big.t is not None  # within range: year 2262


def test_floor_div_and_lag(spark):
    df = spark.createDataFrame([(1000, 999_999_999), (1, 2_000_000), (None, 5)], "a long, c long")
    got = [r.l for r in df.select(codec.lag_ms("a", "c").alias("l")).collect()]
    assert got == [0, -1, None]


def test_lag_of_wild_clocks(spark):
    far = 2**62  # milliseconds, whose nanoseconds don't fit 64 bits
    rows = [(far, 1), (-far, 1), (far, -1), (0, 2**63 - 1), (0, -(2**63)), (7, 7_000_000)]
    df = spark.createDataFrame(rows, "a long, c long").select("a", "c", codec.lag_ms("a", "c").alias("l"))
    assert [r.l for r in df.collect()] == [(a * 1_000_000 - c) // 1_000_000 for a, c in rows]


def test_encode_omits_nulls(spark):
    df = spark.createDataFrame([(None, None), ("d", 1)], "Device string, Index long")
    out = [r.b for r in df.select(codec.encode_row().alias("b")).collect()]
    assert out == ["{}", '{"Device":"d","Index":1}']


def test_flat_columns_follow_schema_paths():
    assert FLAT_COLUMNS[10:] == ("id", "country", "city", "PostalCode", "StateProvince")
    assert [f.name for f in READING_SCHEMA.fields][:3] == ["Arrival_Time", "Creation_Time", "Device"]


def test_inferred_scan_keeps_nothing_of_a_line_that_breaks_off(spark, tmp_path):
    from rivulet.sources.files import json_scan

    whole = '{"Device": "d", "geolocation": {"city": "c", "country": "n"}, "x": 1.5}'
    (tmp_path / "a.json").write_text("\n".join([whole, *(whole[:cut] for cut in range(1, len(whole)))]))
    found = json_scan(spark, str(tmp_path))
    assert found.where("_corrupt_record is not null").count() == len(whole) - 1
    rows = found.collect()
    assert [r.Device for r in rows if r._corrupt_record is None] == ["d"]
    broken = [r for r in rows if r._corrupt_record is not None]
    assert len(broken) == len(whole) - 1
    assert all(r.Device is None and r.geolocation is None and r.x is None for r in broken)
