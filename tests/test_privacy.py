"""Erasure, anonymous sharing, backfills and resampling against plain-Python rules."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import json
import os
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rivulet.functions.schemas import FLAT_SCHEMA, LOG_SCHEMA
from rivulet.operators.clock import resample
from rivulet.operators.privacy import PLACE, mentions, share_anonymous
from rivulet.operators.readings import readings
from rivulet.plans import erase
from rivulet.streaming import snapshots

SCALES = pytest.mark.parametrize("scale", ["sf0.001", "odd"])


def _load(spark, data_dir, scale, name):
    return spark.read.parquet(os.path.join(data_dir, scale, f"{name}.parquet"))


def _object(text) -> dict:
    try:
        value = json.loads(text if isinstance(text, str) else bytes(text).decode("utf-8", "replace"))
    except ValueError:
        return {}
    return value if isinstance(value, dict) else {}


def _text(value) -> str | None:
    return value if isinstance(value, str) else None


def test_small_places_merge_step_by_step(spark):
    places = [("a", "s", "c1", 3), ("a", "s", "c2", 3), ("a", "t", None, 2), ("a", None, None, 3), ("b", None, "c", 2), (None, None, None, 2), ("d", "s", "c", 5)]
    rows = [(f"{p}{i}", *p[:3]) for p in places for i in range(p[3])] + [(None, "d", "s", "c"), (None, "e", None, None)]
    flat = spark.createDataFrame([{"User": u, "country": a, "StateProvince": b, "city": c} for u, a, b, c in rows], FLAT_SCHEMA)
    found = Counter((r.country, r.StateProvince, r.city) for r in share_anonymous(flat, b"x").collect())
    assert found == {("a", "s", None): 6, ("a", None, None): 5, ("d", "s", "c"): 6}  # four users without any place are too few
    assert share_anonymous(flat.limit(0), b"x").count() == 0


def _named(text: str, name: str) -> bool:
    value = json.loads(text) if text.startswith("[") and text.endswith("]") and _valid(text) else [_object(text)]
    return any(isinstance(v, dict) and v.get("User") == name for v in value) or bool(re.search(rf"(?<!\w){re.escape(name)}(?!\w)", text))


def _valid(text: str) -> bool:
    try:
        json.loads(text)
    except ValueError:
        return False
    return True


@SCALES
def test_erased_user(spark, data_dir, scale, scratch):
    name = "usr_k3v9p"
    flat, messages, lines = (_load(spark, data_dir, scale, n) for n in ("flat_readings", "hub_messages", "activity_lines"))
    # Made-up messages: an escaped name, a copy without the name, and a longer name.
    hidden, longer = '{"User":"usr_k3v9\\u0070","id":"made-up-1"}', '{"User":"usr_k3v9p2","id":"made-up-2"}'
    extra = [(hidden, 1), ('{"id":"made-up-1"}', 2), (longer, 3)]
    extra = spark.createDataFrame([(bytearray(b.encode()), 99, n, n, dt.datetime(2024, 3, 5), None) for b, n in extra], LOG_SCHEMA)
    messages = messages.select(*LOG_SCHEMA.names).union(extra)
    text = lambda r: bytes(r.body).decode("utf-8", "replace")
    log, table = messages.collect(), flat.collect()
    ids = {_text(_object(r.body).get("id")) for r in log if _named(text(r), name)} | {r.id for r in table if r.User == name}
    ids -= {None}
    left = {
        "log": Counter((r.partition, r.offset) for r in log if not _named(text(r), name) and _text(_object(r.body).get("id")) not in ids),
        "warehouse": Counter(tuple(r) for r in table if r.User != name and r.id not in ids),
        "files": Counter((r.file_name, r.line) for r in lines.collect() if not _named(r.line, name)),
    }
    stores = erase.Stores(*(os.path.join(scratch, n) for n in ("table", "log", "files")))
    snapshots.write_next(flat, stores.warehouse)
    snapshots.write_next(messages, stores.log)
    erase.store_files(lines, stores.files)
    sizes = {"warehouse": len(table), "log": len(log), "files": lines.count()}
    erased = erase.erase_user(spark, name, stores, os.path.join(scratch, "first"))
    assert erased == {t: sizes[t] - left[t].total() for t in sizes} and erased["log"] > 2
    for again in (True, False):
        assert Counter(map(tuple, snapshots.read_current(spark, stores.warehouse).collect())) == left["warehouse"]
        assert Counter((r.partition, r.offset) for r in snapshots.read_current(spark, stores.log).collect()) == left["log"]
        assert Counter((r.file_name, r.line) for r in erase.read_files(spark, stores.files).collect()) == left["files"]
        if again:
            assert set(erase.erase_user(spark, name, stores, os.path.join(scratch, "second")).values()) == {0}


def test_files_keep_the_order_of_their_lines(spark, scratch):
    rows = [(f"f{i % 3}", i, f'{{"Index":{i},"User":"{"gone" if i % 5 == 0 else "stays"}"}}') for i in range(3000)]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string").repartition(7)
    stores = erase.Stores(*(os.path.join(scratch, n) for n in ("table", "log", "files")))
    snapshots.write_next(spark.createDataFrame([], FLAT_SCHEMA), stores.warehouse)
    snapshots.write_next(spark.createDataFrame([], LOG_SCHEMA), stores.log)
    erase.store_files(lines, stores.files)
    assert erase.erase_user(spark, "gone", stores, os.path.join(scratch, "request")) == {"warehouse": 0, "log": 0, "files": 600}
    folder = os.path.join(snapshots.current_path(spark, stores.files), "file_name=f1")
    for part in sorted(p for p in os.listdir(folder) if p.endswith(".txt")):
        with open(os.path.join(folder, part)) as file:
            found = [json.loads(x)["Index"] for x in file]
        assert found == sorted(found) and all(i % 3 == 1 and i % 5 for i in found)


def test_whole_names_only(spark):
    texts = ["a.b", "xa.b", "a.b_", "é a.b!", "éa.b", "a.b1 (a.b)", "aab", None, ""]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(mentions(F.col("t"), "a.b"))
    assert [r[0] for r in found.collect()] == [True, False, False, True, False, True, False, False, False]
    with pytest.raises(ValueError):
        mentions(None, "")


def _resampled(rows, step: int, gap: int) -> dict:
    devices = defaultdict(dict)
    for r in sorted(rows, key=lambda r: r["id"], reverse=True):
        if None not in (r["Device"], r["creation_ns"], r["x"], r["y"], r["z"]):
            devices[r["Device"]][r["creation_ns"]] = r
    out = {}
    for device, at in devices.items():
        times = sorted(at)
        for t in {m for s in times for m in range(-(-s // step) * step, s + gap + 1, step)}:
            after, before = bisect_left(times, t), bisect_right(times, t) - 1
            if after == len(times) or before < 0 or times[after] - times[before] > gap:
                continue
            a, b = at[times[before]], at[times[after]]
            share = (t - times[before]) / (times[after] - times[before]) if a is not b else 0
            axes = (a[c] + (b[c] - a[c]) * share for c in "xyz")
            out[device, t // 1000] = (*axes, a["gt"] if a["gt"] == b["gt"] else None)
    return out


def _check_clock(frame, **sizes):
    expected = _resampled([r.asDict() for r in frame.collect()], sizes.get("step_ms", 20) * 10**6, sizes.get("gap_ms", 1000) * 10**6)
    rows = resample(frame, **sizes).selectExpr("Device", "unix_micros(at) t", "x", "y", "z", "gt").collect()
    found = {(r.Device, r.t): tuple(r)[2:] for r in rows}
    assert len(found) == len(rows) and found.keys() == expected.keys()
    for key, (*axes, gt) in expected.items():
        assert found[key][:3] == pytest.approx(axes, rel=1e-9, abs=1e-9) and found[key][3] == gt
    return found


@SCALES
def test_common_clock(spark, data_dir, scale):
    assert _check_clock(readings(_load(spark, data_dir, scale, "hub_messages")), target_rows=100)


def test_common_clock_of_odd_times(spark):
    ms = 10**6
    times = [0, 0, 15 * ms, 40 * ms, 40 * ms + 1, 1040 * ms, 2040 * ms + 1, 5000 * ms, -5 * ms, -20 * ms, -41 * ms, 2**63 - 1, -(2**63)]
    rows = [(f"i{n}", "d", t, float(n), 1.0, -1.0, "ab"[n % 2]) for n, t in enumerate(times)]
    rows += [("j", None, 0, 1.0, 1.0, 1.0, "a"), ("k", "d", 20 * ms, None, 1.0, 1.0, "a"), ("l", "e", 20 * ms, 7.0, 8.0, 9.0, None), ("m", "e", None, 1.0, 1.0, 1.0, None)]
    frame = spark.createDataFrame(rows, "id string, Device string, creation_ns long, x double, y double, z double, gt string")
    found = _check_clock(frame, target_rows=2)
    assert found["e", 20_000] == (7.0, 8.0, 9.0, None) and found["d", 0][0] == 0.0
    assert resample(frame.limit(0)).count() == 0
