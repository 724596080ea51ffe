"""Parsing rules against plain-Python JSON brute force over every message and line at sf0.01."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import re

import pytest
from pyspark.sql import functions as F

from rivulet.functions.schemas import FLAT_COLUMNS
from rivulet.operators import logaudit
from rivulet.operators.readings import flatten_messages

INTS = ("Arrival_Time", "Creation_Time", "Index")
NUMS = ("x", "y", "z")
STRS = ("Device", "Model", "User", "gt", "id")
GEO = ("PostalCode", "StateProvince", "city", "country")
DECLARED = set(INTS + NUMS + STRS + ("geolocation",))


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def _is_num(v):
    return (isinstance(v, (int, float)) and not isinstance(v, bool))


def _obj(text):
    try:
        v = json.loads(text)
    except (ValueError, RecursionError):
        return None
    return v if isinstance(v, dict) else None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request):
    return request.param


@pytest.fixture(scope="module")
def messages(spark, data_dir, scale):
    return spark.read.parquet(os.path.join(data_dir, scale, "hub_messages.parquet"))


def _check_text(got, v):
    """A string field: strings exact, integers and booleans as their text, other values as some text."""
    if v is None:
        assert got is None
    elif isinstance(v, str):
        assert got == v
    elif isinstance(v, bool):
        assert got == json.dumps(v)
    elif _is_int(v):
        assert got == str(v)
    else:
        assert got is not None


def _reason(body: bytes):
    if len(body) == 0:
        return "empty"
    try:
        text = body.decode("utf-8")
    except UnicodeDecodeError:
        return "invalid_utf8"
    o = _obj(text)
    if o is None:
        return "not_json_object"
    for f in INTS:
        if f in o and o[f] is not None and not _is_int(o[f]):
            return "bad_type"
    for f in NUMS:
        if f in o and o[f] is not None and not _is_num(o[f]):
            return "bad_type"
    if "geolocation" in o and o["geolocation"] is not None and not isinstance(o["geolocation"], dict):
        return "bad_type"
    if o.get("id") in (None, ""):
        return "missing_id"
    return None


def test_quarantine_reasons(messages):
    got = {(r.partition, r.offset): r.reason for r in logaudit.quarantine_messages(messages).collect()}
    expected = {}
    for r in messages.select("partition", "offset", "body").collect():
        reason = _reason(bytes(r.body))
        if reason:
            expected[(r.partition, r.offset)] = reason
    assert got == expected


def test_flatten_matches_json_rules(messages):
    flat = flatten_messages(messages.select("body", "partition", "offset"), keep=("partition", "offset"), raw=True)
    got = {(r.partition, r.offset): r for r in flat.collect()}
    checked = 0
    for m in messages.select("partition", "offset", "body").collect():
        try:
            text = bytes(m.body).decode("utf-8")
        except UnicodeDecodeError:
            continue  # invalid bytes are decoded by Spark's own rules
        o = _obj(text) or {}
        r = got[(m.partition, m.offset)]
        for f in STRS:
            _check_text(getattr(r, f), o.get(f))
        assert r.Index == (o.get("Index") if _is_int(o.get("Index")) else None)
        assert r.arrival_ms == (o.get("Arrival_Time") if _is_int(o.get("Arrival_Time")) else None)
        for f in NUMS:
            v = o.get(f)
            exp = float(v) if _is_num(v) else None
            assert getattr(r, f) == exp or (exp is not None and math.isnan(exp) and math.isnan(getattr(r, f)))
        geo = o.get("geolocation") if isinstance(o.get("geolocation"), dict) else {}
        for f in GEO:
            _check_text(getattr(r, f), geo.get(f))
        if _is_int(o.get("Arrival_Time")):
            secs = int(o["Arrival_Time"] / 1000) if o["Arrival_Time"] >= 0 else -(-o["Arrival_Time"] // 1000)
            assert r.Arrival_Time == dt.datetime(1970, 1, 1) + dt.timedelta(seconds=secs)
        checked += 1
    assert checked > 0.95 * len(got)


def test_schema_drift(messages):
    got = {r.field: r.messages for r in logaudit.schema_drift_fields(messages).collect()}
    counts = {}
    for m in messages.select("body").collect():
        try:
            o = _obj(bytes(m.body).decode("utf-8"))
        except UnicodeDecodeError:
            continue
        for k in set(o or {}):
            if k not in DECLARED:
                counts[k] = counts.get(k, 0) + 1
    for k, n in counts.items():
        assert got.get(k) is not None and got[k] >= n


ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$")


def _line_reason(text):
    try:
        v = json.loads(text)
    except ValueError:
        return "not_json_object"
    if isinstance(v, list):
        return None
    if not isinstance(v, dict):
        return "not_json_object"
    ts = v.get("Recorded_At")
    if ts is not None and not (isinstance(ts, str) and ISO.match(ts)):
        return "bad_timestamp"
    if v.get("Index") is not None and not _is_int(v["Index"]):
        return "bad_type"
    for f in NUMS:
        if v.get(f) is not None and not _is_num(v[f]):
            return "bad_type"
    return None
