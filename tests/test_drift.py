"""Lenient parsing of drifted messages against plain-Python rules; the odd bodies are made up for the test."""

from __future__ import annotations

import json
import os
import re

import pytest

from rivulet.functions.schemas import FLAT_COLUMNS, GEO_SCHEMA, READING_SCHEMA
from rivulet.operators.drift import recover_drifted
from rivulet.operators.readings import flatten_messages

INTEGER, NUMBER = r"-?(0|[1-9]\d*)", r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?"


def _lenient(body: bytes) -> dict | None:
    """The body in the declared form, as far as the lenient rules go."""
    try:
        v = json.loads(body.decode("utf-8", "replace"))
    except ValueError:
        return None
    if isinstance(v, list) and len(v) == 1:
        v = v[0]
    if not isinstance(v, dict):
        return None

    def field(o, name):
        return o[name] if name in o else o[min(k for k in o if k.lower() == name.lower())] if any(k.lower() == name.lower() for k in o) else None

    out = {}
    for f in READING_SCHEMA.names:
        x = field(v, f)
        if f == "geolocation":
            x = {c: field(x, c) for c in GEO_SCHEMA.names} if isinstance(x, dict) else None
        elif f in ("Arrival_Time", "Creation_Time", "Index") and isinstance(x, str):
            x = int(x) if re.fullmatch(INTEGER, x) else None
        elif f in ("x", "y", "z") and isinstance(x, str):
            x = float(x) if re.fullmatch(NUMBER, x) else None
        out[f] = x
    return out


def _check(spark, messages):
    """Bodies rewritten into the declared form must give, read strictly, what the lenient parse gives."""
    rows = [(r.partition, r.offset, bytearray(json.dumps(_lenient(bytes(r.body))).encode())) for r in messages.select("partition", "offset", "body").collect()]
    keep = ("partition", "offset")
    key = lambda r: (r.partition, r.offset)
    strict = {key(r): r for r in flatten_messages(messages, keep=keep).collect()}
    lenient = {key(r): r for r in flatten_messages(spark.createDataFrame(rows, "partition int, offset long, body binary"), keep=keep).collect()}
    expected = {}
    for k, s in strict.items():
        gained = [c for c in FLAT_COLUMNS if s[c] is None and lenient[k][c] is not None]
        if gained:
            expected[k] = (gained, *(lenient[k][c] if s[c] is None else s[c] for c in FLAT_COLUMNS))
    found = {key(r): tuple(r)[2:] for r in recover_drifted(messages).collect()}
    assert found == expected
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_message(spark, data_dir, scale):
    assert _check(spark, spark.read.parquet(os.path.join(data_dir, scale, "hub_messages.parquet")))


def test_odd_bodies(spark):
    bodies = [
        '{"device":"a","DEVICE":"b","index":"7","X":"1.5e0","id":"i"}', '{"Device":null,"device":"a"}', '[{"Device":"a","Index":"-0"}]', '[{"Device":"a"},1]',
        '{"Geolocation":{"City":"c","city":null,"COUNTRY":5}}', '{"geolocation":{"country":"n","CITY":"c","postalcode":"p"}}', '{"geolocation":"{\\"city\\":\\"c\\"}"}',
        '{"Index":" 7"}', '{"Index":"7\\n"}', '{"Index":"7.0","x":"NaN","y":"01","z":"2"}', '{"Index":"99999999999999999999"}', '{"arrival_time":"1710000000123"}', "[]", "", "{bad",
        '{"device":{"a":1}}', '{"Device":"a"} x', '[[{"Device":"a"}]]',
    ]
    messages = spark.createDataFrame([(0, i, bytearray(b.encode())) for i, b in enumerate(bodies)], "partition int, offset long, body binary")
    found = _check(spark, messages.where("offset <> 15"))  # an object for a text field is kept as some JSON text
    assert found[0, 0][0] == ["Device", "Index", "x"] and found[0, 0][3] == "b"
    assert sorted(offset for _, offset in found) == [0, 2, 4, 5, 9, 11]
