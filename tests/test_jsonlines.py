"""Odd JSON lines and bodies, all made up for the test, and what each reader makes of them."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rivulet.functions import codec
from rivulet.functions.schemas import ACTIVITY_COLUMNS
from rivulet.operators import logaudit
from rivulet.sources.files import json_scan, table_scan
from rivulet.streaming.running import drain

AT = dt.datetime(2024, 3, 5, 4, 41, 12, 345000)
GOOD = '{"Recorded_At":"2024-03-05T10:11:12.345+05:30","Device":"d","Index":7,"x":1.5}'
NONE: tuple = (None,) * 9
FULL = (AT, "d", 7, None, None, None, 1.5, None, None)


def row(**fields):
    return tuple(fields.get(c) for c in ACTIVITY_COLUMNS)


# Line; its rows; whether its text is captured; why it is quarantined.
CASES = [
    (GOOD, [FULL], False, None),
    (GOOD + " x", [NONE], True, "not_json_object"),
    (GOOD + "] x", [NONE], True, "not_json_object"),
    (f"[{GOOD},{GOOD}]", [FULL, FULL], False, None),
    (f' [{GOOD},{{"Index":"8","Device":"e"}}]', [FULL, row(Device="e")], True, "bad_type"),
    ("[]", [], False, None),
    ("[1,2]", [], False, "not_json_object"),
    (f'[1,{GOOD},"{{}}"]', [FULL], False, "not_json_object"),
    ("5", [NONE], False, "not_json_object"),
    ("null", [NONE], False, "not_json_object"),
    ("{bad", [NONE], True, "not_json_object"),
    ("{'Index':7}", [NONE], True, "not_json_object"),
    ("{}", [NONE], False, None),
    ('{"Recorded_At":1710000000,"Index":7}', [row(Index=7)], True, "bad_timestamp"),
    ('{"Recorded_At":"2024-02-30T00:00:00Z","Index":"7"}', [NONE], True, "bad_timestamp"),
    ('{"Recorded_At":"2024-03-05T10:11:12","Index":7}', [row(Index=7)], True, "bad_timestamp"),
    ('{"Recorded_At":null,"index":7,"Device":5,"x":"1.5","y":2}', [row(Device="5", y=2.0)], True, "bad_type"),
    ('{"Index":7.0,"x":1e1}', [row(x=10.0)], True, "bad_type"),
    (" \t ", [], False, None),
]


def key(rows):
    return sorted(rows, key=repr)


@pytest.fixture()
def folder(tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.json").write_text("\n".join(c[0] for c in CASES))
    return tmp_path


def test_scan_gives_a_row_for_each_object(spark, tmp_path):
    (tmp_path / "a.json").write_text('{"a":{"b":"c"}}\n[{"a":null,"n":1},{"n":2}]\n{"n":3} x\n')
    found = json_scan(spark, str(tmp_path))
    assert found.columns == ["_corrupt_record", "a", "n"]
    assert key(map(tuple, found.select("_corrupt_record", "a.b", "n").collect())) == key([(None, "c", None), (None, None, 1), (None, None, 2), ('{"n":3} x', None, None)])


def test_bodies_are_one_whole_object(spark):
    texts = ['{"id":"a"}', ' {"id":"a","id":"a"} ', '{"id":"a"} x', '{"id":"a"}] x', '{"id":"a"}} x', '[{"id":"a"}]', '{"id":"a"},{"id":"b"}', "{'id':'a'}", "null", "5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", codec.parse_body("t")["id"].alias("id"), logaudit.bad_message_reason(F.col("t").cast("binary")).alias("why"))
    assert [(r.id, r.why) for r in df.collect()] == [("a", None)] * 2 + [(None, "not_json_object")] * 8
