"""Physical plans: one parse per message, no Python, no shuffle in the consumer; pushdown of positions."""

from __future__ import annotations

import os

from rivulet.operators.readings import flatten_messages
from rivulet.plans import consume
from rivulet.sources.eventlog import StartPosition, read_log, write_log
from tests.test_streaming import _messages


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_consumer_stream_plan(spark, scratch):
    log = os.path.join(scratch, "log")
    write_log(_messages(spark, n=20), log, 10)
    stream = consume.flat_stream(spark, log)
    plan = stream._jdf.queryExecution().analyzed().toString()
    assert plan.count("from_json") >= 1
    batch = flatten_messages(read_log(spark, log))
    physical = _plan(batch)
    assert physical.count("from_json(") == 1
    assert "Exchange" not in physical
    assert "EvalPython" not in physical and "ArrowEvalPython" not in physical


def test_start_position_reaches_scan(spark, scratch):
    log = os.path.join(scratch, "log")
    write_log(_messages(spark, n=20), log, 10)
    plan = _plan(read_log(spark, log, StartPosition("offset", {0: 105}, default=None)))
    assert "PushedFilters: [" in plan and "offset" in plan.split("PushedFilters")[1].split("]")[0]


def test_report_scans_prune_columns(spark, data_dir):
    from rivulet.plans import analytics

    plan = _plan(analytics.partition_throughput_hourly(spark, os.path.join(data_dir, "sf0.001")))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "sequence_number" not in schema and "offset" not in schema
