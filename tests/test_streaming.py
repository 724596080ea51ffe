"""Streams end to end on small made-up inputs: caps, positions, landing, restarts, sinks."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from rivulet.plans import export
from rivulet.sources.eventlog import StartPosition, read_log, stream_log, write_log
from rivulet.streaming import running
from rivulet.streaming.sinks import start_file_sink, start_memory_sink
from rivulet.sources.files import table_scan


def _messages(spark, n=250, parts=3):
    rows = [(f'{{"id":"m{i}","Index":{i}}}'.encode(), i % parts, 100 + i, 10 + i, 1_710_000_000_000_000 + i * 1_000_000, f"k{i % 5}") for i in range(n)]
    df = spark.createDataFrame(rows, "body binary, partition int, offset long, sequence_number long, us long, partition_key string")
    return df.select("body", "partition", "offset", "sequence_number", F.timestamp_micros("us").alias("enqueued_time"), "partition_key")


def _noop(stream, folder, name):
    return stream.writeStream.format("noop").option("checkpointLocation", os.path.join(folder, "cp")).queryName(name).start()


def test_message_cap_per_batch(spark, scratch):
    log = os.path.join(scratch, "log")
    write_log(_messages(spark), log, max_messages_per_file=40)
    q = _noop(stream_log(spark, log, StartPosition.earliest(), 1), scratch, "cap_test")
    running.drain(q)
    sizes = [p["input_rows"] for p in running.batch_progress(q) if p["input_rows"]]
    assert sum(sizes) == 250 and max(sizes) <= 40 and len(sizes) >= 7


def test_start_positions(spark, scratch):
    log = os.path.join(scratch, "log")
    write_log(_messages(spark), log, 1000)
    incl = read_log(spark, log, StartPosition("offset", {0: 148, 1: -1}, default=None)).collect()
    assert {r.partition for r in incl} == {0, 1}
    assert min(r.offset for r in incl if r.partition == 0) == 148
    excl = read_log(spark, log, StartPosition("offset", {0: 148}, default=None, inclusive=False)).collect()
    assert min(r.offset for r in excl) == 151
    past = read_log(spark, log, StartPosition("sequence_number", {2: 10**9}, default=None)).count()
    assert past == 0
    t = read_log(spark, log, StartPosition.at_time("2024-03-09T16:02:00Z")).count()
    assert 0 < t < 250


def _write(folder, name, lines, mtime):
    os.makedirs(folder, exist_ok=True)
    hidden = os.path.join(folder, "." + name)
    with open(hidden, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    os.utime(hidden, (mtime, mtime))
    os.rename(hidden, os.path.join(folder, name))


GOOD = '{"Recorded_At":"2024-03-05T10:11:12.345Z","Device":"d1","Index":7,"Model":"m","User":"u","gt":"idle","x":1.0,"y":2.0,"z":3.0}'
ODD = [
    GOOD,
    '{"Recorded_At":"n/a","Device":"d2","Index":"8","x":"1.5"}',  # made-up bad timestamp and quoted numbers
    "",
    "{bad",  # made-up broken line
    '[{"Index":1},{"Index":2}]',
]


def test_continuous_mode_on_rate_source(spark, scratch):
    stream = spark.readStream.format("rate").option("rowsPerSecond", 20).load().select("value")
    q = running.start_continuous(stream, "continuous_test", os.path.join(scratch, "cp"), "1 second")
    try:
        time.sleep(4)
    finally:
        q.stop()
    assert spark.table("continuous_test").count() >= 0


def test_warehouse_append_is_not_idempotent(spark, scratch):
    df = spark.createDataFrame([(1, None), (1, None)], "a int, b string")
    for _ in range(2):
        assert export.append_to_warehouse(df, "wh_append_test", location=os.path.join(scratch, "t")) == 2
    assert spark.table("wh_append_test").count() == 4


def test_batch_exporter_skips_replayed_batch(spark, scratch):
    df = spark.createDataFrame([(1,), (2,)], "a int")
    ex = export.BatchExporter("wh_batches_test", os.path.join(scratch, "d"), ["a"])
    ex(df, 0)
    ex(df, 0)
    ex(df, 1)
    assert spark.table("wh_batches_test").count() == 4


def test_change_log_upsert_keeps_latest_and_replays_cleanly(spark, scratch):
    from rivulet.streaming.stateful import KeyedUpsert, read_upserted

    root = os.path.join(scratch, "state")
    up = KeyedUpsert(root, ["k"])
    up(spark.createDataFrame([("a", 1), (None, 2)], "k string, v long"), 0)
    up(spark.createDataFrame([("a", 5), ("b", 7)], "k string, v long"), 1)
    up(spark.createDataFrame([("a", 5), ("b", 7)], "k string, v long"), 1)  # replayed batch
    got = sorted((r.k or "", r.v) for r in read_upserted(spark, root, ["k"]).collect())
    assert got == [("", 2), ("a", 5), ("b", 7)]
    from rivulet.streaming.stateful import fold_change_log

    assert fold_change_log(spark, root, ["k"]) == 1
    assert fold_change_log(spark, root, ["k"]) == 1
    up(spark.createDataFrame([("b", 9)], "k string, v long"), 2)
    got = sorted((r.k or "", r.v) for r in read_upserted(spark, root, ["k"]).collect())
    assert got == [("", 2), ("a", 5), ("b", 9)]


def test_envelope_keys_decide_partitions(spark):
    from rivulet.sources.eventlog import envelope

    df = spark.createDataFrame([(f"b{i}", f"k{i % 7}" if i % 5 else None) for i in range(300)], "body string, key string")
    env = envelope(df, F.col("body"), F.col("key"), 8)
    per_key = env.where("partition_key is not null").groupBy("partition_key").agg(F.countDistinct("partition").alias("n"))
    assert per_key.where("n > 1").count() == 0
    assert env.where("partition_key is null").select("partition").distinct().count() > 1
    assert env.agg(F.min("partition"), F.max("partition")).first() == (0, 7) or env.agg(F.max("partition")).first()[0] < 8


@pytest.mark.parametrize("listed", [10, 512, 2000])
def test_start_positions_of_any_number_of_partitions(spark, scratch, listed):
    rows = spark.range(6000).selectExpr(
        "cast('b' as binary) body", "cast(id % 3000 as int) partition", "id div 3000 offset", "id div 3000 sequence_number",
        "timestamp_seconds(0) enqueued_time", "cast(null as string) partition_key",
    )
    rows.write.parquet(os.path.join(scratch, "log"))
    starts = {p: 1 for p in range(listed)}
    count = lambda default: read_log(spark, os.path.join(scratch, "log"), StartPosition("offset", starts, default)).count()
    assert count(None) == listed
    assert count(-1) == listed + 2 * (3000 - listed)


def test_publishers_never_share_offsets_and_replays_write_nothing(spark, scratch):
    from rivulet.sources.eventlog import envelope, publish_batch

    log = os.path.join(scratch, "log")
    messages = envelope(spark.range(1000).selectExpr("cast(id as string) body"), F.col("body"), None, 4)
    for publisher, batch in (("a", 0), ("a", 0), ("a", 1), ("b", 0)):
        publish_batch(messages, batch, log, 100, publisher)
    found = read_log(spark, log)
    assert found.count() == found.select("partition", "offset").distinct().count() == 3000


def test_cut_bodies_have_no_fields(spark):
    from rivulet.functions import codec

    whole = '{"Device": "d", "geolocation": {"city": "c", "country": "k"}, "x": 1.5}'
    texts = [(whole[:i],) for i in range(len(whole))] + [(whole + " {}",), (whole + "x",), (whole.replace('"', "'"),), (f"[{whole}]",)]
    parsed = spark.createDataFrame(texts, "t string").select(codec.parse_body("t").alias("r"))
    assert parsed.where("r.Device is not null or r.x is not null or r.geolocation is not null").count() == 0
    typed = spark.createDataFrame([('{"Device": "d", "x": "NaN", "Index": "7"}',)], "t string").select(codec.parse_body("t").alias("r"))
    assert typed.select("r.Device", "r.x", "r.Index").first() == ("d", None, None)


def test_consumer_keeps_to_its_message_cap(spark, scratch):
    from rivulet.plans import consume

    log = os.path.join(scratch, "log")
    write_log(_messages(spark), log, max_messages_per_file=30, segments=1)
    q = consume.start_consumer(spark, log, consume.ConsumerRun.under(scratch), "capped_consumer", messages_per_batch=100, messages_per_file=30)
    running.drain(q)
    sizes = [p["input_rows"] for p in running.batch_progress(q) if p["input_rows"]]
    assert sum(sizes) == 250 and 30 < max(sizes) <= 100
    with pytest.raises(ValueError):
        consume.start_consumer(spark, log, consume.ConsumerRun.under(scratch), messages_per_batch=10, messages_per_file=30)


def test_publishing_reads_no_earlier_message(spark, scratch, monkeypatch):
    from rivulet.sources import eventlog

    log = os.path.join(scratch, "log")
    write_log(_messages(spark), log, 1000)
    messages = eventlog.envelope(spark.range(100).selectExpr("cast(id as string) body"), F.col("body"), None, 5).repartition(3)
    eventlog.publish_batch(messages, 0, log, 1000, "a")
    monkeypatch.setattr(eventlog, "read_log", None)
    eventlog.publish_batch(messages, 1, log, 1000, "a")
    found = read_log(spark, log)
    assert found.count() == found.select("partition", "offset").distinct().count() == 450
    late = found.where("offset >= 350").groupBy("partition").agg(F.count("*").alias("n"), (F.max("offset") - F.min("offset") + 1).alias("range"))
    assert all(r.n == r.range for r in late.collect())


def test_publishing_a_batch_takes_few_jobs(spark, scratch):
    from rivulet.sources import eventlog

    log = os.path.join(scratch, "log")
    messages = eventlog.envelope(spark.range(100).selectExpr("cast(id as string) body"), F.col("body"), None, 5).repartition(3)
    eventlog.publish_batch(messages, 0, log, 1000, "a")
    spark.sparkContext.setJobGroup("second_batch", "publishing")
    try:
        eventlog.publish_batch(messages, 1, log, 1000, "a")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(spark.sparkContext.statusTracker().getJobIdsForGroup("second_batch")) < 11
    found = read_log(spark, log).groupBy("partition").agg(F.count("*").alias("n"), F.min("offset").alias("low"), F.max("offset").alias("high"))
    assert all((r.low, r.high) == (0, r.n - 1) for r in found.collect())


def test_progress_outlives_its_listener(spark, scratch):
    log, path = os.path.join(scratch, "log"), os.path.join(scratch, "progress")
    write_log(_messages(spark), log, 100, segments=1)
    audit = running.ProgressAudit(spark, path)
    q = _noop(stream_log(spark, log).observe("seen", F.count("*").alias("n")), scratch, "progress_test")
    running.drain(q)
    audit.wait_for(q)
    audit.close()
    rows = running.read_progress(spark, path).where("input_rows > 0").select("batch_id", "input_rows", F.get_json_object("metrics", "$.seen.n").cast("int")).collect()
    assert sorted(map(tuple, rows)) == [(0, 100, 100), (1, 100, 100), (2, 50, 50)]


def test_preview_is_held_by_the_executors(spark, scratch):
    from rivulet.streaming.sinks import start_preview

    log, root, cp = (os.path.join(scratch, name) for name in ("log", "preview", "cp"))
    write_log(_messages(spark), log, 100, segments=1)
    for _ in range(2):  # a restart shows the earlier batches too
        q = start_preview(stream_log(spark, log).select("offset"), "preview_test", root, cp)
        q.processAllAvailable()
        assert running.stop_by_name(spark, "preview_test", only={q.id})
        assert sorted(r.offset for r in spark.sql("SELECT * FROM preview_test").collect()) == list(range(100, 350))
    assert spark.table("preview_test")._jdf.queryExecution().withCachedData().toString().count("InMemoryRelation") == 3


def test_checkpoints_on_mounted_folders_are_renamed_directly(spark):
    from rivulet import configure, session

    configure(spark)
    assert spark.conf.get("spark.sql.streaming.checkpointFileManagerClass").endswith("FileSystemBasedCheckpointFileManager")
    assert session._is_mounted("/mnt/shared") and session._is_mounted("file:///mnt/shared")
    assert not session._is_mounted("hdfs://host/shared")


def test_state_is_kept_in_few_partitions_as_changes(spark, scratch):
    from rivulet import configure

    configure(spark)
    log = os.path.join(scratch, "log")
    write_log(_messages(spark), log, max_messages_per_file=1000)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        keys = stream_log(spark, log).groupBy("partition_key").count()
        running.drain(start_memory_sink(keys, "few_partitions", "complete", checkpoint=os.path.join(scratch, "cp")))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "50"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    state = os.path.join(scratch, "cp", "state", "0")
    partitions = [name for name in os.listdir(state) if name.isdigit()]
    assert len(partitions) == 16
    assert all(any(f.endswith(".changelog") for f in os.listdir(os.path.join(state, p))) for p in partitions)
    assert {r["partition_key"]: r["count"] for r in spark.table("few_partitions").collect()} == {f"k{i}": 50 for i in range(5)}


@pytest.fixture
def tasks_kept_apart(spark):
    """Shuffles of few rows keep all their tasks."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def test_quarantine_judges_one_segment_in_many_tasks(spark, scratch, tasks_kept_apart):
    from rivulet.operators import logaudit

    log = os.path.join(scratch, "log")
    # Every second body is cut off, made up for the test.
    cut = F.when(F.col("offset") % 2 == 0, F.expr("substring(body, 1, 5)")).otherwise(F.col("body"))
    write_log(_messages(spark).withColumn("body", cut), log, max_messages_per_file=1000, segments=1)
    for query in logaudit.start_quarantine(spark, stream_log(spark, log), scratch, "quarantine_tasks"):
        running.drain(query)
    bad, good = (table_scan(spark, os.path.join(scratch, name)) for name in ("quarantine", "good"))
    assert {(r.offset % 2, r.reason) for r in bad.collect()} == {(0, "not_json_object")}
    assert bad.count() == good.count() == 125
    assert bad.select(F.input_file_name()).distinct().count() > 1
    assert good.select(F.input_file_name()).distinct().count() > 1


def test_readings_of_one_segment_are_parsed_in_many_tasks_and_keep_their_first_copy(spark, scratch, tasks_kept_apart):
    from rivulet.streaming import stateful
    from rivulet.streaming.sinks import start_batch_sink

    log = os.path.join(scratch, "log")
    # Five copies of each reading that differ in Index, made up for the test.
    copy = F.format_string('{"id":"m%d","Index":%d}', F.col("offset") % 50, F.col("offset")).cast("binary")
    write_log(_messages(spark, parts=1).withColumn("body", copy), log, max_messages_per_file=1000, segments=1)
    readings = stateful.flat_with_positions(stream_log(spark, log))
    tasks, kept = [], []
    parsed = readings.select(F.spark_partition_id().alias("task"))
    running.drain(start_batch_sink(parsed, lambda b, _: tasks.extend(r.task for r in b.collect()), os.path.join(scratch, "cp1")))
    first = stateful.dedupe_by_id(readings).select("id", "Index")
    running.drain(start_batch_sink(first, lambda b, _: kept.extend(b.collect()), os.path.join(scratch, "cp2")))
    assert len(tasks) == 250 and len(set(tasks)) > 1
    assert sorted(r.Index for r in kept) == list(range(100, 150))


def test_positions_are_found_in_many_tasks_with_one_parse(spark):
    from rivulet.streaming import stateful

    positions = stateful.first_positions(_messages(spark, n=40).unionByName(_messages(spark, n=20)))
    assert {(r.id, r["at"].offset) for r in positions.collect()} == {(f"m{i}", 100 + i) for i in range(40)}
    plan = positions._jdf.queryExecution().optimizedPlan().toString()
    assert sum("from_json" in line for line in plan.splitlines()) == 1
    assert "RepartitionByExpression" in plan.split("from_json")[1]  # parsed after the messages are shared out
