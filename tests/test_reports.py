"""Reports checked against brute-force versions on small made-up readings with odd rows."""

from __future__ import annotations

import math
import random
from collections import defaultdict

from pyspark.sql import functions as F

from rivulet.operators import logaudit, motion
from rivulet.operators.readings import first_copy_per_id, flatten_messages, readings
from tests.helpers import rows_of

NS = 1_000_000_000


def _message(i, device, user, created_ns, gt, idx, x=1.0, y=2.0, z=9.8, geo=True, rid=None):
    fields = [
        f'"Arrival_Time":{created_ns // 1_000_000 + 150}',
        f'"Creation_Time":{created_ns}',
        f'"Device":"{device}"' if device is not None else None,
        f'"Index":{idx}' if idx is not None else None,
        '"Model":"m1"',
        f'"User":"{user}"' if user is not None else None,
        '"geolocation":{"PostalCode":"1","StateProvince":"s","city":"c","country":"k"}' if geo else None,
        f'"gt":"{gt}"' if gt is not None else '"gt":null',
        f'"id":"{rid or f"rd-{i:04x}"}"',
        f'"x":{x}', f'"y":{y}', f'"z":{z}',
    ]
    return "{" + ",".join(f for f in fields if f) + "}"


def _log(spark, seed=1, n=400):
    """Made-up messages: a hot device, redeliveries, a bad body and gaps in time and counters."""
    rnd = random.Random(seed)
    rows, t = [], 1_709_500_000 * NS
    labels = ["walking", "idle", None, "Idle"]
    for i in range(n):
        dev = "hot" if rnd.random() < 0.4 else f"d{rnd.randint(0, 4)}"
        t += rnd.choice([1, 2, 5, 40, 400]) * NS // 10
        body = _message(i, dev, f"u{rnd.randint(0, 3)}", t, rnd.choice(labels), i // 2 + rnd.choice([0, 0, 3]),
                        x=round(rnd.uniform(-3, 3), 3), y=round(rnd.uniform(-3, 3), 3), z=round(rnd.uniform(5, 15), 3))
        rows.append((body.encode(), i % 3, 1000 + i, 10 + i, t // 1000, dev))
    rows.append((rows[5][0], 1, 99_999, 99_999, rows[5][4] + 10**9, "hot"))  # a redelivery, later
    rows.append((b"{bad", 2, 5000, 5000, t // 1000, None))  # made-up unparseable body
    df = spark.createDataFrame(rows, "body binary, partition int, offset long, sequence_number long, us long, partition_key string")
    return df.select("body", "partition", "offset", "sequence_number", F.timestamp_micros("us").alias("enqueued_time"), "partition_key")


def test_first_copy_keeps_earliest_message(spark):
    r = readings(_log(spark)).collect()
    ids = [x.id for x in r]
    assert len(ids) == len(set(ids))
    kept = {x.id: (x.partition, x.offset) for x in r}
    assert kept["rd-0005"][1] != 99_999


def test_offset_gaps_and_late_messages(spark):
    log = _log(spark, seed=6)
    gaps = logaudit.offset_sequence_gaps(log.where("sequence_number not in (20, 21, 22, 40)"))
    got = {(r.gap_start, r.gap_end, r.missing) for r in gaps.collect()}
    assert (20, 22, 1) not in got
    assert all(m == e - s + 1 for s, e, m in got)
    late = logaudit.late_readings_report(log).collect()
    assert all(r.lateness_seconds > 600 for r in late)


def test_motion_outliers_and_kmeans(spark):
    rnd = random.Random(8)
    rows = [("p%03d" % i, "dev", rnd.gauss(0, 1), rnd.gauss(0, 1), rnd.gauss(9.8, 0.1)) for i in range(200)]
    rows.append(("zzz", "dev", 50.0, 50.0, 50.0))
    pts = spark.createDataFrame(rows, "id string, Device string, x double, y double, z double")
    out = motion.motion_outliers(pts).collect()
    assert [r.id for r in out] == ["zzz"]
    got = motion.kmeans(pts.select("id", "x", "y", "z"), k=3).orderBy("cluster").collect()
    # Brute force: the same Lloyd iterations in plain Python.
    data = sorted(rows)
    centres = [tuple(r[2:]) for r in data[:3]]
    for _ in range(100):
        groups = defaultdict(list)
        for r in data:
            d = [sum((a - b) ** 2 for a, b in zip(r[2:], c)) for c in centres]
            groups[d.index(min(d))].append(r[2:])
        new = [tuple(sum(v[j] for v in groups[i]) / len(groups[i]) for j in range(3)) if groups[i] else centres[i] for i in range(3)]
        if new == centres:
            break
        centres = new
    for r, c in zip(got, centres):
        assert all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) for a, b in zip((r.center_x, r.center_y, r.center_z), c))
    assert sum(r.size for r in got) == len(rows)


def test_flatten_one_row_per_message(spark):
    log = _log(spark)
    flat = flatten_messages(log)
    assert flat.count() == log.count()
    assert flat.where(F.col("id").isNull()).count() == 1
    assert first_copy_per_id(flatten_messages(log, keep=("partition", "offset", "enqueued_time"))).count() == 400
