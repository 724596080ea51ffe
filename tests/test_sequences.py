"""Bucketed ordered scans equal a single window over each key's whole history."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F
from rivulet.operators.sequences import with_previous, with_running
from tests.helpers import rows_of


def _frame(spark, n=600, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randint(0, 5)}"
        rows.append((key, rnd.randint(0, 2000), i, rnd.choice([1, 0, None]), rnd.randint(-50, 50)))
    return spark.createDataFrame(rows, "k string, t long, i long, flag int, v long")


def test_previous_matches_single_window(spark):
    df = _frame(spark)
    w = Window.partitionBy("k").orderBy("t", "i")
    expected = df.select("*", F.lag("t").over(w).alias("prev_t"), F.lag("v").over(w).alias("prev_v"))
    got = with_previous(df, ["k"], ["t", "i"], F.floor(F.col("t") / 97), ["t", "v"])
    assert rows_of(got.select(*expected.columns)) == rows_of(expected)


def test_running_sum_and_max_match_single_window(spark):
    df = _frame(spark, seed=5)
    inc = Window.partitionBy("k").orderBy("t", "i").rowsBetween(Window.unboundedPreceding, 0)
    exc = Window.partitionBy("k").orderBy("t", "i").rowsBetween(Window.unboundedPreceding, -1)
    expected = df.select(
        "*", F.coalesce(F.sum("flag").over(inc), F.lit(0)).alias("s"), F.max("v").over(exc).alias("m")
    )
    b = F.floor(F.col("t") / 53)
    got = with_running(df, ["k"], ["t", "i"], b, "flag", "s")
    got = with_running(got, ["k"], ["t", "i"], b, "v", "m", how="max", inclusive=False)
    assert rows_of(got.select(*expected.columns)) == rows_of(expected)


def test_adaptive_buckets_split_hot_keys(spark):
    from rivulet.operators.sequences import add_adaptive_bucket

    df = _frame(spark, n=800, seed=11)
    b = add_adaptive_bucket(df, ["k"], "t", target_rows=20)
    sizes = b.groupBy("k", "_abucket").count().collect()
    per_key = {}
    for r in sizes:
        per_key.setdefault(r.k, []).append(r["count"])
    assert len(per_key["hot"]) > 5
    # Buckets follow time inside a key.
    w = Window.partitionBy("k").orderBy("t", "i")
    bad = b.withColumn("pb", F.lag("_abucket").over(w)).where("pb > _abucket").count()
    assert bad == 0


def test_one_wild_clock_leaves_buckets_small(spark):
    from rivulet.operators.sequences import add_adaptive_bucket

    now = 1_709_600_000_000_000_000
    rows = spark.range(10_000).select(F.lit("k").alias("k"), F.when(F.col("id") == 0, 0).otherwise(F.col("id") * 1000 + now).alias("t"))
    sizes = add_adaptive_bucket(rows, ["k"], "t", target_rows=100).groupBy("_abucket").count()
    assert sizes.agg(F.max("count")).first()[0] <= 200


def test_neighbourhood_matches_single_range_window(spark):
    from rivulet.operators.classify import neighbourhood

    df = _frame(spark, n=500, seed=13).select("k", "t", "i", "v")
    w = Window.partitionBy("k").orderBy("t").rangeBetween(-30, 30)
    expected = df.select("*", F.sum("v").over(w).alias("s"), F.count(F.lit(1)).over(w).alias("n"))
    got = neighbourhood(df, "k", "t", 30, {"s": F.sum("v"), "n": F.count(F.lit(1))}, target_rows=15)
    assert rows_of(got.select(*expected.columns)) == rows_of(expected)
