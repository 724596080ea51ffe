"""Removal of repeated line runs, by a suffix array over line ids.

Lines become ids, and a document the sequence of them.  Prefix doubling ranks all
positions by their next 1, 2, 4, ... lines: the ranks of two neighbouring runs,
sorted, give the ranks of runs twice as long.  Positions whose suffixes share a
prefix form an interval of this order, which two overlapping ranks identify for
any length.  Within an interval the first copy in document order stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.session import materialize


_WHITE = " \t\r\f\v"  # what \s matches within a line


def _ranked(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` whose values occur more than once, with ``rank``, which rises with the values."""
    often = rows.groupBy(columns).agg(F.count("*").alias("n")).where("n > 1").drop("n")
    order = often.repartitionByRange(*columns).sortWithinPartitions(*columns)
    # Row numbers rise through the sorted partitions; written, they are never computed anew.
    ranks = materialize(order.withColumn("rank", F.monotonically_increasing_id()))
    return rows.join(ranks, columns)


def _doc() -> Column:
    """Rows that agree in doc_id and text are one document."""
    return F.xxhash64(F.col("doc_id").cast("string"), "text")


def _lines(docs: DataFrame) -> DataFrame:
    """Lines with words: document, place ``i`` among them, place ``at`` in the text, id, words before and after."""
    bare = F.transform(F.split("text", "\n"), lambda x: F.trim(x, F.lit(_WHITE)))
    ids = F.transform(bare, lambda x, at: F.struct(
        at.alias("at"), F.xxhash64(x).alias("line"), F.size(F.split(x, r"\s+")).alias("words"), (F.length(x) > 0).alias("some"),
    ))
    ids = F.filter(ids, lambda x: x["some"])
    rows = docs.select("doc_id", _doc().alias("doc"), ids.alias("ids")).where(F.size("ids") > 0)
    rows = rows.dropDuplicates(["doc"]).select("doc_id", "doc", F.posexplode("ids").alias("i", "l")).select("doc_id", "doc", "i", "l.*")
    end = F.sum("words").over(Window.partitionBy("doc").orderBy("i"))
    return rows.withColumn("end", end).withColumn("start", F.col("end") - F.col("words")).drop("some", "words")


def _runs(lines: DataFrame, least: int) -> DataFrame:
    """The shortest runs of ``least`` words or more that begin, and that end, at each line."""
    ahead = Window.partitionBy("doc").orderBy("start").rangeBetween(0, least - 1)
    behind = Window.partitionBy("doc").orderBy("end").rangeBetween(1 - least, 0)
    rows = lines.withColumn("last", F.max(F.struct("i", "end")).over(ahead)).withColumn("first", F.min(F.struct("i", "start")).over(behind))
    begun = rows.where(F.col("last.end") - F.col("start") >= least).select("doc_id", "doc", F.col("i").alias("a"), F.col("last.i").alias("b"))
    ended = rows.where(F.col("end") - F.col("first.start") >= least).select("doc_id", "doc", F.col("first.i").alias("a"), F.col("i").alias("b"))
    return begun.union(ended).distinct()


def repeated_runs(docs: DataFrame, least: int = 50) -> DataFrame:
    """Line ranges (doc, first, last) of ``docs`` that repeat ``least`` words or more of earlier lines."""
    lines = materialize(_lines(docs))
    level = materialize(_ranked(lines.select("doc", "i", "line"), ["line"]).select("doc", "i", F.lit(0).alias("k"), "rank"))
    levels, k = level, 0
    while 2 << k <= least and not level.isEmpty():
        ahead = level.select("doc", (F.col("i") - (1 << k)).alias("i"), F.col("rank").alias("next"))
        k += 1
        pairs = level.select("doc", "i", F.col("rank").alias("own")).join(ahead, ["doc", "i"])
        level = materialize(_ranked(pairs, ["own", "next"]).select("doc", "i", F.lit(k).alias("k"), "rank"))
        levels = levels.union(level)

    # An interval of suffixes that share b - a + 1 lines: the ranks of its first and last 2**k lines.
    size = F.col("b") - F.col("a") + 1
    runs = _runs(lines, least).withColumn("size", size).withColumn("k", F.floor(F.log2("size") + 1e-9).cast("int"))
    runs = runs.withColumn("c", (F.col("b") + 1 - F.expr("shiftleft(1, k)")).cast("int"))
    head = levels.select("doc", F.col("i").alias("a"), "k", F.col("rank").alias("head"))
    tail = levels.select("doc", F.col("i").alias("c"), "k", F.col("rank").alias("tail"))
    runs = materialize(runs.join(head, ["doc", "a", "k"]).join(tail, ["doc", "c", "k"]))
    place, interval = F.struct("doc_id", "doc", "a"), ["size", "head", "tail"]
    first = materialize(runs.groupBy(interval).agg(F.min(place).alias("kept"), F.count("*").alias("n")).where("n > 1"))
    # A passage that very many documents hold isn't shuffled to one task.  Fewer than 2,000 can be so frequent.
    often = F.col("n") * 2000 > runs.count()
    hot = F.broadcast(first.where(often))
    rest = runs.join(hot, interval, "left_anti").join(first.where(~often), interval)
    later = runs.join(hot, interval).unionByName(rest).where(place != F.col("kept")).select("doc", "a", "b")

    # Overlapping and touching ranges of a document become one.
    before = F.max("b").over(Window.partitionBy("doc").orderBy("a", "b").rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.coalesce(F.col("a") > before + 1, F.lit(True)).cast("int")
    later = later.withColumn("fresh", fresh).withColumn("range", F.sum("fresh").over(Window.partitionBy("doc").orderBy("a", "b")))
    ranges = later.groupBy("doc", "range").agg(F.min("a").alias("a"), F.max("b").alias("b"))
    at = lines.select("doc", "i", "at")
    ranges = ranges.join(at.select("doc", F.col("i").alias("a"), F.col("at").alias("first")), ["doc", "a"])
    return ranges.join(at.select("doc", F.col("i").alias("b"), F.col("at").alias("last")), ["doc", "b"]).select("doc", "first", "last")


def drop_repeated_runs(docs: DataFrame, least: int = 50) -> DataFrame:
    """``docs`` (doc_id, text, ...) without later copies of line runs of ``least`` words or more.

    All columns are kept, and so is every row; the text of a document that
    consists of copies becomes empty.  Lines are compared without the white space
    around them.  Documents are ordered by doc_id, nulls first.  Null and empty
    texts stay as they are, and rows with the same doc_id and text are one
    document: they are changed alike, not deduplicated.
    """
    gone = F.collect_list(F.struct("first", "last")).alias("gone")
    found = repeated_runs(docs, least).groupBy("doc").agg(gone).select(F.struct("doc", "gone").alias("repeated"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), _doc().alias("key"))
    rows = rows.join(found, F.col("key") == F.col("repeated.doc"), "left")
    inside = lambda at: F.exists("repeated.gone", lambda g: (g["first"] <= at) & (at <= g["last"]))
    left = F.array_join(F.filter(F.split("row.text", "\n"), lambda _, at: ~inside(at)), "\n")
    text = F.when(F.col("repeated").isNull(), F.col("row.text")).otherwise(left)
    return rows.select(*(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
