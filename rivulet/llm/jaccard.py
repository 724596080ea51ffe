"""Documents that share most of their word n-grams, by T-occurrence search.

1. A fixed-size table counts all shingles, which orders them from rare to common.
   Two similar sets share several of the rarest shingles of each, so only these
   are listed, and sets with fewer of them in any common list drop out.
2. Sets with a rare shingle in common meet in the cell of that list's smallest
   set.  Inside a cell, inverted lists of whole sets answer which members share
   at least T shingles with a query: short lists are merged, and what is left is
   looked up in the long ones (DivideSkip).
3. Members that link with the cell's first set are connected through it; only the
   others are queries of their own.  So a cell of near copies costs one query.
   Cells too large for a task are split into parts that all hold the first set,
   and the members it does not link with visit every part.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.encoding import Memo
from rivulet.llm.graph import components
from rivulet.session import materialize

_FOLD = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_MIX = np.uint64(0x9E3779B97F4A7C15)
_CELLS, _SLICES = 24, 16
_SPARE = 3  # percent of a set that is listed beyond what one shared shingle needs
_WORDS = Memo(lambda word: int.from_bytes(blake2b(word, digest_size=8).digest(), "little"), 150_000)


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words; of all words if there are fewer.

    Words are separated by ASCII white space and compared with A-Z in lower case.
    """
    words = (text or "").encode().translate(_FOLD).split()
    code = np.fromiter(map(_WORDS.__getitem__, words), np.uint64, len(words))
    runs = max(0, len(code) - size + 1) or min(1, len(code))
    out = np.zeros(runs, np.uint64)
    for i in range(min(size, len(code))):
        out = (out ^ code[i : i + runs]) * _MIX
        out ^= out >> np.uint64(29)
    return np.unique(out)


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 4096) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*held), schema)], schema=schema)


def _commonness(docs: DataFrame, size: int) -> np.ndarray:
    """How often shingles of each hash cell occur in all texts: eight levels for each doubling.

    Its 16 MB don't grow with the corpus.
    """
    slice_ = (1 << _CELLS) // _SLICES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << _CELLS, np.uint32)
        for batch in batches:
            for text in batch.column(0):
                table[shingles(text.as_py(), size) >> np.uint64(64 - _CELLS)] += 1
        for i in range(_SLICES):
            yield pa.RecordBatch.from_pydict({"slice": pa.array([i]), "counts": [zstandard.compress(table[i * slice_ : (i + 1) * slice_], 1)]})

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, counts in zip(*map(pa.Array.to_pylist, batch.columns)):
                sums[i] = sums.get(i, 0) + np.frombuffer(zstandard.decompress(counts), np.uint32).astype(np.uint64)
        for i, counts in sums.items():
            levels = np.minimum(8 * np.log2(counts + 1.0), 255).astype(np.uint8)
            yield pa.RecordBatch.from_pydict({"slice": pa.array([i]), "levels": [levels.tobytes()]})

    counts = docs.select("text").mapInArrow(count, "slice long, counts binary").repartition(_SLICES, "slice")
    levels = {r.slice: r.levels for r in counts.mapInArrow(total, "slice long, levels binary").collect()}
    return np.frombuffer(b"".join(levels.get(i, bytes(slice_)) for i in range(_SLICES)), np.uint8)


def signatures(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document: ``node`` (a hash of its shingle set, null if empty), set size, and rarest shingles.

    ``mark`` is a hash of the text, to tell apart rows that share a doc_id.
    """
    level = docs.sparkSession.sparkContext.broadcast(_commonness(docs, size))
    schema = pa.schema([("doc_id", pa.int64()), ("mark", pa.int64()), ("node", pa.int64()), ("n", pa.int64()), ("rare", pa.list_(pa.int64()))])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for doc, mark, text in zip(*map(pa.Array.to_pylist, batch.columns[:2]), batch.column(2)):
                own = shingles(text.as_py(), size)
                if not len(own):
                    yield doc, mark, None, 0, []
                    continue
                node = int.from_bytes(blake2b(own.tobytes(), digest_size=8).digest(), "little", signed=True)
                # A similar set misses all but one of this many at most, so it shares one more than are spare.
                listed = len(own) - -(-percent * len(own) // 100) + 1 + _SPARE * len(own) // 100
                order = np.lexsort((own, level.value[own >> np.uint64(64 - _CELLS)]))
                yield doc, mark, node, len(own), own[order[:listed]].view(np.int64)

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("mark"), "text").mapInArrow(
        lambda b: _batches(rows(b), schema), "doc_id long, mark long, node long, n long, rare array<long>"
    )


class Lists:
    """Inverted lists over the shingle sets of a cell."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets, self.size = sets, np.array([len(s) for s in sets])
        every = np.concatenate(sets)
        order = np.argsort(every, kind="stable")
        self.member = np.repeat(np.arange(len(sets)), self.size)[order]
        self.shingle, self.start = np.unique(every[order], return_index=True)
        self.end = np.append(self.start[1:], len(every))

    def similar(self, query: np.ndarray, percent: int) -> np.ndarray:
        """Members whose intersection with the query is ``percent`` of the union or more."""
        at = np.searchsorted(self.shingle, query)
        at[at == len(self.shingle)] = 0
        at = at[self.shingle[at] == query]
        least = -(-percent * len(query) // 100)
        if len(at) < least:
            return np.empty(0, int)
        length = self.end[at] - self.start[at]
        at, length = at[order := np.argsort(length, kind="stable")], length[order]
        # Members of the answer occur in at least one of the lists that are merged.
        long = min(least - 1, int(least / (0.01 * np.log2(length[-1] + 1) + 1)))
        short = len(at) - long
        lists = np.repeat(self.start[at[:short]] - np.cumsum(length[:short]) + length[:short], length[:short])
        found, shared = np.unique(self.member[lists + np.arange(len(lists))], return_counts=True)
        enough = shared >= least - long
        found, shared = found[enough], shared[enough]
        probes = np.sort(self.shingle[at[short:]])
        for i, member in enumerate(found):
            own = self.sets[member]
            shared[i] += np.count_nonzero(own[np.minimum(np.searchsorted(own, probes), len(own) - 1)] == probes)
        return found[100 * shared >= percent * (len(query) + self.size[found] - shared)]


_PLACE = ["cell", "part", "node", "asks", "text"]


def _search(placed: DataFrame, size: int, percent: int) -> DataFrame:
    """Links found in each (cell, part); ``asks``: whether a member is a query after the first set.

    Rows: a and b linked; or, with b null, a member a of the cell that the first set doesn't link with.
    """
    schema = pa.schema([("cell", pa.int64()), ("a", pa.int64()), ("b", pa.int64())])

    def cell(key: tuple[int, int], rows: list[tuple[int, bool, np.ndarray]]) -> Iterator[tuple]:
        rows.sort(key=lambda r: r[0] != key[0])
        nodes, lists = [r[0] for r in rows], Lists([r[2] for r in rows])
        first = np.zeros(len(rows), bool)
        if nodes[0] == key[0]:
            first[0] = True
            first[lists.similar(rows[0][2], percent)] = True
            yield from ((key[0], nodes[i], nodes[0]) for i in np.flatnonzero(first) if i)
        group = np.where(first, 0, np.arange(len(rows)))
        for i in np.flatnonzero(~first):
            if rows[i][1]:
                yield key[0], nodes[i], None
                for j in lists.similar(rows[i][2], percent):
                    if group[j] != group[i]:  # else they are connected already
                        yield key[0], nodes[i], nodes[j]
                        group[group == group[j]] = group[i]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        key, held = None, []
        for batch in batches:
            ids = zip(*(c.to_pylist() for c in batch.columns[:4]))
            for (cell_, part, node, asks), text in zip(ids, batch.column(4)):
                if (cell_, part) != key:
                    if len(held) > 1:
                        yield from cell(key, held)
                    key, held = (cell_, part), []
                held.append((node, asks, shingles(text.as_py(), size)))
        if len(held) > 1:
            yield from cell(key, held)

    dealt = placed.select(_PLACE).repartition("cell", "part").sortWithinPartitions("cell", "part")
    return dealt.mapInArrow(lambda b: _batches(rows(b), schema), "cell long, a long, b long")


def link_documents(docs: DataFrame, size: int = 5, percent: int = 80, part_shingles: int = 2_000_000) -> DataFrame:
    """doc_id, n_shingles and component_id of ``docs`` (doc_id, text).

    Two documents link when their sets of ``size``-word shingles share at least
    ``percent`` of their union.  ``component_id`` is the smallest doc_id reachable
    by links.  Null, empty and blank texts have no shingles and link with nothing.
    Repeated rows are copies of each other.  A task holds about ``part_shingles``
    shingles of a cell.
    """
    return link_rows(docs, size, percent, part_shingles).select("doc_id", "n_shingles", "component_id")


def link_rows(docs: DataFrame, size: int = 5, percent: int = 80, part_shingles: int = 2_000_000) -> DataFrame:
    """The columns of ``link_documents`` with ``mark``, a hash of the text, and ``first``.

    ``first`` is true for one (doc_id, mark) of each group of linked documents: the
    smallest, null ids last.  Rows that link with nothing are first.
    """
    signed = materialize(signatures(docs, size, percent))
    listed = signed.where("node is not null").select("node", "n", F.explode("rare").alias("shingle"))
    lists = listed.groupBy("shingle").agg(F.min(F.struct("n", "node")).alias("first"), F.min("node").alias("a"), F.max("node").alias("b"))
    lists = lists.where("a < b").select("shingle", F.col("first.node").alias("cell"))
    member = materialize(listed.join(lists, "shingle").groupBy("cell", "node", "n").agg(F.count("*").alias("shared")))
    enough = member.groupBy("node", "n").agg(F.sum("shared").alias("all")).where(F.col("all") > F.floor(F.col("n") * _SPARE / 100))
    member = materialize(member.join(enough.select("node"), "node").select("cell", "node", "n"))

    parts = F.ceil(F.sum("n") / part_shingles).cast("int").alias("parts")
    parts = member.groupBy("cell").agg(parts, F.count("*").alias("members")).where("members > 1").drop("members")
    wanted = signed.select("node", "doc_id", "mark").join(member.join(parts, "cell").select("node").distinct(), "node")
    wanted = wanted.groupBy("node").agg(F.min(F.struct("doc_id", "mark")).alias("row")).select("node", F.col("row.doc_id").alias("id"), "row.mark")
    same = F.col("id").eqNullSafe(F.col("doc_id").cast("long")) & (F.col("mark") == F.xxhash64("text"))
    texts = materialize(docs.select("doc_id", "text").join(wanted, same).select("node", "text"))

    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    placed = member.join(parts, "cell").withColumn("own", own)
    at = F.when(F.col("node") == F.col("cell"), every).otherwise(F.array("own"))
    found = placed.withColumn("part", F.explode(at)).withColumn("asks", F.lit(True)).join(texts, "node")
    found = materialize(_search(found, size, percent))

    # Members of split cells that the first set doesn't link with visit the other parts.
    split = placed.where("parts > 1 and node <> cell")
    rest = found.where("b is null").select("cell", F.col("a").alias("node")).distinct()
    visits = split.join(rest, ["cell", "node"]).withColumn("part", F.explode(every)).where("part <> own")
    hosts = split.withColumn("part", F.col("own")).withColumn("asks", F.lit(False))
    again = visits.withColumn("asks", F.lit(True)).unionByName(hosts).join(texts, "node")
    links = found.unionByName(_search(again, size, percent)).where("b is not null")

    joined = signed.join(components(links), "node", "left")
    place = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "mark")
    joined = joined.withColumn("component", F.coalesce("component", "node")).select("doc_id", "mark", "n", "component")
    smallest = joined.where("component is not null").groupBy("component").agg(F.min(place).alias("least"))
    return joined.join(smallest, "component", "left").select(
        "doc_id", "mark", F.col("n").alias("n_shingles"), F.coalesce("least.doc_id", "doc_id").alias("component_id"),
        F.coalesce(place == F.col("least"), F.lit(True)).alias("first"),
    )
