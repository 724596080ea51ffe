"""Token-id files compressed by Re-Pair grammars, with random access.

A file set holds documents in ascending ``doc_id`` order.  Each block of about a
million ids has its own grammar: frequent neighbouring ids are replaced by new
symbols again and again, and each rule is kept with the number of ids it expands
to, so a reader finds and expands just the symbols that cover a range.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.encoding import encoder

BLOCK = """shard int, block int, first long, n_ids long, doc_ids array<long>, lengths array<long>,
    terminals long, pairs binary, spans binary, symbols binary"""
DOCUMENT = "doc_id long, shard int, start long, n_tokens long, ids binary"
_CELLS = 18  # bits of the table that counts hashed pairs


class Grammar(NamedTuple):
    """``symbols`` below ``terminals`` are ids; others expand to ``pairs[symbol - terminals]``."""

    terminals: int
    pairs: np.ndarray
    spans: np.ndarray
    symbols: np.ndarray

    def expand(self, symbols: np.ndarray | None = None) -> np.ndarray:
        out = self.symbols if symbols is None else symbols
        while (rule := out >= self.terminals).any():
            pairs = self.pairs[out[rule] - self.terminals]
            at = np.arange(len(out)) + np.cumsum(rule) - rule
            wide = np.empty(len(out) + len(pairs), np.uint32)
            wide[at] = out
            wide[at[rule]], wide[at[rule] + 1] = pairs[:, 0], pairs[:, 1]
            out = wide
        return out

    def slice(self, start: int, length: int) -> np.ndarray:
        """Ids ``start`` to ``start + length``, expanding only what covers them."""
        span = np.ones(len(self.symbols), np.int64)
        rule = self.symbols >= self.terminals
        span[rule] = self.spans[self.symbols[rule] - self.terminals]
        ends = np.cumsum(span)
        a, b = np.searchsorted(ends, start, "right"), np.searchsorted(ends, start + length, "left") + 1
        skip = start - (ends[a - 1] if a else 0)
        return self.expand(self.symbols[a:b])[skip : skip + length]


def compress(ids: np.ndarray, least: int = 32, gain: float = 0.05) -> Grammar:
    """Replace pairs seen ``least`` times or more until a pass shortens by less than ``gain``."""
    seq = ids.astype(np.uint32)
    terminals = top = int(ids.max()) + 1 if len(ids) else 0
    pairs, spans = [np.empty((0, 2), np.uint32)], np.empty(0, np.int64)
    while len(seq) > 1:
        keys = seq[:-1].astype(np.uint64) << np.uint64(32) | seq[1:]
        cells = (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _CELLS)).astype(np.int64)
        # A cell counts the pair that was written to it last; others in it wait for the next pass.
        pair = np.zeros(1 << _CELLS, np.uint64)
        pair[cells] = keys
        own = pair[cells] == keys
        count = np.bincount(cells[own], minlength=1 << _CELLS)
        # Of overlapping pairs the more frequent one wins.
        order = np.where(count >= least, count << _CELLS | np.arange(1 << _CELLS), 0)
        weight = np.zeros(len(seq) + 1, np.int64)
        weight[1:-1] = order[cells] * own
        at = np.flatnonzero((weight[1:-1] > weight[:-2]) & (weight[1:-1] >= weight[2:]))
        if len(at) < max(1, gain * len(seq)):
            break
        used = np.flatnonzero(np.bincount(cells[at], minlength=1 << _CELLS))
        number = np.zeros(1 << _CELLS, np.uint32)
        number[used] = np.arange(len(used))
        symbol, used = number[cells[at]], pair[used]
        new = np.stack([used >> np.uint64(32), used & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32)
        span = lambda s: np.where(s < terminals, 1, np.append(spans, 1)[np.where(s < terminals, -1, s.astype(np.int64) - terminals)])
        spans = np.append(spans, span(new[:, 0]) + span(new[:, 1]))
        pairs.append(new)
        seq[at] = top + symbol
        top += len(new)
        stay = np.ones(len(seq), bool)
        stay[at + 1] = False
        seq = seq[stay]
    return Grammar(terminals, np.concatenate(pairs), spans, seq)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 2, block_ids: int = 1 << 20) -> None:
    """Encode ``docs`` (doc_id, text) and write them to ``path`` in ascending doc_id order.

    Each document ends with ``end_id``; null and empty texts consist of it alone.
    Null doc_ids come first, repeated rows are written as often as they occur, and
    other columns are ignored.  A document longer than a block fills its own.
    """
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard = encoder(tokenizer_file), TaskContext.get().partitionId()
        block, first, size = 0, 0, 0
        held: list[tuple[int | None, bytes]] = []

        def close() -> pa.RecordBatch:
            g = compress(np.frombuffer(b"".join(x for _, x in held), np.uint32))
            row = {
                "shard": shard, "block": block, "first": first, "n_ids": size,
                "doc_ids": [d for d, _ in held], "lengths": [len(x) // 4 for _, x in held],
                "terminals": g.terminals, "pairs": g.pairs.tobytes(),
                "spans": g.spans.astype(np.uint32).tobytes(), "symbols": g.symbols.tobytes(),
            }
            return pa.RecordBatch.from_pylist([row], _arrow_block())

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py()) + end
                if held and size + len(ids) // 4 > block_ids:
                    yield close()
                    block, first, size, held = block + 1, first + size, 0, []
                held.append((doc, ids))
                size += len(ids) // 4
        if held:
            yield close()

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, BLOCK).write.option("compression", "zstd").parquet(path)


def _arrow_block() -> pa.Schema:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
    return pa.schema([(n, kinds[k]) for n, k in map(str.split, BLOCK.split(","))])


def grammar(block: dict) -> Grammar:
    """The grammar of one row of a file set."""
    view = lambda name: np.frombuffer(block[name], np.uint32)
    return Grammar(block["terminals"], view("pairs").reshape(-1, 2), view("spans").astype(np.int64), view("symbols"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a file set: doc_id, start (ids before it in all files), n_tokens, ids."""
    blocks = spark.read.schema(BLOCK).parquet(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids, length = grammar(row).expand(), np.array(row["lengths"], np.int64)
                ends = np.cumsum(length)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(np.full(len(length), row["shard"], np.int32)),
                        pa.array(row["first"] + ends - length),
                        pa.array(length),
                        pa.array([ids[b - n : b].tobytes() for b, n in zip(ends, length)], pa.binary()),
                    ],
                    ["doc_id", "shard", "start", "n_tokens", "ids"],
                )

    # One row per file: what all files before it hold.
    sizes = blocks.groupBy("shard").agg(F.sum("n_ids").alias("size"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    found = blocks.mapInArrow(run, DOCUMENT).join(F.broadcast(bases), "shard")
    return found.select("doc_id", (F.col("base") + F.col("start")).alias("start"), "n_tokens", "ids")
