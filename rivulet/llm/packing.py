"""Harmonic packing of tokenised documents into training sequences.

Lengths fall into classes that are a unit fraction of the capacity: 1, 1/2, 1/4
and so on.  A document is cut into pieces of exactly these lengths, largest
first, and a sequence takes pieces of one class only, always the same number of
them.  Every task fills its own sequences, so nothing is shuffled and no task
waits for another.  What is left of a class at the end of a task forms sequences
whose length is a smaller power of two, so no sequence needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.encoding import encoder

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
_NAMES = [c.split()[0] for c in PIECES.split(", ")]
_BATCH = 8192


def piece_lengths(tokens: int, capacity: int) -> Iterator[int]:
    """Full sequences first, then the powers of two that sum up to the rest."""
    for _ in range(tokens // capacity):
        yield capacity
    rest = tokens % capacity
    while rest:
        yield (length := 1 << (rest.bit_length() - 1))
        rest -= length


class Bins:
    """The open sequence of each length class, and the sequences closed so far."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence = capacity, first_sequence
        self.open: dict[int, list[tuple]] = {}

    def _close(self, length: int, pieces: list[tuple]) -> Iterator[tuple]:
        for i, piece in enumerate(pieces):
            yield *piece, self.sequence, i * length
        self.sequence += 1

    def add(self, length: int, piece: tuple) -> Iterator[tuple]:
        """The placed pieces of the sequence that this piece fills, if it does."""
        pieces = self.open.setdefault(length, [])
        pieces.append(piece)
        if len(pieces) * length == self.capacity:
            yield from self._close(length, self.open.pop(length))

    def rest(self) -> Iterator[tuple]:
        """Pieces of open sequences, in sequences of a power of two tokens."""
        for length, pieces in self.open.items():
            while pieces:
                take = 1 << (len(pieces).bit_length() - 1)
                yield from self._close(length, pieces[:take])
                pieces = pieces[take:]
        self.open = {}


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of ``capacity`` tokens, a power of two.

    One row per piece: the document, the position and number of its tokens, the
    ids (little-endian uint32), the document's tokens in all, and the place in a
    sequence.  Each document ends with ``end_id``.  Null and empty texts consist
    of that id alone; repeated rows are packed as often as they occur; an empty
    table gives no pieces.  Other columns are ignored.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError("the capacity must be a power of two")
    end = end_id.to_bytes(4, "little")

    def table(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.binary() if c == "ids" else pa.int64() for c in _NAMES]
        return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(zip(*rows), kinds)], _NAMES)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encode, bins = encoder(tokenizer_file), Bins(capacity, TaskContext.get().partitionId() << 36)
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py()) + end
                start, total = 0, len(ids) // 4
                for length in piece_lengths(total, capacity):
                    piece = doc, start, length, ids[4 * start : 4 * (start + length)], total
                    yield from bins.add(length, piece)
                    start += length
        yield from bins.rest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for row in placed(batches):
            rows.append(row)
            if len(rows) >= _BATCH:
                yield table(rows)
                rows = []
        if rows:
            yield table(rows)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)
