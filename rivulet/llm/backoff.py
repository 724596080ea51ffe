"""Stupid-backoff language-model scores of all documents under their own corpus.

Documents are packed into chunks of a few million words.  A chunk lists its
distinct n-grams once, dealt out by hash to the count tables; a table adds up what
all chunks hold and answers each of them in the order it asked.  So a frequent
n-gram costs one entry for each chunk, not one for each occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.encoding import Memo
from rivulet.session import materialize

_MIX = np.uint64(0x9E3779B97F4A7C15)
_BITS = 56
_WORDS = Memo(lambda word: int.from_bytes(blake2b(word.encode(), digest_size=8).digest(), "little"), 300_000)
_CHUNK = "chunk long, doc_ids array<long>, lengths array<long>, words long, vocabulary binary, text binary"


def _packed(values: np.ndarray) -> bytes:
    """Integers compressed with their lowest bytes first, then their next ones, and so on."""
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T
    return zstandard.compress(np.ascontiguousarray(planes).tobytes(), 1)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _packed_keys(keys: np.ndarray) -> bytes:
    """Sorted hashes as their differences."""
    return _packed(np.diff(keys, prepend=np.uint64(0)))


def _unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data, np.uint64), dtype=np.uint64)


def _chunks(docs: DataFrame, size: int) -> DataFrame:
    """Documents as word numbers into a vocabulary of word hashes, about ``size`` words a row."""

    def row(number: int, held: list[tuple[int | None, np.ndarray]]) -> pa.RecordBatch:
        vocabulary, text, count = np.unique(np.concatenate([w for _, w in held]), return_inverse=True, return_counts=True)
        # Frequent words get small numbers, which take less room.
        order = np.argsort(-count, kind="stable")
        number_of = np.empty(len(order), np.uint32)
        number_of[order] = np.arange(len(order))
        lengths = [len(w) for _, w in held]
        return pa.RecordBatch.from_pydict({
            "chunk": pa.array([number]), "doc_ids": pa.array([[d for d, _ in held]], pa.list_(pa.int64())),
            "lengths": pa.array([lengths], pa.list_(pa.int64())), "words": pa.array([sum(lengths)], pa.int64()),
            "vocabulary": [_packed(vocabulary[order])], "text": [_packed(number_of[text])],
        })

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, words = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = (text.as_py() or "").lower().split()
                held.append((doc, np.fromiter(map(_WORDS.__getitem__, own), np.uint64, len(own))))
                words += len(own)
                if words >= size:
                    yield row(number, held)
                    number, held, words = number + 1, [], 0
        if held:
            yield row(number, held)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _CHUNK)


def _places(lengths: list[int] | np.ndarray) -> np.ndarray:
    """The number of words before each word in its document."""
    return np.arange(sum(lengths)) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def _ngrams(vocabulary: bytes, text: bytes, lengths: list[int] | np.ndarray, order: int) -> list[np.ndarray]:
    """Hashes of the 1-grams, 2-grams, ... that end at each word; 0 where a document has too few words.

    Of 10**13 different n-grams, one in 7,000 shares its 56 bits with another.
    """
    word = _unpacked(vocabulary, np.uint64)[_unpacked(text, np.uint32)]
    grams = [word * _MIX]
    for n in range(1, order):
        mixed = (np.roll(grams[-1], 1) ^ np.uint64(n)) * _MIX
        grams.append(((mixed ^ mixed >> np.uint64(31)) + word) * _MIX)
    place = _places(lengths)
    return [np.where(place >= n, g >> np.uint64(64 - _BITS), np.uint64(0)) for n, g in enumerate(grams)]


def _tables(keys: np.ndarray, tables: int) -> np.ndarray:
    """Where each of ``tables`` equal ranges of hashes begins in sorted ``keys``, and the end."""
    edges = np.array([(i << _BITS) // tables for i in range(tables)], np.uint64)
    return np.append(np.searchsorted(keys, edges), len(keys))


def score_documents(
    docs: DataFrame, order: int = 3, backoff: float = 0.4, least: int = 2, chunk_words: int = 2_500_000
) -> DataFrame:
    """doc_id, n_words, log_score and mean_log_score of ``docs`` (doc_id, text).

    Words are separated by white space and compared in lower case.  A word scores
    the count of the longest n-gram that ends with it and occurs ``least`` times,
    over the count of its context; each shorter n-gram costs a factor ``backoff``.
    Null and empty texts have no words, a log_score of 0 and no mean.  Repeated
    rows count, and are scored, as often as they occur.
    """
    chunks = materialize(_chunks(docs, chunk_words))
    total = chunks.agg(F.coalesce(F.sum("words"), F.lit(0))).first()[0]
    tables = 1 + order * total // chunk_words

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, vocabulary, text, lengths in zip(*map(pa.Array.to_pylist, batch.columns)):
                for n, grams in enumerate(_ngrams(vocabulary, text, lengths, order)):
                    keys, counts = np.unique(grams, return_counts=True)
                    at = _tables(keys, tables)
                    for i, (a, b) in enumerate(zip(at, at[1:])):
                        yield pa.RecordBatch.from_pydict({
                            "table": pa.array([i]), "n": pa.array([n]), "chunk": pa.array([chunk]),
                            "keys": [_packed_keys(keys[a:b])], "counts": [_packed(counts[a:b].astype(np.uint32))],
                        })

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, held = None, []
        for batch in batches:
            for table, n, chunk, keys, counts in zip(*map(pa.Array.to_pylist, batch.columns)):
                if (table, n) != place:
                    yield from added(place, held)
                    place, held = (table, n), []
                held.append((chunk, _unpacked_keys(keys), _unpacked(counts, np.uint32)))
        yield from added(place, held)

    def added(place: tuple[int, int] | None, asked: list[tuple]) -> Iterator[pa.RecordBatch]:
        if not asked:
            return
        keys, at = np.unique(np.concatenate([k for _, k, _ in asked]), return_inverse=True)
        counts = np.bincount(at, np.concatenate([c for *_, c in asked]), len(keys)).astype(np.uint64)[at]
        end = 0
        for chunk, own, _ in asked:
            start, end = end, end + len(own)
            yield pa.RecordBatch.from_pydict({
                "chunk": pa.array([chunk]), "table": pa.array([place[0]]), "n": pa.array([place[1]]), "counts": [_packed(counts[start:end])],
            })

    def score(chunk: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        row, found = chunk.iloc[0], []
        answers, lengths = answers.sort_values(["n", "table"]), np.asarray(row["lengths"], np.int64)
        for n, grams in enumerate(_ngrams(row["vocabulary"], row["text"], lengths, order)):
            counts = np.concatenate([_unpacked(c, np.uint64) for c in answers["counts"][answers["n"] == n]])
            found.append(counts[np.unique(grams, return_inverse=True)[1]].astype(float))
        ends, place = np.cumsum(lengths), _places(lengths)
        logs = np.log(found[0] / max(1, total))
        for n in range(1, order):
            # A longer n-gram replaces the score so far, which else costs a factor.
            fits, known = place >= n, (place >= n) & (found[n] >= least)
            logs = np.where(known, np.log(found[n] / np.roll(found[n - 1], 1)), logs + fits * np.log(backoff))
        sums = np.diff(np.append(0, np.cumsum(logs))[np.append(0, ends)])
        return pd.DataFrame({"doc_id": pd.array(row["doc_ids"], "Int64"), "n_words": lengths, "log_score": sums})

    asked = chunks.select("chunk", "vocabulary", "text", "lengths").mapInArrow(ask, "table long, n long, chunk long, keys binary, counts binary")
    dealt = asked.repartition("table", "n").sortWithinPartitions("table", "n")
    answers = dealt.mapInArrow(answer, "chunk long, table long, n long, counts binary")
    scored = chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInPandas(score, "doc_id long, n_words long, log_score double")
    return scored.withColumn("mean_log_score", F.expr("try_divide(log_score, n_words)"))
