"""Spelling variants: words one edit apart, found with a bit-sliced position index.

The index holds one bitset per (position, letter): which words of a vocabulary have
that letter there.  A query runs through it letter by letter.  Each step updates the
set of words without an error so far, and those with one error, for all words at
once; words with a letter more or less than the query are read one position further
on or back.

An edit leaves the first or the second half of the shorter word as it is.  So only
words that share a half meet in one index, and no vocabulary-wide one is needed.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.session import materialize

_NEAR = "word string, n_near long, near_n long, near string"


def words(docs: DataFrame, least: int = 7, twice: int = 2, damage: int = 31, held: int = 500_000) -> DataFrame:
    """word and n, its number of occurrences, for words of ``least`` letters that occur ``twice``.

    Words are runs of A-Z, a-z and U+00C0 to U+00FF of ``docs`` (doc_id, text), with
    A-Z in lower case.  One in ``damage`` pairs of document and word, chosen by
    checksum, loses a letter.  A null doc_id counts as an empty one.  A task holds
    about ``held`` words at a time.
    """
    run = re.compile(rb"[a-z\xC0-\xFF]{%d,}" % least).findall

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                # Latin-1 has all letters of words; lower() changes only A-Z in bytes.
                own = Counter(run((text.as_py() or "").encode("latin-1", "replace").lower()))
                start = crc32(f"{'' if doc is None else doc}:".encode())
                for word, n in own.items():
                    h = crc32(word if word.isascii() else word.decode("latin-1").encode(), start)
                    if h % damage == 0:
                        at = h % len(word)
                        word = word[:at] + word[at + 1 :]
                    found[word] += n
                if len(found) >= held:
                    yield rows(found)
                    found.clear()
        yield rows(found)

    def rows(found: Counter[bytes]) -> pa.RecordBatch:
        kept = [(w.decode("latin-1"), n) for w, n in found.items() if len(w) >= least]
        return pa.RecordBatch.from_pydict({"word": pa.array([w for w, _ in kept], pa.string()), "n": pa.array([n for _, n in kept], pa.int64())})

    counts = docs.select("doc_id", "text").mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= twice)


class PositionIndex:
    """Which of ``words`` have which letter where; finds those exactly one edit away from a word."""

    def __init__(self, words: list[str]):
        self.at: dict[int, dict[str, int]] = defaultdict(dict)
        self.length: dict[int, int] = defaultdict(int)
        self.every = (1 << len(words)) - 1
        for i, word in enumerate(words):
            self.length[len(word)] |= 1 << i
            for place, letter in enumerate(word):
                self.at[place][letter] = self.at[place].get(letter, 0) | 1 << i

    def near(self, query: str, start: int) -> tuple[int, int]:
        """Bitsets of the words one edit away, and of the words with the same first ``start`` letters."""
        exact, same = self.every, 0
        replaced = longer = shorter = before = 0
        for i, letter in enumerate(query):
            if i == start:
                same = exact
            here, after = self.at[i].get(letter, 0), self.at[i + 1].get(letter, 0)
            longer = (longer | exact) & after  # a letter more, at or before this place
            shorter = shorter & self.at[i - 1].get(letter, 0) | exact  # this letter missing
            replaced = replaced & here | exact & ~here
            exact &= here
        n = len(query)
        near = replaced & self.length[n] | (longer | exact) & self.length[n + 1] | shorter & self.length[n - 1]
        return near, same


def near_words(words: DataFrame, held: int = 20_000) -> DataFrame:
    """word, n_near, near_n and near: how many words are one edit away, and the most frequent of them.

    ``words`` has word and n; words without a near one are left out.  Ties go to the
    first word in code-point order.  Halves that more than ``held`` words share are
    split: each part is indexed in a task of its own, and all their words ask there.
    """
    # A pair belongs to the length of its shorter word, which is this word's or one less.
    rows = words.withColumn("size", F.explode(F.array(F.length("word"), F.length("word") - 1)))
    half = F.floor(F.col("size") / 2).cast("int")
    first = F.struct(F.lit(True).alias("first"), F.substring("word", F.lit(1), half).alias("half"))
    last = F.struct(F.lit(False).alias("first"), F.right("word", F.col("size") - half).alias("half"))
    rows = rows.select("word", "n", "size", F.explode(F.array(first, last)).alias("k")).select("word", "n", "size", "k.first", "k.half")
    key = ["size", "first", "half"]
    shared = rows.groupBy(key).agg(F.count("*").alias("words"), F.count_if(F.length("word") == F.col("size")).alias("short"))
    # Two longer words are a pair of their own length.
    parts = F.ceil(F.col("words") / held).cast("int").alias("parts")
    rows = rows.join(shared.where("words > 1 and short > 0").select(*key, parts), key)
    rows = rows.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    rows = rows.withColumn("visits", F.pmod(F.xxhash64("word"), "parts") != F.col("part"))
    key.append("part")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        found = (row for key, group in groupby(every, itemgetter(0, 1, 2, 3)) for row in _pairs(key[0], key[1], group))
        while some := list(islice(found, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*some)], names=["word", "n_near", "near_n", "near"])

    dealt = rows.select(*key, "visits", "word", "n").repartition(*key).sortWithinPartitions(*key, "visits")
    found = dealt.mapInArrow(find, _NEAR).groupBy("word")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near"))
    found = found.agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    return found.select("word", "n_near", (-F.col("best.n")).alias("near_n"), "best.near")


def _pairs(size: int, first: bool, rows: Iterator[tuple]) -> Iterator[tuple[str, int, int, str]]:
    """Near words in one part of the words that share a half; its own words come first and are indexed."""
    held: list[tuple[int, str]] = []
    index = None

    def answer(word: str) -> Iterator[tuple[str, int, int, str]]:
        near, same = index.near(word, size // 2)
        if len(word) > size:
            near &= index.length[size]
        if not first:
            near &= ~same  # found by the first half
        if near:
            n, best = held[(near & -near).bit_length() - 1]
            yield word, near.bit_count(), -n, best

    for *_, visits, word, n in rows:
        if visits:
            index = index or _index(held)
            yield from answer(word)
        else:
            held.append((-n, word))
    index = index or _index(held)
    for _, word in held:
        yield from answer(word)


def _index(held: list[tuple[int, str]]) -> PositionIndex:
    """An index of (-n, word), sorted so that the lowest bit is the best word."""
    held.sort()
    return PositionIndex([word for _, word in held])


def variants(docs: DataFrame, times: int = 10) -> DataFrame:
    """word, form, root, n, n_near and form_n of the words of ``docs`` (doc_id, text).

    Two words are near if one letter inserted, deleted or replaced makes them equal.
    A word's form is its most frequent near word if that occurs ``times`` as often;
    root follows forms to the last one.  Words without a form have a null form and
    are their own root.  Null and empty texts have no words, so an empty table gives
    no rows; repeated rows count as often as they occur; other columns are ignored.
    """
    found = materialize(words(docs))
    near = found.join(near_words(found), "word", "left")
    formed = F.col("near_n") >= times * F.col("n")
    near = materialize(near.select(
        "word", F.when(formed, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(formed, F.col("near_n")).alias("form_n"),
    ))
    # Every form is ``times`` as frequent, so chains are short; each round halves them.
    roots = materialize(near.where("form is not null").select("word", F.col("form").alias("root")))
    while True:
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(roots.join(on, "root", "left"))
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.where("next is not null").isEmpty():
            break
    rows = near.join(roots, "word", "left")
    return rows.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
