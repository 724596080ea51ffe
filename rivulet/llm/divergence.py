"""How far the word use of sources differs, from an index built in a single pass.

1. A task indexes documents in memory, block by block.  A full block leaves as a run of
   postings (language, term: documents, and occurrences by source) sorted by term; at
   its end the task merges its runs through a heap.
2. The runs of all tasks are dealt to shards by a hash of the term, merged in order
   there, and terms of too few documents drop out.
3. Sources are compared in slices of terms.  Each slice starts from what two sources
   would differ without any occurrence, and corrects that term by term.
"""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from zlib import compress, decompress

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.session import materialize

_POSTINGS = "lang string, term string, docs long, sources array<string>, counts array<long>"
_SCHEMA = pa.schema([
    ("lang", pa.string()), ("term", pa.string()), ("docs", pa.int64()), ("sources", pa.list_(pa.string())), ("counts", pa.list_(pa.int64()))
])
_ROWS = 5000  # of an Arrow batch
_LETTERS = bytes(c if c >= 0x80 or chr(c).isalpha() else 0x20 for c in range(256)).lower()
_UNIT = 10**9


Posting = tuple[str, bytes, int, dict[str, int]]


class Block:
    """Documents read since the last run left, as letters and blanks.

    Terms are runs of ASCII letters and all characters beyond ASCII, A-Z in lower case.
    """

    def __init__(self):
        self.docs: dict[str, list[tuple[str, bytes]]] = defaultdict(list)
        self.size = 0

    def add(self, lang: str, source: str, text: str | None) -> None:
        letters = (text or "").encode().translate(_LETTERS)
        self.docs[lang].append((source, letters))
        self.size += len(letters)

    def run(self) -> Iterator[pa.RecordBatch]:
        """The postings in the order of languages and terms."""
        for lang in sorted(self.docs):
            names, texts = zip(*self.docs[lang])
            sources, source = np.unique(np.array(names, object), return_inverse=True)
            words = pc.ascii_split_whitespace(pa.array(texts, pa.binary()).cast(pa.string()))
            doc, words = pc.list_parent_indices(words), words.flatten()
            some = pc.not_equal(words, "")
            doc, words = doc.filter(some).to_numpy(), words.filter(some).dictionary_encode()
            terms, size = words.dictionary, max(1, len(words.dictionary))
            order = pc.sort_indices(terms)
            place = np.argsort(order)[words.indices.to_numpy()]
            found, counts = np.unique(doc * size + place, return_counts=True)
            docs = np.bincount(found % size, minlength=len(terms))
            # The same words by term and source instead of by document.
            found, at = np.unique(found % size * len(sources) + source[found // size], return_inverse=True)
            counts = np.bincount(at, counts, len(found)).astype(np.int64)
            ends = pa.array(np.searchsorted(found, np.arange(len(terms) + 1) * len(sources)), pa.int32())
            batch = pa.RecordBatch.from_arrays([
                pa.repeat(lang, len(terms)), terms.take(order), pa.array(docs, pa.int64()),
                pa.ListArray.from_arrays(ends, pa.array(sources, pa.string()).take(found % len(sources))), pa.ListArray.from_arrays(ends, counts),
            ], schema=_SCHEMA)
            for i in range(0, len(terms), _ROWS):
                yield batch.slice(i, _ROWS)


def _starts(*columns: pa.Array) -> np.ndarray:
    """Where sorted rows differ from the one before."""
    out = np.arange(len(columns[0])) == 0
    for column in columns:
        out[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    return out


def merged(postings: Iterable[Posting]) -> Iterator[Posting]:
    """Neighbours of one language and term as one posting."""
    for (lang, term), same in groupby(postings, lambda p: p[:2]):
        docs, counts = 0, Counter()
        for *_, n, sources in same:
            docs += n
            for source, count in sources.items():
                counts[source] += count
        yield lang, term, docs, counts


def _batches(postings: Iterable[Posting]) -> Iterator[pa.RecordBatch]:
    postings = iter(postings)
    while rows := [(lang, term.decode(), docs, list(own), list(own.values())) for lang, term, docs, own in islice(postings, _ROWS)]:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _SCHEMA)], schema=_SCHEMA)


def _spilled(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, _SCHEMA) as stream:
        stream.write_batch(batch)
    return compress(sink.getvalue(), 1)


def _common(batches: Iterable[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Sorted postings without those of terms in too few documents."""
    last = pa.Table.from_batches([], _SCHEMA)
    for batch in batches:
        rows = pa.concat_tables([last, pa.Table.from_batches([batch], _SCHEMA)]).combine_chunks()
        if rows.num_rows:
            lang, term, docs = (rows.column(i).chunk(0) for i in range(3))
            place = np.cumsum(_starts(lang, term))
            open_ = place == place[-1]  # the next batch may go on with this term
            yield from rows.filter((np.bincount(place, docs)[place] >= least) & ~open_).to_batches()
            last = rows.filter(open_)
    yield from last.to_batches()


def _postings(batches: Iterable[pa.RecordBatch]) -> Iterator[Posting]:
    for batch in batches:
        for lang, term, docs, sources, counts in zip(*(c.to_pylist() for c in batch.columns)):
            yield lang, term.encode(), docs, dict(zip(sources, counts))


def _read(run: list[bytes]) -> Iterator[Posting]:
    return _postings(batch for piece in run for batch in pa.ipc.open_stream(decompress(piece)))


def frequencies(docs: DataFrame, least: int = 30, held: int = 32_000_000) -> DataFrame:
    """lang, term, docs, sources and counts of the terms that ``least`` documents of a language have.

    ``docs`` has lang, source and text.  A task holds about ``held`` bytes of text at a time.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, block = [], Block()
        for batch in batches:
            for lang, source, text in zip(*map(pa.Array.to_pylist, batch.columns[:2]), batch.column(2)):
                block.add(lang, source, text.as_py())
                if block.size >= held:
                    runs.append([*map(_spilled, block.run())])
                    block = Block()
        if runs:
            every = heapq.merge(*map(_read, runs), _postings(block.run()), key=lambda p: p[:2])
            yield from _batches(merged(every))
        else:
            yield from block.run()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(p for p in merged(_postings(_common(batches, least))) if p[2] >= least)

    runs = docs.select("lang", "source", "text").mapInArrow(index, _POSTINGS)
    return runs.repartition("lang", "term").sortWithinPartitions("lang", "term").mapInArrow(merge, _POSTINGS)


def _share(counts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
    """Smoothed shares in billionths, rounded down, plus one; exact for any count."""
    if np.max(counts, initial=0) > 2**33:
        counts = counts.astype(object)
    return (1 + _UNIT * (counts + _EXTRA) // sizes).astype(np.int64)


_EXTRA = 5  # occurrences that every term gets beyond its own
_COMPARED = "lang string, source string, part string, item string, value long"


def _compare(groups: pd.DataFrame, postings: pd.DataFrame, top: int) -> pd.DataFrame:
    """All pairs of one language's sources, and each one's outstanding terms, over a slice of its terms."""
    if groups.empty:
        return pd.DataFrame(columns=["lang", "source", "part", "item", "value"])
    groups = groups.sort_values("source", ignore_index=True)
    place = {s: i for i, s in enumerate(groups["source"])}
    extra = _EXTRA * int(groups["terms"][0])
    sizes = np.maximum(1, groups["occurrences"].to_numpy() + extra)
    whole = max(1, int(groups["occurrences"].sum()) + extra)
    absent = _share(np.zeros(len(groups), np.int64), sizes)
    apart = np.abs(absent[:, None] - absent)
    differ = apart * len(postings)
    above: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = [(np.empty(0, np.int64),) * 3]
    order = sorted(zip(postings["term"].map(str.encode), postings["sources"], postings["counts"]), key=lambda p: p[0])
    for number, (_, sources, counts) in enumerate(order):
        at = np.array([place[s] for s in sources])
        share = _share(counts, sizes[at])
        # What the term adds for sources that lack it, and for those that have it.
        more = np.abs(share[:, None] - absent) - apart[at]
        more[:, at] = np.abs(share[:, None] - share) - apart[np.ix_(at, at)]
        differ[at] += more
        more[:, at] = 0
        differ[:, at] += more.T
        over = share - _share(np.array([sum(map(int, counts))]), whole)
        above.append((at[over > 0], over[over > 0], np.full(np.count_nonzero(over > 0), number)))
    names = groups["source"].to_numpy()
    a, b = np.nonzero(~np.eye(len(names), dtype=bool))
    pairs = pd.DataFrame({"source": names[a], "part": "pair", "item": names[b], "value": differ[a, b]})
    best = pd.DataFrame(dict(zip(("source", "value", "term"), map(np.concatenate, zip(*above)))))
    best = best.sort_values(["value", "term"], ascending=[False, True]).groupby("source").head(top)
    found = pd.DataFrame({
        "source": names[best["source"]], "part": "term", "item": [order[i][0].decode() for i in best["term"]], "value": best["value"].to_numpy(),
    })
    return pd.concat([pairs, found]).assign(lang=groups["lang"][0])


def audit(docs: DataFrame, least: int = 30, top: int = 50, slice_terms: int = 5000) -> DataFrame:
    """lang, source, part, item, value and rank: how each source of ``docs`` (lang, source, text) differs.

    A source's share of a term is 1 + floor(10^9 (n + 5) / (N + 5 V)): n its occurrences,
    N those of all V terms that ``least`` documents of the language have.  Rows of part
    ``pair`` give the summed difference of shares to each other source of the language.
    Rows of part ``term`` give the ``top`` terms whose share exceeds that in the whole
    language, and by how much.  Ties are ranked by item.

    Null lang, source and text count as empty.  Sources without terms are compared too;
    a language without common terms has differences of 0.  Repeated rows count as often
    as they occur, an empty table gives no rows, and other columns are ignored.  A task
    holds the pairs of one language's sources, as many as the result has for it.
    """
    named = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source"))
    docs = docs.select(*named, "text")
    kept = materialize(frequencies(docs, least))
    found = kept.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("p"))
    found = found.groupBy("lang", F.col("p.sources").alias("source")).agg(F.sum("p.counts").alias("occurrences"))
    sizes = kept.groupBy("lang").agg(F.count("*").alias("terms"))
    groups = docs.select("lang", "source").distinct().join(found, ["lang", "source"], "left").join(sizes, "lang", "left").fillna(0)
    slices = (F.col("terms") / slice_terms).cast("int")
    groups = groups.withColumn("slice", F.explode(F.sequence(F.lit(0), slices)))
    kept = kept.join(sizes, "lang").withColumn("slice", F.pmod(F.xxhash64("term"), slices + 1).cast("int")).drop("terms", "docs")

    def compare(groups: pd.DataFrame, postings: pd.DataFrame) -> pd.DataFrame:
        return _compare(groups, postings, top)

    rows = groups.groupBy("lang", "slice").cogroup(kept.groupBy("lang", "slice")).applyInPandas(compare, _COMPARED)
    # A term lies in one slice, so only pairs are added up.
    rows = rows.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    place = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    rows = rows.withColumn("rank", place)
    return rows.where((F.col("part") == "pair") | (F.col("rank") <= top))
