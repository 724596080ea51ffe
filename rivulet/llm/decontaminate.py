"""Removal of benchmark passages by a generalised suffix automaton.

The automaton holds every run of words of every test item.  A document streams
through it word by word, which yields the longest run ending at each word that
some item contains.  Runs of ``window`` words, and whole shorter items, are leaks.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are runs of ASCII letters, digits and all characters beyond ASCII.
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_FOLD = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()
LEAKS = "n_words long, n_hit long, spans array<int>, items array<long>, clean string"


def words(text: str | None) -> list[bytes]:
    """The words of a text, A-Z in lower case."""
    return (text or "").encode().translate(_FOLD).split()


class SuffixAutomaton:
    """Generalised over ``items`` (id, words); reports runs of ``window`` words.

    An item of fewer words counts only as a whole.
    """

    def __init__(self, items: list[tuple[int | None, list[bytes]]], window: int):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, text in items:
            last = 0
            for word in text:
                last = self._extend(last, word)
        self.whole = [0] * len(self.next)  # length of the short item that a state is
        self.items: dict[int, set[int | None]] = defaultdict(set)
        for item, text in items:
            least = min(window, len(text))
            for state, run in self.runs(text):
                if least and run >= least:
                    self.items[self._suffix(state, least)].add(item)
            if 0 < len(text) < window:
                self.whole[state] = len(text)
        # The longest short item that ends where a state's runs end, by way of suffixes.
        self.short = self.whole[:]
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.short[state] = self.short[state] or self.short[self.link[state]]

    def _extend(self, last: int, word: bytes) -> int:
        if (q := self.next[last].get(word)) is not None:
            return q if self.length[q] == self.length[last] + 1 else self._clone(last, word, q)
        new = self._state({}, self.length[last] + 1, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            q = self.next[last][word]
            self.link[new] = q if self.length[q] == self.length[last] + 1 else self._clone(last, word, q)
        return new

    def _state(self, edges: dict[bytes, int], length: int, link: int) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _clone(self, at: int, word: bytes, q: int) -> int:
        copy = self._state(dict(self.next[q]), self.length[at] + 1, self.link[q])
        self.link[q] = copy
        while at >= 0 and self.next[at].get(word) == q:
            self.next[at][word] = copy
            at = self.link[at]
        return copy

    def _suffix(self, state: int, length: int) -> int:
        """The state of the last ``length`` words of a run that ends in ``state``."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def runs(self, text: list[bytes]) -> Iterator[tuple[int, int]]:
        """After each word: the state and length of the longest run that items hold."""
        state = run = 0
        nexts, links, lengths = self.next, self.link, self.length
        for word in text:
            to = nexts[state].get(word)
            while to is None and state:
                state = links[state]
                run = lengths[state]
                to = nexts[state].get(word)
            if to is not None:
                state, run = to, run + 1
            yield state, run

    def leaks(self, text: list[bytes]) -> tuple[list[int], set[int | None]]:
        """Leaked word ranges as a flat list of starts and ends, and the items they come from."""
        spans: list[int] = []
        items: set[int | None] = set()
        for end, (state, run) in enumerate(self.runs(text), 1):
            if not run:
                continue
            size = run if run >= self.window else 0
            if size:
                items |= self.items[self._suffix(state, self.window)]
            at = state
            while short := self.short[at]:  # every whole short item that ends here
                while self.length[self.link[at]] >= short:
                    at = self.link[at]
                if self.whole[at] == short and short <= run:
                    items |= self.items[at]
                    size = max(size, short)
                at = self.link[at]
            if size:
                start = end - size
                while spans and start <= spans[-1]:
                    start = min(start, spans[-2])
                    del spans[-2:]
                spans += start, end
        return spans, items


def leaks(text: Column, benchmark: DataFrame, window: int = 10, block: int = 1_000_000) -> Column:
    """What ``text`` shares with ``benchmark`` (item_id, text).

    A struct of the number of words and of leaked words, their ranges, the item
    ids, and the text without leaked words, which is null where none are.

    Items are taken in blocks of about ``block`` words; each block becomes an
    automaton of its own, so neither the session nor a task holds more than one
    block for each step of the scan.  Null texts have no words, and an item
    without words matches nothing.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null")
    found, held, size = (F.array().cast("array<int>"), F.array().cast("array<long>")), [], 0
    for item, body in items.toLocalIterator(prefetchPartitions=False):
        if size >= block:
            step = _scan(held, window)(text, *found)
            found, held, size = (step["spans"], step["items"]), [], 0
        held.append((item, words(body)))
        size += len(held[-1][1])
    # Else a filter on the result would scan every text a second time.
    return _scan(held, window).asNondeterministic()(text, *found)


def _scan(items: list, window: int):
    @F.pandas_udf(LEAKS)
    def scan(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        automaton = SuffixAutomaton(items, window)
        for batch in batches:
            rows = []
            for body, known, named in zip(*batch):
                own = words(body)
                spans, names = automaton.leaks(own)
                if len(known):
                    spans = union([*spans, *known])
                clean = without(body, spans) if spans else None
                rows.append((len(own), sum(spans[1::2]) - sum(spans[::2]), spans, [*names.union(named)], clean))
            yield pd.DataFrame(rows, columns=["n_words", "n_hit", "spans", "items", "clean"])

    return scan


def union(spans: list[int]) -> list[int]:
    """Flat ranges in ascending order, overlapping and touching ones joined."""
    out: list[int] = []
    for start, end in sorted(zip(spans[::2], spans[1::2])):
        if out and start <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += start, end
    return out


def without(text: str, spans: list[int]) -> str:
    """``text`` without the words of flat word ranges, from first to last letter."""
    at = [m.span() for m in _WORD.finditer(text)]
    kept, end = [], 0
    for a, b in zip(spans[::2], spans[1::2]):
        kept.append(text[end : at[a][0]])
        end = at[b - 1][1]
    return "".join(kept) + text[end:]


def remove_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 10, most: float = 0.5) -> DataFrame:
    """``docs`` without benchmark passages, all columns kept.

    Leaked words are cut out of ``text``; a document of which they make up more
    than ``most`` is dropped.  Null, empty and clean texts stay as they are.
    """
    rows = docs.select(F.struct(*docs.columns).alias("doc"))
    rows = rows.withColumn("found", leaks(F.col("doc.text"), benchmark, window))
    rows = rows.where(F.col("found.n_hit") <= most * F.col("found.n_words"))
    clean = F.coalesce("found.clean", "doc.text")
    return rows.select(*((clean if c == "text" else F.col("doc")[c]).alias(c) for c in docs.columns))
