"""Token counts by a finite-state compilation of a byte-pair vocabulary.

The last token of every prefix of a word follows from the last tokens of its
shorter prefixes.  A state therefore needs only the letters that a longer token
could still take in, with the last token at each of their boundaries, and a
transition is annotated with the tokens it adds.  States are compiled when a text
first reaches them.  A chunk of text maps the state at its start to the state at
its end; white space always leads to the start state, so the map is a count
between the first and the last white space, with the open words at both ends.
Maps of neighbouring chunks compose in any grouping.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.encoding import Memo, byte_letters

_PLAIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+").fullmatch


class WordTransducer:
    """Counts the tokens of a word; ``states`` bounds the compiled states kept."""

    def __init__(self, model: dict, states: int = 300_000):
        self.suffix = model["end_of_word_suffix"] or ""
        self.ranks = {tuple(m): i for i, m in enumerate(model["merges"])}
        self.limit = states
        self.valid = functools.lru_cache(200_000)(self._valid)
        self.tokens = model["vocab"].keys()
        plain = [t.removesuffix(self.suffix) if self.suffix else t for t in self.tokens]
        self.prefixes = {t[:i] for t in plain for i in range(1, len(t))}
        self.longest = max(map(len, plain))
        self.reset()

    def reset(self) -> None:
        self.keys = [("", (None,), (0,))]
        self.numbers = {self.keys[0]: 0}
        self.steps: list[dict[str, tuple[int, int]]] = [{}]
        self.ends: list[dict[str, int]] = [{}]

    def _merge(self, parts: list[str]) -> list[str]:
        while len(parts) > 1:
            rank, i = min((self.ranks.get(p, 1 << 60), i) for i, p in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 60:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _letters(self, token: str, last: bool) -> list[str]:
        return [*token[:-1], token[-1] + self.suffix * last]

    def _valid(self, before: str | None, token: str, last: bool) -> bool:
        """Whether ``token`` stays one token after ``before``."""
        if (token + self.suffix * last) not in self.tokens:
            return False
        own = self._letters(token, last)
        if before is None:
            return len(self._merge(own)) == 1
        return self._merge([*before, *own]) == [before, token + self.suffix * last]

    def _last(self, state: int, letter: str, end: bool) -> tuple[str, int]:
        """The last token after one more letter, and the tokens it adds."""
        open_, lasts, counts = self.keys[state]
        text = open_ + letter
        for i in range(len(text)):
            if self.valid(lasts[i], text[i:], end):
                return text[i:], counts[i] + 1
        raise ValueError(f"no token ends with {letter!r}")

    def step(self, state: int, letter: str) -> tuple[int, int]:
        open_, lasts, counts = self.keys[state]
        token, added = self._last(state, letter, False)
        text, lasts, counts = open_ + letter, (*lasts, token), (*(c - added for c in counts), 0)
        i = next((i for i in range(len(text)) if text[i:] in self.prefixes), len(text))
        key = text[i:], lasts[i:], counts[i:]
        if key not in self.numbers:
            self.numbers[key] = len(self.keys)
            self.keys.append(key)
            self.steps.append({})
            self.ends.append({})
        made = self.steps[state][letter] = self.numbers[key], added
        return made

    def __call__(self, word: str) -> int:
        if len(self.keys) > self.limit:
            self.reset()
        state = total = 0
        steps = self.steps
        for letter in word[:-1]:
            state, added = steps[state].get(letter) or self.step(state, letter)
            total += added
        last = self.ends[state].get(word[-1])
        if last is None:
            last = self.ends[state][word[-1]] = self._last(state, word[-1], True)[1]
        return total + last


class ChunkMap(NamedTuple):
    """``inner`` tokens between the open words ``head`` and ``tail``; None without white space."""

    head: str
    inner: int | None = None
    tail: str = ""


class TokenCounter:
    """Counts the tokens of texts as the tokenizers library gives them.

    ``units`` bounds the space-separated units remembered, ``chunk`` is the
    number of characters that one state map covers.
    """

    def __init__(self, tokenizer_file: str, units: int = 500_000, chunk: int = 1 << 20):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.transducer = WordTransducer(json.loads(self.tokenizer.to_str())["model"])
        self.shown, self.chunk = byte_letters(self.tokenizer)[1], chunk
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile(f"({'|'.join(map(re.escape, added))})") if added else None
        self.units = Memo(self._unit, units)

    def _unit(self, unit: str) -> int:
        if _PLAIN(unit):
            return self.transducer(unit.lower().translate(self.shown))
        if unit[-1:] in (".", ",") and _PLAIN(unit[:-1]):
            return self.units[unit[:-1]] + 1
        total, parts = 0, self.added.split(unit) if self.added else [unit]
        for i, part in enumerate(parts):
            if i % 2:
                total += 1
            elif part:
                plain = self.tokenizer.normalizer.normalize_str(part)
                total += sum(self.transducer(w) for w, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(plain))
        return total

    def state_map(self, chunk: str) -> ChunkMap:
        head, *rest = chunk.replace("\n", " ").split(" ")
        if not rest:
            return ChunkMap(head)
        return ChunkMap(head, sum(map(self.units.__getitem__, rest[:-1])), rest[-1])

    def compose(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        if a.inner is None:
            return b._replace(head=a.head + b.head)
        if b.inner is None:
            return a._replace(tail=a.tail + b.head)
        return ChunkMap(a.head, a.inner + self.units[a.tail + b.head] + b.inner, b.tail)

    def __call__(self, text: str | None) -> int:
        if not text:
            return 0
        maps = [self.state_map(text[i : i + self.chunk]) for i in range(0, len(text), self.chunk)]
        while len(maps) > 1:
            maps = [self.compose(*maps[i : i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        return self.units[maps[0].head] + (maps[0].inner or 0) + self.units[maps[0].tail]


@functools.lru_cache(maxsize=2)
def counter(tokenizer_file: str) -> TokenCounter:
    """The process-wide counter of a vocabulary file, shared by all its tasks."""
    return TokenCounter(tokenizer_file)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of each text of ``docs`` (doc_id, text), and whether they exceed ``limit``.

    Null and empty texts have no tokens.  Repeated rows each get a row; other
    columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(tokenizer_file)
        for batch in batches:
            tokens = pa.array([count(t.as_py()) for t in batch.column(2)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), tokens], ["doc_id", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    counted = docs.select(F.col("doc_id").cast("long"), size, "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
