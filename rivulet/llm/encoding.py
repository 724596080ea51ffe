"""Fast, exact token ids for whole texts with a byte-level BPE vocabulary.

The tokenizers library encodes about one megabyte a second and core, most of it
spent on words it has just encoded elsewhere.  ``TextEncoder`` keeps the library
as the only source of ids, but asks it once per distinct space-separated unit.
That is exact for byte-level BPE without a normalizer: merges never cross the
start of a word that follows a single space.  Texts where units do depend on
each other (runs of white space, added tokens such as an end-of-text marker
spelled out in the text) are encoded whole by the library.
"""

from __future__ import annotations

import functools
import os
import re
import struct

# A unit of Latin letters is one pre-token, so the model alone can encode it.
_PLAIN = re.compile("[A-Za-zÀ-ÖØ-öø-ɏ]{1,64}").fullmatch


class _Dependent(Exception):
    """A unit starts with white space: its text must be encoded whole."""


class Memo(dict):
    """Remembers ``compute(key)`` for short keys within a bounded memory.

    When the young generation is full it becomes the old one; keys still in use
    move back on their next lookup.  Worker processes outlive their tasks, so the
    first miss of one operator frees what the others remember.
    """

    every: list[Memo] = []
    active = ""

    def __init__(self, compute, limit: int):
        super().__init__()
        self.compute, self.limit, self.old = compute, limit, {}
        self.operator = compute.__module__
        Memo.every.append(self)

    def __missing__(self, key: str):
        if Memo.active != self.operator:
            Memo.active = self.operator
            for other in Memo.every:
                if other.operator != self.operator:
                    other.clear()
                    other.old = {}
        value = self.old.get(key)
        if value is None:
            value = self.compute(key)
        if len(key) <= 64:
            if len(self) >= self.limit:
                self.old = dict(self)
                self.clear()
            self[key] = value
        return value


class _Units:
    """Ids of a unit with the given text (a space or nothing) before it."""

    def __init__(self, tokenizer, prefix: str, limit: int):
        self.tokenizer, self.prefix = tokenizer, prefix
        self.mark, self.shown = byte_letters(tokenizer, prefix)
        self.stops = {c: self.whole(c, "") for c in ".,"}
        self.memo = Memo(self.ids, limit)

    def ids(self, unit: str) -> bytes:
        if _PLAIN(unit):
            return self.word(unit)
        if unit[-1:] in self.stops and _PLAIN(unit[:-1]):
            return self.memo[unit[:-1]] + self.stops[unit[-1]]
        if not unit or unit[0].isspace():
            raise _Dependent
        return self.whole(unit, self.prefix)

    def word(self, unit: str) -> bytes:
        shown = unit if unit.isascii() else unit.translate(self.shown)
        ids = [t.id for t in self.tokenizer.model.tokenize(self.mark + shown)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def whole(self, text: str, prefix: str) -> bytes:
        ids = self.tokenizer.encode(prefix + text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)


def byte_letters(tokenizer, prefix: str = "") -> tuple[str, dict[int, str]]:
    """How a byte-level vocabulary writes the prefix and Latin letters beyond ASCII."""
    shown = lambda text: tokenizer.pre_tokenizer.pre_tokenize_str(text)[0][0]
    return shown(prefix) if prefix else "", {c: shown(chr(c)) for c in range(0xC0, 0x250)}


class TextEncoder:
    """Encodes texts to little-endian uint32 ids, equal to the library's own.

    ``units`` bounds the distinct units remembered per process.
    """

    def __init__(self, tokenizer_file: str, units: int = 400_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if self.tokenizer.normalizer is not None:
            raise ValueError("units are independent only without a normalizer")
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(map(re.escape, added))).search if added else lambda text: None
        self.first = _Units(self.tokenizer, "", units // 8)
        self.later = _Units(self.tokenizer, " ", units)
        self.newline = self.first.whole("\n", "")

    def __call__(self, text: str | None) -> bytes:
        """Ids of one text as bytes; a null or empty text has none."""
        if not text:
            return b""
        if self.added(text):
            return self.first.whole(text, "")
        try:
            return self.newline.join(map(self._line, text.split("\n")))
        except _Dependent:
            return self.first.whole(text, "")

    def _line(self, line: str) -> bytes:
        first, *later = line.split(" ")
        return self.first.memo[first] + b"".join(map(self.later.memo.__getitem__, later))


@functools.lru_cache(maxsize=2)
def encoder(tokenizer_file: str) -> TextEncoder:
    """The process-wide encoder of a vocabulary file, shared by all its tasks."""
    return TextEncoder(tokenizer_file)
