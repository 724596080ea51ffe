"""Token ids, packing, token files and token counts against the tokenizers library."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rivulet.llm import packing, repair, transducer
from rivulet.llm.encoding import encoder


def _ids(file: str, text: str | None) -> list[int]:
    return Tokenizer.from_file(file).encode(text or "", add_special_tokens=False).ids


def test_encoder_and_counter_equal_the_library(byte_bpe, word_bpe, texts):
    byte, word = Tokenizer.from_file(byte_bpe), Tokenizer.from_file(word_bpe)

    @settings(max_examples=300, deadline=None)
    @given(st.text(st.sampled_from("abeht'sé .,\n\t \x1c!1ΣİǅA日"), max_size=40))
    def same(text):
        assert np.frombuffer(encoder(byte_bpe)(text), np.uint32).tolist() == byte.encode(text, add_special_tokens=False).ids
        assert transducer.counter(word_bpe)(text) == len(word.encode(text, add_special_tokens=False).ids)

    same()
    for _, text in texts:
        assert np.frombuffer(encoder(byte_bpe)(text), np.uint32).tolist() == byte.encode(text or "", add_special_tokens=False).ids


def test_chunk_maps_compose(word_bpe):
    text = "some words, unbrokenlettersthatgoon and on\nuntil the end"
    small = transducer.TokenCounter(word_bpe, chunk=5)
    assert small(text) == len(_ids(word_bpe, text))


def test_token_counts(docs, word_bpe, texts):
    found = transducer.count_tokens(docs, word_bpe, limit=100).collect()
    expected = [(d, len((t or "").encode()), n := len(_ids(word_bpe, t)), n > 100) for d, t in texts]
    assert Counter(map(tuple, found)) == Counter(expected)


def test_packing_places_every_token_once_without_padding(docs, byte_bpe, texts):
    rows = packing.pack(docs, byte_bpe, capacity=64, end_id=1).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id, r.doc_tokens].append((r.start, bytes(r.ids)))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64 and end & (end - 1) == 0
    for (doc, tokens), count in Counter((d, len(_ids(byte_bpe, t)) + 1) for d, t in texts).items():
        own = sorted(pieces[doc, tokens])
        assert sum(len(ids) for _, ids in own) == 4 * tokens * count
    assert packing.pack(docs.limit(0), byte_bpe).count() == 0


def test_token_files_round_trip(spark, docs, byte_bpe, texts, scratch):
    path = os.path.join(scratch, "files")
    repair.write_token_files(docs, path, byte_bpe, end_id=2, block_ids=500)
    rows = repair.read_token_files(spark, path).orderBy("start").collect()
    assert Counter((r.doc_id, bytes(r.ids)) for r in rows) == Counter((d, np.array([*_ids(byte_bpe, t), 2], np.uint32).tobytes()) for d, t in texts)
    assert [r.doc_id or -1 for r in rows] == sorted(r.doc_id or -1 for r in rows)
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1].tolist()]


def test_grammar_reads_any_range():
    ids = np.random.default_rng(1).choice([1, 2, 3, 70_000], 5000, p=[0.5, 0.3, 0.1, 0.1]).astype(np.uint32)
    for data in (ids, np.ones(1000, np.uint32), ids[:1]):
        g = repair.compress(data, least=4)
        assert (g.expand() == data).all()
        for start in range(0, len(data), 97):
            assert (g.slice(start, 60) == data[start : start + 60]).all()
    assert len(repair.compress(ids, least=4).symbols) < len(ids) / 2
