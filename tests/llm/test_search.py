"""Top-k search, spelling variants and source divergence against brute force."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from rivulet.llm import divergence, spelling, topk


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Small tables else end up in one partition, where rows meet whatever they are dealt by."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    yield
    spark.conf.unset(name)


def _nearest(rows: list[tuple], k: int) -> list[tuple]:
    valid = {i: [math.floor(1024 * float(x)) for x in v] for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in (i for i in valid if i % 100 == 0):
        scores = [(-sum(a * b for a, b in zip(valid[q], v)), i) for i, v in valid.items() if i != q and len(v) == len(valid[q])]
        out += [(q, rank, i, max(-s, -(2**63))) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [4_000_000, 300])
def test_nearest_vectors(spark, block):
    rng = random.Random(1)
    rows = [(i, [rng.gauss(0.1 * (i % 3), 0.3) for _ in range(7)]) for i in range(350)]
    rows += [(1000 + i, rows[100][1]) for i in range(30)]  # ties
    rows += [(2000, None), (2100, [1.0, None]), (2200, [float("nan")] * 7), (2300, [float("inf")] * 7), (None, rows[0][1])]
    rows += [(2400, [1.0, 2.0]), (2401, [-1.0, 0.5]), (2500, []), (2600, [1e9] * 5), (2601, [-3e5] * 5), (2602, [7e-4] * 5)]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<double>, dim string, rank int")
    found = topk.nearest(table, F.col("vec_id") % 100 == 0, block=block)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, found.collect())) == _nearest(rows, 10)
    assert topk.nearest(table.limit(0), F.col("vec_id") % 100 == 0).count() == 0


def _edits(word: str, letters: str) -> set[str]:
    cut = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    near = {a + b[1:] for a, b in cut if b} | {a + c + b for a, b in cut for c in letters} | {a + c + b[1:] for a, b in cut if b for c in letters}
    return near - {word}


def test_position_index_finds_one_edit():
    rng = random.Random(2)
    words = sorted({"".join(rng.choices("abé", k=rng.randint(7, 9))) for _ in range(800)})
    index = spelling.PositionIndex(words)
    for word in words:
        near, same = index.near(word, 4)
        assert {w for i, w in enumerate(words) if near >> i & 1} == _edits(word, "abé") & set(words)
        assert {w for i, w in enumerate(words) if same >> i & 1} == {w for w in words if w[:4] == word[:4]}


def _variants(docs: list[tuple]) -> list[tuple]:
    n: Counter = Counter()
    for doc, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c < "a" else c for c in run)
            h = crc32(f"{'' if doc is None else doc}:{run}".encode())
            n[run if h % 31 else run[: h % len(run)] + run[h % len(run) + 1 :]] += 1
    n = {w: c for w, c in n.items() if len(w) >= 7 and c >= 2}
    letters, form, rows = "".join(sorted(set("".join(n)))), {}, []
    near = {w: _edits(w, letters) & n.keys() for w in n}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 10 * n[w] else None
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return sorted(rows, key=repr)


def test_spelling_variants(spark):
    rng = random.Random(3)
    names = ["".join(rng.choices("abceéß", k=rng.randint(7, 10))) for _ in range(12)]
    weights = [3 ** (i % 7) for i in range(12)]
    docs = [(i, " ".join(rng.choices(names, weights, k=400)).title() + " ſhort 日本abcdefgh,Abcdefgh1abcdefgh×") for i in range(40)]
    chain = ["letters" * 2, "letters" * 2 + "a", "letters" * 2 + "ab"]  # each far more frequent than the next
    docs += [(None, " ".join(chain[:1] * 400 + chain[1:2] * 30 + chain[2:] * 2)), (5, None), (6, ""), (7, "x" * 500), (7, "x" * 500), docs[3]]
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, n int, word string").repartition(5)
    expected = _variants(docs)
    assert any(r[1] and r[2] != r[1] for r in expected)
    assert sorted(map(tuple, spelling.variants(table).collect()), key=repr) == expected
    assert spelling.variants(table.limit(0)).count() == 0


def test_words_that_share_a_half_are_split(spark):
    rng = random.Random(4)
    words = sorted({"commons" + "".join(rng.choices("abc", k=rng.randint(3, 6))) for _ in range(500)})
    table = spark.createDataFrame([(w, i % 9) for i, w in enumerate(words)], "word string, n long")
    n = {w: i % 9 for i, w in enumerate(words)}
    near = {w: sorted(_edits(w, "abc") & n.keys(), key=lambda v: (-n[v], v)) for w in words}
    expected = sorted((w, len(v), n[v[0]], v[0]) for w, v in near.items() if v)
    assert sorted(map(tuple, spelling.near_words(table, held=40).collect())) == expected


def _divergence(docs: list[tuple], least: int, top: int) -> list[tuple]:
    count, df, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in ((a or "", b or "", c or "") for a, b, c in docs):
        own = ["".join(c.lower() if c < "a" else c for c in w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        count[lang, source].update(own)
        df[lang].update(set(own))
        groups[lang].add(source)
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in df[lang].items() if n >= least]
        whole = sum((count[lang, s] for s in sources), Counter())
        share = lambda c: {t: 1 + 10**9 * (c[t] + 5) // (sum(c[u] for u in kept) + 5 * len(kept)) for t in kept}
        p, q = {s: share(count[lang, s]) for s in sources}, share(whole)
        for s in sources:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o) for o in sources - {s}]
            terms = [(q[t] - p[s][t], t) for t in kept if count[lang, s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(out)


@pytest.mark.parametrize("held", [32_000_000, 500])
def test_source_divergence(spark, held, monkeypatch):
    rng = random.Random(5)
    vocabulary = ["Ab", "ab", "the", "été", "Été", "日本", "x_y", "don't", "a1b"] + [f"{a}{b}" for a in "klmn" for b in "opqr"]
    docs = [
        (rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "s3", None]), " ".join(rng.choices(vocabulary[i % 3 :], k=rng.randint(0, 30)))) for i in range(120)
    ]
    docs += [("en", "empty", None), ("en", "s1", "the " * 5000), ("fr", "a", "rare"), ("fr", "b", ""), docs[0], docs[0]]
    table = spark.createDataFrame([(*d, 1) for d in docs], "lang string, source string, text string, terms int").repartition(3)
    monkeypatch.setattr(divergence.frequencies, "__defaults__", (30, held))
    found = divergence.audit(table, least=9, top=4, slice_terms=5)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == _divergence(docs, 9, 4)
    assert divergence.audit(table.limit(0)).count() == 0


def test_shares_of_huge_counts_are_exact():
    import numpy as np

    n, size = 10**15 + 7, 3 * 10**15 + 1
    assert divergence._share(np.array([n]), np.array([size])).tolist() == [1 + 10**9 * (n + 5) // size]
