"""Similar documents, similar vectors and repeated lines against brute force."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rivulet.llm import graph, jaccard, lines, vectors


def _smallest(nodes: list, linked) -> dict:
    """The smallest node reachable from each, by repeated passes."""
    label = {n: n for n in nodes}
    while True:
        new = {a: min(label[b] for b in nodes if a == b or linked(a, b)) for a in nodes}
        if new == label:
            return label
        label = new


def test_components_of_a_chain(spark):
    chain = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = graph.components(chain.union(spark.createDataFrame([(100, 99), (7, 7)], "a long, b long")))
    assert {r.node: r.component for r in found.collect()} == {**{i: 0 for i in range(41)}, 99: 99, 100: 99}


@pytest.mark.parametrize("part", [4_000_000, 300])
def test_similar_documents(docs, texts, part):
    rows = [(d, t) for d, t in texts if d != 5 and d is not None]
    words = {d: (t or "").lower().split() for d, t in rows}
    sets = {d: {tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} - {()} for d, w in words.items()}
    linked = lambda a, b: bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b])
    label = _smallest(list(sets), linked)
    found = jaccard.link_documents(docs.where("doc_id <> 5"), size=3, percent=90, part_shingles=part).collect()
    assert Counter(map(tuple, found)) == Counter((d, len(sets[d]), label[d]) for d, _ in rows)
    assert len(set(label.values())) < len(label)


def test_similar_documents_of_nothing(docs):
    assert jaccard.link_documents(docs.limit(0)).count() == 0


def test_similar_vectors(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(30, 16))
    rows = [(i, (base[i % 30] + rng.normal(size=16) * 0.05).tolist(), i % 3) for i in range(240)]
    rows += [(1000 + i, rows[0][1], 0) for i in range(5)]
    odd = [(2000, None, 1), (2001, [0.0] * 16, 1), (2002, [float("nan")] * 16, 1), (2003, rows[0][1], None), (2004, [None] * 16, 0), (None, [1.0] * 16, 2)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in vectors.link_vectors(table).collect()}
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows}
    label = {i: x for i, _, x in rows}
    linked = lambda a, b: label[a] == label[b] and float(unit[a] @ unit[b]) >= 0.93
    links = {a: sum(linked(a, b) for b in unit if a != b) for a in unit}
    assert all(found[i].n_links <= links[i] for i in links)
    assert sum(found[i].n_links for i in links) >= 0.9 * sum(links.values()) > 0
    assert all(found[i].n_links == 0 and found[i].component_id == i for i, *_ in odd)
    assert all(r.kept == (r.vec_id == r.component_id) for i, r in found.items() if i is not None)
    assert vectors.link_vectors(table.limit(0)).count() == 0


def test_similar_vectors_with_a_common_direction(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(60, 64)) + 3.0
    rows = [(i, (base[i % 60] + rng.normal(size=64) * 0.05).tolist(), 0) for i in range(120)]
    rows += [(1000, [1.0, 2.0], 0), (1001, [1.0, 2.01], 0)]  # the only two of their length
    found = vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), least=0.99)
    expected = [(i, 1, i % 60) for i in range(120)] + [(1000, 1, 1000), (1001, 1, 1000)]
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found.collect()) == expected


@pytest.mark.parametrize("common", [0.0, 2.0])
def test_vectors_in_lists_grow_less_than_quadratically(spark, common):
    def pairs(n: int) -> int:
        units = np.random.default_rng(n).normal(size=(n, 24)) + common
        units /= np.linalg.norm(units, axis=1)[:, None]
        nodes = spark.createDataFrame([(i, u, 24) for i, u in enumerate(units.tolist())], "node long, unit array<double>, dim int")
        return sum(r["count"] ** 2 for r in vectors.inverted_lists(nodes).groupBy("pivot").count().collect())

    assert pairs(8000) < 11 * pairs(2000)  # 16 times as many pairs in all


def test_repeated_lines(spark):
    line = lambda name, words: " ".join(f"{name}{i}" for i in range(words))
    a, b, c, short = line("a", 30), line("b", 25), line("c", 60), line("s", 5)
    rows = [
        (1, f"own one\n{a}\n{b}\n{short}\nend"), (2, f"own two\n{a}\n\n  {b} \n{short}\nother"), (3, f"{short}\n{a}\nthree\n{b}"),
        (4, f"{c}\n{c}\nfour"), (5, c), (5, c), (6, None), (7, ""), (None, f"{short}\nnull id"),
    ]
    table = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id long, text string, doc string")
    found = lines.drop_repeated_runs(table, least=50).collect()
    expected = rows[:1] + [(2, "own two\nother"), rows[2], (4, f"{c}\nfour"), (5, ""), (5, "")] + rows[6:]
    assert Counter(map(tuple, found)) == Counter((*r, "kept") for r in expected)
    assert lines.drop_repeated_runs(table.limit(0)).count() == 0


def test_rare_and_frequent_passages(spark):
    """Passages in two documents each, beside one that half of all documents hold."""
    line = lambda name: " ".join(f"{name}-{i}" for i in range(50))
    rows = [(n, f"{line('all')}\nend {n}" if n % 2 else f"{line(n // 4)}\nend {n}") for n in range(6000)]
    found = lines.drop_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = lambda n: n == 1 or n % 4 == 0
    assert sorted(map(tuple, found)) == [(n, t if kept(n) else f"end {n}") for n, t in rows]


def test_repeated_lines_with_other_white_space(spark):
    text = "\n".join(" ".join(f"{name}{i}" for i in range(30)) for name in "ab")
    rows = [(1, text), (2, "own\r\n\t" + text.replace("\n", "\r\n\r\n\t") + "\r")]
    found = lines.drop_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found)) == [rows[0], (2, "own\r")]
