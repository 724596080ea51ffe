"""Scores, archives, decontamination and the pipeline on small tables."""

from __future__ import annotations

import io
import math
import os
import zipfile
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rivulet.llm import archives, backoff, decontaminate, quality
from rivulet.llm.queries import held_out, labelled_for_training
from rivulet.session import materialize
from rivulet.tables import load


def test_backoff_scores(docs, texts):
    counts, total = Counter(), 0
    split = [(d, (t or "").lower().split()) for d, t in texts]
    for _, w in split:
        total += len(w)
        counts.update(tuple(w[i - n : i + 1]) for i in range(len(w)) for n in range(min(3, i + 1)))

    def score(w: list[str]) -> float:
        out = 0.0
        for i in range(len(w)):
            n = min(2, i)
            while n and counts[tuple(w[i - n : i + 1])] < 2:
                n, out = n - 1, out + math.log(0.4)
            out += math.log(counts[tuple(w[i - n : i + 1])] / (counts[tuple(w[i - n : i])] if n else total))
        return out

    found = backoff.score_documents(docs, chunk_words=700).collect()
    key = lambda d, n, s: (d is None, d or 0, n, round(s, 4))
    assert sorted(key(r.doc_id, r.n_words, r.log_score) for r in found) == sorted(key(d, len(w), score(w)) for d, w in split)
    assert backoff.score_documents(docs.limit(0)).count() == 0


def test_quality_on_held_out_labels(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    docs, labels = load(spark, folder, "documents"), load(spark, folder, "labels")
    weights = quality.train(labelled_for_training(docs, labels))
    test = docs.join(labels.where(held_out() & F.col("quality").isNotNull()).select("doc_id", "quality"), "doc_id")
    right = F.avg(((quality.score(F.col("text"), weights) >= 0.7).cast("int") == F.col("quality")).cast("int"))
    assert test.agg(right).first()[0] > 0.97


def test_quality_without_labels_scores_one_half(docs):
    weights = quality.train(docs.select("doc_id", "text", F.lit(None).cast("int").alias("label")))
    assert {r[0] for r in docs.select(quality.score(F.col("text"), weights)).collect()} == {0.5}


def test_archives_round_trip(spark, scratch):
    page = "<p>é</p>" * 20
    rows = [(3, "http://a/ b\n", page), (1, None, page), (2, "u", "short"), (4, "u", "short"), (5, "u", None), (6, "u", ""), (None, "u", page), (7, "u", "x\r\n\r\ny" * 50)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    archives.write_archives(archives.with_revisits(table), scratch, "2024-01-01T00:00:00Z", package_bytes=300)
    found = {r.page_id: r for r in archives.read_archives(spark, scratch, span=100).collect()}
    assert len(found) == len(rows)
    for number, _, html in rows:
        r, body = found[number], (html or "").encode()
        again = html == page and number != 1
        assert (r.record_type, r.refers_to, r.payload_bytes) == (("revisit", 1) if again else ("response", None)) + (len(body),)
        assert again or bytes(r.payload) == body


def test_archives_are_read_by_many_tasks(spark, scratch):
    pages = spark.range(400).selectExpr("id page_id", "'u' url", "repeat(sha2(string(id), 512), 3) html").coalesce(1)
    archives.write_archives(archives.with_revisits(pages), scratch, "2024-01-01T00:00:00Z")
    found = archives.read_archives(spark, scratch, span=4000).groupBy(F.spark_partition_id()).count().collect()
    assert len(found) > 1 and sum(r["count"] for r in found) == 400


def test_no_pages(spark, scratch):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    archives.write_archives(archives.with_revisits(pages), scratch, "2024-01-01T00:00:00Z")
    assert archives.read_archives(spark, scratch).count() == 0


def test_large_zip_directories_are_parsed():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as package:
        for i in range(66_000):  # more members than the plain directory can count
            package.writestr(str(i), b"x" * (i % 3))
    found = archives.members(pa.PythonFile(io.BytesIO(out.getvalue()), "r"))
    assert [(m.name, m.size) for m in found] == [(str(i), i % 3) for i in range(66_000)]
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as package:
        package.writestr("a", "text")
    with pytest.raises(ValueError):
        archives.members(pa.PythonFile(io.BytesIO(packed.getvalue()), "r"))


def test_decontamination(spark):
    item = [f"w{i}" for i in range(14)]
    items = spark.createDataFrame([(1, " ".join(item)), (2, "Short item!"), (3, None), (4, "..."), (5, " ".join(item[2:13]))], "item_id long, text string")
    rows = [
        (1, "before it, W0 " + "-".join(item[1:11]) + ". after", 11, [1]), (2, " ".join(item[:9]), 0, []), (3, "a short, ITEM b", 2, [2]),
        (4, " ".join(item), 14, [1, 5]), (5, None, 0, []), (6, "", 0, []), (7, "short short item item", 2, [2]),
    ]
    docs = spark.createDataFrame([(d, t, "kept") for d, t, *_ in rows], "doc_id long, text string, spans string")
    for block in (1_000_000, 3):  # one automaton, and several
        found = docs.select("doc_id", decontaminate.leaks(F.col("text"), items, block=block).alias("f"))
        found = found.select("doc_id", "f.n_hit", F.array_sort("f.items")).collect()
        assert sorted(map(tuple, found)) == [(d, n, i) for d, _, n, i in rows]
    left = {r.doc_id: r.text for r in decontaminate.remove_leaks(docs, items, most=0.9).collect()}
    assert left == {1: "before it, . after", 2: rows[1][1], 3: "a  b", 5: None, 6: "", 7: "short  item"}


def test_copies_leave_no_blank_documents(spark):
    text = " ".join(f"w{i}" for i in range(60)) + "\n\n"
    docs = spark.createDataFrame([(1, text, "kept"), (2, text, "kept"), (3, "\n", "kept"), (4, None, "kept")], "doc_id long, text string, had_text string")
    left = corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()
    assert sorted(map(tuple, left)) == [(1, text, "kept"), (3, "\n", "kept"), (4, None, "kept")]


def test_similar_documents_with_repeated_and_null_ids(spark):
    a, b, c, d = (" ".join(f"{name}{i}" for i in range(40)) for name in "abcd")
    rows = [(1, a), (1, a), (2, a + " end"), (2, b), (None, a), (None, c), (None, c + " end"), (None, c), (3, d), (None, None), (4, " "), (4, " ")]
    docs = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id long, text string, mark string")
    left = corpus_pipeline.drop_similar(spark, docs, "")
    assert left.columns == docs.columns
    found = Counter((r.doc_id, r.text) for r in left.collect())
    assert sum(found[None, t] for t in (c, c + " end")) == 1
    assert found - Counter({(None, c): 1, (None, c + " end"): 1}) == Counter([(1, a), (2, b), (3, d), (None, None), (4, " "), (4, " ")])


def test_pipeline_stages_keep_columns(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = load(spark, folder, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = materialize(stage(spark, docs, folder))
        assert left.columns == docs.columns
        assert 0.5 * docs.count() < left.count() <= docs.count()
        docs = left
    assert corpus_pipeline.STAGES[-1][1](spark, docs, folder).count() > 0
