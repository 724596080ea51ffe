"""From raw documents to packed training sequences, stage by stage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import decontaminate, jaccard, lines, packing, quality
from rivulet.llm.queries import labelled_for_training, tokenizer_file
from rivulet.session import materialize, run_dir
from rivulet.tables import load


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below one half; null texts are scored as empty ones."""
    weights = quality.train(labelled_for_training(docs, load(spark, sf_dir, "labels")))
    return docs.where(quality.score(F.col("text"), weights) >= 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete later copies of line runs, and documents that consist of such copies.

    Null and blank texts stay as they are.
    """
    some, had_text = F.col("text").rlike(r"\S"), max(docs.columns, key=len) + "_"  # a name that no column has
    left = lines.drop_repeated_runs(docs.withColumn(had_text, some))
    return left.where(some | ~F.coalesce(had_text, F.lit(False))).drop(had_text)


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the smallest doc_id, nulls last.

    Of repeated rows (same doc_id and text) one stays.  Different texts under one
    doc_id, or without one, are documents of their own.  Texts without words all stay.
    """
    rows = jaccard.link_rows(docs, size=5, percent=80).where("n_shingles > 0")
    rows = rows.groupBy("doc_id", "mark", "first").agg(F.count("*").alias("n"))
    copies = materialize(rows.where("n > 1 or not first"))
    repeated = copies.where("first")
    same = lambda other: docs["doc_id"].cast("long").eqNullSafe(other["doc_id"]) & (F.xxhash64(docs["text"]) == other["mark"])
    once = docs.join(repeated, same(repeated), "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(copies, same(copies), "left_anti").unionByName(once)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out, and drop documents that mostly consist of them; null texts stay."""
    return decontaminate.remove_leaks(docs, load(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut what is left into sequences of 2048 tokens."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good),
    ("repeated lines", drop_repeated_lines),
    ("similar documents", drop_similar),
    ("benchmark leaks", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written and read again."""
    docs, folder = load(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        path = os.path.join(folder, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
