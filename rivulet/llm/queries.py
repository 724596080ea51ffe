"""The corpus operators applied to whole tables of a data folder.

Each function takes the session and a folder of Parquet tables (``documents``,
``embeddings``, ``pages``, ``benchmark``, ``labels``).  Tokenizer files come from
the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import archives, backoff, decontaminate, divergence, jaccard, lines, packing, quality, repair
from rivulet.llm import spelling, topk, transducer, vectors
from rivulet.session import run_dir
from rivulet.tables import load


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document cut into pieces that fill sequences of 2048 tokens."""
    pieces = packing.pack(load(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document written to grammar-compressed token files and read back."""
    path = os.path.join(run_dir(spark, "token-files"), "blocks")
    repair.write_token_files(load(spark, sf_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    found = repair.read_token_files(spark, path)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of 2048."""
    return transducer.count_tokens(load(spark, sf_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def labelled_for_training(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality labels with their texts, without the quarter of documents held out."""
    rows = labels.where("quality is not null").select("doc_id", F.col("quality").alias("label"))
    return docs.select("doc_id", "text").join(rows.where(~held_out()), "doc_id")


def held_out():
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labels."""
    docs = load(spark, sf_dir, "documents")
    weights = quality.train(labelled_for_training(docs, load(spark, sf_dir, "labels")))
    scored = docs.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), quality.score(F.col("text"), weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def web_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page written to packaged web archives and read back from them."""
    path = run_dir(spark, "archives")
    records = archives.with_revisits(load(spark, sf_dir, "pages"))
    archives.write_archives(records, path, datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))
    found = archives.read_archives(spark, path)
    digest = F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest")
    return found.select("page_id", "payload_bytes", digest, "record_type", "refers_to")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items, and those items."""
    docs = load(spark, sf_dir, "documents")
    found = docs.select("doc_id", decontaminate.leaks(F.col("text"), load(spark, sf_dir, "benchmark")).alias("f"))
    names = F.array_join(F.array_sort(F.transform("f.items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id", "f.n_words", "f.n_hit", F.size("f.items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"), (F.col("f.n_hit") > 0).alias("contaminated"),
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word runs."""
    return jaccard.link_documents(load(spark, sf_dir, "documents"), size=3, percent=90)


def similar_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and groups of vectors of one label with a cosine of 0.93 or more."""
    return vectors.link_vectors(load(spark, sf_dir, "embeddings"))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without line runs of 50 words or more that earlier documents hold."""
    return lines.drop_repeated_runs(load(spark, sf_dir, "documents"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How predictable each document is under trigram counts of the whole corpus."""
    return backoff.score_documents(load(spark, sf_dir, "documents"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best matches by inner product of every hundredth vector among all others."""
    return topk.nearest(load(spark, sf_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def spelling_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every longer word with the far more frequent word that it probably misspells."""
    return spelling.variants(load(spark, sf_dir, "documents"))


def source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far the word use of each source differs from other sources of its language, and in what."""
    return divergence.audit(load(spark, sf_dir, "documents"))
