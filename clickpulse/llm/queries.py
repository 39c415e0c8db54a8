"""Corpus jobs over the tables of a folder, with the parameters of production runs."""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm import bpe, byte_repeats, neardup, packing, pii, quality, quality_rules
from clickpulse.llm import periodic_runs, resampling, topk, toxicity, warc, word_repeats
from clickpulse.llm.labelled import fold
from clickpulse.llm.storage import shared_folder


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2048 tokens."""
    return packing.pack(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json")).drop("ids")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and checksums of every document, encoded for many languages and decoded again."""
    return bpe.round_trip(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors nearest to every fiftieth one by integer inner product."""
    vectors = topk.integer_vectors(table(spark, data_dir, "embeddings"))
    return topk.top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates of every document, on shingles of two words."""
    return neardup.near_duplicates(table(spark, data_dir, "documents"), shingle_words=2, threshold=80)


def documents_without_repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 13 words that an earlier document holds."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return word_repeats.without_repeated_words(docs).drop("text", "kept_text")


def documents_without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes that an earlier document holds."""
    return byte_repeats.without_repeated_bytes(table(spark, data_dir, "documents")).drop("kept")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from labelled documents outside fold 2 of 4."""
    docs = table(spark, data_dir, "documents")
    known = table(spark, data_dir, "labels").where(fold("doc_id", 4) != 2)
    scores = quality.score_documents(docs, quality.train(docs, known))
    return scores.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity and toxic spans of every document, learned from labelled documents outside fold 0 of 5."""
    docs = table(spark, data_dir, "documents")
    known = table(spark, data_dir, "labels").where(fold("doc_id", 5) != 0)
    scores = toxicity.score_documents(docs, toxicity.train(docs, known))
    held_out, predicted = fold("doc_id", 5) == 0, (F.col("score") >= 0.5).cast("int")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"), "spans")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    return pii.span_report(pii.find_personal_data(table(spark, data_dir, "documents")))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based quality counts and verdict of every document."""
    return quality_rules.judge(table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What web archives say of every page, after the pages are written to new archives in the shared folder."""
    folder = f"{shared_folder(spark).rstrip('/')}/archives-{uuid4().hex}"
    warc.write_archives(table(spark, data_dir, "pages"), folder)
    page_id = lambda name: F.substring_index(name, ":", -1).try_cast("long")
    return warc.read_archives(spark, folder).select(
        page_id("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page_id("refers_to").alias("refers_to")
    )


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weight of every document by its likeness to the benchmark texts, and the ranks of the quarter drawn."""
    return resampling.resample(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def run_report(docs: DataFrame) -> DataFrame:
    """The number of periodic runs of each document, its longest one, and checksums of all runs and of the collapsed text."""
    found = periodic_runs.periodic_runs(docs)
    lines = F.transform("runs", lambda run: F.concat(run.start, F.lit(","), run.length, F.lit(","), run.period, F.lit("\n")))
    order = F.transform("runs", lambda run: F.struct(run.length.alias("length"), -run.start, -run.period, run.alias("run")))
    found = found.withColumn("longest", F.array_max(order).run)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        "longest.length",
        "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
