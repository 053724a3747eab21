"""Runnable jobs over a data folder: one function of (spark, folder) per operator, each over its whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcolens.llm import (
    decontaminate, jaccard_join, language_id, license_scan, line_dedup, mixing, piece_bpe, quality_gam, sharding, target_likeness, warc,
)
from telcolens.llm.common import is_held_out

PIECE_MODEL = "piece_bpe_32k.model"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def piece_model() -> str:
    """Path of the SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with lines that repeat an earlier line, and the numbers of those lines."""
    found = line_dedup.repeated_lines(table(spark, folder, "documents"))
    return found.select("doc_id", F.size("lines").cast("long").alias("n_repeated"), "lines")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    docs = table(spark, folder, "documents")
    return license_scan.find_notices(docs, license_scan.fit(docs))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from labelled documents outside the held-out quarter."""
    docs = table(spark, folder, "documents")
    scored = quality_gam.score_quality(docs, quality_gam.fit(docs, table(spark, folder, "labels")))
    return scored.select("doc_id", is_held_out("doc_id").alias("held_out"), "score", "predicted")


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of ids and decoded text for every document."""
    coded = piece_bpe.round_trip(table(spark, folder, "documents").select("doc_id", "text"), piece_model())
    return coded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def byte_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen contiguous shards of nearly equal bytes over all documents."""
    placed = sharding.shard_documents(table(spark, folder, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def similarity_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near-equal documents by the Jaccard similarity of their word 4-grams."""
    return jaccard_join.similar_documents(table(spark, folder, "documents"), width=4, threshold=85)


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document."""
    marked = decontaminate.mark_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    items = F.array_join(F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    return marked.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), F.sha2(items, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Base counts and verdict of every document, by its likeness to documents labelled as good."""
    docs = table(spark, folder, "documents")
    ratios = target_likeness.fit_ratios(docs, table(spark, folder, "labels").where("quality = 1"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return target_likeness.judge(docs.select("doc_id", "text"), ratios).select("doc_id", *counts, "base_failed", "kept", "likeness")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Records read back from the archives written of all pages."""
    records = warc.archive_pages(table(spark, folder, "pages"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from labelled documents outside the held-out quarter."""
    docs = table(spark, folder, "documents")
    found = language_id.identify(docs.select("doc_id", "text"), language_id.fit(docs))
    return found.select("doc_id", is_held_out("doc_id").alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    return mixing.mix(table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken")
