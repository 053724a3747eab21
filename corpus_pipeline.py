"""Corpus cleaning pipeline: from raw documents to encoded training text.

Each stage takes (spark, docs, folder) and gives the documents it keeps; `run` writes every stage's result to the shared
folder and hands the stored table to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telcolens.llm import decontaminate, jaccard_join, jobs, language_id, line_dedup, piece_bpe
from telcolens.llm.common import stored

LEAST_LANGUAGE_SCORE = 0.3


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter or without a likely language."""
    found = language_id.identify(docs, language_id.fit(docs))
    return found.where((found.lang_pred != language_id.UNKNOWN) & (found.score >= LEAST_LANGUAGE_SCORE)).select(*docs.columns)


def distinct_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that repeat an earlier line, and documents that consist of such lines only."""
    return line_dedup.without_repeated_lines(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return jaccard_join.keep_one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return decontaminate.remove_passages(docs, jobs.table(spark, folder, "benchmark"))


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts, with digests of ids and decoded text."""
    return piece_bpe.round_trip(docs, jobs.piece_model())


STAGES = [
    ("language ID", known_language),
    ("line dedup", distinct_lines),
    ("n-gram Jaccard join", distinct_documents),
    ("benchmark decontamination", without_benchmarks),
    ("SentencePiece encoding and decoding", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = jobs.table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "corpus")
    return docs
